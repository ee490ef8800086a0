"""Readers for the input datasets stored as Parquet tables in one folder.

Each reader enforces the dataset's fixed schema, so a changed upstream
column type fails at the scan instead of deep inside a job. Only the
columns a job selects are read: Parquet column pruning and filter pushdown
apply to every plan built on these frames.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from partgraph import schemas

TABLE_SCHEMAS = {
    "part_relations": schemas.RELATIONS,
    "equiv_pairs": schemas.EQUIV_PAIRS,
    "equiv_groups": schemas.EQUIV_GROUPS,
    "catalog_lines": schemas.CATALOG_LINES,
    "search_log": schemas.SEARCH_LOG,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; known datasets are read with their fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A stored Parquet table, or None if nothing was stored under the path yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "part_relations")


def equiv_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "equiv_pairs")


def equiv_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "equiv_groups")


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_lines")


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")

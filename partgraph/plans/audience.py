"""Distinct-searcher queries over the ``search_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partgraph.operators import audience as au
from partgraph.plans.sql import CATEGORY, strict_key_sql
from partgraph.schemas import DEFAULT_CATEGORY
from partgraph.sources import tables
from partgraph.session import scratch_path
from partgraph.sources import text as tsv
from partgraph.streaming import refresh


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.search_log(spark, tables_dir).select(
        "part_number", "category", "ct_remote_address", "ct_user_agent", "ts"
    )


def unique_users_per_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct searchers of each raw part number in the default category."""
    return au.unique_users_per_part(_log(spark, tables_dir), DEFAULT_CATEGORY)


def unique_users_all_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct searchers of each raw part number, every category."""
    return au.unique_users_per_part(_log(spark, tables_dir), None)


def unique_users_per_part_and_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct searchers per (category, part number) in one pass."""
    return au.unique_users_per_part_and_category(_log(spark, tables_dir))


def unique_users_per_part_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct searchers per strict part key."""
    return au.unique_users_per_part_key(_log(spark, tables_dir))


def approx_unique_users_per_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct-searcher estimate per part number."""
    return au.approx_unique_users_per_part(_log(spark, tables_dir), DEFAULT_CATEGORY)


def refresh_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the search log day by day to a fresh stored count table and
    return the stored table."""
    store = scratch_path(spark, "unique-users-store")
    log = tables.search_log(spark, tables_dir)
    refresh.refresh_unique_users(spark, log, store)
    return refresh.stored_counts(spark, store)


def run_unique_users_per_part(log: DataFrame, output: str, category: str | None = None) -> None:
    """Count distinct searchers per part and write headerless TSV, replacing ``output``."""
    tsv.write_tsv(au.unique_users_per_part(log, category), output)


_USER = "coalesce(ct_remote_address, '') AS a, coalesce(ct_user_agent, '') AS u"

UNIQUE_USERS_PER_PART_SQL = f"""
SELECT part_number, count(*) AS cnt FROM (
  SELECT DISTINCT coalesce(part_number, '') AS part_number, {_USER}
  FROM search_log WHERE category = '{CATEGORY}'
) GROUP BY part_number
"""

UNIQUE_USERS_ALL_CATEGORIES_SQL = f"""
SELECT part_number, count(*) AS cnt FROM (
  SELECT DISTINCT coalesce(part_number, '') AS part_number, {_USER} FROM search_log
) GROUP BY part_number
"""

REFRESH_UNIQUE_USERS_SQL = UNIQUE_USERS_ALL_CATEGORIES_SQL

UNIQUE_USERS_PER_PART_AND_CATEGORY_SQL = f"""
SELECT category, part_number, count(*) AS cnt FROM (
  SELECT DISTINCT category, coalesce(part_number, '') AS part_number, {_USER} FROM search_log
) GROUP BY category, part_number
"""

UNIQUE_USERS_PER_PART_KEY_SQL = f"""
SELECT part_key, count(*) AS cnt FROM (
  SELECT DISTINCT {strict_key_sql('part_number')} AS part_key, {_USER} FROM search_log
) GROUP BY part_key
"""

"""Column expressions and table helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgraph.session import scratch_path

ASCII_SPACE = r"[\x20\x09-\x0D]+"
NOT_ASCII_SPACE = r"[^\x20\x09-\x0D]"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone, so that the result does not depend on a locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), "")


def count_matches(text: Column, pattern: str) -> Column:
    """How many characters of a text lie in matches of a pattern."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def computed_once(frame: DataFrame, *columns: Column) -> DataFrame:
    """Add named columns that later filters and projections read but never
    repeat. The optimizer copies a projected expression into every filter
    above it; it does not do so with the output of a generator."""
    return frame.select("*", F.inline_outer(F.array(F.struct(*columns))))


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared folder and read it back. That cuts the
    lineage, so that a lost executor costs no more than the current step, and
    tells Spark the true size, which decides between a broadcast and a shuffle."""
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

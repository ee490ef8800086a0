"""Distinct searchers per part number.

A searcher is the exact (address, agent) pair. ``count_distinct`` is
planned as two aggregations: a partial de-duplication keyed on (part, user)
before the first exchange, which spreads one hot part over all tasks by
user, and a count keyed on part whose inputs are already at most one row
per task, so a very popular part or a very active crawler never gathers its
raw rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgraph.functions.keys import strict_key, user_identity
from partgraph.functions.time import utc_date


def searched_part() -> Column:
    """The raw typed part number, NULL read as empty text."""
    return F.coalesce(F.col("part_number"), F.lit(""))


def in_category(log: DataFrame, category: str | None) -> DataFrame:
    """Rows of one category (exact match); an unset or empty category keeps all."""
    if category:
        return log.filter(F.col("category") == F.lit(category))
    return log


def unique_users_per_part(log: DataFrame, category: str | None = None) -> DataFrame:
    """(part_number, cnt): distinct searchers of each raw part number."""
    return (
        in_category(log, category)
        .groupBy(searched_part().alias("part_number"))
        .agg(F.count_distinct(user_identity()).alias("cnt"))
    )


def unique_users_per_part_and_category(log: DataFrame) -> DataFrame:
    """(category, part_number, cnt) for every category in one pass; a NULL
    category is its own group."""
    return log.groupBy("category", searched_part().alias("part_number")).agg(
        F.count_distinct(user_identity()).alias("cnt")
    )


def unique_users_per_part_key(log: DataFrame) -> DataFrame:
    """(part_key, cnt) with every spelling merged by strict key."""
    return log.groupBy(strict_key("part_number").alias("part_key")).agg(
        F.count_distinct(user_identity()).alias("cnt")
    )


def unique_users_daily(log: DataFrame) -> DataFrame:
    """(day, part_number, cnt) with day the UTC calendar date of ``ts``."""
    return log.groupBy(utc_date("ts").alias("day"), searched_part().alias("part_number")).agg(
        F.count_distinct(user_identity()).alias("cnt")
    )


def approx_unique_users_per_part(log: DataFrame, category: str | None = None, lg_config_k: int = 16) -> DataFrame:
    """(part_number, est_users) from a DataSketches HLL sketch per part.

    One exchange of mergeable sketches instead of the two exchanges of the
    exact count. A sketch holds small cardinalities as a list of hashed
    coupons, which is close to exact, and switches to 2^lg_config_k
    registers beyond that: ``lg_config_k=16`` gives a relative standard
    error of about 0.4%, far inside a 5% bound. A searcher enters the sketch
    as a 64-bit hash of (address, agent), so the two fields stay apart.
    """
    user_hash = F.xxhash64(
        F.coalesce(F.col("ct_remote_address"), F.lit("")), F.coalesce(F.col("ct_user_agent"), F.lit(""))
    )
    return (
        in_category(log, category)
        .groupBy(searched_part().alias("part_number"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(user_hash, lg_config_k)).cast("double").alias("est_users"))
    )

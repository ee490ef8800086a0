"""All ordered pairs of distinct members within each group, spread by size.

A group of ``n`` members yields ``n(n-1)`` pairs, so one hub group can hold
most of the output while its input is small; adaptive skew handling, which
measures input bytes, does not see it coming. The expansion is therefore a
salted self-join on a grid: each group's members are hashed into ``s``
buckets, chosen from its exact member count so that one cell of the
``s x s`` grid produces at most about ``pairs_per_task`` rows
(``s = ceil(n / sqrt(pairs_per_task))``). A member is copied once per
column of its row on the left side and once per row of its column on the
right side, and the join runs on (group, row, column); the pair (a, b) meets
in exactly one cell, (bucket(a), bucket(b)). Each side is copied ``s``
times, about ``2n^2 / sqrt(pairs_per_task)`` rows for a hub, a small
fraction of its ``n^2`` pairs, and a task holds only ``n / s`` rows per
side. Ordinary groups get ``s = 1`` and are not copied. Nothing is capped:
every pair is produced exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PAIRS_PER_TASK = 4_000_000


def grid_side(n: Column, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> Column:
    """Buckets per side of the grid of a group of ``n`` members: the least
    ``s`` with ``(n / s)^2 <= pairs_per_task``, at least 1 and at most ``n``."""
    side = F.ceil(n / F.lit(float(pairs_per_task) ** 0.5))
    return F.least(n, F.greatest(F.lit(1), side)).cast("int")


def group_sizes(
    members: DataFrame,
    group_cols: Sequence[str],
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    row_count: Column | None = None,
) -> DataFrame:
    """Member count ``_n`` and grid side ``_s`` of every group with two or more members.

    ``row_count`` is an aggregate equal to the number of rows, by default
    ``count(*)``; see :func:`ordered_pairs_within_groups`.
    """
    n = F.col("_n")
    return (
        members.groupBy(*group_cols)
        .agg((F.count("*") if row_count is None else row_count).alias("_n"))
        .filter(n >= 2)
        .withColumn("_s", grid_side(n, pairs_per_task))
    )


def _bucket(member: str) -> Column:
    return F.pmod(F.xxhash64(F.col(member)), F.col("_s").cast("long")).cast("int")


def _every_bucket() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("_s") - 1))


def ordered_pairs_within_groups(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    payload_cols: Sequence[str] = (),
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    row_count: Column | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """One row per group and ordered pair (a, b) of its members with a != b.

    ``members`` must hold one row per (group, member). Output columns: the
    group columns, ``a`` and ``b``, and each payload column twice, prefixed
    ``a_`` and ``b_``.

    ``size_col`` names a column with the member count of the row's group, where
    that is known. Otherwise the sizes are a second aggregation of ``members``. When
    ``members`` is itself an aggregate, a plain ``count(*)`` lets the
    optimizer drop columns that only the payload needs, and the sizes then
    rescan and reshuffle the input; a ``row_count`` that reads such a column
    keeps both branches alike, so Spark computes ``members`` once.
    """
    group_cols = list(group_cols)
    # A NULL member pairs with nothing (a != b is never true for it); dropping
    # it here gives both branches the same null filter as the pair condition.
    members = members.filter(F.col(member_col).isNotNull())
    if size_col:
        sized = members.filter(F.col(size_col) >= 2).withColumn("_s", grid_side(F.col(size_col), pairs_per_task))
    else:
        # An exchange of their own for the sizes lets adaptive execution split the
        # members of a hub, which otherwise all meet its size in one task.
        sizes = group_sizes(members, group_cols, pairs_per_task, row_count).hint("rebalance")
        sized = members.join(sizes, group_cols)
    left = sized.select(
        *group_cols,
        F.col(member_col).alias("a"),
        *[F.col(c).alias(f"a_{c}") for c in payload_cols],
        _bucket(member_col).alias("_row"),
        _every_bucket().alias("_col"),
    )
    right = sized.select(
        *[F.col(c).alias(f"_r_{c}") for c in group_cols],
        F.col(member_col).alias("b"),
        *[F.col(c).alias(f"b_{c}") for c in payload_cols],
        _every_bucket().alias("_r_row"),
        _bucket(member_col).alias("_r_col"),
    )
    condition = [F.col(c) == F.col(f"_r_{c}") for c in group_cols]
    condition += [F.col("_row") == F.col("_r_row"), F.col("_col") == F.col("_r_col"), F.col("a") != F.col("b")]
    # Few members can have very many pairs. A broadcast would copy the members through
    # the driver and leave all pairs to the tasks that read them, and adaptive execution
    # would put small buckets into one task; a given number of partitions prevents both.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = left.repartition(tasks, *group_cols, "_row", "_col")
    right = right.repartition(tasks, *[f"_r_{c}" for c in group_cols], "_r_row", "_r_col")
    joined = left.join(right.hint("merge"), condition, "inner")
    return joined.select(
        *group_cols,
        "a",
        "b",
        *[f"a_{c}" for c in payload_cols],
        *[f"b_{c}" for c in payload_cols],
    )

"""Tables of growing counts, stored as numbered updates.

Update ``n`` holds the keys whose count changed and lies in ``<table>/batch=n``.
It replaces that folder, so a step that is repeated after a failure leaves
the same rows. Every ``SNAPSHOT_EVERY``-th update holds the whole table instead.
Readers go back to the last snapshot but one, since the last may still be under
way, so what they read grows with the table and not with its age.

Counts only grow, so the current count of a key is its largest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.sources.tables import read_if_exists

SNAPSHOT_EVERY = 32


def _largest(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.max("cnt").alias("cnt"))


def _before(stored: DataFrame, number: int) -> DataFrame:
    """The updates that state the whole table as it was before update ``number``."""
    snapshot = (number - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    return stored.filter((F.col("batch") < number) & (F.col("batch") >= snapshot - SNAPSHOT_EVERY)).drop("batch")


def write_update(changed: DataFrame, table: str, number: int, keys: Sequence[str]) -> None:
    """Store the changed rows (``keys``, cnt) as update ``number``."""
    if number and number % SNAPSHOT_EVERY == 0:
        stored = read_if_exists(changed.sparkSession, table)
        if stored is not None:
            changed = _largest(_before(stored, number).unionByName(changed), keys)
    changed.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={number}")


def current_counts(spark: SparkSession, table: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The table behind the updates, (``keys``, cnt): as it is now, or as it was
    before one of the last updates."""
    stored = spark.read.parquet(table)
    if before is None:
        before = (stored.agg(F.max("batch")).first()[0] or 0) + 1
    return _largest(_before(stored, before), keys)

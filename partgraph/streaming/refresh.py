"""Batch-by-batch refresh of stored distinct-searcher counts.

Search records are grouped into batches by the calendar date of
``received_at``. The store keeps three folders:

* ``pairs`` (partitioned by ``batch_date``): the distinct (part_number,
  address, agent) of all applied batches, each under one date only, so that a
  part's count is its number of stored pairs;
* ``counts``: the searchers of each part, as numbered updates
  (:mod:`partgraph.streaming.updates`);
* ``commits`` (not partitioned): a marker for each applied batch with the
  number of records it had then and the number of its update, appended last.

Applying a batch leaves out the pairs stored under other dates and replaces its
own partition. Then the parts that it touches are counted anew, and those whose
count changed are stored. So applying a batch twice changes nothing, a stop
between these steps loses nothing, and batches may come in any order. A batch is pending while the log has another number of records for
its date than its last marker: a stopped refresh resumes there, and records
that reach an applied date later are picked up.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.functions.time import utc_date
from partgraph.operators.audience import searched_part
from partgraph.session import shared_dir
from partgraph.sources.tables import read_if_exists
from partgraph.streaming.updates import current_counts, write_update

PAIR_KEYS = ["part_number", "address", "agent"]


def _write_partitions(df: DataFrame, path: str) -> None:
    # Rebalance lets adaptive execution size the files of each date: small
    # dates share a task, a large date is split over several.
    (
        df.hint("rebalance", "batch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(path)
    )


def _batch_sizes(log: DataFrame) -> dict[datetime.date, int]:
    """Records per batch date: one row for each day of the log."""
    sizes = log.groupBy(utc_date("received_at").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    return {r.d: r.n for r in sizes.collect() if r.d is not None}


def batch_dates(log: DataFrame) -> list[datetime.date]:
    """The batch dates present in the log, in order (one row per date)."""
    return sorted(_batch_sizes(log))


def _committed_sizes(spark: SparkSession, store: str) -> dict[datetime.date, int]:
    commits = read_if_exists(spark, f"{store}/commits")
    if commits is None:
        return {}
    latest = commits.groupBy("batch_date").agg(F.max_by("records", "applied_at").alias("records"))
    return {r.batch_date: r.records for r in latest.collect()}


def committed_dates(spark: SparkSession, store: str) -> list[datetime.date]:
    return sorted(_committed_sizes(spark, store))


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    """The current counts: (part_number, cnt)."""
    return current_counts(spark, f"{store}/counts", ["part_number"])


def _next_update(spark: SparkSession, store: str) -> int:
    commits = read_if_exists(spark, f"{store}/commits")
    return 0 if commits is None else commits.agg(F.max("update")).first()[0] + 1


def _store_counts(spark: SparkSession, store: str, touched: DataFrame, update: int) -> None:
    """Count the touched parts anew and store those whose count changed."""
    counts = (
        spark.read.parquet(f"{store}/pairs").select("part_number")
        .join(touched.select("part_number").distinct(), "part_number", "left_semi")
        .groupBy("part_number").agg(F.count(F.lit(1)).alias("cnt"))
    )
    if update:
        stored = current_counts(spark, f"{store}/counts", ["part_number"], before=update)
        counts = counts.join(stored, ["part_number", "cnt"], "left_anti")
    write_update(counts, f"{store}/counts", update, ["part_number"])


def _apply(spark: SparkSession, log: DataFrame, store: str, sizes: dict[datetime.date, int]) -> None:
    dates = sorted(sizes)
    rows = log.withColumn("batch_date", utc_date("received_at")).filter(F.col("batch_date").isin(dates))
    pairs = rows.groupBy(
        searched_part().alias("part_number"),
        F.coalesce(F.col("ct_remote_address"), F.lit("")).alias("address"),
        F.coalesce(F.col("ct_user_agent"), F.lit("")).alias("agent"),
    ).agg(F.min("batch_date").alias("batch_date"))
    stored = read_if_exists(spark, f"{store}/pairs")
    if stored is not None:
        others = stored.filter(~F.col("batch_date").isin(dates)).select(*PAIR_KEYS)
        pairs = pairs.join(others, PAIR_KEYS, "left_anti")
    # Partitions are replaced while the plan reads the folder they lie in.
    pairs = pairs.checkpoint(eager=True)
    _write_partitions(pairs, f"{store}/pairs")
    update = _next_update(spark, store)
    _store_counts(spark, store, pairs, update)
    marks = spark.createDataFrame(sorted(sizes.items()), "batch_date date, records long")
    marks.withColumns({"applied_at": F.current_timestamp(), "update": F.lit(update)}).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def refresh_unique_users(
    spark: SparkSession,
    log: DataFrame,
    store: str,
    dates: Sequence[datetime.date] | None = None,
    batches_per_job: int | None = None,
) -> list[datetime.date]:
    """Apply the given batch dates (default: all pending ones) in date order,
    ``batches_per_job`` dates per Spark job (all at once by default); each job
    commits before the next starts. Returns the dates applied."""
    shared_dir(spark)
    sizes = _batch_sizes(log)
    if dates is None:
        done = _committed_sizes(spark, store)
        dates = [d for d, size in sizes.items() if done.get(d) != size]
    dates = sorted(dates)
    step = batches_per_job or max(len(dates), 1)
    for i in range(0, len(dates), step):
        _apply(spark, log, store, {d: sizes.get(d, 0) for d in dates[i : i + step]})
    return dates

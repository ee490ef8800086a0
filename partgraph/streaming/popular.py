"""The most searched parts of a live log, in bounded memory.

A frequent-items sketch keeps counters for ``TRACKED`` parts, whatever else users
type. Its counts are too high by at most ``3.5 / 2^14`` of all searches. Every part
that draws ``SHARE`` of the searches or more is therefore listed, and none that
draws less than half of it.

Each micro-batch merges its own sketch with the one before it and stores the result
as ``<table>/batch=<n>``, one row. A replayed batch replaces its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partgraph.functions.keys import strict_key
from partgraph.sources.tables import read_if_exists
from partgraph.streaming.search_log import search_log_stream, triggered

TRACKED = 10_000
SHARE = 0.001


def search_sketch(log: DataFrame) -> DataFrame:
    """One row: the number of ``searches`` and the ``sketch`` of the parts they name."""
    part = strict_key("part_number")
    return log.select(F.when(part != "", part).alias("part")).agg(
        F.count(F.lit(1)).alias("searches"), F.expr(f"approx_top_k_accumulate(part, {TRACKED})").alias("sketch")
    )


def merged(sketches: DataFrame) -> DataFrame:
    """One sketch of a few. They are merged in one task, since a task without any
    sketch has no item type to pass on, which Spark refuses."""
    return sketches.coalesce(1).agg(F.sum("searches").alias("searches"), F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))


def frequent_parts(sketch: DataFrame, share: float = SHARE) -> DataFrame:
    """(part_key, searches) of the parts that draw ``share`` of all searches."""
    listed = sketch.select(
        F.col("searches").alias("total"), F.expr(f"inline(approx_top_k_estimate(sketch, {TRACKED}))").alias("part_key", "searches")
    )
    return listed.filter(F.col("part_key").isNotNull() & (F.col("searches") >= F.lit(share) * F.col("total"))).select("part_key", "searches")


def _sketch_writer(table: str):
    def write_batch(batch: DataFrame, number: int) -> None:
        sketch = search_sketch(batch)
        stored = read_if_exists(batch.sparkSession, table)
        if stored is not None:
            sketch = merged(sketch.unionByName(stored.filter(F.col("batch") == number - 1).drop("batch")))
        sketch.write.mode("overwrite").parquet(f"{table}/batch={number}")

    return write_batch


def start_most_searched_parts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the sketch under ``table`` current while the search log lands in ``source``."""
    writer = (
        search_log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_sketch_writer(table.rstrip("/")))
        .option("checkpointLocation", checkpoint)
    )
    return triggered(writer, available_now, processing_time).start()


def most_searched_parts(spark: SparkSession, table: str, share: float = SHARE) -> DataFrame:
    """The current list: (part_key, searches)."""
    stored = spark.read.parquet(table)
    last = stored.agg(F.max("batch")).first()[0]
    return frequent_parts(stored.filter(F.col("batch") == last), share)

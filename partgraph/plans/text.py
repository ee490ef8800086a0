"""Text dataset rewriting: recompression, byte offsets and TSV export.

These jobs are sinks. Each writes to a fresh folder under the cluster's
shared checkpoint folder and returns what it reads back, so the result
shows exactly what landed in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.operators.lines import line_offsets
from partgraph.session import scratch_path
from partgraph.sources import tables
from partgraph.sources import text as tsv


def recompress_lines(lines: DataFrame, output: str, with_offsets: bool = False) -> None:
    """Write (shard, line_no, line) rows as gzip text, one folder per shard,
    every line unchanged and in line_no order; with ``with_offsets`` each
    line is prefixed by its byte offset in the uncompressed shard and a tab."""
    text = F.col("line")
    if with_offsets:
        lines = line_offsets(lines)
        text = F.concat(F.col("offset").cast("string"), F.lit("\t"), F.col("line"))
    tsv.write_ordered_text(lines, output, text, "shard", ["line_no"])


def read_recompressed(spark: SparkSession, path: str, with_offsets: bool = False) -> DataFrame:
    """Read back what :func:`recompress_lines` wrote, positions recovered from the files."""
    rows = tsv.read_ordered_text(spark, path, "shard", "line_no")
    if not with_offsets:
        return rows.select("shard", "line_no", F.col("value").alias("line"))
    return rows.select(
        "shard",
        "line_no",
        F.substring_index(F.col("value"), "\t", 1).cast("long").alias("offset"),
        F.expr("substr(value, instr(value, '\t') + 1)").alias("line"),
    )


def run_recompress_text(spark: SparkSession, source: str, output: str, with_offsets: bool = False) -> None:
    """Rewrite a folder of compressed (for example bzip2) text files as gzip
    text, one output folder per input file, lines unchanged and in order. Only
    byte offsets, which depend on all earlier lines of a file, need a shuffle."""
    if not with_offsets:
        tsv.copy_text(spark, source, output)
        return
    lines = line_offsets(tsv.read_positioned_lines(spark, source), order_col="row", block_col="split")
    text = F.concat(F.col("offset").cast("string"), F.lit("\t"), F.col("line"))
    tsv.write_ordered_text(lines, output, text, "shard", ["split", "row"])


def recompress_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue shards rewritten as gzip text and read back."""
    output = scratch_path(spark, "recompress-text")
    recompress_lines(tables.catalog_lines(spark, tables_dir), output)
    return read_recompressed(spark, output)


def recompress_text_with_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue shards rewritten as gzip ``offset<TAB>line`` text and read back."""
    output = scratch_path(spark, "recompress-offsets")
    recompress_lines(tables.catalog_lines(spark, tables_dir), output, with_offsets=True)
    return read_recompressed(spark, output, with_offsets=True).select("shard", "line_no", "offset", "line")


def export_relations_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relation summary written as headerless gzip TSV and read back as lines."""
    output = scratch_path(spark, "relations-tsv")
    tsv.write_tsv(tables.relations(spark, tables_dir), output, compression="gzip")
    return tsv.read_lines(spark, output).select(F.col("value").alias("line"))


RECOMPRESS_TEXT_SQL = "SELECT shard, line_no, line FROM catalog_lines"

RECOMPRESS_TEXT_WITH_OFFSETS_SQL = """
SELECT shard, line_no,
       CAST(coalesce(sum(octet_length(encode(line)) + 1) OVER (
         PARTITION BY shard ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset,
       line
FROM catalog_lines
"""

EXPORT_RELATIONS_TSV_SQL = """
SELECT concat_ws(chr(9), coalesce(part1, ''), coalesce(part2, ''), coalesce(CAST(weight AS VARCHAR), ''),
                 coalesce(category1, ''), coalesce(category2, '')) AS line
FROM part_relations
"""

"""Byte offsets of lines within their file, as a distributed prefix sum.

A line's offset is the UTF-8 byte length (plus one line feed) of all earlier
lines of its file. A window over the whole file would put each file in one
task, and one file may hold a large share of all lines, so the sum runs in
two levels: lines are cut into blocks of ``block_lines`` consecutive
positions, block byte totals are summed (one small row per block) and
prefix-summed per file, and each block then adds its own running sum. No
task ever holds more than one block of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_LINES = 1 << 16


def line_offsets(
    lines: DataFrame,
    group_col: str = "shard",
    order_col: str = "line_no",
    line_col: str = "line",
    block_lines: int = DEFAULT_BLOCK_LINES,
    block_col: str | None = None,
) -> DataFrame:
    """Add ``offset``: where each line starts in its uncompressed file.

    Blocks are runs of ``block_lines`` consecutive ``order_col`` values, or,
    when ``block_col`` is given, its values (for example the file split that
    read the line), which must increase with the line order.
    """
    block = F.col(block_col) if block_col else F.floor(F.col(order_col) / F.lit(block_lines))
    blocked = lines.withColumn("_block", block).withColumn(
        "_len", (F.octet_length(F.col(line_col)) + 1).cast("long")
    )
    earlier_blocks = Window.partitionBy(group_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocked.groupBy(group_col, "_block")
        .agg(F.sum("_len").alias("_bytes"))
        .withColumn("_base", F.coalesce(F.sum("_bytes").over(earlier_blocks), F.lit(0)).cast("long"))
        .select(group_col, "_block", "_base")
    )
    earlier_lines = Window.partitionBy(group_col, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = blocked.withColumn("_inner", F.coalesce(F.sum("_len").over(earlier_lines), F.lit(0)))
    return within.join(blocks, [group_col, "_block"]).select(
        *[F.col(c) for c in lines.columns], (F.col("_base") + F.col("_inner")).cast("long").alias("offset")
    )

"""File round trips of the tab-separated and text sinks."""

from __future__ import annotations

import bz2
import gzip
import os

from partgraph import schemas
from partgraph.plans.text import read_recompressed, recompress_lines, run_recompress_text

LINES = ["ab", "cde", "", "f\r", "µΩ ±"]


def _write(path: str, lines: list[str], opener) -> None:
    with opener(path, "wb") as out:
        out.write("".join(line + "\n" for line in lines).encode("utf-8"))


def test_recompress_bzip2_files_to_gzip_in_order(spark, scratch):
    source = os.path.join(scratch, "src")
    os.makedirs(source)
    _write(os.path.join(source, "part-r-00000.bz2"), LINES, bz2.open)
    _write(os.path.join(source, "part-r-00001.bz2"), ["second", "shard"], bz2.open)
    out = os.path.join(scratch, "gz")
    run_recompress_text(spark, source, out)
    for shard, lines in (("part-r-00000.bz2", LINES), ("part-r-00001.bz2", ["second", "shard"])):
        folder = os.path.join(out, f"shard={shard}")
        text = b"".join(
            gzip.open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder)) if f.endswith(".gz")
        )
        assert text.decode("utf-8") == "".join(line + "\n" for line in lines)


def test_recompress_with_offsets_from_files(spark, scratch):
    source = os.path.join(scratch, "src")
    os.makedirs(source)
    _write(os.path.join(source, "a.bz2"), ["ab", "cde", "f"], bz2.open)
    out = os.path.join(scratch, "gz")
    run_recompress_text(spark, source, out, with_offsets=True)
    folder = os.path.join(out, "shard=a.bz2")
    text = b"".join(gzip.open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder)) if f.endswith(".gz"))
    assert text.decode() == "0\tab\n3\tcde\n7\tf\n"


def test_recompress_table_lines_round_trip_over_many_files(spark, scratch):
    rows = [("s0", i, f"line {i} µ\r" if i % 5 == 0 else ("" if i % 7 == 0 else f"l{i}")) for i in range(200)]
    rows += [("s1", i, f"other {i}") for i in range(30)]
    lines = spark.createDataFrame(rows, schemas.CATALOG_LINES)
    out = os.path.join(scratch, "table-gz")
    recompress_lines(lines, out)
    back = sorted(tuple(r) for r in read_recompressed(spark, out).collect())
    assert back == sorted(rows)
    out2 = os.path.join(scratch, "table-gz-offsets")
    recompress_lines(lines, out2, with_offsets=True)
    offsets = {(r.shard, r.line_no): r.offset for r in read_recompressed(spark, out2, with_offsets=True).collect()}
    running, expected = {}, {}
    for shard, no, line in sorted(rows):
        expected[(shard, no)] = running.get(shard, 0)
        running[shard] = running.get(shard, 0) + len(line.encode()) + 1
    assert offsets == expected

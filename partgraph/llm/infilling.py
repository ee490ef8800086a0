"""Documents rearranged for training a model to fill in the middle of a text.

A text is cut twice, at the ends of lines or between characters, into prefix,
middle and suffix. The middle goes to the end, behind marks that name the parts,
so that a left-to-right model learns to write it from what stands on both sides.

Texts stay UTF-8 bytes. A sparse index holds only the characters of several
bytes: their places and how many bytes they have in excess of one. A binary
search in it turns a cut between code points into one between bytes and back;
between the index's entries, as in all ASCII text, that is plain arithmetic.

Cuts and forms are drawn from a digest of ``seed`` and ``doc_id``, so a document
is cut alike in every run. Defined results: null and empty texts, and those that
hold one of the marks, stay plain; repeated rows are cut alike; rows without an
id are cut like an id of no digits; columns other than ``doc_id`` and ``text``
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.llm.text import computed_once
from partgraph.sources.tables import read_table

# The marks in front of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 7
LINES, CHARACTERS = "lines", "characters"
ROWS_AT_ONCE = 1024
LINE_END = 10


class WideCharacters:
    """The characters of several bytes in UTF-8 text, to convert places in it."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        first = data[self.starts]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.characters = self.starts - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """How many characters stand before places that are given in bytes."""
        return places - self.excess[np.searchsorted(self.starts, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """How many bytes stand before places that are given in characters."""
        return places + self.excess[np.searchsorted(self.characters, places)]


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that belong to a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4]) for at in (0, 4, 8, 12)]


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes behind each other, and where each text begins and ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def rearrange_documents(
    documents: DataFrame, unit: str = LINES, percent: int = 100, suffix_first_percent: int = 50,
    seed: int = SEED, marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """(doc_id, n_units, form, prefix_chars, middle_chars, output) of every row.

    ``percent`` of the texts are cut at two places between their ``unit``.
    Forms: ``psm`` is prefix, suffix, middle; ``spm``, which
    ``suffix_first_percent`` of them take, puts the suffix first; ``plain`` is
    the text itself."""
    if unit not in (LINES, CHARACTERS):
        raise ValueError(f"unit must be {LINES!r} or {CHARACTERS!r}")
    if len(set(marks)) < 3 or any(not mark or mark[0] in mark[1:] for mark in marks) or len({mark[0] for mark in marks}) > 1:
        raise ValueError("marks must differ, begin alike and hold their first character once, to be found again")
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in marks)

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                data, ends = _text_bytes(batch.column("text"))
                starts, ends = ends[:-1], ends[1:]
                wide = WideCharacters(data)
                first_character, last_character = wide.to_characters(starts), wide.to_characters(ends)
                chosen = np.array([draws(seed, doc_id) for doc_id in batch.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
                if unit == LINES:
                    breaks = np.flatnonzero(data == LINE_END)
                    before, behind = np.searchsorted(breaks, starts), np.searchsorted(breaks, ends)
                    closed = (ends == starts) | (data[np.maximum(ends, 1) - 1] == LINE_END if len(data) else True)
                    n_units = behind - before + ~closed
                else:
                    n_units = last_character - first_character
                cuts = np.sort(chosen[:, :2] % (n_units[:, None] + 1), axis=1)
                if unit == LINES:
                    # A cut behind line k stands behind the k-th line break, or at the end of the text.
                    found = np.append(breaks, 0)[np.minimum(before[:, None] + cuts - 1, len(breaks))] + 1
                    cut_bytes = np.where(cuts == 0, starts[:, None], np.where(cuts > (behind - before)[:, None], ends[:, None], found))
                else:
                    cut_bytes = wide.to_bytes(first_character[:, None] + cuts)
                cut_characters = wide.to_characters(cut_bytes)
                content, forms, outputs = data.tobytes(), [], []
                for start, (one, two), end, (_, _, h3, h4) in zip(starts.tolist(), cut_bytes.tolist(), ends.tolist(), chosen.tolist()):
                    text = content[start:end]
                    if not text or h3 % 100 >= percent or prefix_mark in text or suffix_mark in text or middle_mark in text:
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    forms.append("spm" if h4 % 100 < suffix_first_percent else "psm")
                    before_gap, gap, behind_gap = prefix_mark + content[start:one], middle_mark + content[one:two], suffix_mark + content[two:end]
                    outputs.append(b"".join([behind_gap, before_gap, gap] if forms[-1] == "spm" else [before_gap, behind_gap, gap]))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(n_units, pa.int64()), pa.array(forms, pa.string()),
                    pa.array(cut_characters[:, 0] - first_character, pa.int64(), mask=plain),
                    pa.array(cut_characters[:, 1] - cut_characters[:, 0], pa.int64(), mask=plain),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ], names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(rearranged, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a rearranged document was made from."""
    def part(mark: str, *following: str) -> Column:
        """What stands behind a mark, up to the next one."""
        rest = F.substring_index(output, mark, -1)
        for other in following:
            rest = F.substring_index(rest, other, 1)
        return rest

    prefix, suffix, middle = marks
    in_order = F.concat(part(prefix, suffix, middle), part(middle), part(suffix, prefix, middle))
    return F.when(form == "plain", output).otherwise(in_order)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut at two line ends, with digests of its rearranged text
    and of the text restored from that."""
    done = computed_once(
        rearrange_documents(read_table(spark, tables_dir, "documents")), restored_text(F.col("output"), F.col("form")).alias("restored")
    )
    return done.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )

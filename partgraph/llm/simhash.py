"""Near-duplicate documents by SimHash fingerprints and Golay-code hashing.

A document's 64-bit fingerprint takes, for each bit, the majority over the
hashes of its word shingles. Two fingerprints are linked when at most
``MAX_DISTANCE`` bits differ; a group is everything that links connect.

Finding the links: a fingerprint is cut into three segments. Of two linked
fingerprints one segment is free of errors, and the segment after it has two
errors at most. The binary Golay code turns the latter into a lookup: every
23-bit word lies within distance 3 of exactly one codeword, and two words at
distance 2 or less share a codeword within distance 4. A word has one such
codeword or six. The error-free segment and a codeword's index make a key;
equal keys are joined and every link is verified by counting bits.

Equal fingerprints are one row before anything is joined, and a group of
equal keys yields a spanning forest of its links, never all its pairs.

Defined results: null and empty texts have fingerprint 0 and are linked like
any other; rows that repeat both id and text are one document, which stays or
goes as a whole; a document without an id comes after all others when the
first of a group is chosen; an empty table has no groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.llm.text import written
from partgraph.operators.components import connected_components
from partgraph.sources.tables import read_table

SHINGLE = 3
MAX_DISTANCE = 2
SEED = 42
# Hashes that are counted at once, so that a very long text needs little memory.
CHUNK = 1 << 14

SEGMENT_BITS = (22, 21, 21)
CODE_BITS, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    last = ends[min(shingle, len(words)) - 1 :]
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK):
        spans = zip(starts[at : at + CHUNK], last[at : at + CHUNK])
        hashes = np.array([hashed(joined[a : b - 1], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the code's generator."""
    rest = words.astype(np.int64)
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome: the errors that lead to codewords within distance 4
    (six places, the nearest first), and how many there are."""
    patterns, counts = np.zeros((1 << CHECK_BITS, 6), np.int64), np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(CODE_BITS), weight)], np.int64)
        for error, syndrome in zip(errors, _syndrome(errors)):
            patterns[syndrome, counts[syndrome]] = error
            counts[syndrome] += 1
    return patterns, counts


def golay_keys(fingerprints: np.ndarray, patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of unsigned fingerprints: (position of the fingerprint, key)."""
    segments, below = [], 0
    for bits in SEGMENT_BITS:
        segments.append((fingerprints >> np.uint64(below) & np.uint64((1 << bits) - 1)).astype(np.int64))
        below += bits
    rows, keys = [], []
    for exact in range(3):
        near = segments[(exact + 1) % 3]
        syndromes = _syndrome(near)
        place, which = np.nonzero(np.arange(6) < counts[syndromes][:, None])
        index = (near[place] ^ patterns[syndromes[place], which]) >> CHECK_BITS
        rows.append(place)
        keys.append((exact << 34) + (segments[exact][place] << 12) + index)
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(fingerprints: np.ndarray, distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Positions of linked fingerprints: enough verified links to connect
    whatever all links connect, fewer than there are fingerprints."""
    links, groups = [], np.arange(len(fingerprints))
    for at in range(1, len(fingerprints)):
        near = np.flatnonzero(np.bitwise_count(fingerprints[:at] ^ fingerprints[at]) <= distance)
        own, first = np.unique(groups[near], return_index=True)
        links += [(at, int(near[i])) for i in first]
        if len(own):
            groups[at] = own[0]
            for other in own[1:]:
                groups[: at + 1][groups[: at + 1] == other] = own[0]
    return links


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(values.view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return named.mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints within the distance."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, counts = _error_patterns()
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = golay_keys(values.view(np.uint64), patterns, counts)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            found = []
            begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
            ends = np.r_[begins[1:], len(keys)] if len(keys) else begins
            several = ends - begins > 1
            for begin, end in zip(begins[several], ends[several]):
                found += [(values[begin + a], values[begin + b]) for a, b in spanning_links(values[begin:end].view(np.uint64))]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])

        keys, values = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
            values = np.r_[values, batch.column(1).to_numpy(zero_copy_only=False)]
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield links_of(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        yield links_of(keys, values)

    keys = distinct.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    # Most keys occur once, so partitions are even; each is read in key order.
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "u long, v long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, fingerprint, first) of every row, where ``first``
    names the document that stands for the row's group."""
    hashed = written(fingerprints(documents, shingle), "fingerprints")
    document = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct = written(hashed.groupBy("fingerprint").agg(F.min(document).alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct))
    members = groups.join(distinct, F.col("node") == F.col("fingerprint")).select("fingerprint", "component", "first")
    firsts = members.groupBy("component").agg(F.min("first").alias("group_first"))
    linked = members.join(firsts.hint("rebalance"), "component").select("fingerprint", "group_first")
    named = written(
        distinct.join(linked, "fingerprint", "left")
        .select("fingerprint", F.coalesce("group_first", "first").alias("first")),
        "fingerprint-groups",
    )
    return hashed.join(named, "fingerprint")


def keep_one_of_each_group(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The first document of each group of near duplicates, all columns unchanged."""
    groups = near_duplicate_groups(documents, shingle)
    itself = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    others = written(groups.filter(~itself).select(F.col("doc_id").alias("_other"), F.col("text_hash").alias("_other_hash")).distinct(), "near-duplicates")
    rows = documents.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    same = F.col("_id").eqNullSafe(F.col("_other")) & (F.col("_hash") == F.col("_other_hash"))
    return rows.join(others, same, "left_anti").select("_row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )

"""Lines that repeat across a corpus, exactly or but for a few words.

Lines are sequences of words. Two lines are duplicates when they are equal, or
when both have ``NEAR_WORDS`` words or more and few edits (a word replaced,
added or left out) turn one into the other: one edit, or one for every
``WORDS_PER_EDIT`` words of the shorter line if that is more. A line is dropped wherever an
earlier one, by document id and place, is its duplicate. Lines of fewer than
``shortest`` words are never duplicates. It is a parameter, ``SHORTEST`` unless given, since
headings, list items and closing brackets repeat in clean documents too; 1 drops every repeated line.

Lines within one edit are found by a deletion-neighbourhood join: every line
gives the hashes of itself and itself without any one word, and lines with an
equal variant are joined to the earliest of them. Every pair is then verified
by its edit distance. Only lines that can have a partner at all take part: one
edit leaves the first or the last words of a line as they are, so another line
must share one of these two parts. These lines are numbered in the order in which
they first occur, and the joins carry no more than these numbers.

Lines of ``LONG`` words or more may differ by more edits. These leave at least ``UNTOUCHED`` words
in a row as they are, somewhere in the line. Of all runs of ``RUN`` words, the
one with the least hash in each such stretch is a key of the line, so two near
lines share a key wherever the edits are. Lines are compared with the earliest
line of each of their keys first, and those still without a duplicate with all
other earlier lines of these keys that are about as long, as far as their words
allow.

Defined results: null and empty texts have no lines that count and stay;
documents that lose their last line with a word go; rows that repeat both id
and text are one document and keep or lose the same lines; documents without
an id come after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partgraph.llm.text import NOT_ASCII_SPACE, computed_once, words, written
from partgraph.sources.tables import read_table

SHORTEST, NEAR_WORDS, WORDS_PER_EDIT = 5, 10, 20
# Lines from this length on may differ by two edits or more.
LONG = 2 * WORDS_PER_EDIT
# k edits cut a line of n words into k + 1 stretches, the longest of which has
# (n - k) / (k + 1) words or more. That is least for two edits in a line of LONG words.
UNTOUCHED = -(-(LONG - 2) // 3)
RUN = 7
FACTOR = 0x9E3779B97F4A7C15
LINE = ("line", "line_check")


def _part_length(n_words: Column) -> Column:
    """Words at either end that one edit can't reach both of: a power of two,
    half the line at most."""
    return F.pow(F.lit(2), F.floor(F.log2(F.floor(n_words / 2)))).cast("int")


def _document() -> Column:
    """Names a document: sorts by id, the missing ones last, and tells texts apart."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def run_keys(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line number, key): the keys of lines whose word hashes follow each
    other and end where ``ends`` says, each key once a line."""
    n = len(hashes) - UNTOUCHED + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    values = hashes.view(np.uint64)
    with np.errstate(over="ignore"):
        runs = np.zeros(len(values) - RUN + 1, np.uint64)
        for i in range(RUN):
            runs = runs * np.uint64(FACTOR) + values[i : i + len(runs)]
        runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        runs ^= runs >> np.uint64(32)
    least = runs[:n].copy()
    for i in range(1, UNTOUCHED - RUN + 1):
        np.minimum(least, runs[i : i + n], out=least)
    line = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    within = line[:n] == line[UNTOUCHED - 1 :]
    line, least = line[:n][within], least[within]
    new = np.r_[True, (line[1:] != line[:-1]) | (least[1:] != least[:-1])][: len(line)]
    line, least = line[new], least[new]
    order = np.lexsort((least, line))
    line, least = line[order], least[order]
    new = np.r_[True, (line[1:] != line[:-1]) | (least[1:] != least[:-1])][: len(line)]
    return line[new], least[new].view(np.int64)


def _keyed_lines(lines: DataFrame) -> DataFrame:
    """The lines with their ``keys``, an array, in place of ``words``."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                words = part.column("words")
                sizes = words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                line, keys = run_keys(words.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes))
                ends = np.cumsum(np.bincount(line, minlength=len(sizes)))
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(keys, pa.int64()))
                kept = [name for name in part.schema.names if name != "words"]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), lists], names=[*kept, "keys"])

    rest = lines.drop("words")
    return lines.mapInArrow(keyed, T.StructType([*rest.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))]))


def _line_occurrences(documents: DataFrame, shortest: int) -> DataFrame:
    """(document, place, line, line_check, parts): every line that counts, named
    by two hashes, with the keys of what a near line shares with it."""
    named = documents.select(_document().alias("document"), "text")
    placed = named.select("document", F.posexplode(F.split("text", "\n")).alias("place", "_text"))
    hashed = computed_once(placed, F.transform(words(F.col("_text")), lambda word: F.xxhash64(word)).alias("_words"))
    hashes, n_words = F.col("_words"), F.size("_words")

    def part(length: Column, side: int) -> Column:
        piece = F.slice(hashes, F.lit(1), length) if side == 0 else F.slice(hashes, n_words - length + 1, length)
        return F.xxhash64(F.lit(side), length, piece)

    length, shorter = _part_length(n_words), _part_length(n_words - 1)
    parts = F.when((n_words < NEAR_WORDS) | (n_words > LONG), F.array().cast("array<bigint>")).when(
        # A line one word shorter may have shorter parts.
        length == shorter, F.array(part(length, 0), part(length, 1))
    ).otherwise(F.array(part(length, 0), part(length, 1), part(shorter, 0), part(shorter, 1)))
    keyed = _keyed_lines(hashed.filter(n_words >= max(shortest, 1)).select(
        "document", "place", F.xxhash64("_words").alias("line"), F.xxhash64(F.lit(1), "_words").alias("line_check"),
        parts.alias("parts"), F.when(n_words >= LONG, hashes).alias("words"),
    ))
    return keyed.withColumn("parts", F.concat("parts", "keys")).drop("keys")


def _with_possible_partner(distinct: DataFrame) -> DataFrame:
    """The distinct lines that share a part with another."""
    keys = distinct.select(F.explode("parts").alias("part"), "line")
    shared = keys.groupBy("part").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a <> b").select("part")
    found = keys.join(written(shared, "shared-line-parts"), "part", "left_semi").select("line").distinct()
    return distinct.join(found, "line", "left_semi").drop("parts")


def _numbered(lines: DataFrame) -> DataFrame:
    """Add ``number``, which grows in the order of ``first``."""
    return written(lines, "lines-to-number").orderBy("first").withColumn("number", F.monotonically_increasing_id())


def _with_words(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """(number, line, line_check, words): the word hashes of numbered lines, read
    from the documents where they stand first."""
    wanted = lines.groupBy("first.document").agg(F.collect_list(F.struct("first.place", "number", *LINE)).alias("_wanted"))
    found = documents.select(_document().alias("document"), "text").join(wanted, "document")
    split = computed_once(found, F.split("text", "\n").alias("_lines")).select("_lines", F.inline("_wanted"))
    text = F.get("_lines", F.col("place"))
    hashed = split.select("number", *LINE, F.transform(words(text), lambda word: F.xxhash64(word)).alias("words"))
    # Repeated rows of a document give the same line again.
    return hashed.dropDuplicates(["number"])


def variant_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line's deletion neighbourhood, from its word hashes.

    The first key is the line's own. Then follow those of the line without its
    i-th word: as such, to meet a line that lacks the word, and tied to i, to
    meet a line that has another word in its place. The second array tells the
    three kinds apart: 0, 1 and 2."""
    n = len(hashes)
    values = hashes.view(np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n, FACTOR, np.uint64)], dtype=np.uint64)
        weighted = np.cumsum(np.r_[np.uint64(0), values * powers[:n]], dtype=np.uint64)
        # Each word counts times a power of its place; those behind a gap move up by one.
        whole = weighted[n : n + 1]
        inverse = np.uint64(pow(FACTOR, -1, 1 << 64))
        without = weighted[:n] + (whole - weighted[1:]) * inverse
        tied = (without ^ np.arange(1, n + 1, dtype=np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    kinds = np.repeat(np.array([0, 1, 2], np.int8), [1, n, n])
    return np.r_[whole, without, tied].view(np.int64), kinds


def _variants(lines: DataFrame) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [variant_keys(row.values.to_numpy(zero_copy_only=False)) for row in part.column("words")]
                rows = np.repeat(np.arange(len(found)), [len(keys) for keys, _ in found])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([keys for keys, _ in found])), pa.array(np.concatenate([kinds for _, kinds in found])),
                    part.column("number").take(pa.array(rows)),
                ], names=["variant", "kind", "number"])

    return lines.select("words", "number").mapInArrow(keyed, "variant long, kind byte, number long")


def _within_one_edit(a: Column, b: Column) -> Column:
    """True if what two word sequences share at both ends leaves one word at most."""
    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda u, v: u.eqNullSafe(v)), False)
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def within_edits(a: np.ndarray, b: np.ndarray, bound: int) -> bool:
    """True if ``bound`` edits or fewer turn one sequence into the other.

    For each number of edits, and each shift between the two, only the farthest
    place that can be reached in ``a`` is kept."""
    def slid(i: int, shift: int) -> int:
        step = 16
        while i < len(a) and i + shift < len(b):
            n = min(step, len(a) - i, len(b) - i - shift)
            differs = a[i : i + n] != b[i + shift : i + shift + n]
            first = int(differs.argmax())
            if differs[first]:
                return i + first
            i, step = i + n, step * 2
        return i

    goal = len(b) - len(a)
    if abs(goal) > bound:
        return False
    reached = {0: slid(0, 0)}
    for edits in range(bound + 1):
        if reached.get(goal, -1) >= len(a):
            return True
        farther = {}
        # Shifts from which the edits left can't lead back to the goal are useless.
        left = bound - edits - 1
        for shift in range(max(-edits - 1, goal - left), min(edits + 1, goal + left) + 1):
            i = max(reached.get(shift, -2) + 1, reached.get(shift + 1, -2) + 1, reached.get(shift - 1, -2))
            i = min(i, len(a), len(b) - shift)
            if i >= 0 and i + shift >= 0:
                farther[shift] = slid(i, shift)
        reached = farther
    return False


def _parities(words: Column) -> Column:
    """Whether each of 256 classes of words stands in a line an odd number of
    times, as bits. One edit changes two of them at most."""
    def lane(number: int) -> Column:
        own = F.filter(words, lambda word: F.shiftright(word, 6).bitwiseAND(3) == number)
        bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(63).cast("int"))
        return F.aggregate(own, F.lit(0).cast("long"), lambda seen, word: seen.bitwiseXOR(bit(word)))

    return F.struct(*[lane(number).alias(f"p{number}") for number in range(4)])


def _edits_allowed(a: Column, b: Column) -> Column:
    return F.floor(F.least(a, b) / WORDS_PER_EDIT)


def _with_both_words(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct pairs (number, other) with ``words`` and ``other_words``."""
    others = lines.select(F.col("number").alias("other"), F.col("words").alias("other_words"))
    return pairs.distinct().join(lines.select("number", "words"), "number").join(others, "other")


def _verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The numbers of the long lines whose pairs are near."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, others = batch.column("words"), batch.column("other_words")
            kept = []
            for i in range(batch.num_rows):
                a, b = (side[i].values.to_numpy(zero_copy_only=False) for side in (words, others))
                kept.append(within_edits(a, b, min(len(a), len(b)) // WORDS_PER_EDIT))
            yield batch.select(["number"]).filter(pa.array(kept, pa.bool_()))

    compared = _with_both_words(pairs, lines).select("number", "words", "other_words")
    return compared.mapInArrow(near, "number long").distinct()


def _length_bands(n_words: Column) -> tuple[Column, Column]:
    """The band of a line's length, and all bands of lines near it: the lengths
    of near lines differ by one in ``WORDS_PER_EDIT`` at most, which is one step
    of this logarithm, and a band is four steps wide."""
    steps = F.log(n_words) / F.log(F.lit(1 + 1 / WORDS_PER_EDIT))
    band = lambda shift: F.floor((steps + shift) / 4).cast("int")
    # A little more than a step, for rounding.
    return band(0), F.array_distinct(F.array(band(-1.001), band(1.001)))


def _near_long_lines(lines: DataFrame) -> DataFrame:
    """The numbers of the lines of ``LONG`` words or more that have an earlier
    one within the edits their length allows."""
    long = lines.filter(F.size("words") >= LONG)
    keys = written(_keyed_lines(long.select("number", "words")).select(F.explode("keys").alias("key"), "number"), "run-keys")
    # Most keys belong to one line alone; they go before the rows get wide.
    common = keys.groupBy("key").agg(F.min("number").alias("a"), F.max("number").alias("b")).filter("a <> b").select("key")
    measured = long.select("number", F.struct("number", F.size("words").alias("n_words"), _parities(F.col("words")).alias("parities")).alias("own"))
    shared = written(
        keys.join(written(common, "common-run-keys"), "key", "left_semi").join(measured, "number").select("key", "own"), "long-line-keys"
    )
    own, partner = F.col("own.n_words"), F.col("partner.n_words")
    allowed = _edits_allowed(own, partner)
    changed = [F.bit_count(F.col(f"own.parities.p{i}").bitwiseXOR(F.col(f"partner.parities.p{i}"))) for i in range(4)]
    # What lines that share no more than a passage can't meet.
    possible = (F.col("partner.number") < F.col("own.number")) & (F.abs(own - partner) <= allowed) & (
        sum(changed[1:], changed[0]) <= 2 * allowed
    )
    pair = [F.col("own.number").alias("number"), F.col("partner.number").alias("other")]

    earliest = shared.groupBy("key").agg(F.min("own").alias("partner"))
    first = written(_verified(shared.join(earliest, "key").filter(possible).select(*pair), long), "near-first-lines")
    band, near_bands = _length_bands(own)
    left = shared.join(first, F.col("own.number") == first["number"], "left_anti").select("key", "own", F.explode(near_bands).alias("band"))
    others = shared.select("key", band.alias("band"), F.col("own").alias("partner"))
    return first.unionByName(_verified(left.join(others, ["key", "band"]).filter(possible).select(*pair), long))


def _near_lines(lines: DataFrame) -> DataFrame:
    """The numbers of the lines of ``LONG`` words at most that have an earlier
    one within one edit."""
    short = lines.filter(F.size("words") <= LONG)
    variants = _variants(short)
    earliest = variants.groupBy("variant").agg(
        F.min(F.when(F.col("kind") == 0, F.col("number"))).alias("whole"),
        F.min(F.when(F.col("kind") != 0, F.col("number"))).alias("shortened"),
        F.min("number").alias("a"), F.max("number").alias("b"),
    ).filter("a <> b").drop("a", "b")
    # A shortened line meets the line that lacks the word; otherwise both lack one.
    partner = F.when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("shortened"))
    pairs = variants.join(written(earliest, "shared-variants"), "variant").select("number", partner.alias("other"))
    compared = _with_both_words(pairs.filter("other < number"), short)
    return compared.filter(_within_one_edit(F.col("words"), F.col("other_words"))).select("number").distinct()


def repeated_lines(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(document, places): the lines to drop from each document that has any."""
    occurrences = written(_line_occurrences(documents, shortest), "lines")
    rank = F.struct("document", "place")
    distinct = written(
        occurrences.groupBy(*LINE).agg(F.min(rank).alias("first"), F.max(rank).alias("last"), F.first("parts").alias("parts")), "distinct-lines"
    )
    possible = _with_possible_partner(distinct.filter(F.size("parts") > 0).drop("last"))
    candidates = written(_with_words(_numbered(possible), documents), "near-line-candidates")
    numbers = written(_near_lines(candidates), "near-lines").unionByName(written(_near_long_lines(candidates), "near-long-lines"))
    near = candidates.join(numbers.distinct(), "number", "left_semi").select(*LINE)
    exact = distinct.filter(F.col("first") < F.col("last")).select(*LINE, "first")
    dropped = written(
        exact.join(near, [*LINE], "left_anti").unionByName(near.withColumn("first", F.lit(None)), allowMissingColumns=True), "dropped-lines"
    )
    found = occurrences.select("document", "place", *LINE).join(dropped, [*LINE]).filter(
        F.col("first").isNull() | (F.struct("document", "place") > F.col("first"))
    )
    return found.groupBy("document").agg(F.sort_array(F.collect_set("place")).alias("places"))


def drop_repeated_lines(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The documents without their repeated lines. ``n_chars``, if there is
    such a column, follows the text; all other columns are unchanged."""
    rows = documents.select(F.struct("*").alias("_row"), _document().alias("document"))
    found = rows.join(repeated_lines(documents, shortest), "document", "left")
    split = computed_once(found, F.when(F.col("places").isNotNull(), F.split("_row.text", "\n")).alias("_lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "places")
    joined = computed_once(split, F.when(
        F.col("places").isNotNull(), F.array_join(F.transform(kept, lambda place: F.get("_lines", place)), "\n")
    ).alias("_text"))
    changed = {"text": F.coalesce("_text", "_row.text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.coalesce(F.length("_text").cast("long"), "_row.n_chars")
    return joined.filter(F.col("_text").isNull() | F.rlike("_text", F.lit(NOT_ASCII_SPACE))).select(*[
        (changed[name] if name in changed else F.col("_row").getField(name)).alias(name) for name in documents.columns
    ])


def documents_with_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats lines of earlier ones (or its own), with the
    places of these lines."""
    found = repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.when(~F.col("document.unnamed"), F.col("document.doc_id")).alias("doc_id"), F.size("places").alias("n_lines"), "places"
    )

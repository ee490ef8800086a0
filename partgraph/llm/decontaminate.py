"""Find benchmark items inside documents, however long these are.

An item counts as leaked when a document holds at least ``CONTAINMENT`` of its
distinct five-word shingles. Comparing whole-document signatures would miss
short items in long documents, so the search is lopsided: only items get a
MinHash sketch, and documents are probed with all their shingles.

Items are partitioned by size. The sketch of a partition keeps the smallest
shingle hashes, as many as an item of that size may miss and still count as
leaked, plus one. A leaked item therefore has at least one sketched shingle
in the document: the search loses nothing. Candidates are then verified by
their exact shingle containment.

Words are runs of letters and digits in lower case, so that punctuation and
capitals hide nothing. An item with fewer than five words is one shingle of its
own length, so it leaks where its whole phrase stands; ``shortest`` leaves out items
with fewer words than that, such as one-word answers. Defined results: items
and documents without a word are never matched; null texts count as empty;
equal items and repeated rows match alike; a document without an id can't be
named in a result, but :func:`drop_leaks` removes it like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.llm.text import computed_once, written
from partgraph.sources.tables import read_table

SHINGLE = 5
CONTAINMENT = 0.8
WORD_BREAK = r"[^\p{L}\p{N}]+"


def _with_words(frame: DataFrame, *kept: str) -> DataFrame:
    """The kept columns and the hashes of the words of ``text``, as ``_words``."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), WORD_BREAK), "")
    return computed_once(frame, F.transform(words, lambda word: F.xxhash64(word)).alias("_words")).select(*kept, "_words")


def _phrases(length: int) -> Column:
    """The hashes of all runs of so many words."""
    places = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - (length - 1), F.lit(0)))
    return F.transform(places, lambda first, place: F.xxhash64(first, *[F.get("_words", place + step) for step in range(1, length)]))


def _shingles(frame: DataFrame, lengths: Sequence[int], *kept: str) -> DataFrame:
    """The distinct hashes of each text's shingles of the given lengths, as ``_shingles``."""
    phrases = F.concat(*[_phrases(length) for length in lengths])
    return computed_once(_with_words(frame, *kept), F.array_distinct(phrases).alias("_shingles")).drop("_words")


def _sketch_size(n_shingles: Column, containment: float) -> Column:
    """Sketch size of an item's size partition, whose bounds are powers of two."""
    largest = F.pow(F.lit(2), F.ceil(F.log2(n_shingles)))
    return (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")


def item_shingles(items: DataFrame, containment: float = CONTAINMENT, shortest: int = 1) -> DataFrame:
    """(_item, length, n_shingles, shingle, sketched) of the benchmark, ``length`` being
    the words in a shingle. Equal texts are one item here, named by the text's hash."""
    distinct = items.select("text").distinct().withColumn("_item", F.xxhash64("text"))
    words = _with_words(distinct, "_item").filter(F.size("_words") >= max(shortest, 1))
    length = F.least(F.size("_words"), F.lit(SHINGLE))
    own = F.coalesce(*[F.when(length == n, _phrases(n)) for n in range(1, SHINGLE + 1)])
    hashed = computed_once(words, length.alias("length"), F.sort_array(F.array_distinct(own)).alias("_shingles"))
    return hashed.select(
        "_item", "length", F.size("_shingles").alias("n_shingles"), F.posexplode("_shingles").alias("_rank", "shingle")
    ).withColumn("sketched", F.col("_rank") < _sketch_size(F.col("n_shingles"), containment)).drop("_rank")


def leaks(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shortest: int = 1) -> DataFrame:
    """(document, item, containment) of every leaked item, where ``document``
    is (doc_id, text hash) and ``item`` the hash of the item's text."""
    index = written(item_shingles(items, containment, shortest), "benchmark-shingles")
    # Five lengths at most; those that no item has are not looked for.
    lengths = [row.length for row in index.select("length").distinct().collect()] or [SHINGLE]
    named = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"), "text")
    shingles = _shingles(named, lengths, "document").select("document", F.explode("_shingles").alias("shingle"))
    found = shingles.join(index.filter("sketched").select("shingle", "_item"), "shingle")
    candidates = written(found.select("document", "_item").distinct(), "leak-candidates")
    probed = _shingles(named.join(candidates.select("document").distinct(), "document", "left_semi"), lengths, "document")
    shared = (
        probed.join(candidates, "document")
        .select("document", "_item", F.explode("_shingles").alias("shingle"))
        .join(index.select("_item", "shingle", "n_shingles"), ["_item", "shingle"])
    )
    # Repeated rows of a document repeat its shingles.
    counted = shared.groupBy("document", "_item", "n_shingles").agg(F.count_distinct("shingle").alias("n_shared"))
    return counted.filter(F.col("n_shared") >= F.lit(containment) * F.col("n_shingles") - 1e-9).select(
        "document", F.col("_item").alias("item"), (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    )


def drop_leaks(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shortest: int = 1) -> DataFrame:
    """The documents that hold no benchmark item, with all columns unchanged."""
    leaked = written(leaks(documents, items, containment, shortest).select("document").distinct(), "leaked-documents")
    keyed = documents.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    leaked = leaked.select(F.col("document.doc_id").alias("_leaked_id"), F.col("document.text_hash").alias("_leaked_hash"))
    same = F.col("_id").eqNullSafe(F.col("_leaked_id")) & (F.col("_hash") == F.col("_leaked_hash"))
    return keyed.join(leaked, same, "left_anti").select("_row.*")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, containment) of every benchmark item found in a document."""
    items = read_table(spark, tables_dir, "benchmark")
    found = leaks(read_table(spark, tables_dir, "documents"), items)
    named = items.select("item_id", F.xxhash64("text").alias("item"))
    return found.join(named, "item").select("document.doc_id", "item_id", "containment")

"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for a document. The ledger stores one failure
bit for each rule beside the measurements behind it. A policy is a versioned
set of rules: applying one, comparing two or asking what a single rule costs
needs only bit operations on the ledger, never the texts again.

Defined results: a null or empty text has no words and fails
``too_few_words``; repeated rows get equal entries; an empty table gives an
empty ledger. Columns of the input other than ``doc_id`` and ``text`` are
ignored, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.llm.text import NOT_ASCII_SPACE, computed_once, count_matches, words, written
from partgraph.sources.tables import read_table

WINDOW = 5
SYMBOLS = "#*$%&|<>"
RULE_NAMES = ("too_few_words", "repeated_passages", "symbols", "repeated_lines", "word_length")


def _rules() -> dict[str, Column]:
    """What each rule rejects. A rule's position is its bit: append, never reorder."""
    n_words, word_chars = F.col("n_words"), F.col("word_chars")
    return {
        "too_few_words": n_words < 10,
        "repeated_passages": 100 * F.col("n_repeat_words") > 20 * n_words,
        "symbols": 10 * F.col("n_symbols") > n_words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
        "word_length": (word_chars < 2 * n_words) | (word_chars > 40 * n_words),
    }


BASE_RULES = ("too_few_words", "repeated_passages")

# A version is never edited once ledgers or reports refer to it.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "symbols", "repeated_lines", "word_length"),
}
CURRENT_POLICY = 2


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << RULE_NAMES.index(rule) for rule in rules)


def _neighbours(values: Column, combine) -> Column:
    """Combine each element with the next one."""
    rest = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), rest), F.slice(values, F.lit(2), rest), combine)


def _repeated_places(windows: Column) -> Column:
    """Where windows stand that occur twice or more, given sorted (window, place)."""
    return F.sort_array(F.array_distinct(F.flatten(_neighbours(
        windows, lambda a, b: F.when(a["window"] == b["window"], F.array(a["place"], b["place"])).otherwise(F.array().cast("array<int>"))
    ))))


def _covered_words(places: Column) -> Column:
    """How many words windows at these places cover: each adds as many as lie
    before the next one, a whole window at most."""
    steps = _neighbours(places, lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.coalesce(F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step), F.lit(0))


def _measured(frame: DataFrame) -> DataFrame:
    """Replace ``text`` by its measurements, each computed once. Texts and
    words are dropped as soon as only their hashes are needed."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [F.col(name) for name in frame.columns if name != "text"]
    split = frame.select(
        *kept,
        words(text).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(NOT_ASCII_SPACE))).alias("_lines"),
        count_matches(text, f"[{SYMBOLS}]+").alias("n_symbols"),
    )
    counts = [F.col("n_symbols")]
    hashed = split.select(
        *kept, *counts,
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    counts += [F.size("_hashes").cast("long").alias("n_words"), F.col("word_chars"), F.col("n_lines"), F.col("n_dup_lines")]
    hashes = F.col("_hashes")
    windows = hashed.select(*kept, *counts, F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda first, place: F.xxhash64(first, *[F.get(hashes, place + step) for step in range(1, WINDOW)]),
    ).alias("_windows"))
    # Only texts that repeat a window at all pay for sorting windows with their places.
    ordered = windows.withColumn("_windows", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda window, place: F.struct(window.alias("window"), place.alias("place")))),
    ))
    placed = computed_once(ordered, _repeated_places(F.col("_windows")).alias("_places")).drop("_windows")
    return computed_once(placed, _covered_words(F.col("_places")).cast("long").alias("n_repeat_words")).drop("_places")


MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _failures() -> Column:
    rules = _rules()
    bits = [F.when(rules[name], F.lit(1 << bit)).otherwise(F.lit(0)) for bit, name in enumerate(RULE_NAMES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def quality_ledger(documents: DataFrame) -> DataFrame:
    """(doc_id, measurements, failures): the rules each document fails, as bits."""
    measured = _measured(documents.select("doc_id", "text"))
    return measured.select("doc_id", *MEASUREMENTS, _failures().alias("failures"))


def passes(failures: Column, policy: int = CURRENT_POLICY) -> Column:
    """True where none of the policy's rules fails."""
    return failures.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def rule_ablations(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that
    only this rule rejects and that come back without it. The ledger shrinks
    to one row for each combination of bits before rules are compared."""
    combinations = ledger.groupBy(
        F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))).alias("failures")
    ).agg(F.count(F.lit(1)).alias("documents"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).cast("long").alias("bit")) for name in POLICIES[policy]])
    failed = combinations.select("failures", "documents", F.inline(rules)).filter(F.col("failures").bitwiseAND(F.col("bit")) != 0)
    return failed.groupBy("rule").agg(
        F.sum("documents").alias("n_failed"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("documents")).otherwise(0)).alias("n_failed_alone"),
    )


def reject_low_quality(documents: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """The documents that pass a policy, with all their columns unchanged."""
    whole = documents.select(F.struct("*").alias("_document"), F.col("text").alias("text"))
    judged = computed_once(_measured(whole), _failures().alias("_failures"))
    return judged.filter(passes(F.col("_failures"), policy)).select("_document.*")


def stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents, written once for whatever is asked of it."""
    return written(quality_ledger(read_table(spark, tables_dir, "documents")), "quality-ledger")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    return stored_ledger(spark, tables_dir).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failures"), 1)).alias("base_failed"),
        passes(F.col("failures")).alias("kept"),
        "n_lines", "failures",
    )


def policy_ablations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every rule of every policy costs: the documents that fail it, and
    those that would be kept without it."""
    ledger = stored_ledger(spark, tables_dir)
    reports = [rule_ablations(ledger, policy).select(F.lit(policy).alias("policy"), "*") for policy in POLICIES]
    return reduce(DataFrame.unionByName, reports)

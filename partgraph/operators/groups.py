"""Equivalence groups: parse member lists and expand them into ordered pairs.

A group line holds a group id and a member list: the first run of
non-white-space characters, split on BEL, alternating a tag and a part
spelling. Each line stands alone, even when its group id repeats.

Expansion is a self-join of the members that knows each line's size, so one
huge group is spread over many tasks rather than expanded by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgraph.functions.keys import MEMBER_SEPARATOR, first_token, odd_tokens, split_fields, strict_key
from partgraph.operators.pairs import DEFAULT_PAIRS_PER_TASK, ordered_pairs_within_groups

# Copies of one line expanded together; see _pairs_by_join.
COPIES_PER_CHUNK = 16


def parse_group_lines(groups: DataFrame) -> DataFrame:
    """Add ``tokens`` (the BEL-split member list, empty tokens kept) and
    ``malformed`` (NULL or blank members, or an odd token count)."""
    listed = first_token("members")
    tokens = split_fields(listed, MEMBER_SEPARATOR)
    malformed = F.col("members").isNull() | (listed == F.lit("")) | (F.size(tokens) % 2 == 1)
    return groups.select("group_id", "members", tokens.alias("tokens"), malformed.alias("malformed"))


def group_keys(groups: DataFrame) -> DataFrame:
    """Well-formed lines as (group_id, keys): the distinct strict keys of the parts."""
    parsed = parse_group_lines(groups).filter(~F.col("malformed"))
    keys = F.array_distinct(F.transform(odd_tokens(F.col("tokens")), strict_key))
    return parsed.select("group_id", "members", keys.alias("keys"))


def malformed_group_lines(groups: DataFrame) -> DataFrame:
    """The lines expansion sets aside, unchanged."""
    return parse_group_lines(groups).filter(F.col("malformed")).select("group_id", "members")


def _pairs_by_join(keyed: DataFrame, pairs_per_task: int, copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    # Identical lines expand to identical pairs. Copies are counted by a
    # partially aggregated count, so many copies of one line never gather in
    # one task; each distinct line is then expanded once per chunk of up to
    # ``copies_per_chunk`` copies, with a cell budget shrunk by the same
    # factor, and every pair is repeated once per copy of its chunk, so no
    # task emits more than about ``pairs_per_task`` rows. A line is known by
    # its group id and a digest of its member list, which keeps the long list
    # out of the join keys.
    lines = keyed.groupBy("group_id", "members").agg(
        F.count("*").alias("_n_copies"), F.first("keys").alias("keys")
    )
    chunk = F.col("_chunk").cast("long")
    chunks = lines.select(
        "group_id",
        F.sha2("members", 256).alias("_digest"),
        "keys",
        "_n_copies",
        F.explode(F.sequence(F.lit(0), ((F.col("_n_copies") - 1) / copies_per_chunk).cast("int"))).alias("_chunk"),
    ).withColumn("_copies", F.least(F.lit(copies_per_chunk).cast("long"), F.col("_n_copies") - chunk * copies_per_chunk))
    line_cols = ["group_id", "_digest", "_chunk", "_copies"]
    # A line knows how many members it has, so they need not meet to be counted.
    members = chunks.select(*line_cols, F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))
    budget = max(1, pairs_per_task // copies_per_chunk)
    pairs = ordered_pairs_within_groups(members, line_cols, "key", pairs_per_task=budget, size_col="n_keys")
    repeated = pairs.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return repeated.select(F.col("a").alias("part1"), F.col("b").alias("part2"), "group_id")


def expand_groups(groups: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """One row per well-formed line and ordered pair of its distinct keys."""
    return _pairs_by_join(group_keys(groups), pairs_per_task)


def group_members(groups: DataFrame) -> DataFrame:
    """Distinct (group_id, part_key) over all well-formed lines."""
    return group_keys(groups).select("group_id", F.explode("keys").alias("part_key")).distinct()


def group_expansion_metrics(groups: DataFrame) -> DataFrame:
    """Lines read, malformed lines, lines processed and pairs emitted, in one
    pass; the pair count is the sum of n(n-1) over lines, so nothing is expanded."""
    parsed = parse_group_lines(groups)
    n = F.size(F.array_distinct(F.transform(odd_tokens(F.col("tokens")), strict_key))).cast("long")
    pairs = F.when(~F.col("malformed"), n * (n - 1)).otherwise(F.lit(0).cast("long"))
    return parsed.agg(
        F.count("*").alias("lines_read"),
        F.count_if(F.col("malformed")).alias("malformed_lines"),
        F.count_if(~F.col("malformed")).alias("groups_processed"),
        F.coalesce(F.sum(pairs), F.lit(0)).cast("long").alias("pairs"),
    )

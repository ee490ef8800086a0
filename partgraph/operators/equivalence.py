"""Direct-pair labelling: category filters, strict keys and the equivalence flag.

The flag is an existence (mark) join: the known pairs are de-duplicated,
tagged and left-joined on the ordered pair, so every left row comes out
exactly once whatever the number of matching equivalence rows. Spark
hash-partitions the de-duplicated side on the same keys the join needs, so
the de-duplication adds no extra exchange, and a small enough equivalence
table is broadcast by the size-checked planner (static statistics or AQE's
runtime sizes) rather than by a hint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgraph.functions.keys import strict_key
from partgraph.schemas import FLAG_NO, FLAG_YES


def require_text(name: str, value: str | None) -> str:
    """Required text parameter: raise on the driver when missing or empty."""
    if value is None or value == "":
        raise ValueError(f"parameter {name!r} is required and must not be empty")
    return value


def category_pair_filter(relations: DataFrame, category1: str, category2: str) -> DataFrame:
    """Rows whose categories equal the two parameters exactly (NULL never matches)."""
    require_text("category1", category1)
    require_text("category2", category2)
    return relations.filter((F.col("category1") == F.lit(category1)) & (F.col("category2") == F.lit(category2)))


def with_strict_parts(df: DataFrame, left: str = "part1", right: str = "part2") -> DataFrame:
    """Replace both part columns by their strict keys."""
    return df.withColumn(left, strict_key(left)).withColumn(right, strict_key(right))


def known_pairs(equiv: DataFrame, normalize: bool = False) -> DataFrame:
    """Distinct ordered (part1, part2) equivalence keys.

    With ``normalize`` both values are turned into strict keys first, so
    differently spelled rows collapse; otherwise they are used verbatim.
    """
    pairs = equiv.select("part1", "part2")
    if normalize:
        pairs = with_strict_parts(pairs)
    return pairs.distinct()


def occurring_pairs(equiv: DataFrame, pairs: DataFrame) -> DataFrame:
    """The equivalence rows whose (part1, part2) is in ``pairs``.

    Rows with another first part are dropped before that: parts are far fewer than
    pairs, and where ``equiv`` is itself made by pairing parts, Spark then pairs only
    those that occur.
    """
    for names in (["part1"], ["part1", "part2"]):
        equiv = equiv.join(pairs.select(*names).distinct().hint("rebalance"), names, "left_semi")
    return equiv


def flag_known_pairs(
    pairs: DataFrame,
    known: DataFrame,
    flag_col: str = "isfff",
    left: str = "part1",
    right: str = "part2",
) -> DataFrame:
    """Add ``flag_col`` = 'Y' when (left, right) is a known pair, else 'N'.

    ``known`` must hold distinct (part1, part2) rows; one output row per input
    row. It gets an exchange of its own: reusing the one that made it distinct
    would keep adaptive execution from splitting a hot pair of ``pairs``.
    """
    marked = known.hint("rebalance").select(
        F.col("part1").alias("_k1"), F.col("part2").alias("_k2"), F.lit(True).alias("_hit")
    )
    joined = pairs.join(
        marked, (F.col(left) == F.col("_k1")) & (F.col(right) == F.col("_k2")), "left"
    )
    flag = F.when(F.col("_hit"), F.lit(FLAG_YES)).otherwise(F.lit(FLAG_NO))
    return joined.select(*[F.col(c) for c in pairs.columns], flag.alias(flag_col))


def label_direct_pairs(
    relations: DataFrame,
    equiv: DataFrame,
    category1: str | None,
    category2: str | None,
) -> DataFrame:
    """Relation rows of one category pair, parts strict-keyed, flagged against
    the verbatim equivalence pairs. Repeated rows stay repeated."""
    kept = category_pair_filter(relations, category1, category2)
    return label_relations(kept, occurring_pairs(equiv, with_strict_parts(kept.select("part1", "part2"))))


def label_relations(relations: DataFrame, equiv: DataFrame) -> DataFrame:
    """Strict-key and flag every given relation row (no category filter)."""
    keyed = with_strict_parts(relations.select("part1", "part2", "weight", "category1", "category2"))
    return flag_known_pairs(keyed, known_pairs(equiv, normalize=False))


def slim_pairs(labelled: DataFrame) -> DataFrame:
    """Drop the two category columns; every row is kept."""
    return labelled.select("part1", "part2", "weight", "isfff")


def weight_ceiling(df: DataFrame, th_wt: int | None, weight_col: str = "weight") -> DataFrame:
    """Keep rows whose weight is at most ``th_wt`` (equality passes, NULL fails)."""
    if th_wt is None:
        raise ValueError("parameter 'th_wt' is required")
    return df.filter(F.col(weight_col) <= F.lit(int(th_wt)))


def over_ceiling(df: DataFrame, th_wt: int, weight_col: str = "weight") -> DataFrame:
    """Rows the weight ceiling drops for being heavier (NULL weights excluded)."""
    return df.filter(F.col(weight_col) > F.lit(int(th_wt)))


def over_ceiling_count(th_wt: int, weight_col: str = "weight") -> Column:
    return F.count_if(F.col(weight_col) > F.lit(int(th_wt)))


def non_strict_equiv_rows(equiv: DataFrame) -> DataFrame:
    """Equivalence rows with a value not in strict-key form; they can never
    match the strict keys of the direct-pair labelling."""
    keyed = equiv.select(
        "part1", "part2", strict_key("part1").alias("part1_key"), strict_key("part2").alias("part2_key")
    )
    return keyed.filter((F.col("part1") != F.col("part1_key")) | (F.col("part2") != F.col("part2_key")))


def asymmetric_pairs(equiv: DataFrame) -> DataFrame:
    """Distinct strict-key pairs (a, b), a != b, whose reverse (b, a) is absent."""
    keys = known_pairs(equiv, normalize=True).filter(F.col("part1") != F.col("part2"))
    reverse = keys.select(F.col("part2").alias("part1"), F.col("part1").alias("part2"))
    return keys.join(reverse, ["part1", "part2"], "left_anti")

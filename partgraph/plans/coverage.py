"""How good and how complete the known equivalents are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.functions.keys import strict_key
from partgraph.operators import equivalence as eq
from partgraph.operators.triangles import shared_neighbours
from partgraph.plans.catalog import extract_catalog
from partgraph.plans.sql import CATALOG_CTE, strict_key_sql
from partgraph.sources import tables


def build_pair_audit(equiv: DataFrame) -> DataFrame:
    """(part1, part2, common, only_one) for every unordered pair of equivalents."""
    keys = eq.known_pairs(equiv, normalize=True).filter("part1 <> part2")
    edges = keys.select(F.least("part1", "part2").alias("u"), F.greatest("part1", "part2").alias("v")).distinct()
    return shared_neighbours(edges).withColumnsRenamed({"u": "part1", "v": "part2"})


def audit_equiv_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other parts are equivalent to both parts of a known pair, and how
    many to one alone. Few of the first and many of the second make it doubtful."""
    return build_pair_audit(tables.equiv_pairs(spark, tables_dir))


def build_equivalence_coverage(catalog: DataFrame, equiv: DataFrame) -> DataFrame:
    """Distinct parts, and those with a known equivalent, for each class, category
    and sub-category, with subtotals and a grand total (NULL for all).

    A part in several groups counts once in each total, so every level first
    reduces to one row for each part, in one pass over the catalogue."""
    levels = ["ihs_class", "ihs_category", "sub_category"]
    pairs = eq.known_pairs(equiv, normalize=True).filter("part1 <> part2 AND part1 <> '' AND part2 <> ''")
    linked = pairs.select(F.explode(F.array("part1", "part2")).alias("part_key")).distinct().withColumn("linked", F.lit(True))
    parts = catalog.select(strict_key("part_number").alias("part_key"), *levels).filter("part_key <> ''").distinct()
    marked = parts.join(linked.hint("rebalance"), "part_key", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    sets = [[*map(F.col, levels[:n]), F.col("part_key")] for n in range(len(levels), -1, -1)]
    by_part = marked.groupingSets(sets, *levels, "part_key").agg(F.grouping_id().alias("level"), F.bool_or("linked").alias("linked"))
    totals = by_part.groupBy("level", *levels).agg(F.count("*").alias("parts"), F.count_if("linked").alias("covered"))
    return totals.drop("level")


def equivalence_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of the catalogue that has known equivalents."""
    return build_equivalence_coverage(extract_catalog(spark, tables_dir), tables.equiv_pairs(spark, tables_dir))


_PAIRS = f"SELECT DISTINCT {strict_key_sql('part1')} AS a, {strict_key_sql('part2')} AS b FROM equiv_pairs"

AUDIT_EQUIV_PAIRS_SQL = f"""
WITH links AS (SELECT a, b FROM ({_PAIRS}) WHERE a <> b UNION SELECT b, a FROM ({_PAIRS}) WHERE a <> b),
degrees AS (SELECT a, count(*) AS n FROM links GROUP BY a),
shared AS (
  SELECT l.a, l.b, count(y.b) AS common FROM links l JOIN links x ON x.a = l.a
  LEFT JOIN links y ON y.a = l.b AND y.b = x.b WHERE l.a < l.b GROUP BY l.a, l.b
)
SELECT s.a AS part1, s.b AS part2, common, d.n + e.n - 2 - 2 * common AS only_one
FROM shared s JOIN degrees d ON d.a = s.a JOIN degrees e ON e.a = s.b
"""

EQUIVALENCE_COVERAGE_SQL = f"""
WITH {CATALOG_CTE.strip()},
pairs AS (SELECT * FROM ({_PAIRS}) WHERE a <> b AND a <> '' AND b <> ''),
linked AS (SELECT a AS part_key FROM pairs UNION SELECT b FROM pairs),
parts AS (SELECT DISTINCT {strict_key_sql('part_number')} AS part_key, ihs_class, ihs_category, sub_category FROM catalog)
SELECT ihs_class, ihs_category, sub_category, count(DISTINCT p.part_key) AS parts, count(DISTINCT l.part_key) AS covered
FROM parts p LEFT JOIN linked l USING (part_key) WHERE p.part_key <> ''
GROUP BY ROLLUP (ihs_class, ihs_category, sub_category)
"""

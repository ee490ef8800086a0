"""Part-key and equivalence-table checks over ``part_relations`` and ``equiv_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partgraph.operators import equivalence as eq
from partgraph.operators import parts as pk
from partgraph.plans.sql import strict_key_sql
from partgraph.sources import tables
from partgraph.sources import text as tsv


def strict_part_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict key of every raw spelling in the relation summary."""
    return pk.strict_part_keys(tables.relations(spark, tables_dir))


def part_key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings and endpoints merging into each strict key."""
    return pk.part_key_spellings(tables.relations(spark, tables_dir))


def validate_equiv_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equivalence rows not in strict-key form."""
    return eq.non_strict_equiv_rows(tables.equiv_pairs(spark, tables_dir))


def equiv_pair_asymmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict-key equivalence pairs whose reverse is missing."""
    return eq.asymmetric_pairs(tables.equiv_pairs(spark, tables_dir))


def run_validate_equiv_pairs(equiv: DataFrame, quarantine: str) -> None:
    """Write the equivalence rows that can never match to a quarantine folder."""
    tsv.write_tsv(eq.non_strict_equiv_rows(equiv), quarantine)


STRICT_PART_KEYS_SQL = f"""
SELECT spelling, {strict_key_sql('spelling')} AS part_key FROM (
  SELECT part1 AS spelling FROM part_relations UNION SELECT part2 FROM part_relations
)
"""

PART_KEY_SPELLINGS_SQL = f"""
WITH ends AS (SELECT part1 AS spelling FROM part_relations UNION ALL SELECT part2 FROM part_relations)
SELECT {strict_key_sql('spelling')} AS part_key, count(DISTINCT spelling) AS spellings, count(*) AS endpoints
FROM ends GROUP BY 1
"""

VALIDATE_EQUIV_PAIRS_SQL = f"""
SELECT part1, part2, {strict_key_sql('part1')} AS part1_key, {strict_key_sql('part2')} AS part2_key
FROM equiv_pairs
WHERE part1 <> {strict_key_sql('part1')} OR part2 <> {strict_key_sql('part2')}
"""

EQUIV_PAIR_ASYMMETRY_SQL = f"""
WITH k AS (SELECT DISTINCT {strict_key_sql('part1')} AS part1, {strict_key_sql('part2')} AS part2 FROM equiv_pairs)
SELECT a.part1, a.part2 FROM k a
WHERE a.part1 <> a.part2 AND NOT EXISTS (SELECT 1 FROM k b WHERE b.part1 = a.part2 AND b.part2 = a.part1)
"""

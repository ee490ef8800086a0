"""Equivalence group queries over the ``equiv_groups`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partgraph.functions.keys import MEMBER_SEPARATOR, odd_tokens, split_fields, strict_key
from partgraph.operators import equivalence as eq
from partgraph.operators import groups as gr
from partgraph.operators.pairs import ordered_pairs_within_groups
from partgraph.plans.sql import CATEGORY, strict_key_sql
from partgraph.schemas import DEFAULT_CATEGORY, FLAG_YES
from partgraph.sources import tables
from partgraph.sources import text as tsv


def expand_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of distinct strict-keyed members of every group line."""
    return gr.expand_groups(tables.equiv_groups(spark, tables_dir))


def group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct strict-keyed members of each group."""
    return gr.group_members(tables.equiv_groups(spark, tables_dir))


def group_expansion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, malformed, processed, and pairs the expansion emits."""
    return gr.group_expansion_metrics(tables.equiv_groups(spark, tables_dir))


def build_direct_pairs_from_groups(
    relations: DataFrame, groups: DataFrame, category1: str | None, category2: str | None
) -> DataFrame:
    """Direct pairs flagged against pairs expanded from the group lines."""
    known = gr.expand_groups(groups).select("part1", "part2")
    return eq.label_direct_pairs(relations, known, category1, category2)


def label_direct_pairs_from_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-category direct pairs flagged against the expanded groups."""
    return build_direct_pairs_from_groups(
        tables.relations(spark, tables_dir), tables.equiv_groups(spark, tables_dir), DEFAULT_CATEGORY, DEFAULT_CATEGORY
    )


def run_expand_groups(groups: DataFrame, output: str, malformed_output: str | None = None) -> dict[str, int]:
    """Expand group lines to headerless TSV pairs; malformed lines are set
    aside to ``malformed_output``. Returns lines read, malformed and processed."""
    observed = Observation("group_lines")
    parsed = gr.parse_group_lines(groups).observe(
        observed,
        F.count("*").alias("lines_read"),
        F.count_if(F.col("malformed")).alias("malformed_lines"),
        F.count_if(~F.col("malformed")).alias("groups_processed"),
    )
    if malformed_output:
        tsv.write_tsv(gr.malformed_group_lines(groups), malformed_output)
    tsv.write_tsv(gr.expand_groups(parsed.select("group_id", "members")), output)
    return dict(observed.get)


def run_label_direct_pairs_from_groups(
    relations: DataFrame,
    groups: DataFrame,
    output: str,
    malformed_output: str | None = None,
    category1: str | None = DEFAULT_CATEGORY,
    category2: str | None = DEFAULT_CATEGORY,
) -> dict[str, int]:
    """Label direct pairs against expanded groups; gzip headerless TSV output."""
    observed = Observation("from_groups")
    parsed = gr.parse_group_lines(groups).observe(
        observed,
        F.count_if(~F.col("malformed")).alias("groups_processed"),
        F.count_if(F.col("malformed")).alias("malformed_lines"),
    )
    if malformed_output:
        tsv.write_tsv(gr.malformed_group_lines(groups), malformed_output)
    labelled = build_direct_pairs_from_groups(relations, parsed.select("group_id", "members"), category1, category2)
    flagged = Observation("from_groups_flagged")
    labelled = labelled.observe(flagged, F.count_if(F.col("isfff") == FLAG_YES).alias("fff_flagged"))
    tsv.write_tsv(labelled, output, compression="gzip")
    return {**observed.get, **flagged.get}


def _unusable(members: str = "members") -> Column:
    """True for a member list that is missing or lacks its last part."""
    return F.col(members).isNull() | (F.size(split_fields(members, MEMBER_SEPARATOR)) % 2 == 1)


def build_equiv_pair_updates(equiv: DataFrame, groups: DataFrame) -> DataFrame:
    """(part1, part2, change): the pairs to 'add' to the equivalence pairs and
    those to 'remove' so that they state what the group lines do.

    Here the whole member list counts, also behind white space. Equal lines
    give the same pairs, so each is expanded once.
    """
    lines = groups.select("members").distinct().filter(~_unusable())
    parts = odd_tokens(split_fields("members", MEMBER_SEPARATOR))
    members = lines.select(F.sha2("members", 256).alias("line"), F.explode(parts).alias("part"))
    keys = members.select("line", strict_key("part").alias("key")).distinct()
    current = ordered_pairs_within_groups(keys, ["line"], "key").select(F.col("a").alias("part1"), F.col("b").alias("part2"))
    listed = eq.known_pairs(equiv, normalize=True).filter("part1 <> part2")
    both = current.withColumn("current", F.lit(True)).unionByName(listed.withColumn("current", F.lit(False)))
    found = both.groupBy("part1", "part2").agg(F.bool_or("current").alias("any"), F.bool_and("current").alias("all"))
    change = F.when(F.col("any"), "add").otherwise("remove")
    return found.filter(F.col("any") == F.col("all")).select("part1", "part2", change.alias("change"))


def equiv_pair_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What has changed between the stored equivalence pairs and the current groups."""
    return build_equiv_pair_updates(tables.equiv_pairs(spark, tables_dir), tables.equiv_groups(spark, tables_dir))


def run_equiv_pair_updates(equiv: DataFrame, groups: DataFrame, output: str, malformed_output: str) -> dict[str, int]:
    """Write the changes as headerless TSV and set malformed lines aside; returns their number."""
    observed = Observation("malformed_group_lines")
    tsv.write_tsv(groups.filter(_unusable()).observe(observed, F.count("*").alias("malformed_lines")), malformed_output)
    tsv.write_tsv(build_equiv_pair_updates(equiv, groups), output)
    return dict(observed.get)


EQUIV_PAIR_UPDATES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT members, string_split(members, chr(7)) AS toks FROM equiv_groups WHERE members IS NOT NULL
), keys AS (
  SELECT DISTINCT members, {strict_key_sql('toks[i]')} AS k
  FROM lines, range(2, len(toks) + 1, 2) AS r(i) WHERE len(toks) % 2 = 0
), current AS (
  SELECT DISTINCT a.k AS part1, b.k AS part2 FROM keys a JOIN keys b ON a.members = b.members AND a.k <> b.k
), listed AS (
  SELECT DISTINCT {strict_key_sql('part1')} AS part1, {strict_key_sql('part2')} AS part2 FROM equiv_pairs
  WHERE {strict_key_sql('part1')} <> {strict_key_sql('part2')}
)
SELECT part1, part2, 'add' AS change FROM (SELECT * FROM current EXCEPT SELECT * FROM listed)
UNION ALL
SELECT part1, part2, 'remove' AS change FROM (SELECT * FROM listed EXCEPT SELECT * FROM current)
"""

# Group lines: cut at the first white space, split on BEL, odd 0-based tokens are parts.
_GROUP_KEYS_CTE = f"""
lines AS (
  SELECT group_id, members, row_number() OVER () AS line_id FROM equiv_groups
), cut AS (
  SELECT line_id, group_id, members,
         coalesce(regexp_extract(members, '[^ \\t\\n\\x0B\\f\\r]+', 0), '') AS listed
  FROM lines
), parsed AS (
  SELECT line_id, group_id, members, string_split(listed, chr(7)) AS toks,
         (members IS NULL OR listed = '' OR len(string_split(listed, chr(7))) % 2 = 1) AS malformed
  FROM cut
), member_keys AS (
  SELECT DISTINCT line_id, group_id, {strict_key_sql('toks[i]')} AS k
  FROM parsed, range(2, len(toks) + 1, 2) AS r(i)
  WHERE NOT malformed
)"""

EXPAND_GROUPS_SQL = f"""
WITH {_GROUP_KEYS_CTE.strip()}
SELECT a.k AS part1, b.k AS part2, a.group_id FROM member_keys a
JOIN member_keys b ON a.line_id = b.line_id AND a.k <> b.k
"""

GROUP_MEMBERS_SQL = f"WITH {_GROUP_KEYS_CTE.strip()} SELECT DISTINCT group_id, k AS part_key FROM member_keys"

GROUP_EXPANSION_METRICS_SQL = f"""
WITH {_GROUP_KEYS_CTE.strip()},
sizes AS (SELECT line_id, count(*) AS n FROM member_keys GROUP BY line_id)
SELECT (SELECT count(*) FROM parsed) AS lines_read,
       (SELECT count(*) FROM parsed WHERE malformed) AS malformed_lines,
       (SELECT count(*) FROM parsed WHERE NOT malformed) AS groups_processed,
       (SELECT CAST(coalesce(sum(n * (n - 1)), 0) AS BIGINT) FROM sizes) AS pairs
"""

LABEL_DIRECT_PAIRS_FROM_GROUPS_SQL = f"""
WITH {_GROUP_KEYS_CTE.strip()},
known AS (SELECT DISTINCT a.k AS part1, b.k AS part2 FROM member_keys a
          JOIN member_keys b ON a.line_id = b.line_id AND a.k <> b.k),
keyed AS (
  SELECT {strict_key_sql('part1')} AS part1, {strict_key_sql('part2')} AS part2, weight, category1, category2
  FROM part_relations WHERE category1 = '{CATEGORY}' AND category2 = '{CATEGORY}'
)
SELECT k.*, CASE WHEN n.part1 IS NULL THEN 'N' ELSE 'Y' END AS isfff
FROM keyed k LEFT JOIN known n ON n.part1 = k.part1 AND n.part2 = k.part2
"""

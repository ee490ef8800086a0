"""Pairs are spread over tasks by their number, not by the size of the members, and shuffled little."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import functions as F
from partgraph.operators.equivalence import label_direct_pairs
from partgraph.operators.groups import expand_groups
from partgraph.operators.pairs import ordered_pairs_within_groups


def tasks_with_rows(frame) -> int:
    return frame.select(F.spark_partition_id()).distinct().count()


def test_pairs_of_few_members_are_made_by_many_tasks(spark):
    members = spark.range(0, 2000, 1, 1).select((F.col("id") % 40).alias("team"), F.concat(F.lit("P"), "id").alias("part"))
    pairs = ordered_pairs_within_groups(members, ["team"], "part")
    assert pairs.count() == 40 * 50 * 49
    assert tasks_with_rows(pairs) > 4


def test_pairs_of_short_group_lines_are_made_by_many_tasks(spark):
    lines = [(f"G{group}", "\x07".join(f"t\x07PART{group}X{number}" for number in range(50))) for group in range(40)]
    pairs = expand_groups(spark.createDataFrame(lines, "group_id string, members string").coalesce(1))
    assert pairs.count() == 40 * 50 * 49
    assert tasks_with_rows(pairs) > 4
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def known_from_teams(spark):
    """All pairs within 40 made-up teams of 50 parts."""
    members = spark.range(2000).select((F.col("id") % 40).alias("team"), F.concat(F.lit("P"), "id").alias("part"))
    return ordered_pairs_within_groups(members, ["team"], "part").select(F.col("a").alias("part1"), F.col("b").alias("part2"))


def drops_parts_before_pairing(frame) -> bool:
    """Whether a semi join stands below the join that pairs the members of a team."""
    plan = frame._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "Join Inner" in line and "(team#" in line and "_row#" in line)
    return any("Join LeftSemi" in line and line.index("Join") > plan[at].index("Join") for line in plan[at + 1:])


def test_known_pairs_are_only_made_of_parts_with_direct_relations(spark):
    relations = spark.createDataFrame(
        [("p-1", "P41", 5, "c", "c"), ("p-1", "P41", 5, "c", "c"), ("P41", "P2", 1, "c", "c"), ("P3", "P43", 1, "c", "d")],
        "part1 string, part2 string, weight int, category1 string, category2 string",
    )
    equiv = known_from_teams(spark)
    labelled = label_direct_pairs(relations, equiv.union(equiv), "c", "c")
    assert sorted((r.part1, r.part2, r.isfff) for r in labelled.collect()) == [("P1", "P41", "Y"), ("P1", "P41", "Y"), ("P41", "P2", "N")]
    assert drops_parts_before_pairing(label_direct_pairs(relations, equiv, "c", "c"))

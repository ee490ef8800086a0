"""Joins split a key that holds half of all rows. All parts are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from partgraph.operators.groups import expand_groups
from partgraph.operators.pairs import ordered_pairs_within_groups

N = 6000
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "100000",
}


@pytest.fixture(autouse=True)
def adaptive(spark):
    saved = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in saved.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def split_joins(frame) -> list[str]:
    """The keys of the joins that were split when ``frame`` ran."""
    frame.collect()
    final = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return re.findall(r"SortMergeJoin\(skew=true\) \[([a-z_A-Z0-9]+)#", final)


def hot(spark, name):
    """Half of all rows share one key, the others have their own."""
    return spark.range(0, N, 1, 8).select(F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.concat(F.lit("P"), "id")).alias(name), "id")


def test_members_of_a_hub_are_split_when_they_meet_their_size(spark):
    members = hot(spark, "bridge").filter("id < 1600").select("bridge", F.sha2(F.col("id").cast("string"), 256).alias("part"))
    pairs = ordered_pairs_within_groups(members, ["bridge"], "part").groupBy("a").count()
    assert "bridge" in split_joins(pairs)


def test_members_of_a_group_line_spread_before_they_meet(spark):
    line = "\x07".join(f"t\x07PART{number:05}" for number in range(300))
    pairs = expand_groups(spark.createDataFrame([("FG1", line)], "group_id string, members string"), pairs_per_task=16_000)
    assert pairs.count() == 300 * 299
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The only join is that of the members themselves, by line and grid cell.
    assert len(re.findall("SortMergeJoin.*_row#", plan)) == plan.count("SortMergeJoin") == 1

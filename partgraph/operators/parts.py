"""Part-number spellings and the strict keys they merge into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgraph.functions.keys import strict_key


def relation_endpoints(relations: DataFrame) -> DataFrame:
    """Every part1 and every part2 value as one ``spelling`` row each, repeats kept."""
    return relations.select(F.explode(F.array("part1", "part2")).alias("spelling"))


def strict_part_keys(relations: DataFrame) -> DataFrame:
    """(spelling, part_key) for every distinct raw spelling of either end."""
    return relation_endpoints(relations).distinct().withColumn("part_key", strict_key("spelling"))


def part_key_spellings(relations: DataFrame) -> DataFrame:
    """(part_key, spellings, endpoints): distinct spellings and endpoint count
    merging into each strict key. Endpoints are first counted per spelling
    with a partial aggregate, so the second step sees one row per spelling."""
    per_spelling = relation_endpoints(relations).groupBy("spelling").agg(F.count("*").alias("_n"))
    return per_spelling.groupBy(strict_key("spelling").alias("part_key")).agg(
        F.count("*").alias("spellings"), F.sum("_n").cast("long").alias("endpoints")
    )

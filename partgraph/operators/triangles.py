"""How many neighbours the two ends of each edge of a graph share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_neighbours(edges: DataFrame) -> DataFrame:
    """(u, v, common, only_one) for every distinct edge (u, v) with u < v: the
    third nodes linked to both ends and to just one of them.

    Each edge is directed from the end of smaller degree to the other. A node of
    a graph with m edges then has at most sqrt(2m) outgoing ones, hubs included,
    so the pairs of them that may close a triangle stay few."""
    ends = edges.select(F.explode(F.array("u", "v")).alias("node"))
    degrees = ends.groupBy("node").agg(F.count("*").alias("degree")).hint("rebalance")
    measured = edges.join(degrees.toDF("u", "u_degree"), "u").join(degrees.toDF("v", "v_degree"), "v")
    low, high = (F.struct(F.col(f"{end}_degree").alias("degree"), F.col(end).alias("node")) for end in ("u", "v"))
    directed = measured.select(F.least(low, high)["node"].alias("source"), F.greatest(low, high)["node"].alias("target"))
    first, second = directed.toDF("source", "a"), directed.toDF("source", "b")
    open_pairs = first.join(second, "source").filter("a < b")
    triangles = open_pairs.join(edges.toDF("a", "b"), ["a", "b"]).select(F.array_sort(F.array("source", "a", "b")).alias("t"))
    sides = F.array(*[F.struct(F.col("t")[i].alias("u"), F.col("t")[j].alias("v")) for i, j in ((0, 1), (0, 2), (1, 2))])
    common = triangles.select(F.inline(sides)).groupBy("u", "v").agg(F.count("*").alias("common"))
    counted = measured.join(common, ["u", "v"], "left").withColumn("common", F.coalesce("common", F.lit(0)))
    return counted.select("u", "v", "common", (F.col("u_degree") + F.col("v_degree") - 2 - 2 * F.col("common")).alias("only_one"))

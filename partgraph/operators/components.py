"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) links every node to the
smallest node of its component in O(log n) rounds. Each star step is one
grouped minimum (partially aggregated, so a hub node costs one row per task)
and one join of the edges with those minima. Each round's edges are
checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgraph.session import shared_dir

def _with_smallest(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Join each link with the minimum of its node. The minima get an exchange
    of their own, so that adaptive execution may split the links of a hub."""
    return links.join(smallest.hint("rebalance"), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    linked = _with_smallest(both, smallest).filter(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    members = _with_smallest(down, smallest).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = smallest.select("u", F.col("m").alias("v"))
    return members.unionByName(centres).filter(F.col("u") != F.col("v")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Every node has one parent at most, and no parent has a parent itself."""
    roles = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("u").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("children")),
                F.struct(F.col("v").alias("node"), F.lit(0).alias("parents"), F.lit(1).alias("children")),
            )
        ).alias("role")
    ).select("role.*")
    totals = roles.groupBy("node").agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
    return totals.filter((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("children") == 1))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u``, ``v``),
    the component being its smallest node (binary order for strings). A
    self-loop only adds its node. The rounds go on until nothing is left to
    link; their number grows with the logarithm of the longest chain."""
    spark = edges.sparkSession
    shared_dir(spark)
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    current = edges.filter(F.col("u") != F.col("v")).select("u", "v").distinct()
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _settled(current):
            break
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce(F.col("root"), F.col("node")).alias("component")
    )

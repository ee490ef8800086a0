"""Shortest chains of links between given pairs of nodes.

The search starts from both nodes of every pair and goes one link farther on each
side at a time, until the two sides meet. A chain of n links needs only the nodes within
n / 2 links of its ends, so a hub between two nodes is reached but never
expanded for them. Going back from a node leads to the last two layers alone,
so no longer memory of visited nodes is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgraph.session import shared_dir


def _farther(layer: DataFrame, previous: DataFrame, links: DataFrame) -> DataFrame:
    """The nodes one link behind a layer, each with the least way that leads there."""
    steps = layer.join(links.hint("rebalance"), "node").select("start", F.col("next").alias("node"), F.concat("way", F.array("next")).alias("way"))
    known = layer.select("start", "node").unionByName(previous.select("start", "node"))
    return steps.groupBy("start", "node").agg(F.min("way").alias("way")).join(known, ["start", "node"], "left_anti")


def _met(pairs: DataFrame, layer: DataFrame, other: DataFrame) -> DataFrame:
    """(a, b, chain) of the pairs whose two sides share a node."""
    first = layer.select(F.col("start").alias("a"), "node", "way").hint("rebalance")
    second = other.select(F.col("start").alias("b"), "node", F.col("way").alias("back")).hint("rebalance")
    back = F.reverse(F.slice("back", F.lit(1), F.size("back") - 1))
    joined = pairs.join(first, "a").join(second, ["b", "node"])
    return joined.groupBy("a", "b").agg(F.min(F.concat("way", back)).alias("chain"))


def shortest_chains(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """(a, b, chain) for each distinct pair (``a``, ``b``) of different nodes that the
    undirected ``edges`` (``u``, ``v``) connect. ``chain`` holds the nodes from a to b.
    Pairs without a connection give no row, but keep the search going until
    their surroundings are exhausted, so leave them out where that is known."""
    shared_dir(pairs.sparkSession)
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    links = both.filter("u <> v").distinct().select(F.col("u").alias("node"), F.col("v").alias("next")).checkpoint(eager=True)
    left = pairs.filter("a <> b").select("a", "b").distinct().checkpoint(eager=True)
    starts = left.select(F.explode(F.array("a", "b")).alias("start")).distinct()
    layer = starts.select("start", F.col("start").alias("node"), F.array("start").alias("way")).checkpoint(eager=True)
    previous = layer.limit(0)
    found = left.withColumn("chain", F.array("a")).limit(0)
    while not layer.isEmpty():
        previous, layer = layer, _farther(layer, previous, links).checkpoint(eager=True)
        # One side is a link ahead of the other first, which makes the shorter chain.
        for other in (previous, layer):
            met = _met(left, layer, other).checkpoint(eager=True)
            found = found.unionByName(met)
            left = left.join(met, ["a", "b"], "left_anti").checkpoint(eager=True)
        open_starts = left.select(F.explode(F.array("a", "b")).alias("start")).distinct()
        layer = layer.join(open_starts, "start", "left_semi").checkpoint(eager=True)
    return found

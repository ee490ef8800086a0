"""How central each node of a weighted, directed graph is.

A node's score is what a random walk along the links, by their weights, spends
there. The walk starts anew anywhere with probability ``1 - DAMPING``, and always
where no link leads on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgraph.session import shared_dir

DAMPING = 0.85
# The largest relative change at which the scores count as settled. What all later
# rounds could still add is at most DAMPING / (1 - DAMPING) times as much.
SETTLED = 0.001
ROUNDS_PER_CHECKPOINT = 3


def central_nodes(links: DataFrame) -> DataFrame:
    """(node, score) for both ends of the distinct ``links`` (source, target,
    weight); the scores add up to 1.

    A walk that starts anew goes anywhere with equal chance, whether it was stuck
    or not. Nodes without links onward thus scale all scores alike, and the rounds
    leave them out until the end. The scores get an exchange of their own, so that
    the links of a hub can be split.

    Every round shuffles what all links pass on, so the rounds work with numbers
    instead of names, and a node's score is divided by its total weight before it
    meets the links."""
    shared_dir(links.sparkSession)
    links = links.checkpoint(eager=True)
    names = links.select(F.explode(F.array("source", "target")).alias("name")).distinct()
    names = names.withColumn("node", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbers = names.hint("rebalance")
    weights = links.join(numbers.toDF("target", "to"), "target").join(numbers.toDF("source", "from"), "source").select("from", "to", "weight").checkpoint(eager=True)
    totals = weights.groupBy(F.col("from").alias("node")).agg(F.sum("weight").alias("total"))
    scores = names.join(totals, "node", "left").select("node", "total", F.lit(1.0).alias("score"), F.lit(0.0).alias("before")).checkpoint(eager=True)
    while not scores.filter(F.abs(F.col("score") - F.col("before")) > SETTLED * F.col("score")).isEmpty():
        for _ in range(ROUNDS_PER_CHECKPOINT):
            passed_on = scores.filter("total IS NOT NULL").select(F.col("node").alias("from"), (F.col("score") / F.col("total")).alias("part")).hint("rebalance")
            received = weights.join(passed_on, "from").groupBy(F.col("to").alias("node")).agg(F.sum(F.col("weight") * F.col("part")).alias("received"))
            scores = scores.join(received, "node", "left").select(
                "node", "total", (1 + DAMPING * F.coalesce("received", F.lit(0.0))).alias("score"), F.col("score").alias("before")
            )
        scores = scores.checkpoint(eager=True)
    total = scores.agg(F.sum("score")).first()[0]
    return scores.join(names, "node").select(F.col("name").alias("node"), (F.col("score") / F.lit(total)).alias("score"))

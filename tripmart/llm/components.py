"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.expressions import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node: columns ``node`` and ``component``, its lowest node.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops do not matter. Each
    round every node points to its lowest neighbour and the edges are redrawn between the nodes
    pointed to, so the graph shrinks until no edge is left. Only joins and minima are needed,
    and these combine on each task first, so a node with very many edges is no bottleneck.
    """
    left = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = checkpointed(left.distinct())
    labels = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = checkpointed(
            both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        )
        step = lowest.select(F.col("a").alias("component"), F.col("to").alias("next"))
        labels = (
            lowest.toDF("node", "component")
            if labels is None
            else labels.join(step, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            )
        )
        labels = checkpointed(labels)
        left = checkpointed(
            left.join(lowest.toDF("a", "a_to"), "a")
            .join(lowest.toDF("b", "b_to"), "b")
            .where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct()
        )
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels

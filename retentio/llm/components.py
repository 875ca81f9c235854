"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Every round, each node joins its first neighbour, or stays if it comes first itself, and edges
    are drawn between what is left. The order is that of the nodes in one round, which folds up
    stars around their smallest node, and random in the next, which about halves long chains.
    """
    edges = edges.select("a", "b")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    edges = stored(edges.where("a != b").distinct())
    turn = 0
    while not edges.isEmpty():
        order = F.xxhash64 if turn % 2 else lambda *_: F.lit(0)
        rank = lambda c: F.struct(order(c, F.lit(turn)).alias("order"), F.col(c).alias("to"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy(F.col("a").alias("from")).agg(F.min(rank("b")).alias("near"), F.min(rank("a")).alias("own"))
        moves = stored(first.select("from", F.least("near", "own")["to"].alias("to")))
        labels = stored(labels.join(moves, F.col("label") == F.col("from"), "left").select("node", F.coalesce("to", "label").alias("label")))
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(moves, F.col(end) == F.col("from")).drop(end, "from").withColumnRenamed("to", end)
        edges = stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")

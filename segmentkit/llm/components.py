"""Connected components of a large graph, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.common import stored


def _to_smallest(edges: DataFrame, from_all: bool) -> DataFrame:
    """Connect neighbours with the smallest node around each node.

    ``from_all`` looks at every neighbour of a node and moves the larger ones; otherwise only smaller
    neighbours are looked at and moved.  A node with very many neighbours is a long run of narrow rows
    in the join, which adaptive execution can split.
    """
    if from_all:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    moved = around.join(low, "a")
    if from_all:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = low.filter("low < a").select("a", F.col("low").alias("b"))
    return moved.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge (``a``, ``b``).

    Repeats two local steps until the edges are stars around the smallest nodes, which takes a number of
    rounds that grows with the logarithm of the largest component.  Each round is stored, so a lost
    executor never costs more than one round.
    """
    edges = edges.filter("a != b")
    before = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == before:
            break
        before = tuple(now)
    inner = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return inner.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

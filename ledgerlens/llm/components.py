"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    of the undirected ``edges`` (two columns of one type; loops allowed).

    Alternating large-star and small-star steps (Kiveris et al. 2014) hang all
    nodes onto their smallest neighbour until every component is a star, in a
    number of steps that grows with the logarithm of its size.  A star's centre
    only ever is a grouping key of minima, so no task gathers its neighbours.
    The minima grow with the graph, so joins merge them where they lie instead of
    collecting a copy for every executor."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    # parent < child in every row
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct().checkpoint()
    while True:
        # Large star: every neighbour above a node moves to the node's smallest neighbour (or itself).
        both = now.union(now.select("parent", "child")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.where("near > node").join(least.hint("merge"), "node").select(F.col("near").alias("child"), F.col("least").alias("parent")).distinct()
        # Small star: a node's smaller neighbours, and the node, move to the smallest of them.
        least = large.groupBy("child").agg(F.min("parent").alias("least"))
        moved = large.join(least.hint("merge"), "child")
        small = moved.select(F.col("parent").alias("child"), F.col("least").alias("parent")).union(least.select("child", F.col("least").alias("parent"))).where("child != parent").distinct().checkpoint()
        settled = small.exceptAll(now).isEmpty() and now.exceptAll(small).isEmpty()
        now = small
        if settled:
            break
    return now.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(now.select("parent", "parent").distinct())

"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b): the smallest id reachable.

    Distributed union-find: each round hooks the larger neighbours of a node to
    its smallest neighbour, then the smaller ones, which halves the depth of the
    trees, until every node hangs on its root.  Each round is checkpointed, so
    lineage stays short and a lost executor repeats one round at most.  Links in
    both directions, repeats and links to itself do no harm.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).where("a <> b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        hooked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smaller = hooked.distinct()
        least = smaller.groupBy("a").agg(F.min("b").alias("root"))
        edges = smaller.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                F.col("root").alias("b")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct()).union(links.where("a = b").select("a", "b")).groupBy("id").agg(F.min("component").alias("component"))

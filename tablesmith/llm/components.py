"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm._shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node it can reach: ``node, root``.

    Each round first ties every larger neighbour of a node to the node's smallest
    neighbour, then does the same with the smaller ones.  Links only ever move towards
    smaller nodes, and the number of rounds grows with the logarithm of the longest chain.
    A node with very many links is reduced to one minimum per task before any shuffle.
    Null ends and links of a node to itself are ignored.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionByName(least.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b") \
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct()
        edges = saved(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

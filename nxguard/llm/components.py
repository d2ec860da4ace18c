"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.sources.store import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``edges`` (``a``, ``b``).

    Each round moves every edge to the smallest neighbour of its ends: first
    the larger neighbours of a node, then the smaller ones. What remains is a
    star around each component's smallest node. The number of rounds grows
    with the logarithm of the longest chain. The smallest neighbours are
    written out before they are joined, so Spark can split a hub's edges.
    """
    shared_dir(edges.sparkSession)

    def hang_up(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).checkpoint()
        joined = both.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")) if larger else joined
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.unionByName(least.select("a", F.col("least").alias("b")))
        return out.where(F.col("a") != F.col("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = down.where(F.col("a") != F.col("b")).distinct().checkpoint()
    before, after = None, state(now)
    while after[0] and before != after:
        now = hang_up(hang_up(now, True), False).checkpoint()
        before, after = after, state(now)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
    return stars.unionByName(alone.distinct().join(stars, "node", "left_anti"))

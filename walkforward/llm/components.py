"""Connected components of a large undirected graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkforward.llm.skew import join_spread
from walkforward.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns a and b) with the smallest node it can reach.

    Union by the smallest node, in alternating star steps: every node's larger
    neighbours move to its smallest neighbour, then every node and its smaller
    neighbours do.  The number of rounds grows with the logarithm of the
    longest path.  Each round is written to the shared folder; only its row
    count and checksum reach the Spark driver.  Minima are aggregated before
    the shuffle and go to a node's edges in slices, so a node with very many
    neighbours does not gather them in one task.  Returns node and component; no edges give no rows.
    """
    pairs = edges.where(F.col("a") != F.col("b"))
    stars = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        stars = cut_lineage(_small_star(_large_star(stars)))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return join_spread(both.where("b > a"), smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()

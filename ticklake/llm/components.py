"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as ``node, component``.

    ``links`` has two columns of numbers, ``a`` and ``b``; repeats, self-links
    and nulls do no harm. Large-star and small-star steps alternate until no
    link changes: each step hangs a node's neighbours onto the smallest of
    them. Minima are combined before the shuffle and written before they are
    joined, so that a node with very many neighbours spreads over many tasks.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "neighbour-minima")
        # large star: neighbours above a node move to its lowest neighbour
        edges = staged(edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(lowest, "a")
                       .select(F.col("far").alias("a"), F.col("low").alias("b")).distinct(), "large-star")
        lowest = staged(edges.groupBy("a").agg(F.min("b").alias("low")), "neighbour-minima")
        # small star: neighbours below a node move to the lowest of them
        edges = staged(edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionAll(lowest.select("a", F.col("low").alias("b"))).distinct(), "small-star")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and an order-free checksum of them."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]

"""Connected components of a large graph, by repeated rewiring to least neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def connected_components(links: DataFrame, rounds_per_checkpoint: int = 1) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its least node.

    Each round first points every larger neighbour of a node at the node's
    least neighbour, then does the same among its smaller neighbours. Links
    never join separate parts, so once a round changes nothing each part is a
    star around its least node. The number of rounds grows with the logarithm
    of the longest path. A round is two groupings that combine before their
    shuffle and two joins whose skewed keys adaptive execution can split. Links to
    null, and from a node to itself, say nothing and are left out: their nodes
    have no row.
    """
    shared_dir(links.sparkSession)
    edges = _ordered(links.select("a", "b")).checkpoint()
    before = _state(edges)
    while before[0]:
        for _ in range(rounds_per_checkpoint):
            edges = _small_star(_large_star(edges))
        edges = edges.checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _ordered(both.join(least, "a").filter(F.col("b") > F.col("a"))
                    .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(least, "a")
    return _ordered(joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .unionByName(least.select("a", F.col("low").alias("b"))))

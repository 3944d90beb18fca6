"""Connected components of a link table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of node ids, in either order; loops and repeats are allowed.
    Returns (node, component).  Each round points the larger neighbours of every node at the
    smallest one, then does the same among the smaller neighbours; the rounds needed grow with
    the logarithm of a component's size, and each round's links are stored, which cuts the
    lineage.  A node with very many links is reduced to its minimum by partial aggregates.
    """
    a, b = links.columns
    edges = store(_oriented(links.select(F.col(a).alias("high"), F.col(b).alias("low"))), "links")
    before = _signature(edges)
    while True:
        edges = store(_small_star(_large_star(edges)), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots).distinct()


def _oriented(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (edges.where("high != low")
            .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    return _oriented(both.where("other > node").join(least, "node").select(F.col("other").alias("high"),
                                                                          F.col("m").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return _oriented(moved.unionByName(least.select("high", F.col("m").alias("low"))))


def _signature(edges: DataFrame) -> tuple:
    """Number of links and an order-free sum of their hashes: equal when nothing moved."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]

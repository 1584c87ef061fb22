"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.config import settle


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour or itself."""
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (larger.join(least, "a", "left")
            .select(F.col("b").alias("a"), F.coalesce("least", "a").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = (edges.join(least, "a").where("b > least")
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return least.select("a", F.col("least").alias("b")).union(moved).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge and is not the smallest
    of its component, where ``component`` is that smallest node.

    ``edges`` has columns a and b, in either order. Rows are contracted until
    every node hangs on its component's smallest one; the number of passes
    grows with the logarithm of the longest chain. No edge reaches the driver,
    only a count and a checksum for each pass.
    """
    edges = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    mark = [F.count("*"), F.expr("bit_xor(xxhash64(a, b))")]
    before = edges.agg(*mark).first()
    while before[0]:
        edges = settle(_small_star(_large_star(edges)))
        after = edges.agg(*mark).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

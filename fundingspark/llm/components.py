"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and ``component``.
    Direction, repeated links and links to oneself do not matter; nodes without another node
    are absent.  Every pass links the greater neighbours of a node to its smallest one, then
    all smaller neighbours, until only stars are left.  Passes are aggregates and joins whose
    results are written, so no group is gathered in one place and a lost executor costs one pass.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(downward.union(least).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

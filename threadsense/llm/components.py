"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.staging import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is joined to, for every node of ``edges`` (``a``, ``b``: long).

    Large-star and small-star steps take turns: each hangs a node's larger, then its
    smaller neighbours on the smallest one, until all components are stars. Only the
    smallest neighbour of a node is ever aggregated, never the list of them.
    """
    edges, before = stored(_ordered(edges), "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = stored(_ordered(_star(_star(edges, True), False)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, the larger node first."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(edges: DataFrame, large: bool) -> DataFrame:
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a").where("b > a" if large else "b < a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved if large else moved.unionAll(least.select("a", F.col("least").alias("b")))

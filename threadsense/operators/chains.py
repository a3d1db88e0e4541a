"""Follow links from row to row to where they end, such as replies to the top of their thread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.sources.stage import stored


def chain_ends(links: DataFrame) -> DataFrame:
    """``node``, ``end`` and ``steps``: where the chain of links from each node ends, and after how many.

    ``links`` has a row for each ``node`` that links on, with the ``next`` node. A chain ends at the first
    node without a row. Nodes in a loop, or leading into one, have no end and are left out.

    Every round lets each node jump as far as the node that it has reached had jumped, so a chain of n
    links takes about log2(n) rounds. Each round is written to the work folder and read back.
    """
    reached = stored(links.select("node", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps"), F.lit(True).alias("open")), "chains")
    before = None
    while (left := reached.where("open").count()) and left != before:  # a round that ends no chain leaves only loops
        before = left
        jumps = reached.select(F.col("node").alias("end"), F.col("end").alias("further"), F.col("steps").alias("more"))
        moved = reached.where("open").join(jumps, "end", "left").select(
            "node", F.coalesce("further", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("open"))
        reached = stored(reached.where("not open").unionAll(moved), "chains")
    return reached.where("not open").drop("open")

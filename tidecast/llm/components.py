"""Connected components of a large edge table, by alternating star contractions.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node in reach. A few rounds turn each component into one star around
its smallest node. Rounds are stored tables; no edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for all nodes of ``edges`` (``a``, ``b``) but the roots.

    Loops and repeated edges don't matter.
    """
    current = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        own = least.select("a", F.col("root").alias("b"))
        current = stored(smaller.unionByName(own).distinct(), "links")

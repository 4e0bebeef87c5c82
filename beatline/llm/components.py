"""Connected components of a set of links between integer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.common import saved


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node that can be reached) of all linked keys.

    Each round points every node at the smallest node around it, first from its larger
    and then from its smaller neighbours, until nothing moves.  Links turn into stars in
    a number of rounds that grows with the logarithm of the longest path.
    """
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where("u <> v").distinct(), "links")
    before = None
    while True:
        around = edges.union(edges.select("v", "u"))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (around.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u")
        edges = saved(small.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .union(least).distinct(), "links")
        # Stars are done when a round leaves every edge as it was.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())

"""Top-k per group that stays balanced when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    salt_cols: Sequence[str], buckets: int = 16, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group in ``order`` and number them 1..k.

    First each (group, salt) slice keeps its own top k, so a group holding a
    large share of the rows is cut down by ``buckets`` parallel tasks; the
    final ranking then sees at most k * buckets rows per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
    pre_w = Window.partitionBy(*keys, "_salt").orderBy(*order)
    pre = (df.withColumn("_salt", salt).withColumn("_pre", F.row_number().over(pre_w))
           .where(F.col("_pre") <= k).drop("_pre", "_salt"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w).cast("int")).where(
        F.col(rank_name) <= k)

"""Dense sequential ids without a single-partition sort.

``row_number()`` over an un-partitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the order key, each row's
position inside its partition comes from ``monotonically_increasing_id`` and a
tiny table of per-partition counts (one row per partition, or per partition
and group) turns positions into global numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.lineage import written

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | position


def sequential_ids(df: DataFrame, order_cols: Sequence[Column | str], name: str,
                   group_cols: Sequence[str] = (), start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_cols`` order.

    With ``group_cols`` the numbering restarts in every group (a running
    serial).  ``order_cols`` must give a total order for the result to be
    deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = written(ordered.withColumn("_seq_m", F.monotonically_increasing_id())).withColumn(
        "_seq_p", F.shiftright("_seq_m", _LOCAL_BITS))
    by = ["_seq_p", *group_cols]
    counts = tagged.groupBy(*by).agg(F.count(F.lit(1)).alias("_seq_n"),
                                     F.min("_seq_m").alias("_seq_first"))
    before = Window.partitionBy(*group_cols).orderBy("_seq_p").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_seq_first",
                            F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    if not group_cols:
        # One row per partition: a proven size bound, so broadcast it.
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, on=by, how="inner")
    pos = F.col("_seq_off") + (F.col("_seq_m") - F.col("_seq_first")) + F.lit(start)
    return joined.withColumn(name, pos.cast("long")).drop(
        "_seq_p", "_seq_m", "_seq_n", "_seq_first", "_seq_off")


def with_next(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
              columns: dict[str, str]) -> DataFrame:
    """Add values of the next row in its group; ``columns`` maps new names to columns, null in the last row.

    Neighbours are found by their numbers, so that one very long group is spread over many
    tasks, where a window would put it into one.  Groups with a null key have no next rows.
    """
    placed = sequential_ids(df, order_cols, "_place", group_cols)
    after = placed.select(*group_cols, (F.col("_place") - 1).alias("_place"),
                          *(F.col(old).alias(new) for new, old in columns.items()))
    return placed.join(after.hint("merge"), [*group_cols, "_place"], "left").drop("_place")


def rank_values(df: DataFrame, value_col: str, id_name: str) -> DataFrame:
    """Distinct non-null values of a dimension-sized column with ids 1..n.

    The values are few (districts, stages, crime groups), so one ordered
    partition over the *distinct* values is cheap; the heavy input is reduced
    by a partial aggregation first.
    """
    values = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    w = Window.orderBy(F.col(value_col).asc())
    return values.select(F.row_number().over(w).cast("int").alias(id_name), value_col)

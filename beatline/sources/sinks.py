"""Table writers: parquet tables with a layout, and CSV copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as parquet, optionally partitioned and sorted inside files.

    Partitioning by a low-cardinality key (district) gives partition pruning to
    readers; sorting inside partitions gives tight min/max statistics on the
    sort key, which is what an index on it gave a database.
    """
    # No repartition by the partition key: one hot district would then be
    # written by a single task.  Each task writes its own share of every key.
    out = df
    if sort_by or partition_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV copy with a header line (one folder of part files)."""
    df.write.mode(mode).option("header", True).csv(path)


def publish(df: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = (),
            sort_by: Sequence[str] = (), csv: bool = False) -> DataFrame:
    """Write ``df`` as table ``name`` under ``out_dir`` (and a CSV copy); return the table."""
    path = f"{out_dir.rstrip('/')}/{name}"
    write_table(df, path, partition_by=partition_by, sort_by=sort_by)
    table = df.sparkSession.read.parquet(path)
    if csv:
        write_csv(table, f"{path}_csv")
    return table

"""Cutting lineage so that iterative and re-used results survive executor loss."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from beatline.session import checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder.

    With ``spark.checkpoint.dir`` named (a shared folder), the result is a
    reliable checkpoint: a lost executor does not force a recomputation from
    the sources.  Without it, the frame is persisted to memory and disk and a
    lost block is recomputed from its (deterministic) lineage.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table below the checkpoint folder, for loops of many rounds.

    A checkpoint keeps what the optimiser knew about the columns, and that knowledge doubles
    with each round of joins; a table starts afresh.  Order and partitions are not kept.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return cut_lineage(df)
    path = f"{folder.rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

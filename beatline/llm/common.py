"""What the corpus operators share: table reading, row keys and the shared scratch folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.session import checkpoint_dir

#: ASCII white space, the only characters that part words.
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the cluster's checkpoint folder.

    Driver and executors must both see it, so a cluster has to name
    ``spark.checkpoint.dir``; only a single-process session may fall back to a
    temporary folder.
    """
    top = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not top:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("name a shared folder in spark.checkpoint.dir")
        top = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(top)
    return f"{top.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, release: bool = False) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Later jobs start from these files, whichever executors are lost.  ``release`` asks the
    driver to collect its garbage, upon which Spark deletes the shuffle files that only this
    job needed; without it they stay on the executors' disks for up to half an hour.
    """
    spark, path = df.sparkSession, shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    for _ in range(2 * release):  # the first collection only unlinks the finished job
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
    return spark.read.schema(df.schema).parquet(path)


def file_system(uri: str):
    """File system and path of a folder that tasks write files of their own to."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)

"""Incremental merge of delivered report files into the staged case table.

New files are found by a file stream source, whose checkpoint remembers which
files were processed, so a restart neither skips nor re-reads a file.  Each
micro-batch is merged by fir_id as an insert of unseen record numbers (a
re-delivered record is identical, so keeping the first copy is a replace);
the batch writes its own folder with overwrite, so replaying it after a crash
cannot duplicate a case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.sources.tables import SCHEMAS
from beatline.streaming.feeds import table_glob
from beatline.streaming.sinks import append_new_keys, scratch_folder


def upsert_fir_records(spark: SparkSession, base: str, out_dir: str | None = None,
                       checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Merge every delivered report file into the case table; return the table."""
    out = (out_dir or scratch_folder(spark, "fir_cases")).rstrip("/")
    cp = checkpoint or f"{out}/_checkpoint"
    src = source or table_glob(base, "fir_records")
    stream = (spark.readStream.schema(SCHEMAS["fir_records"])
              .option("maxFilesPerTrigger", 16).parquet(src))
    table = f"{out}/cases"
    q = (stream.writeStream
         .foreachBatch(lambda df, bid: append_new_keys(df, bid, table, ["fir_id"]))
         .option("checkpointLocation", cp).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(SCHEMAS["fir_records"]).parquet(table).drop("batch")

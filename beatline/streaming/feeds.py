"""Structured Streaming jobs over the live incident and position feeds.

Sources are file streams with declared schemas (a folder, or a glob naming
the table's files).  Every job first inserts what arrives into a table keyed by
message and goes on with the rows that were new there, so repeated deliveries
count once, however late they come.  Sinks are idempotent per micro-batch, and
every query keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.sources.tables import SCHEMAS, read_table
from beatline.streaming import lifecycle as lc
from beatline.streaming.sinks import (append_new_keys, fold_new_rows, read_latest, scratch_folder,
                                      write_next_version)


def table_glob(base: str, name: str) -> str:
    """A glob naming the table's file or folder, usable as a file-stream source."""
    return f"{base.rstrip('/')}/{name}[.]parquet"


def feed_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 64).parquet(source)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _folders(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None):
    if out_dir is None:
        out_dir = scratch_folder(spark, name)
    return out_dir.rstrip("/"), (checkpoint or f"{out_dir.rstrip('/')}/_checkpoint")


def ingest_incident_feed(spark: SparkSession, base: str, out_dir: str | None = None,
                         checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Keep one typed row per incident id from the feed, late messages included."""
    out, cp = _folders(spark, "incidents", out_dir, checkpoint)
    src = source or table_glob(base, "incident_feed")
    stream = feed_stream(spark, src, "incident_feed")
    table = f"{out}/incidents"
    w = stream.writeStream.foreachBatch(lambda df, bid: append_new_keys(df, bid, table, ["id"]))
    _run(w, cp)
    return spark.read.schema(SCHEMAS["incident_feed"]).parquet(table).drop("batch")


def _window_counts(spark, base, name, width, group_col, out_dir, checkpoint, source):
    out, cp = _folders(spark, name, out_dir, checkpoint)
    src = source or table_glob(base, "incident_feed")
    stream = feed_stream(spark, src, "incident_feed")
    w = F.window("timestamp", width)
    placed = stream.where("timestamp is not null").select(
        "id", w.start.alias("window_start"), w.end.alias("window_end"), group_col)
    table, groups = f"{out}/{name}", ["window_start", "window_end", group_col]

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("incidents"))

    _run(placed.writeStream.foreachBatch(lambda df, bid: fold_new_rows(
        df, bid, f"{out}/{name}_rows", ["id"], table, groups, fold)), cp)
    return read_latest(spark, table)


def incident_window_counts(spark: SparkSession, base: str, out_dir: str | None = None,
                           checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Incidents per six-hour window (UTC-aligned) and type, updated as messages arrive."""
    return _window_counts(spark, base, "window_counts", "6 hours", "type", out_dir, checkpoint,
                          source)


def incident_severity_daily(spark: SparkSession, base: str, out_dir: str | None = None,
                            checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Incidents per UTC day and severity, as a streaming table of one-day windows."""
    t = _window_counts(spark, base, "severity_daily", "1 day", "severity", out_dir, checkpoint,
                       source)
    return t.select(F.to_date("window_start").alias("day"), "severity", "incidents")


def unit_latest_position(spark: SparkSession, base: str, out_dir: str | None = None,
                         checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Latest position and status per unit from the ping stream, late pings included."""
    out, cp = _folders(spark, "positions", out_dir, checkpoint)
    src = source or table_glob(base, "unit_pings")
    cols = ["unit_id", "ts", "lat", "lng", "status", "speed_kmh"]
    pings = feed_stream(spark, src, "unit_pings").select(*cols)
    table, last = f"{out}/positions", F.struct(*cols[1:])

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("unit_id").agg(
            F.max(last).alias("p"), F.count(F.lit(1)).alias("pings")).select("unit_id", "p.*", "pings")

    _run(pings.writeStream.foreachBatch(lambda df, bid: fold_new_rows(
        df, bid, f"{out}/pings", cols, table, ["unit_id"], fold)), cp)
    return read_latest(spark, table)


def incident_lifecycle_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                              checkpoint: str | None = None,
                              source: str | None = None) -> DataFrame:
    """Fold the update stream into per-incident state, then apply it to the incidents."""
    out, cp = _folders(spark, "lifecycle", out_dir, checkpoint)
    src = source or table_glob(base, "incident_updates")
    units = read_table(spark, base, "patrol_units").select(F.col("id").alias("unit_id"))
    updates = feed_stream(spark, src, "incident_updates")
    table = f"{out}/state"
    _run(updates.writeStream.foreachBatch(lambda df, bid: fold_new_rows(
        df, bid, f"{out}/updates", ["update_id"], table, ["incident_id"],
        lambda rows: lc.update_state(lc.applied_updates(rows, units)))), cp)
    incidents = read_table(spark, base, "incident_feed").dropDuplicates(["id"])
    st = read_latest(spark, table)
    if st is None:
        st = spark.createDataFrame([], "incident_id string, n_applied long, "
                                       "last_update_at timestamp, last_status string, "
                                       "last_unit string, units array<string>")
    # Every unit an applied assignment named is now dispatched.
    units = lc.unit_statuses(read_table(spark, base, "patrol_units"), incidents, st)
    write_next_version(units, f"{out}/units")
    return lc.apply_state(incidents, st)

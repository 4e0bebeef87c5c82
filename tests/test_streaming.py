"""Streams drained to the end equal the batch answers; restarts lose and repeat nothing."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from beatline.plans import operations as ops
from beatline.sources.tables import read_table
from beatline.streaming import feeds
from tests.conftest import data_dir, rows_of


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="beatline-stream-")


def test_ingest_equals_batch_and_survives_restart(spark, scratch):
    base = data_dir("sf0.01")
    feed = read_table(spark, base, "incident_feed")
    # Split the feed into three arrival files; the first two arrive before a stop.
    src = os.path.join(scratch, "feed")
    w = Window.orderBy(F.monotonically_increasing_id())
    numbered = feed.withColumn("_n", F.row_number().over(w))
    n = feed.count()
    parts = [numbered.where((F.col("_n") > n * i // 3) & (F.col("_n") <= n * (i + 1) // 3)).drop("_n")
             for i in range(3)]
    for i in range(2):
        parts[i].coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    feeds.ingest_incident_feed(spark, base, out, cp, source=src + "/*")
    parts[2].coalesce(1).write.parquet(os.path.join(src, "part2"))
    feeds.ingest_incident_feed(spark, base, out, cp, source=src + "/*")
    got = feeds.ingest_incident_feed(spark, base, out, cp, source=src + "/*")
    want = feed.dropDuplicates(["id"])
    assert got.count() == want.count() == feed.select("id").distinct().count()
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_window_counts_equal_batch(spark, scratch):
    base = data_dir("sf0.01")
    got = feeds.incident_window_counts(spark, base, os.path.join(scratch, "w"),
                                       os.path.join(scratch, "wcp"))
    inc = ops.incidents(spark, base)
    want = inc.groupBy(F.window("timestamp", "6 hours").alias("w"), "type").agg(
        F.count(F.lit(1)).alias("incidents")).select(
        F.col("w.start"), F.col("w.end"), "type", "incidents")
    assert rows_of(got) == rows_of(want)
    daily = feeds.incident_severity_daily(spark, base, os.path.join(scratch, "d"),
                                          os.path.join(scratch, "dcp"))
    want_d = inc.groupBy(F.to_date("timestamp").alias("day"), "severity").agg(
        F.count(F.lit(1)).alias("incidents"))
    assert rows_of(daily) == rows_of(want_d)


def test_positions_equal_batch(spark, scratch):
    base = data_dir("sf0.01")
    got = feeds.unit_latest_position(spark, base, os.path.join(scratch, "p"),
                                     os.path.join(scratch, "pcp"))
    p = read_table(spark, base, "unit_pings").distinct()
    rank = F.struct("ts", "lat", "lng", "status", "speed_kmh")
    want = p.groupBy("unit_id").agg(F.max_by(rank, rank).alias("r"),
                                    F.count(F.lit(1)).alias("pings")).select(
        "unit_id", "r.*", "pings")
    assert rows_of(got) == rows_of(want)


def test_lifecycle_stream_equals_batch(spark, scratch):
    base = data_dir("sf0.01")
    got = feeds.incident_lifecycle_stream(spark, base, os.path.join(scratch, "l"),
                                          os.path.join(scratch, "lcp"))
    want = ops.incident_lifecycle(spark, base)
    assert rows_of(got) == rows_of(want)


def test_lifecycle_fixture(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 2, 1, 10, 0)
    inc = spark.createDataFrame(
        [("I1", "new", None, [(t0, "created", "sys")])],
        "id string, status string, assignedUnitId string, "
        "timeline array<struct<time:timestamp,action:string,by:string>>")
    upd = spark.createDataFrame(
        [(1, "I1", t0 + dt.timedelta(minutes=5), "assign", None, "U1", None, "op"),
         (2, "I1", t0 + dt.timedelta(minutes=50), "status", "resolved", None, None, "op"),
         (3, "I1", t0 + dt.timedelta(minutes=60), "note", None, None, "x", "op"),
         (4, "I1", t0 + dt.timedelta(minutes=7), "assign", None, "NOPE", None, "op")],
        "update_id long, incident_id string, at timestamp, action string, new_status string, "
        "unit_id string, note string, by string")
    units = spark.createDataFrame([("U1",)], "unit_id string")
    from beatline.streaming.lifecycle import fold_updates
    r = fold_updates(inc, upd, units).first()
    assert (r.status, r.assigned_unit_id, r.timeline_length) == ("resolved", "U1", 3)


def test_a_copy_in_a_later_run_counts_once(spark, scratch):
    base = data_dir("sf0.001")
    src = os.path.join(scratch, "feed")
    feed = read_table(spark, base, "incident_feed")
    args = (spark, base, os.path.join(scratch, "w"), os.path.join(scratch, "cp"), src + "/*")
    feed.coalesce(1).write.parquet(os.path.join(src, "first"))
    before = rows_of(feeds.incident_window_counts(*args))
    feed.coalesce(1).write.parquet(os.path.join(src, "again"))
    assert before and rows_of(feeds.incident_window_counts(*args)) == before

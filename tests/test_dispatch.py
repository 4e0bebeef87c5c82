"""Dispatch queries equal their SQL; overdue alerts survive restarts and late assignments."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from beatline.plans import dispatch, operations
from beatline.sources.tables import read_table
from beatline.streaming import overdue
from tests.conftest import assert_same, data_dir, rows_of


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_units_and_times_match_sql(spark, scale):
    base = data_dir(scale)
    assert_same(dispatch.nearest_available_units(spark, base), base, dispatch.NEAREST_AVAILABLE_UNITS_SQL)
    assert_same(dispatch.station_response_times(spark, base), base, dispatch.STATION_RESPONSE_TIMES_SQL)
    assert_same(dispatch.refresh_unit_roster(spark, base), base, dispatch.REFRESH_UNIT_ROSTER_SQL)
    assert_same(operations.kpi_summary_range(spark, base), base, operations.KPI_SUMMARY_RANGE_SQL)


def test_ranges(spark):
    today = operations.kpi_summary_range(spark, data_dir("sf0.01"), range="today").first()
    assert today.active_cases + today.closed_cases <= today.alerts_today
    with pytest.raises(ValueError):
        operations.kpi_summary_range(spark, data_dir("sf0.01"), range="90d")


def test_written_roster_has_all_columns(spark):
    base, out = data_dir("odd"), tempfile.mkdtemp(prefix="beatline-roster-")
    roster = dispatch.refresh_unit_roster(spark, base, out_dir=out)
    units = read_table(spark, base, "patrol_units")
    assert spark.read.parquet(f"{out}/patrol_units").schema == units.schema
    assert rows_of(roster) == rows_of(dispatch.refresh_unit_roster(spark, base))


def test_far_units_are_found_too(spark):
    """Places made up for the test: the only free unit is on the other side of the globe."""
    places = spark.createDataFrame([("a", 10.0, 20.0), ("b", -10.0, -160.0)], "id string, y double, x double").withColumn(
        "at", F.lit("2026-01-01 10:00:00").cast("timestamp"))
    pings = spark.createDataFrame([("u2", -10.0, -160.0), ("u1", -10.0, -160.0)], "unit_id string, lat double, lng double").select(
        "unit_id", F.lit("2026-01-01 03:00:00").cast("timestamp").alias("ts"), "lat", "lng",
        F.lit("on-break").alias("status"), F.lit(0.0).alias("speed_kmh"))
    found = dispatch.closest_units(places, dispatch.free_units(pings, F.lit("2026-01-01 12:00:00").cast("timestamp"))).collect()
    assert {(r.id, r.unit_id, round(r.distance_m / 1000)) for r in found} == {("a", "u1", 20015), ("b", "u1", 0)}


def test_search_stays_in_proportion_to_reports(spark, capsys):
    """Reports made up for the test: one unit reports each second, another one was silent for a year."""
    start = F.lit("2025-01-01 00:00:00").cast("timestamp")
    often = spark.range(1000).select(F.lit("u1").alias("unit_id"), F.timestamp_seconds(F.unix_timestamp(start) + F.col("id")).alias("ts"))
    pings = often.unionByName(spark.range(1).select(F.lit("u2").alias("unit_id"), start.alias("ts"))).select(
        "*", F.lit(1.0).alias("lat"), F.lit(2.0).alias("lng"), F.lit("on-patrol").alias("status"), F.lit(0.0).alias("speed_kmh"))
    states = dispatch.free_units(pings, F.lit("2026-01-01 00:00:00").cast("timestamp"))
    assert dispatch.by_slot(states)[0].count() <= 2 * 1001 + 2
    states.explain()
    assert "SortMergeJoin" in capsys.readouterr().out  # each report's next one is not looked up in a broadcast table


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_alerts_match_sql(spark, scale):
    assert_same(overdue.overdue_incident_alerts(spark, data_dir(scale)), data_dir(scale), overdue.OVERDUE_INCIDENT_ALERTS_SQL)


def test_late_assignments_withdraw_alerts_and_restarts_repeat_none(spark):
    base, scratch = data_dir("sf0.001"), tempfile.mkdtemp(prefix="beatline-overdue-")
    updates = read_table(spark, base, "incident_updates")
    source, out = os.path.join(scratch, "updates"), os.path.join(scratch, "out")
    late = F.pmod(F.xxhash64("update_id"), F.lit(2)) == 0
    updates.where(~late).coalesce(1).write.parquet(f"{source}/first")
    run = lambda: rows_of(overdue.overdue_incident_alerts(spark, base, out_dir=out, updates=f"{source}/*"))
    log = lambda: spark.read.parquet(f"{out}/alerts")

    before, entries = run(), log().count()
    assert run() == before and log().count() == entries == len(before)
    updates.where(late).unionByName(updates.limit(20)).coalesce(1).write.parquet(f"{source}/second")
    after = run()
    assert after == rows_of(overdue.overdue_incident_alerts(spark, base))
    gone = {r[0] for r in before} - {r[0] for r in after}
    assert gone and gone == {r.incident_id for r in log().where("NOT overdue").collect()}
    assert log().groupBy("incident_id", "assigned_at", "overdue").count().where("count > 1").isEmpty()

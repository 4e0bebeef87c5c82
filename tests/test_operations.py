"""Operational queries against SQL statements on the same tables."""

import pytest

from beatline.plans import operations as o
from tests.conftest import assert_same, data_dir

CASES = [
    (o.request_trail, o.REQUEST_TRAIL_SQL),
    (o.audit_entries_from_updates, o.AUDIT_ENTRIES_FROM_UPDATES_SQL),
    (o.latest_alerts, o.LATEST_ALERTS_SQL),
    (o.unread_counts, o.UNREAD_COUNTS_SQL),
    (o.report_search, o.REPORT_SEARCH_SQL),
    (o.open_incidents, o.OPEN_INCIDENTS_SQL),
    (o.incident_time_slots, o.INCIDENT_TIME_SLOTS_SQL),
    (o.shift_remaining, o.SHIFT_REMAINING_SQL),
    (o.kpi_summary, o.KPI_SUMMARY_SQL),
    (o.kpi_trend_days, o.KPI_TREND_DAYS_SQL),
    (o.kpi_trend_today, o.KPI_TREND_TODAY_SQL),
    (o.unit_roster, o.UNIT_ROSTER_SQL),
    (o.incident_lifecycle, o.INCIDENT_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, fn, sql):
    for scale in ("odd", "sf0.01"):
        base = data_dir(scale)
        assert_same(fn(spark, base), base, sql)


def test_entry_hash_example(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("AUD-001",)], "s string")
    assert df.select(o.entry_hash(F.col("s"))).first()[0] == "0x1BA95CD07669"


def test_report_versions(spark):
    base = data_dir("odd")
    rows = o.report_versions(spark, base).collect()
    for r in rows:
        assert [h.version for h in r.history] == list(range(1, r.version + 1))
        assert r.history[-1].editedAt == r.updated_at and r.history[0].editedAt == r.created_at

"""Staging and data-quality queries."""

import math

import pytest
from pyspark.sql import functions as F

from beatline.plans import staging as s
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (s.district_jitter_radius, s.DISTRICT_JITTER_RADIUS_SQL),
    (s.imputation_report, s.IMPUTATION_REPORT_SQL),
    (s.unmapped_districts, s.UNMAPPED_DISTRICTS_SQL),
    (s.invalid_date_report, s.INVALID_DATE_REPORT_SQL),
    (s.coordinate_quality_report, s.COORDINATE_QUALITY_REPORT_SQL),
    (s.dq_repeated_reports, s.DQ_REPEATED_REPORTS_SQL),
    (s.dq_case_references, s.DQ_CASE_REFERENCES_SQL),
    (s.dq_case_sensitivity_trap, s.DQ_CASE_SENSITIVITY_TRAP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, fn, sql):
    odd = data_dir("odd")
    assert_same(fn(spark, odd), odd, sql)


def test_jitter_examples(spark):
    df = spark.createDataFrame([(90.0,), (741.0,), (13415.0,)], "area_km2 double")
    from beatline.functions.geo import jitter_radius_deg
    got = [r[0] for r in df.select(jitter_radius_deg(F.col("area_km2"))).collect()]
    assert [round(x, 5) for x in got] == [0.01688, 0.04843, 0.08]


def test_dates_fixture(spark):
    from beatline.functions.dates import invalid_date_reason, registered_date
    rows = [(2020, 2, 29), (2020, 2, 30), (2021, 0, 5), (2021, 13, 1), (2021, 6, 15),
            (2021, 6, None), (1900, 2, 29)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    out = df.select(registered_date(F.col("y"), F.col("m"), F.col("d")).alias("dt"),
                    invalid_date_reason(F.col("y"), F.col("m"), F.col("d")).alias("r")).collect()
    assert [r.dt is not None for r in out] == [True, False, False, False, True, False, False]
    assert [r.r for r in out] == [None, "bad_day", "bad_month", "bad_month", None, "null_part",
                                  "bad_day"]


def test_stage_fir_records_laws(spark):
    base = data_dir("odd")
    staged = s.stage_fir_records(spark, base).collect()
    con = duck(base)
    n, = con.execute("SELECT count(DISTINCT fir_id) FROM fir_records").fetchone()
    geo = {r[0]: r[1:] for r in con.execute(
        "SELECT district_name, latitude, longitude, "
        "least(greatest(0.35*sqrt(area_km2/pi())/111, 0.01), 0.08) FROM district_geo").fetchall()}
    raw = {r[0]: r[1:] for r in con.execute(
        "SELECT fir_id, latitude, longitude FROM fir_records").fetchall()}
    assert len(staged) == n
    assert sorted(r.case_id for r in staged) == list(range(1, n + 1))
    by_id = sorted(staged, key=lambda r: r.fir_id)
    assert [r.case_id for r in by_id] == list(range(1, n + 1))
    for r in staged:
        lat0, lon0 = raw[r.fir_id]
        flagged = lat0 is None or lon0 is None or (isinstance(lat0, float) and math.isnan(lat0))
        assert r.lat_imputed == r.long_imputed == flagged
        if not flagged:
            assert (r.latitude, r.longitude) == (lat0, lon0)
        elif r.district_name in geo:
            clat, clon, rad = geo[r.district_name]
            assert abs(r.latitude - clat) <= rad + 1e-12
            assert abs(r.longitude - clon) <= rad + 1e-12
        else:
            assert (r.latitude, r.longitude) == (lat0, lon0)


def test_district_name_matches(spark):
    odd = data_dir("odd")
    assert_same(s.district_name_matches(spark, odd), odd, s.DISTRICT_NAME_MATCHES_SQL)

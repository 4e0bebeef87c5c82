"""Trend queries against SQL statements, and the model solvers on known series."""

import numpy as np
import pytest

from beatline.operators import forecast as fc
from beatline.plans import forecasting as fq
from tests.conftest import assert_same, data_dir

CASES = [
    (fq.crime_monthly, fq.CRIME_MONTHLY_SQL),
    (fq.monthly_series_filled, fq.MONTHLY_SERIES_FILLED_SQL),
    (fq.forecast_lag_features, fq.FORECAST_LAG_FEATURES_SQL),
    (fq.naive_holdout_forecast, fq.NAIVE_HOLDOUT_FORECAST_SQL),
    (fq.naive_benchmark_scores, fq.NAIVE_BENCHMARK_SCORES_SQL),
    (fq.naive_trend_forecast, fq.NAIVE_TREND_FORECAST_SQL),
    (fq.series_last12, fq.SERIES_LAST12_SQL),
    (fq.top_series, fq.TOP_SERIES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, fn, sql):
    odd = data_dir("odd")
    assert_same(fn(spark, odd), odd, sql)


def test_gap_fill_fixture(spark):
    import datetime as dt
    m = spark.createDataFrame([("d", "g", dt.date(2020, 1, 1), 3), ("d", "g", dt.date(2020, 4, 1), 2)],
                              "district string, crime_group string, month date, cases long")
    rows = sorted(fc.filled_series(m).collect(), key=lambda r: r.month)
    assert [r.cases for r in rows] == [3, 0, 0, 2] and all(r.months == 4 for r in rows)


def test_naive_and_scores_fixture(spark):
    import datetime as dt
    months = [dt.date(2018 + i // 12, i % 12 + 1, 1) for i in range(24)]
    s = spark.createDataFrame([("d", "g", m, i + 1) for i, m in enumerate(months)],
                              "district string, crime_group string, month date, cases long")
    filled = fc.filled_series(s)
    preds = sorted(r.predicted for r in fc.naive_holdout(filled).collect())
    # Months 19..24 take the values of months 7..12, twelve months earlier.
    assert preds == [7.0, 8.0, 9.0, 10.0, 11.0, 12.0]
    h = spark.createDataFrame([("d", "g", 0, 1.0), ("d", "g", 10, 8.0)],
                              "district string, crime_group string, actual long, predicted double")
    r = fc.scores(h).first()
    assert (r.mae, r.rmse, r.mape_pct) == (1.5, 1.58, 60.0)


def test_trend_fixture(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(11.5,), (8.5,), (10.0,), (19.0,)], "f double")
    trend, flag = fc.trend_columns(F.col("f"), F.lit(10.0))
    got = [(r[0], r[1]) for r in df.select(trend, flag).collect()]
    assert got == [("rising", False), ("falling", False), ("stable", False), ("rising", True)]


def test_solvers_on_noiseless_series():
    y = np.array([10 + 5 * np.sin(2 * np.pi * i / 12) + 0.3 * i for i in range(60)])
    assert np.allclose(fc.sarima_forecast(y[:-6], 6), y[-6:], atol=1e-6)
    assert np.abs(fc.holt_winters_forecast(y[:-6], 6) - y[-6:]).max() < 0.5
    months = np.array([(i % 12) + 1 for i in range(60)])
    assert np.abs(fc.boosted_forecast(y, months, list(range(54, 60))) - y[-6:]).mean() < 2.0
    short = np.arange(10, dtype=float)
    assert np.allclose(fc.holt_winters_forecast(short, 2), short[-6:].mean())


def test_selection_laws(spark):
    base = data_dir("sf0.001")
    bench, forecast = fq.model_benchmark_and_forecast(spark, base)
    b = bench.collect()
    f = forecast.collect()
    assert {r.model for r in b} <= {"Naive", "SARIMA", "HoltWinters", "BoostedTrees"}
    assert all(r.next_month_forecast >= 0 for r in f)
    sel = {}
    for r in b:
        if r.is_selected_model:
            sel.setdefault((r.district, r.crime_group), []).append(r.model)
    assert all(len(v) == 1 for v in sel.values())
    naive = {(r.district, r.crime_group): r.mae for r in b if r.model == "Naive"}
    for r in b:
        if r.is_selected_model and r.model != "Naive":
            assert r.mae <= naive[(r.district, r.crime_group)]


def test_series_api_queries(spark):
    base = data_dir("sf0.001")
    top = fq.top_series(spark, base).first()
    card = fq.forecast_scorecard(spark, base, top.district, top.crime_group).collect()
    assert card and sum(r.is_winner for r in card) == 1
    assert [r.mae for r in card] == sorted(r.mae for r in card)
    api = fq.forecast_api(spark, base, top.district, top.crime_group).collect()
    assert len(api) == 1 and api[0].lower <= api[0].next_month_forecast <= api[0].upper
    wins = fq.model_wins(spark, base).collect()
    assert sum(r.series for r in wins) == fq.forecast_model_selection(spark, base).count()

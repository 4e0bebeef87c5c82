"""Trend queries: monthly series, seasonal-naive benchmark, fitted models, selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.operators import forecast as fc
from beatline.operators.cases import cases
from beatline.operators.lineage import cut_lineage
from beatline.plans.sql_base import CASE_BASE_SQL

SERIES = fc.SERIES


def _series(spark: SparkSession, base: str) -> DataFrame:
    return fc.filled_series(fc.monthly_counts(cases(spark, base)))


def crime_monthly(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Monthly case counts per district and crime group (written under ``out_dir`` if given)."""
    m = fc.monthly_counts(cases(spark, base))
    if out_dir:
        from beatline.sources.sinks import publish
        return publish(m, out_dir, "fact_crime_monthly")
    return m


MONTHLY_SQL = CASE_BASE_SQL + """,
monthly AS (
  SELECT district_name AS district, crime_group_name AS crime_group,
         date_trunc('month', registered_date)::DATE AS month, count(*) AS cases
  FROM c WHERE district_name IS NOT NULL AND crime_group_name IS NOT NULL
           AND registered_date IS NOT NULL
  GROUP BY ALL),
span AS (SELECT district, crime_group, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY ALL),
cal AS (SELECT district, crime_group,
               unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM span),
filled AS (
  SELECT cal.district, cal.crime_group, cal.month, coalesce(m.cases, 0)::BIGINT AS cases,
         (count(*) OVER (PARTITION BY cal.district, cal.crime_group))::INT AS months
  FROM cal LEFT JOIN monthly m USING (district, crime_group, month)),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY district, crime_group ORDER BY month) AS t,
         months - row_number() OVER (PARTITION BY district, crime_group ORDER BY month) + 1 AS back,
         lag(cases, 12) OVER (PARTITION BY district, crime_group ORDER BY month) AS lag12
  FROM filled WHERE months >= 24)
"""

CRIME_MONTHLY_SQL = MONTHLY_SQL + "SELECT district, crime_group, month, cases FROM monthly"


def monthly_series_filled(spark: SparkSession, base: str) -> DataFrame:
    return _series(spark, base).select(*SERIES, "month", "cases", "months", "eligible")


MONTHLY_SERIES_FILLED_SQL = MONTHLY_SQL + """
SELECT district, crime_group, month, cases, months, months >= 24 AS eligible FROM filled
"""


def forecast_lag_features(spark: SparkSession, base: str) -> DataFrame:
    f = fc.lag_features(_series(spark, base).where(F.col("eligible")))
    return f.select(*SERIES, "month", "cases", *[f"lag_{k}" for k in fc.LAGS], "roll3", "roll6",
                    "month_no", "month_sin", "month_cos")


FORECAST_LAG_FEATURES_SQL = MONTHLY_SQL + """,
lagged AS (
  SELECT district, crime_group, month, cases,
         lag(cases, 1) OVER w AS lag_1, lag(cases, 2) OVER w AS lag_2, lag(cases, 3) OVER w AS lag_3,
         lag(cases, 4) OVER w AS lag_4, lag(cases, 5) OVER w AS lag_5,
         lag(cases, 6) OVER w AS lag_6, lag(cases, 12) OVER w AS lag_12
  FROM filled WHERE months >= 24
  WINDOW w AS (PARTITION BY district, crime_group ORDER BY month))
SELECT district, crime_group, month, cases, lag_1, lag_2, lag_3, lag_6, lag_12,
       (lag_1 + lag_2 + lag_3) / 3.0 AS roll3,
       (lag_1 + lag_2 + lag_3 + lag_4 + lag_5 + lag_6) / 6.0 AS roll6,
       month(month)::INT AS month_no, sin(2 * pi() * month(month) / 12) AS month_sin,
       cos(2 * pi() * month(month) / 12) AS month_cos
FROM lagged WHERE lag_12 IS NOT NULL
"""


def naive_holdout_forecast(spark: SparkSession, base: str) -> DataFrame:
    return fc.naive_holdout(_series(spark, base))


NAIVE_HOLDOUT_FORECAST_SQL = MONTHLY_SQL + """
SELECT district, crime_group, month, cases AS actual, lag12::DOUBLE AS predicted
FROM pos WHERE back <= 6
"""


def naive_benchmark_scores(spark: SparkSession, base: str) -> DataFrame:
    s = fc.scores(fc.naive_holdout(_series(spark, base)))
    return s.select(*SERIES, F.lit("Naive").alias("model"), "mae", "rmse", "mape_pct")


NAIVE_BENCHMARK_SCORES_SQL = MONTHLY_SQL + """
SELECT district, crime_group, 'Naive' AS model,
       round_even(avg(abs(cases - lag12)), 2) AS mae,
       round_even(sqrt(avg((cases - lag12) * (cases - lag12))), 2) AS rmse,
       round_even(100.0 * avg(abs(cases - lag12) / CASE WHEN cases = 0 THEN 1 ELSE cases END), 1)
         AS mape_pct
FROM pos WHERE back <= 6 GROUP BY district, crime_group
"""


def naive_trend_forecast(spark: SparkSession, base: str) -> DataFrame:
    n = fc.naive_next(_series(spark, base))
    trend, flag = fc.trend_columns(F.col("forecast_raw"), F.col("last6_raw"))
    return n.select(*SERIES,
                    F.bround(F.greatest(F.lit(0.0), F.col("forecast_raw")), 1)
                    .alias("next_month_forecast"),
                    F.bround("last6_raw", 1).alias("last6_avg"),
                    trend.alias("trend_direction"), flag.alias("review_flag"))


NAIVE_TREND_FORECAST_SQL = MONTHLY_SQL + """,
nx AS (SELECT district, crime_group,
              max(CASE WHEN back = 12 THEN cases END)::DOUBLE AS f,
              avg(CASE WHEN back <= 6 THEN cases END) AS a
       FROM pos GROUP BY district, crime_group)
SELECT district, crime_group, round_even(greatest(0.0, f), 1) AS next_month_forecast,
       round_even(a, 1) AS last6_avg,
       CASE WHEN f > 1.1 * a THEN 'rising' WHEN f < 0.9 * a THEN 'falling' ELSE 'stable' END
         AS trend_direction,
       a > 0 AND abs(f - a) > 0.85 * a AS review_flag
FROM nx
"""


def series_last12(spark: SparkSession, base: str, district: str = "Varunapura City",
                  crime_group: str = "THEFT") -> DataFrame:
    m = fc.monthly_counts(cases(spark, base)).where(
        (F.col("district") == district) & (F.col("crime_group") == crime_group))
    w = Window.partitionBy(*SERIES).orderBy(F.desc("month"))
    last = m.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 12)
    return last.orderBy("month").select(F.date_format("month", "yyyy-MM").alias("month"), "cases")


SERIES_LAST12_SQL = MONTHLY_SQL + """
SELECT strftime(month, '%Y-%m') AS month, cases FROM monthly
WHERE district = 'Varunapura City' AND crime_group = 'THEFT'
ORDER BY monthly.month DESC LIMIT 12
"""


def top_series(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    m = fc.monthly_counts(cases(spark, base))
    g = m.groupBy(*SERIES).agg(F.sum("cases").cast("long").alias("cases"))
    order = [F.desc("cases"), F.asc("district"), F.asc("crime_group")]
    w = Window.orderBy(*order)
    return (g.orderBy(*order).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), *SERIES, "cases"))


TOP_SERIES_SQL = MONTHLY_SQL + """
SELECT row_number() OVER (ORDER BY sum(cases) DESC, district, crime_group)::INT AS rank,
       district, crime_group, sum(cases)::BIGINT AS cases
FROM monthly GROUP BY district, crime_group ORDER BY rank LIMIT 15
"""


def _fitted(spark: SparkSession, base: str) -> DataFrame:
    return cut_lineage(fc.fitted_models(_series(spark, base)))


def _model_scores(fitted: DataFrame, model: str) -> DataFrame:
    h = fitted.where((F.col("kind") == "holdout") & (F.col("model") == model))
    s = fc.scores(h, "model")
    return s.select(*SERIES, "model", "mae", "rmse", "mape_pct")


def holt_winters_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Holt-Winters holdout scores per eligible series."""
    return _model_scores(_fitted(spark, base), "HoltWinters")


def sarima_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """SARIMA(1,1,1)(1,1,0,12) holdout scores per eligible series."""
    return _model_scores(_fitted(spark, base), "SARIMA")


def boosted_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Boosted-trees one-step holdout scores per eligible series."""
    return _model_scores(_fitted(spark, base), "BoostedTrees")


MODEL_ORDER = {"SARIMA": 1, "HoltWinters": 2, "BoostedTrees": 3}


def model_benchmark_and_forecast(spark: SparkSession, base: str):
    """(benchmark with the winner flagged, trend forecast per series)."""
    series = cut_lineage(_series(spark, base))
    fitted = cut_lineage(fc.fitted_models(series))
    naive = fc.scores(fc.naive_holdout(series)).withColumn("model", F.lit("Naive"))
    smart = fc.scores(fitted.where(F.col("kind") == "holdout"), "model")
    bench = naive.unionByName(smart)
    naive_mae = naive.select(*SERIES, F.col("mae_raw").alias("naive_mae"))
    order = F.create_map(*[F.lit(x) for kv in MODEL_ORDER.items() for x in kv])
    best = (smart.join(naive_mae, on=SERIES)
            .where(F.col("mae_raw") < F.col("naive_mae"))
            .groupBy(*SERIES).agg(F.min_by("model", F.struct(
                F.col("mae_raw"), F.element_at(order, F.col("model")))).alias("best_model")))
    nxt = naive.select(*SERIES).join(best, on=SERIES, how="left").withColumn(
        "best_model", F.coalesce(F.col("best_model"), F.lit("Naive")))
    naive_next = fc.naive_next(series)
    fitted_next = fitted.where(F.col("kind") == "next").select(
        *SERIES, F.col("model").alias("best_model"), F.col("predicted").alias("fitted_next"))
    f = (nxt.join(naive_next, on=SERIES)
         .join(fitted_next, on=[*SERIES, "best_model"], how="left"))
    forecast = F.when(F.col("best_model") == "Naive", F.col("forecast_raw")).otherwise(
        F.col("fitted_next"))
    trend, flag = fc.trend_columns(forecast, F.col("last6_raw"))
    out = f.select(*SERIES, "best_model",
                   F.bround(F.greatest(F.lit(0.0), forecast), 1).alias("next_month_forecast"),
                   F.bround("last6_raw", 1).alias("last6_avg"),
                   trend.alias("trend_direction"), flag.alias("review_flag"))
    flagged = bench.join(nxt, on=SERIES).select(
        *SERIES, "model", "mae", "rmse", "mape_pct",
        (F.col("model") == F.col("best_model")).alias("is_selected_model"))
    return flagged, out


def forecast_model_selection(spark: SparkSession, base: str) -> DataFrame:
    """Per series: the winning model (must beat naive strictly) and its next-month forecast."""
    return model_benchmark_and_forecast(spark, base)[1]


def trend_forecast_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Full trend job: monthly table, model benchmark and forecast; writes when given a folder."""
    bench, forecast = model_benchmark_and_forecast(spark, base)
    if out_dir:
        root = out_dir.rstrip("/")
        crime_monthly(spark, base).write.mode("errorifexists").parquet(f"{root}/fact_crime_monthly")
        bench.write.mode("errorifexists").parquet(f"{root}/trend_model_benchmark")
        forecast.write.mode("errorifexists").parquet(f"{root}/trend_forecast")
        return spark.read.parquet(f"{root}/trend_forecast")
    return forecast


def forecast_scorecard(spark: SparkSession, base: str, district: str = "Varunapura City",
                       crime_group: str = "THEFT") -> DataFrame:
    """The models of one series by holdout MAE, with the selected one flagged."""
    bench, _ = model_benchmark_and_forecast(spark, base)
    s = bench.where((F.col("district") == district) & (F.col("crime_group") == crime_group))
    return s.orderBy("mae", "model").select("model", "mae", "rmse", "mape_pct",
                                            F.col("is_selected_model").alias("is_winner"))


def forecast_api(spark: SparkSession, base: str, district: str = "Varunapura City",
                 crime_group: str = "THEFT") -> DataFrame:
    """Next-month forecast of one series with an interval: margin 0.15*|p - avg6| + 20."""
    _, f = model_benchmark_and_forecast(spark, base)
    s = f.where((F.col("district") == district) & (F.col("crime_group") == crime_group))
    margin = F.lit(0.15) * F.abs(F.col("next_month_forecast") - F.col("last6_avg")) + F.lit(20.0)
    return s.select(*SERIES, "best_model", "next_month_forecast",
                    F.greatest(F.lit(0.0), F.col("next_month_forecast") - margin).alias("lower"),
                    (F.col("next_month_forecast") + margin).alias("upper"),
                    "last6_avg", "trend_direction", "review_flag")


def model_wins(spark: SparkSession, base: str) -> DataFrame:
    """How many series each model won."""
    _, f = model_benchmark_and_forecast(spark, base)
    return f.groupBy("best_model").agg(F.count(F.lit(1)).alias("series"))

"""Staging of raw reports and the data-quality reports around it.

``stage_fir_records`` keys every case, derives its registration date and fills
missing coordinates from the district centroid plus a bounded scatter; the
other queries report what the raw file looked like before that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.dates import invalid_date_reason, registered_date
from beatline.functions.draws import uniform
from beatline.functions.geo import STATE_LAT, STATE_LON, jitter_radius_deg
from beatline.operators.cases import distinct_reports, reports, unit_home
from beatline.operators.ids import sequential_ids
from beatline.plans.sql_base import CASE_BASE_SQL
from beatline.sources.sinks import publish
from beatline.sources.tables import read_table


def district_jitter_radius(spark: SparkSession, base: str) -> DataFrame:
    """Per-district scatter radius (degrees) used when filling coordinates."""
    geo = read_table(spark, base, "district_geo")
    return geo.select("district_name", jitter_radius_deg(F.col("area_km2")).alias("radius_deg"))


DISTRICT_JITTER_RADIUS_SQL = """
SELECT district_name, least(greatest(0.35 * sqrt(area_km2 / pi()) / 111, 0.01), 0.08) AS radius_deg
FROM district_geo
"""


def fill_coordinates(c: DataFrame, geo: DataFrame, seed: int = 42) -> DataFrame:
    """Fill cases lacking a coordinate from their district centroid.

    ``c`` needs fir_id, report_district, latitude, longitude.  Both flags are
    set when either coordinate is missing; a flagged case of a known district
    gets centroid + u*r, v*r with u, v uniform in [-1, 1] drawn from the hash
    of its fir_id (so a retried task draws the same values).
    """
    radius = geo.select(F.col("district_name").alias("report_district"),
                        F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"),
                        jitter_radius_deg(F.col("area_km2")).alias("r"))
    flagged = F.col("latitude").isNull() | F.col("longitude").isNull()
    u = uniform("fir_id", salt="fill_lat", seed=seed) * 2 - 1
    v = uniform("fir_id", salt="fill_lon", seed=seed) * 2 - 1
    joined = c.join(radius, on="report_district", how="left")
    fill = F.col("lat_imputed") & F.col("c_lat").isNotNull()
    return (joined
            .withColumn("lat_imputed", flagged)
            .withColumn("long_imputed", F.col("lat_imputed"))
            .select(*[c for c in joined.columns if c not in ("latitude", "longitude")],
                    "lat_imputed", "long_imputed",
                    F.when(fill, F.col("c_lat") + u * F.col("r"))
                    .otherwise(F.col("latitude")).alias("latitude"),
                    F.when(fill, F.col("c_lon") + v * F.col("r"))
                    .otherwise(F.col("longitude")).alias("longitude"))
            .drop("c_lat", "c_lon", "r"))


def stage_fir_records(spark: SparkSession, base: str, seed: int = 42,
                      out_dir: str | None = None) -> DataFrame:
    """Staged cases: dense case_id, registration date, filled coordinates, flags.

    With ``out_dir`` the staged table, the flag table (case_id, lat_imputed)
    and the imputation, unmapped-district and invalid-date reports are written.
    """
    fir = reports(spark, base)
    c = distinct_reports(fir).select(
        "fir_id", F.trim("district_name").alias("report_district"),
        registered_date(F.col("fir_year"), F.col("fir_month"), F.col("fir_day"))
        .alias("registered_date"), "latitude", "longitude")
    filled = fill_coordinates(c, read_table(spark, base, "district_geo"), seed)
    keyed = sequential_ids(filled, ["fir_id"], "case_id")
    staged = keyed.select("case_id", "fir_id", F.col("report_district").alias("district_name"),
                          "registered_date", "latitude", "longitude", "lat_imputed",
                          "long_imputed")
    if out_dir:
        staged = publish(staged, out_dir, "staged_cases")
        publish(imputation_flags(staged), out_dir, "geo_imputation_flag")
        publish(imputation_report(spark, base), out_dir, "imputation_report")
        publish(unmapped_districts(spark, base), out_dir, "unmapped_districts")
        publish(invalid_date_report(spark, base), out_dir, "invalid_date_report")
    return staged


def imputation_flags(staged: DataFrame) -> DataFrame:
    """The side table of flags, (case_id, lat_imputed)."""
    return staged.select("case_id", "lat_imputed")


def imputation_report(spark: SparkSession, base: str) -> DataFrame:
    """Cases, cases lacking a coordinate, those lacking exactly one, and the share."""
    c = distinct_reports(reports(spark, base))
    lat_null, lon_null = F.col("latitude").isNull(), F.col("longitude").isNull()
    agg = c.agg(F.count(F.lit(1)).alias("cases"),
                F.count_if(lat_null | lon_null).alias("missing"),
                F.count_if(lat_null != lon_null).alias("only_one_missing"))
    return agg.withColumn("share", F.coalesce(F.try_divide(F.col("missing").cast("double"),
                                                           F.col("cases")), F.lit(0.0)))


IMPUTATION_REPORT_SQL = CASE_BASE_SQL + """
SELECT count(*) AS cases,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
       count(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL)) AS only_one_missing,
       coalesce(missing / nullif(count(*), 0), 0.0) AS share
FROM c
"""


def unmapped_districts(spark: SparkSession, base: str) -> DataFrame:
    """Districts of cases needing a fill that have no centroid, with case counts."""
    c = distinct_reports(reports(spark, base)).where(
        F.col("latitude").isNull() | F.col("longitude").isNull())
    names = read_table(spark, base, "district_geo").select("district_name")
    c = c.select(F.trim("district_name").alias("district_name"))
    missing = c.join(names, on="district_name", how="left_anti")
    return missing.groupBy("district_name").agg(F.count(F.lit(1)).alias("cases"))


UNMAPPED_DISTRICTS_SQL = CASE_BASE_SQL + """
SELECT report_district AS district_name, count(*) AS cases FROM c
WHERE (latitude IS NULL OR longitude IS NULL)
  AND (report_district IS NULL OR report_district NOT IN (SELECT district_name FROM district_geo))
GROUP BY 1
"""


def invalid_date_report(spark: SparkSession, base: str) -> DataFrame:
    """Cases whose registration date cannot be formed, by reason."""
    c = distinct_reports(reports(spark, base))
    reason = invalid_date_reason(F.col("fir_year"), F.col("fir_month"), F.col("fir_day"))
    return (c.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("cases")))


INVALID_DATE_REPORT_SQL = CASE_BASE_SQL + """
SELECT CASE WHEN fir_year IS NULL OR fir_month IS NULL OR fir_day IS NULL THEN 'null_part'
            WHEN fir_month < 1 OR fir_month > 12 THEN 'bad_month'
            ELSE 'bad_day' END AS reason, count(*) AS cases
FROM c WHERE registered_date IS NULL GROUP BY 1
"""


def coordinate_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per reported district: missing, half missing, zero, out-of-box and usable."""
    c = distinct_reports(reports(spark, base))
    lat, lon = F.col("latitude"), F.col("longitude")
    both = lat.isNotNull() & lon.isNotNull()
    zero = both & (lat == 0) & (lon == 0)
    inside = lat.between(*STATE_LAT) & lon.between(*STATE_LON)
    return c.groupBy(F.trim("district_name").alias("district_name")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(lat.isNull() & lon.isNull()).alias("missing_both"),
        F.count_if(lat.isNull() != lon.isNull()).alias("missing_one"),
        F.count_if(zero).alias("zero"),
        F.count_if(both & ~zero & ~inside).alias("out_of_box"),
        F.count_if(both & inside).alias("usable"))


COORDINATE_QUALITY_REPORT_SQL = CASE_BASE_SQL + """
SELECT report_district AS district_name, count(*) AS cases,
  count(*) FILTER (WHERE latitude IS NULL AND longitude IS NULL) AS missing_both,
  count(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL)) AS missing_one,
  count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                   AND NOT (latitude = 0 AND longitude = 0)
                   AND NOT (latitude BETWEEN 11 AND 19 AND longitude BETWEEN 73 AND 79)) AS out_of_box,
  count(*) FILTER (WHERE latitude BETWEEN 11 AND 19 AND longitude BETWEEN 73 AND 79) AS usable
FROM c GROUP BY 1
"""


def dq_repeated_reports(spark: SparkSession, base: str) -> DataFrame:
    """Record numbers delivered more than once, and whether the copies agree.

    Identical copies collapse in a first, map-side-combined aggregation over
    all columns; the second aggregation counts distinct versions per fir_id.
    """
    fir = reports(spark, base)
    versions = fir.groupBy(*fir.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("fir_id").agg(F.sum("n").cast("long").alias("deliveries"),
                                            F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("deliveries") > 1).select(
        "fir_id", "deliveries", (F.col("versions") == 1).alias("identical"))


DQ_REPEATED_REPORTS_SQL = """
SELECT fir_id, sum(n)::BIGINT AS deliveries, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM fir_records GROUP BY ALL) GROUP BY fir_id
HAVING sum(n) > 1
"""

CHECK_NAMES = ["no_district", "no_crime_head", "no_status", "unit_district_differs",
               "arrests_exceed_accused"]


def _blank(col):
    return F.trim(col).isNull() | (F.trim(col) == "")


def dq_case_references(spark: SparkSession, base: str) -> DataFrame:
    """Cases failing each reference check; all five checks always reported."""
    fir = reports(spark, base)
    c = distinct_reports(fir).join(unit_home(fir), on="unit_id", how="left")
    counts = c.agg(
        F.count_if(_blank(F.col("district_name"))).alias("no_district"),
        F.count_if(_blank(F.col("crime_group_name"))).alias("no_crime_head"),
        F.count_if(_blank(F.col("fir_stage"))).alias("no_status"),
        F.count_if(~F.trim("district_name").eqNullSafe(F.col("home_district")))
        .alias("unit_district_differs"),
        F.count_if(F.col("arrested_count") > F.col("accused_count"))
        .alias("arrests_exceed_accused"))
    pairs = ", ".join(f"'{n}', {n}" for n in CHECK_NAMES)
    return counts.select(F.expr(f"stack({len(CHECK_NAMES)}, {pairs}) AS (check_name, failing)"))


DQ_CASE_REFERENCES_SQL = CASE_BASE_SQL + """
SELECT * FROM (
  SELECT count(*) FILTER (WHERE report_district IS NULL OR report_district = '') AS no_district,
         count(*) FILTER (WHERE crime_group_name IS NULL OR crime_group_name = '') AS no_crime_head,
         count(*) FILTER (WHERE case_status_name IS NULL OR case_status_name = '') AS no_status,
         count(*) FILTER (WHERE report_district IS DISTINCT FROM district_name) AS unit_district_differs,
         count(*) FILTER (WHERE arrested_count > accused_count) AS arrests_exceed_accused
  FROM c) UNPIVOT (failing FOR check_name IN (no_district, no_crime_head, no_status,
                                               unit_district_differs, arrests_exceed_accused))
"""


def dq_case_sensitivity_trap(spark: SparkSession, base: str, word: str = "theft") -> DataFrame:
    """Cases found by case-sensitive versus case-insensitive crime-name matching."""
    c = distinct_reports(reports(spark, base))
    g = F.col("crime_group_name")
    return c.agg(F.count_if(g.contains(word)).alias("naive"),
                 F.count_if(F.lower(g).contains(word.lower())).alias("insensitive"))


DQ_CASE_SENSITIVITY_TRAP_SQL = CASE_BASE_SQL + """
SELECT count(*) FILTER (WHERE crime_group_name LIKE '%theft%') AS naive,
       count(*) FILTER (WHERE lower(crime_group_name) LIKE '%theft%') AS insensitive
FROM c
"""



def district_name_matches(spark: SparkSession, base: str) -> DataFrame:
    """Map every reported district spelling to a known district name.

    First a case-insensitive exact match; failing that, a match after removing
    a trailing ' city' or ' dist' from both sides.  Both are equi-joins on a
    normalised key against the small district table.
    """
    names = (reports(spark, base).select(F.trim("district_name").alias("reported"))
             .where(F.col("reported").isNotNull()).distinct())
    geo = read_table(spark, base, "district_geo").select("district_name")

    def stem(col):
        return F.regexp_replace(F.lower(col), r" (city|dist)$", "")

    exact = geo.select(F.lower("district_name").alias("k"), F.col("district_name").alias("exact"))
    loose = (geo.select(stem(F.col("district_name")).alias("s"), "district_name")
             .groupBy("s").agg(F.min("district_name").alias("loose")))
    j = (names.join(exact, F.lower("reported") == F.col("k"), "left")
         .join(loose, stem(F.col("reported")) == F.col("s"), "left"))
    return j.select("reported", F.coalesce("exact", "loose").alias("district_name"),
                    F.when(F.col("exact").isNotNull(), "exact")
                    .when(F.col("loose").isNotNull(), "stem").alias("matched_by"))


DISTRICT_NAME_MATCHES_SQL = r"""
WITH n AS (SELECT DISTINCT trim(district_name) AS reported FROM fir_records
           WHERE district_name IS NOT NULL),
l AS (SELECT regexp_replace(lower(district_name), ' (city|dist)$', '') AS s,
             min(district_name) AS loose FROM district_geo GROUP BY 1)
SELECT n.reported, coalesce(e.district_name, l.loose) AS district_name,
       CASE WHEN e.district_name IS NOT NULL THEN 'exact'
            WHEN l.loose IS NOT NULL THEN 'stem' END AS matched_by
FROM n LEFT JOIN district_geo e ON lower(n.reported) = lower(e.district_name)
LEFT JOIN l ON regexp_replace(lower(n.reported), ' (city|dist)$', '') = l.s
"""

"""Dashboard and read-API queries over the case frame.

Each function takes ``(spark, base, **filters)``, reads the raw reports from
``base`` and returns a DataFrame.  Filters left as ``None`` filter nothing.
All work is partial-aggregated ``groupBy`` on a deduplicated case frame; the
one-row outputs are global aggregates, never a collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.codes import (chargesheet_type, crime_category, is_property_crime,
                                      severity_by_position, zone_name)
from beatline.functions.geo import MAP_LAT, MAP_LON, in_box
from beatline.operators.cases import cases
from beatline.operators.frames import side_by_side
from beatline.plans.sql_base import CASE_BASE_SQL, GEO_GROUPS_SQL

GEO_KEYS = ["district_name", "unit_name", "crime_group_name", "crime_year", "gravity"]


def _volume_filter(c: DataFrame, district=None, unit=None, gravity=None, year=None,
                   crime_group=None) -> DataFrame:
    if district is not None:
        c = c.where(F.col("district_name") == district)
    if unit is not None:
        c = c.where(F.col("unit_name") == unit)
    if gravity is not None:
        c = c.where(F.col("gravity") == gravity)
    if year is not None:
        c = c.where(F.col("crime_year") == int(year))
    if crime_group is not None:
        c = c.where(F.lower("crime_group_name").contains(str(crime_group).lower()))
    return c


def crime_volume_totals(spark: SparkSession, base: str, district=None, unit=None,
                        gravity=None, year=None, crime_group=None) -> DataFrame:
    """Total, heinous and non-heinous cases under optional filters."""
    c = _volume_filter(cases(spark, base), district, unit, gravity, year, crime_group)
    return c.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("gravity") == "Heinous").alias("heinous"),
        F.count_if(F.col("gravity") != "Heinous").alias("non_heinous"))


CRIME_VOLUME_TOTALS_SQL = CASE_BASE_SQL + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE gravity = 'Heinous') AS heinous,
       count(*) FILTER (WHERE gravity <> 'Heinous') AS non_heinous
FROM c
"""


def crime_volume_breakdown(spark: SparkSession, base: str, district=None, unit=None,
                           gravity=None, year=None, crime_group=None, k: int = 20) -> DataFrame:
    """Top ``k`` crime groups by cases under the volume filters."""
    c = _volume_filter(cases(spark, base), district, unit, gravity, year, crime_group)
    g = c.groupBy("crime_group_name").agg(F.count(F.lit(1)).alias("cases"))
    w = Window.orderBy(F.desc("cases"), F.asc_nulls_last("crime_group_name"))
    return (g.orderBy(F.desc("cases"), F.asc_nulls_last("crime_group_name")).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), "crime_group_name", "cases"))


CRIME_VOLUME_BREAKDOWN_SQL = CASE_BASE_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, crime_group_name ASC NULLS LAST)::INT AS rank,
       crime_group_name, count(*) AS cases
FROM c GROUP BY crime_group_name
ORDER BY rank LIMIT 20
"""


def chargesheet_rates(spark: SparkSession, base: str, year=None) -> DataFrame:
    """Chargesheet rate per district (optionally one year), highest first."""
    c = cases(spark, base)
    if year is not None:
        c = c.where(F.col("crime_year") == int(year))
    g = c.groupBy("district_name").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.sum("chargesheeted").cast("long").alias("total_chargesheeted"))
    rate = F.round(F.lit(100.0) * F.col("total_chargesheeted").cast("double")
                   / F.nullif(F.col("total_cases").cast("double"), F.lit(0.0)), 2)
    g = g.withColumn("rate_pct", rate)
    w = Window.orderBy(F.desc_nulls_last("rate_pct"), F.asc_nulls_last("district_name"))
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


CHARGESHEET_RATES_SQL = CASE_BASE_SQL + """
SELECT district_name, count(*) AS total_cases, sum(chargesheeted)::BIGINT AS total_chargesheeted,
       round(100.0 * sum(chargesheeted) / nullif(count(*), 0), 2) AS rate_pct,
       row_number() OVER (ORDER BY round(100.0 * sum(chargesheeted) / nullif(count(*), 0), 2)
                          DESC NULLS LAST, district_name ASC NULLS LAST)::INT AS rank
FROM c GROUP BY district_name
"""


def top_district_by_year(spark: SparkSession, base: str, year: int = 2023) -> DataFrame:
    """The district with most cases in ``year`` (ties to the smaller name)."""
    c = cases(spark, base).where(F.col("crime_year") == int(year))
    g = c.groupBy("district_name").agg(F.count(F.lit(1)).alias("cases"))
    return g.orderBy(F.desc("cases"), F.asc_nulls_last("district_name")).limit(1)


TOP_DISTRICT_BY_YEAR_SQL = CASE_BASE_SQL + """
SELECT district_name, count(*) AS cases FROM c WHERE crime_year = 2023
GROUP BY district_name ORDER BY cases DESC, district_name ASC NULLS LAST LIMIT 1
"""


def station_chargesheet_rank(spark: SparkSession, base: str) -> DataFrame:
    """Chargesheet rate per zone (district without suffixes), ranked."""
    c = cases(spark, base).withColumn("zone", zone_name(F.col("district_name")))
    g = c.groupBy("zone").agg(F.count(F.lit(1)).alias("cases"),
                              F.sum("chargesheeted").cast("long").alias("chargesheeted"))
    g = g.withColumn("rate_pct", F.round(F.lit(100.0) * F.col("chargesheeted")
                                         / F.col("cases").cast("double"), 2))
    w = Window.orderBy(F.desc_nulls_last("rate_pct"), F.asc_nulls_last("zone"))
    return g.withColumn("position", F.row_number().over(w).cast("int"))


def _zone_sql(col: str) -> str:
    out = col
    for s in [" PS", " Police Station", " City", " Dist"]:
        out = (f"CASE WHEN strpos({out}, '{s}') > 0 THEN "
               f"substr({out}, 1, strpos({out}, '{s}') - 1) || "
               f"substr({out}, strpos({out}, '{s}') + {len(s)}) ELSE {out} END")
    return out


STATION_CHARGESHEET_RANK_SQL = CASE_BASE_SQL + f"""
, z AS (SELECT {_zone_sql('district_name')} AS zone, chargesheeted FROM c)
SELECT zone, count(*) AS cases, sum(chargesheeted)::BIGINT AS chargesheeted,
       round(100.0 * sum(chargesheeted) / count(*), 2) AS rate_pct,
       row_number() OVER (ORDER BY round(100.0 * sum(chargesheeted) / count(*), 2) DESC NULLS LAST,
                          zone ASC NULLS LAST)::INT AS position
FROM z GROUP BY zone
"""


def crime_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cases per (reported district, map category)."""
    c = cases(spark, base)
    return (c.groupBy(F.col("report_district").alias("district_name"),
                      crime_category(F.col("crime_group_name")).alias("category"))
            .agg(F.count(F.lit(1)).alias("cases")))


CRIME_CATEGORY_COUNTS_SQL = CASE_BASE_SQL + """
SELECT report_district AS district_name,
  CASE WHEN upper(crime_group_name) LIKE '%THEFT%' THEN 'THEFT'
       WHEN upper(crime_group_name) LIKE '%BURGLARY%' THEN 'BURGLARY'
       WHEN regexp_matches(upper(crime_group_name), 'ROBBERY|DACOITY|MURDER|HOMICIDE|HEINOUS|RIOTS')
         THEN 'VIOLENT'
       WHEN regexp_matches(upper(crime_group_name), 'CYBER|CHEATING|FRAUD') THEN 'CYBER'
       WHEN regexp_matches(upper(crime_group_name), 'NARCOTICS|DRUG|EXCISE') THEN 'NARCOTICS'
       ELSE 'OTHER' END AS category,
  count(*) AS cases
FROM c GROUP BY ALL
"""


def property_crime_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of property and organised crime cases per reported district."""
    c = cases(spark, base)
    g = c.groupBy(F.col("report_district").alias("district_name")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(is_property_crime(F.col("crime_group_name"))).alias("property_cases"))
    return g.withColumn("share", F.col("property_cases") / F.col("cases"))


PROPERTY_CRIME_SHARE_SQL = CASE_BASE_SQL + """
SELECT report_district AS district_name, count(*) AS cases,
  count(*) FILTER (WHERE regexp_matches(upper(crime_group_name),
    'THEFT|ROBBERY|DACOITY|BURGLARY|CHEATING|CRIMINAL BREACH OF TRUST|CRIMINAL MISAPPROPRIATION|RECEIVING OF STOLEN PROPERTY|COUNTERFEITING|FORGERY|CRIMINAL CONSPIRACY|NARCOTIC DRUGS|DOCUMENTS & PROPERTY MARKS|ARMS ACT'))
    AS property_cases,
  property_cases / count(*) AS share
FROM c GROUP BY ALL
"""


def stage_code_counts(spark: SparkSession, base: str) -> DataFrame:
    """Chargesheet type code per stage over cases with chargesheeted accused."""
    c = cases(spark, base).where(F.col("chargesheeted_count") > 0)
    return (c.groupBy(chargesheet_type(F.col("raw_stage")).alias("cstype"))
            .agg(F.count(F.lit(1)).alias("cases")))


STAGE_CODE_COUNTS_SQL = CASE_BASE_SQL + """
SELECT CASE WHEN upper(raw_stage) LIKE '%FALSE CASE%' THEN 'B'
            WHEN regexp_matches(upper(raw_stage), 'UNDETECTED|UN TRACED|UNTRACED') THEN 'C'
            ELSE 'A' END AS cstype, count(*) AS cases
FROM c WHERE chargesheeted_count > 0 GROUP BY ALL
"""


def _geo_groups(spark: SparkSession, base: str) -> DataFrame:
    c = cases(spark, base).where(F.col("has_coords"))
    return c.groupBy(*GEO_KEYS).agg(F.count(F.lit(1)).alias("n"),
                                    F.avg("latitude").alias("avg_latitude"),
                                    F.avg("longitude").alias("avg_longitude"))


def hotspots_by_unit(spark: SparkSession, base: str, district: str = "Varunapura City",
                     min_cases: int = 5, k: int = 50) -> DataFrame:
    """Busiest real-coordinate geo groups of one district."""
    g = _geo_groups(spark, base).where((F.col("district_name") == district)
                                       & (F.col("n") >= min_cases))
    order = [F.desc("n"), F.asc_nulls_last("unit_name"), F.asc_nulls_last("crime_group_name"),
             F.asc_nulls_last("crime_year"), F.asc_nulls_last("gravity")]
    w = Window.orderBy(*order)
    return (g.orderBy(*order).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), "unit_name",
                    "crime_group_name", "crime_year", "gravity", "n", "avg_latitude",
                    "avg_longitude"))


HOTSPOTS_BY_UNIT_SQL = GEO_GROUPS_SQL + """
SELECT row_number() OVER (ORDER BY n DESC, unit_name ASC NULLS LAST, crime_group_name ASC NULLS LAST,
         crime_year ASC NULLS LAST, gravity ASC NULLS LAST)::INT AS rank,
       unit_name, crime_group_name, crime_year, gravity, n, lat AS avg_latitude, lon AS avg_longitude
FROM geo WHERE district_name = 'Varunapura City' AND n >= 5
ORDER BY rank LIMIT 50
"""


def kpi_hotspots(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five busiest real-coordinate units statewide with position labels."""
    c = cases(spark, base).where(F.col("has_coords"))
    g = c.groupBy("district_name", "unit_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"))
    order = [F.desc("n"), F.asc_nulls_last("district_name"), F.asc_nulls_last("unit_name")]
    w = Window.orderBy(*order)
    top = g.orderBy(*order).limit(k).withColumn("position", F.row_number().over(w).cast("int"))
    return top.select("position", "district_name", "unit_name", "n", "latitude", "longitude",
                      severity_by_position(F.col("position")).alias("severity"))


KPI_HOTSPOTS_SQL = CASE_BASE_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, district_name ASC NULLS LAST,
         unit_name ASC NULLS LAST)::INT AS position,
       district_name, unit_name, count(*) AS n, avg(latitude) AS latitude, avg(longitude) AS longitude,
       ['critical', 'high', 'high', 'medium', 'low'][position] AS severity
FROM c WHERE has_coords GROUP BY district_name, unit_name ORDER BY position LIMIT 5
"""


def map_points(spark: SparkSession, base: str, district=None, crime_group=None,
               limit: int = 2500) -> DataFrame:
    """Map markers: in-box geo groups merged per (district, unit, crime group)."""
    limit = min(int(limit), 5000)
    g = _geo_groups(spark, base).where(in_box(F.col("avg_latitude"), F.col("avg_longitude"),
                                              MAP_LAT, MAP_LON))
    if district is not None:
        g = g.where(F.col("district_name") == district)
    if crime_group is not None:
        g = g.where(F.col("crime_group_name") == crime_group)
    m = g.groupBy("district_name", "unit_name", "crime_group_name").agg(
        F.sum("n").cast("long").alias("cases"), F.avg("avg_latitude").alias("latitude"),
        F.avg("avg_longitude").alias("longitude"))
    return m.orderBy(F.desc("cases"), F.asc_nulls_last("district_name"),
                     F.asc_nulls_last("unit_name"), F.asc_nulls_last("crime_group_name")
                     ).limit(limit)


MAP_POINTS_SQL = GEO_GROUPS_SQL + """
SELECT district_name, unit_name, crime_group_name, sum(n)::BIGINT AS cases,
       avg(lat) AS latitude, avg(lon) AS longitude
FROM geo WHERE lat BETWEEN 11.5 AND 18.6 AND lon BETWEEN 74.0 AND 78.6
GROUP BY ALL
ORDER BY cases DESC, district_name ASC NULLS LAST, unit_name ASC NULLS LAST,
         crime_group_name ASC NULLS LAST
LIMIT 2500
"""


def crime_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Top ten crime groups with their share of the top-twenty total."""
    c = cases(spark, base).where(F.col("crime_group_name").isNotNull())
    g = c.groupBy("crime_group_name").agg(F.count(F.lit(1)).alias("cases"))
    order = [F.desc("cases"), F.asc("crime_group_name")]
    top20 = g.orderBy(*order).limit(20)
    w = Window.orderBy(*order)
    total = Window.partitionBy()
    ranked = top20.select(F.row_number().over(w).cast("int").alias("rank"), "crime_group_name",
                          "cases", F.sum("cases").over(total).alias("total20"))
    return ranked.where(F.col("rank") <= 10).select(
        "rank", "crime_group_name", "cases",
        F.bround(F.lit(100.0) * F.col("cases") / F.col("total20"), 1).alias("pct"))


CRIME_PATTERNS_SQL = CASE_BASE_SQL + """
, g AS (SELECT crime_group_name, count(*) AS cases FROM c WHERE crime_group_name IS NOT NULL
        GROUP BY 1 ORDER BY cases DESC, crime_group_name LIMIT 20),
r AS (SELECT row_number() OVER (ORDER BY cases DESC, crime_group_name)::INT AS rank,
             crime_group_name, cases, sum(cases) OVER () AS total20 FROM g)
SELECT rank, crime_group_name, cases, round_even(100.0 * cases / total20, 1) AS pct
FROM r WHERE rank <= 10
"""


def zone_risk(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Risk cards of the busiest real-coordinate zones (fixed arithmetic labels)."""
    c = cases(spark, base).where(F.col("has_coords"))
    zone = F.col("unit_name")
    for s in [" PS", " Police Station", " City", " Dist"]:
        zone = F.replace(zone, F.lit(s), F.lit(""))
    g = c.groupBy(zone.alias("zone")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc_nulls_last("zone")]
    w = Window.orderBy(*order)
    top = g.orderBy(*order).limit(k).withColumn("position",
                                                 (F.row_number().over(w) - 1).cast("int"))
    return top.select(
        "position", "zone", "n",
        F.least(F.lit(99), F.floor(F.lit(50) + F.col("n") / 10)).cast("int").alias("score"),
        (F.pmod(F.col("position"), F.lit(10)) - 3).cast("int").alias("trend"),
        F.greatest(F.lit(70), F.lit(95) - 3 * F.col("position")).cast("int").alias("confidence"))


ZONE_RISK_SQL = CASE_BASE_SQL + """
, z AS (SELECT replace(replace(replace(replace(unit_name, ' PS', ''), ' Police Station', ''),
                        ' City', ''), ' Dist', '') AS zone, count(*) AS n
        FROM c WHERE has_coords GROUP BY 1 ORDER BY n DESC, zone ASC NULLS LAST LIMIT 8),
r AS (SELECT (row_number() OVER (ORDER BY n DESC, zone ASC NULLS LAST) - 1)::INT AS position,
             zone, n FROM z)
SELECT position, zone, n, least(99, floor(50 + n / 10))::INT AS score,
       ((position % 10) - 3)::INT AS trend, greatest(70, 95 - 3 * position)::INT AS confidence
FROM r
"""


def low_confidence_groups(spark: SparkSession, base: str, min_n: int = 5) -> DataFrame:
    """Number of geo groups, those under ``min_n`` cases, and all five-key groups."""
    c = cases(spark, base)
    geo = c.where(F.col("has_coords")).groupBy(*GEO_KEYS).agg(F.count(F.lit(1)).alias("n"))
    a = geo.agg(F.count(F.lit(1)).alias("groups"),
                F.count_if(F.col("n") < min_n).alias("low_confidence"))
    b = c.select(*GEO_KEYS).distinct().agg(F.count(F.lit(1)).alias("all_groups"))
    return side_by_side(a, b)


LOW_CONFIDENCE_GROUPS_SQL = GEO_GROUPS_SQL + """
SELECT (SELECT count(*) FROM geo) AS groups,
       (SELECT count(*) FROM geo WHERE n < 5) AS low_confidence,
       (SELECT count(*) FROM (SELECT DISTINCT district_name, unit_name, crime_group_name,
                                     crime_year, gravity FROM c)) AS all_groups
"""


def map_severity(gravity, n):
    """critical for heinous groups or 50+ cases, high 20+, medium 5+, else low."""
    return (F.when((gravity == "Heinous") | (n >= 50), "critical").when(n >= 20, "high")
            .when(n >= 5, "medium").otherwise("low"))


def map_markers(spark: SparkSession, base: str, district=None, crime_group=None,
                category: str = "ALL", limit: int = 2500) -> DataFrame:
    """Geo groups inside the map box with map category and severity, largest first."""
    g = _geo_groups(spark, base).where(in_box(F.col("avg_latitude"), F.col("avg_longitude"),
                                              MAP_LAT, MAP_LON))
    if district is not None:
        g = g.where(F.col("district_name") == district)
    if crime_group is not None:
        g = g.where(F.col("crime_group_name") == crime_group)
    g = g.withColumn("category", crime_category(F.col("crime_group_name")))
    if category and category != "ALL":
        g = g.where(F.col("category") == category)
    g = g.withColumn("severity", map_severity(F.col("gravity"), F.col("n")))
    order = [F.desc("n"), *[F.asc_nulls_last(k) for k in GEO_KEYS]]
    return g.orderBy(*order).limit(min(int(limit), 5000))


MAP_MARKERS_SQL = GEO_GROUPS_SQL + """
SELECT district_name, unit_name, crime_group_name, crime_year, gravity, n, lat AS avg_latitude,
       lon AS avg_longitude,
  CASE WHEN upper(crime_group_name) LIKE '%THEFT%' THEN 'THEFT'
       WHEN upper(crime_group_name) LIKE '%BURGLARY%' THEN 'BURGLARY'
       WHEN regexp_matches(upper(crime_group_name), 'ROBBERY|DACOITY|MURDER|HOMICIDE|HEINOUS|RIOTS')
         THEN 'VIOLENT'
       WHEN regexp_matches(upper(crime_group_name), 'CYBER|CHEATING|FRAUD') THEN 'CYBER'
       WHEN regexp_matches(upper(crime_group_name), 'NARCOTICS|DRUG|EXCISE') THEN 'NARCOTICS'
       ELSE 'OTHER' END AS category,
  CASE WHEN gravity = 'Heinous' OR n >= 50 THEN 'critical' WHEN n >= 20 THEN 'high'
       WHEN n >= 5 THEN 'medium' ELSE 'low' END AS severity
FROM geo WHERE lat BETWEEN 11.5 AND 18.6 AND lon BETWEEN 74.0 AND 78.6
ORDER BY n DESC, district_name ASC NULLS LAST, unit_name ASC NULLS LAST,
         crime_group_name ASC NULLS LAST, crime_year ASC NULLS LAST, gravity ASC NULLS LAST
LIMIT 2500
"""

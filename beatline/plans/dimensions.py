"""Dimension tables normalised out of the raw reports.

Ids are 1-based ranks of the trimmed text in binary (byte) order, so a rerun
on the same data gives the same ids.  Dimension inputs are reduced with a
partial aggregation (``distinct``) before the small ordered step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.acts import explode_act_sections, short_name
from beatline.functions.codes import unit_type_id
from beatline.functions.draws import SEED, integer, uniform, weighted_choice
from beatline.operators.cases import distinct_reports, reports, unit_home
from beatline.operators.ids import rank_values, sequential_ids
from beatline.operators.lookups import COURT_TYPES, DESIGNATIONS, RANKS, rank_weights, static_lookups
from beatline.plans.sql_base import CASE_BASE_SQL


def padded_code(prefix: str, n, width: int = 4):
    """prefix || n zero-padded to ``width`` digits (never truncated)."""
    s = F.col(n).cast("string") if isinstance(n, str) else n.cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0")))


def _trimmed_rank(fir: DataFrame, col: str, id_name: str, value_name: str) -> DataFrame:
    vals = fir.select(F.trim(col).alias(value_name))
    return rank_values(vals, value_name, id_name)


def district_ids(fir: DataFrame) -> DataFrame:
    return _trimmed_rank(fir, "district_name", "district_id", "district_name")


def crime_head_ids(fir: DataFrame) -> DataFrame:
    return _trimmed_rank(fir, "crime_group_name", "crime_head_id", "crime_group_name")


def build_district_dim(spark: SparkSession, base: str) -> DataFrame:
    d = district_ids(reports(spark, base))
    return d.select("district_id", "district_name", F.lit(1).alias("state_id"),
                    F.lit(True).alias("active"))


BUILD_DISTRICT_DIM_SQL = """
SELECT row_number() OVER (ORDER BY d)::INT AS district_id, d AS district_name,
       1 AS state_id, true AS active
FROM (SELECT DISTINCT trim(district_name) AS d FROM fir_records WHERE district_name IS NOT NULL)
"""


def build_unit_dim(spark: SparkSession, base: str) -> DataFrame:
    fir = reports(spark, base)
    home = unit_home(fir)
    d = district_ids(fir).withColumnRenamed("district_name", "home_district")
    u = home.join(d, on="home_district", how="left")
    return u.select("unit_id", F.col("home_unit").alias("unit_name"),
                    unit_type_id(F.col("home_unit")).alias("type_id"),
                    F.lit(None).cast("long").alias("parent_unit"), F.lit(1).alias("state_id"),
                    "district_id", F.lit(True).alias("active"))


BUILD_UNIT_DIM_SQL = CASE_BASE_SQL + """
, d AS (SELECT row_number() OVER (ORDER BY n)::INT AS district_id, n
        FROM (SELECT DISTINCT trim(district_name) AS n FROM fir_records WHERE district_name IS NOT NULL))
SELECT f.unit_id, f.home_unit AS unit_name,
  (CASE WHEN upper(f.home_unit) LIKE '%TRAFFIC%' THEN 6
        WHEN upper(f.home_unit) LIKE '%CIRCLE%' THEN 2
        WHEN regexp_matches(upper(f.home_unit), 'COMMISSIONERATE|CCB|CITY') THEN 5
        WHEN regexp_matches(upper(f.home_unit), 'DAR|ARMED RESERVE') THEN 4
        WHEN regexp_matches(upper(f.home_unit), 'CID|ISD|RAILWAY|COASTAL') THEN 7
        WHEN regexp_matches(upper(f.home_unit), 'SUB-DIV|SUBDIVISION') THEN 3
        ELSE 1 END)::INT AS type_id,
  NULL::BIGINT AS parent_unit, 1 AS state_id, d.district_id, true AS active
FROM first_unit f LEFT JOIN d ON d.n = f.home_district
"""


def build_crime_head_dim(spark: SparkSession, base: str) -> DataFrame:
    h = crime_head_ids(reports(spark, base))
    return h.select("crime_head_id", "crime_group_name", F.lit(True).alias("active"))


BUILD_CRIME_HEAD_DIM_SQL = """
SELECT row_number() OVER (ORDER BY g)::INT AS crime_head_id, g AS crime_group_name, true AS active
FROM (SELECT DISTINCT trim(crime_group_name) AS g FROM fir_records WHERE crime_group_name IS NOT NULL)
"""


def build_crime_sub_head_dim(spark: SparkSession, base: str) -> DataFrame:
    fir = reports(spark, base)
    c = distinct_reports(fir).select(F.trim("crime_head_name").alias("sub"),
                                     F.trim("crime_group_name").alias("grp"))
    c = c.where(F.col("sub").isNotNull() & F.col("grp").isNotNull())
    pairs = c.groupBy("sub", "grp").agg(F.count(F.lit(1)).alias("n"))
    parent = pairs.groupBy("sub").agg(
        F.min_by("grp", F.struct(-F.col("n"), F.col("grp"))).alias("grp"))
    heads = crime_head_ids(fir).withColumnRenamed("crime_group_name", "grp")
    sub_ids = parent.select("sub", F.row_number().over(Window.orderBy("sub")).cast("int")
                            .alias("crime_sub_head_id"), "grp")
    seq = Window.partitionBy("grp").orderBy("sub")
    return sub_ids.join(heads, on="grp", how="left").select(
        "crime_sub_head_id", "crime_head_id", F.col("sub").alias("crime_head_name"),
        F.row_number().over(seq).cast("int").alias("seq_id"))


BUILD_CRIME_SUB_HEAD_DIM_SQL = CASE_BASE_SQL + """
, pairs AS (SELECT crime_head_name AS sub, crime_group_name AS grp, count(*) AS n FROM c
            WHERE crime_head_name IS NOT NULL AND crime_group_name IS NOT NULL GROUP BY 1, 2),
parent AS (SELECT sub, grp FROM pairs
           QUALIFY row_number() OVER (PARTITION BY sub ORDER BY n DESC, grp) = 1),
heads AS (SELECT row_number() OVER (ORDER BY g)::INT AS crime_head_id, g
          FROM (SELECT DISTINCT trim(crime_group_name) AS g FROM fir_records
                WHERE crime_group_name IS NOT NULL))
SELECT row_number() OVER (ORDER BY sub)::INT AS crime_sub_head_id, h.crime_head_id,
       sub AS crime_head_name, row_number() OVER (PARTITION BY grp ORDER BY sub)::INT AS seq_id
FROM parent p LEFT JOIN heads h ON h.g = p.grp
"""


def build_case_status_dim(spark: SparkSession, base: str) -> DataFrame:
    return _trimmed_rank(reports(spark, base), "fir_stage", "case_status_id", "case_status_name")


BUILD_CASE_STATUS_DIM_SQL = """
SELECT row_number() OVER (ORDER BY s)::INT AS case_status_id, s AS case_status_name
FROM (SELECT DISTINCT trim(fir_stage) AS s FROM fir_records WHERE fir_stage IS NOT NULL)
"""


def build_gravity_dim(spark: SparkSession, base: str) -> DataFrame:
    return _trimmed_rank(reports(spark, base), "fir_type", "gravity_offence_id", "lookup_value")


BUILD_GRAVITY_DIM_SQL = """
SELECT row_number() OVER (ORDER BY s)::INT AS gravity_offence_id, s AS lookup_value
FROM (SELECT DISTINCT trim(fir_type) AS s FROM fir_records WHERE fir_type IS NOT NULL)
"""


def parse_act_sections(spark: SparkSession, base: str) -> DataFrame:
    """One row per (case, act clause, section) of the act-and-section text."""
    c = distinct_reports(reports(spark, base)).select(
        "fir_id", F.trim("crime_group_name").alias("crime_group_name"), "act_section")
    return explode_act_sections(c)


# Same clause rule in DuckDB: regexp_extract_all with groups 1 and 2.
_ACT_LONG_SQL = """
, clauses AS (
  SELECT fir_id, trim(crime_group_name) AS crime_group_name,
         regexp_extract_all(act_section, '([A-Za-z0-9][A-Za-z0-9,.()\\s]*?)U/s:\\s*([0-9A-Za-z,().]+)\\s*', 1) AS acts,
         regexp_extract_all(act_section, '([A-Za-z0-9][A-Za-z0-9,.()\\s]*?)U/s:\\s*([0-9A-Za-z,().]+)\\s*', 2) AS secs
  FROM raw_cases),
each_clause AS (
  SELECT fir_id, crime_group_name, i,
         rtrim(trim(acts[i]), ',') AS act_name,
         list_filter(list_transform(string_split(secs[i], ','), lambda x: trim(x)), lambda x: length(x) > 0) AS sections
  FROM clauses, range(1, len(acts) + 1) AS t(i)),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY fir_id ORDER BY i)::INT AS act_order
  FROM each_clause WHERE length(act_name) > 0 AND len(sections) > 0),
long_acts AS (
  SELECT fir_id, crime_group_name, act_name, sections[j] AS section_code, act_order,
         j::INT AS section_order
  FROM kept, range(1, len(sections) + 1) AS t(j))
"""

#: Prelude for statements over the rows of ``parse_act_sections``, named ``long_acts``.
ACT_SECTION_ROWS_SQL = CASE_BASE_SQL + _ACT_LONG_SQL

PARSE_ACT_SECTIONS_SQL = ACT_SECTION_ROWS_SQL + """
SELECT fir_id, crime_group_name, act_name, section_code, act_order, section_order FROM long_acts
"""


def _act_codes(long: DataFrame) -> DataFrame:
    acts = rank_values(long.select("act_name"), "act_name", "act_rank")
    return acts.select("act_name", padded_code("ACT", "act_rank").alias("act_code"))


def _all_acts(spark: SparkSession, base: str) -> DataFrame:
    return explode_act_sections(reports(spark, base).select("fir_id", "act_section"))


def build_act_dim(spark: SparkSession, base: str) -> DataFrame:
    codes = _act_codes(_all_acts(spark, base))
    return codes.select("act_code", F.col("act_name").alias("act_description"),
                        short_name(F.col("act_name")).alias("short_name"),
                        F.lit(True).alias("active"))


BUILD_ACT_DIM_SQL = CASE_BASE_SQL + _ACT_LONG_SQL + """
SELECT 'ACT' || lpad(row_number() OVER (ORDER BY act_name)::VARCHAR, 4, '0') AS act_code,
       act_name AS act_description,
       left(string_split(string_split(act_name, ',')[1], ' ')[1], 20) AS short_name,
       true AS active
FROM (SELECT DISTINCT act_name FROM long_acts)
"""


def build_section_dim(spark: SparkSession, base: str) -> DataFrame:
    long = _all_acts(spark, base)
    pairs = long.select("act_name", "section_code").distinct()
    return pairs.join(_act_codes(long), on="act_name").select(
        "act_code", "section_code",
        F.concat(F.lit("Section "), F.col("section_code")).alias("section_description"),
        F.lit(True).alias("active"))


BUILD_SECTION_DIM_SQL = CASE_BASE_SQL + _ACT_LONG_SQL + """
, codes AS (SELECT act_name, 'ACT' || lpad(row_number() OVER (ORDER BY act_name)::VARCHAR, 4, '0') AS act_code
            FROM (SELECT DISTINCT act_name FROM long_acts))
SELECT DISTINCT codes.act_code, section_code, 'Section ' || section_code AS section_description,
       true AS active
FROM long_acts JOIN codes USING (act_name)
"""


def build_head_act_section(spark: SparkSession, base: str) -> DataFrame:
    fir = reports(spark, base)
    long = parse_act_sections(spark, base).where(F.col("crime_group_name").isNotNull())
    heads = crime_head_ids(fir)
    codes = _act_codes(_all_acts(spark, base))
    return (long.join(heads, on="crime_group_name").join(codes, on="act_name")
            .select("crime_head_id", "act_code", "section_code").distinct())


BUILD_HEAD_ACT_SECTION_SQL = CASE_BASE_SQL + _ACT_LONG_SQL + """
, codes AS (SELECT act_name, 'ACT' || lpad(row_number() OVER (ORDER BY act_name)::VARCHAR, 4, '0') AS act_code
            FROM (SELECT DISTINCT act_name FROM long_acts)),
heads AS (SELECT row_number() OVER (ORDER BY g)::INT AS crime_head_id, g
          FROM (SELECT DISTINCT trim(crime_group_name) AS g FROM fir_records
                WHERE crime_group_name IS NOT NULL))
SELECT DISTINCT heads.crime_head_id, codes.act_code, l.section_code
FROM long_acts l JOIN heads ON heads.g = l.crime_group_name JOIN codes USING (act_name)
"""


def build_employee_dim(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """One row per officer code with first-report attributes and stand-in details."""
    fir = reports(spark, base)
    first = F.min_by(F.struct("fir_id", "unit_id", F.trim("io_name").alias("io"),
                              F.trim("district_name").alias("district_name")), F.col("fir_id"))
    emp = (fir.select(F.trim("kgid").alias("kgid"), "fir_id", "unit_id", "io_name",
                      "district_name")
           .where(F.col("kgid").isNotNull())
           .groupBy("kgid").agg(first.alias("f")).select("kgid", "f.*"))
    emp = emp.join(district_ids(fir), on="district_name", how="left")
    emp = sequential_ids(emp, ["fir_id"], "employee_id")
    token = F.split(F.col("io"), r"\s+").getItem(0)
    dob_year = integer(1965, 2002, "kgid", salt="dob_year", seed=seed)
    dob = F.date_add(F.make_date(dob_year, F.lit(1), F.lit(1)),
                     integer(0, 364, "kgid", salt="dob_day", seed=seed))
    # The youngest are 22 by the end of 2024, when the records end.
    appt = F.least(F.add_months(dob, integer(21 * 12, 29 * 12, "kgid", salt="appt", seed=seed)),
                   F.make_date(F.lit(2024), F.lit(12), F.lit(31)))
    return emp.select(
        "employee_id", "kgid",
        F.when(F.length(token) > 0, token).alias("first_name"),
        "unit_id", "district_id",
        weighted_choice(list(range(1, RANKS + 1)), rank_weights(), "kgid", salt="rank",
                        seed=seed).cast("int").alias("rank_id"),
        integer(1, DESIGNATIONS, "kgid", salt="designation", seed=seed)
        .alias("designation_id"),
        dob.alias("employee_dob"),
        F.when(uniform("kgid", salt="gender", seed=seed) < 0.82, 1).otherwise(2).cast("int")
        .alias("gender_id"),
        appt.alias("appointment_date"))


def build_court_dim(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """One to three distinct court types per district, ids running 1..n."""
    d = district_ids(reports(spark, base))
    n_courts = integer(1, 3, "district_name", salt="courts", seed=seed)
    types = F.array(*[F.lit(t) for t in COURT_TYPES])
    each = d.select("district_id", "district_name", n_courts.alias("n"),
                    F.explode(types).alias("court_type"))
    pick = Window.partitionBy("district_id").orderBy(
        uniform("district_name", "court_type", salt="court_pick", seed=seed), "court_type")
    kept = each.withColumn("k", F.row_number().over(pick)).where(F.col("k") <= F.col("n"))
    ids = Window.orderBy("district_id", "k")
    return kept.select(F.row_number().over(ids).cast("int").alias("court_id"),
                       F.concat(F.col("court_type"), F.lit(", "), F.col("district_name"))
                       .alias("court_name"), "district_id", F.lit(1).alias("state_id"),
                       F.lit(True).alias("active"))


def lookup_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """All dimension tables by name."""
    tables = {
        "district": build_district_dim(spark, base),
        "unit": build_unit_dim(spark, base),
        "crime_head": build_crime_head_dim(spark, base),
        "crime_sub_head": build_crime_sub_head_dim(spark, base),
        "case_status": build_case_status_dim(spark, base),
        "gravity_offence": build_gravity_dim(spark, base),
        "act": build_act_dim(spark, base),
        "section": build_section_dim(spark, base),
        "crime_head_act_section": build_head_act_section(spark, base),
        "employee": build_employee_dim(spark, base),
        "court": build_court_dim(spark, base),
    }
    tables.update(static_lookups(spark))
    return tables


def build_lookup_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build every dimension; write them under ``out_dir`` when given.

    Returns one row per table with its row count, computed by Spark.
    """
    tables = lookup_tables(spark, base)
    if out_dir:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
        tables = {n: spark.read.parquet(f"{out_dir.rstrip('/')}/{n}") for n in tables}
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def build_act_section_assoc(spark: SparkSession, base: str) -> DataFrame:
    """Case-to-(act, section) association with act codes and both positions."""
    long = parse_act_sections(spark, base)
    codes = _act_codes(_all_acts(spark, base))
    return long.join(codes, on="act_name").select("fir_id", "act_code", "section_code",
                                                  "act_order", "section_order")


BUILD_ACT_SECTION_ASSOC_SQL = CASE_BASE_SQL + _ACT_LONG_SQL + """
, codes AS (SELECT act_name, 'ACT' || lpad(row_number() OVER (ORDER BY act_name)::VARCHAR, 4, '0') AS act_code
            FROM (SELECT DISTINCT act_name FROM long_acts))
SELECT fir_id, codes.act_code, section_code, act_order, section_order
FROM long_acts JOIN codes USING (act_name)
"""

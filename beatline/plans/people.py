"""Stand-in people tables and the offender statistics built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.operators import people as pp
from beatline.operators.cases import cases
from beatline.operators.frames import side_by_side


def synthesize_accused(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stand-in accused; with ``out_dir`` written as the accused table."""
    out = pp.accused_table(pp.accused(cases(spark, base)))
    if out_dir:
        from beatline.sources.sinks import publish
        return publish(out, out_dir, "accused")
    return out


def synthesize_victims(spark: SparkSession, base: str) -> DataFrame:
    return pp.victims(cases(spark, base))


def synthesize_arrests(spark: SparkSession, base: str) -> DataFrame:
    return pp.arrests(cases(spark, base))


def synthesize_chargesheets(spark: SparkSession, base: str) -> DataFrame:
    return pp.chargesheets(cases(spark, base))


def synthesize_complainants(spark: SparkSession, base: str) -> DataFrame:
    return pp.complainants(cases(spark, base))


def people_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    c = cases(spark, base)
    return {
        "accused": pp.accused_table(pp.accused(c)),
        "victim": pp.victims(c),
        "complainant": pp.complainants(c),
        "arrest_surrender": pp.arrests(c),
        "chargesheet": pp.chargesheets(c),
    }


def synthesize_case_people(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build all stand-in people tables; write them under ``out_dir`` when given.

    Returns one row per table with its row count.
    """
    tables = people_tables(spark, base)
    if out_dir:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
        tables = {n: spark.read.parquet(f"{out_dir.rstrip('/')}/{n}") for n in tables}
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def dq_repeat_rate(spark: SparkSession, base: str, low: float = 0.13,
                   high: float = 0.17) -> DataFrame:
    """Share of stand-in accused marked repeat offenders, and multi-case pool ids."""
    a = pp.accused(cases(spark, base))
    share = a.agg(F.avg(F.col("is_repeat_offender").cast("double")).alias("repeat_share"))
    multi = (a.where(F.col("is_repeat_offender"))
             .groupBy("repeat_pool_id").agg(F.count_distinct("fir_id").alias("n"))
             .agg(F.count_if(F.col("n") > 1).alias("multi_case_pool_ids")))
    one = side_by_side(share, multi)
    return one.select("repeat_share",
                      F.coalesce(F.col("repeat_share").between(low, high), F.lit(False))
                      .alias("passes"), "multi_case_pool_ids")


def masked_people(spark: SparkSession, base: str, clearance: int = 1) -> DataFrame:
    """Stand-in accused with names hidden below clearance level 3."""
    a = pp.accused(cases(spark, base))
    name = F.col("accused_name") if int(clearance) >= 3 else F.lit(None).cast("string")
    return a.select("accused_master_id", F.col("fir_id").alias("case_fir_id"),
                    name.alias("accused_name"), "is_repeat_offender")


def repeat_offender_stats(spark: SparkSession, base: str, district=None,
                          crime=None) -> DataFrame:
    """Repeat rows under filters, distinct offenders, and share of all accused."""
    a = pp.accused(cases(spark, base))
    f = a.where(F.col("is_repeat_offender"))
    if district is not None:
        f = f.where(F.col("district_name") == district)
    if crime is not None:
        f = f.where(F.lower("crime_head_name").contains(str(crime).lower()))
    left = f.agg(F.count(F.lit(1)).alias("repeat_rows"),
                 F.count_distinct("repeat_pool_id").alias("distinct_offenders"))
    total = a.agg(F.count(F.lit(1)).alias("total_accused"))
    one = side_by_side(left, total)
    return one.withColumn("share_of_all_accused_pct", F.round(
        F.lit(100.0) * F.col("repeat_rows") / F.nullif(F.col("total_accused"), F.lit(0)), 2))


def top_recidivists(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Repeat offenders with most case appearances and their usual crime sub-head."""
    a = pp.accused(cases(spark, base)).where(F.col("is_repeat_offender"))
    per_head = a.groupBy("accused_name", "repeat_pool_id", "crime_head_name").agg(
        F.count(F.lit(1)).alias("n"))
    top_head = F.min_by("crime_head_name", F.struct(-F.col("n"),
                                                     F.col("crime_head_name").isNull(),
                                                     F.col("crime_head_name")))
    g = per_head.groupBy("accused_name", "repeat_pool_id").agg(
        F.sum("n").cast("long").alias("offences"), top_head.alias("top_sub_head"))
    order = [F.desc("offences"), F.asc("repeat_pool_id"), F.asc("accused_name")]
    w = Window.orderBy(*order)
    return (g.orderBy(*order).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), "accused_name",
                    "repeat_pool_id", "offences", "top_sub_head"))


def theft_repeaters(spark: SparkSession, base: str, district: str = "Varunapura City",
                    word: str = "theft") -> DataFrame:
    """Distinct repeat offenders in cases of a district whose crime group has the word."""
    a = pp.accused(cases(spark, base)).where(
        F.col("is_repeat_offender") & (F.col("district_name") == district)
        & F.lower("crime_group_name").contains(word.lower()))
    return a.groupBy("repeat_pool_id").agg(F.max("accused_name").alias("accused_name"))


AGE_BANDS = [(None, 15, "under 15"), (15, 25, "15-24"), (25, 35, "25-34"), (35, 45, "35-44"),
             (45, 55, "45-54"), (55, None, "55+")]


def age_band(age):
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_band_shares(spark: SparkSession, base: str) -> DataFrame:
    """Percentage of stand-in accused and victims per age band."""
    c = cases(spark, base)
    acc = pp.accused(c).select(F.lit("accused").alias("who"), "age_year")
    vic = pp.victims(c).select(F.lit("victims").alias("who"), "age_year")
    both = acc.unionByName(vic).withColumn("band", age_band(F.col("age_year")))
    g = both.groupBy("who", "band").agg(F.count(F.lit(1)).alias("people"))
    return g.withColumn("pct", F.lit(100.0) * F.col("people")
                        / F.sum("people").over(Window.partitionBy("who")))

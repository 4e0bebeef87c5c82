"""The case frame: one row per report record number with cleaned attributes.

Raw reports arrive with repeated deliveries (identical rows of one fir_id),
untrimmed names, invalid dates and negative or missing counts.  Every case
query starts from ``case_frame``, which fixes these once:

* one row per ``fir_id`` (a shuffle on the key; partial dedup map-side),
* the case's district and unit are those of the *first* report (smallest
  fir_id) of its unit, so a unit never splits across districts,
* counts are clamped at zero, arrests at the accused count,
* ``registered_date`` is NULL when the date parts do not form a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.dates import registered_date
from beatline.sources.tables import read_table


def reports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fir_records")


def distinct_reports(fir: DataFrame) -> DataFrame:
    """One row per fir_id; rows sharing a fir_id are identical copies."""
    return fir.dropDuplicates(["fir_id"])


def unit_home(fir: DataFrame) -> DataFrame:
    """Per unit_id: trimmed district and unit name of its smallest fir_id."""
    first = F.min_by(F.struct(F.trim("district_name").alias("home_district"),
                              F.trim("unit_name").alias("home_unit")), F.col("fir_id"))
    return fir.groupBy("unit_id").agg(first.alias("h")).select("unit_id", "h.*")


def nonneg(col: str) -> Column:
    return F.greatest(F.coalesce(F.col(col), F.lit(0)), F.lit(0))


def case_frame(fir: DataFrame, only: Column | None = None) -> DataFrame:
    """Cleaned cases, or those of the reports for which ``only`` holds; see the module docstring for the rules."""
    cases = distinct_reports(fir if only is None else fir.where(only))
    home = unit_home(fir)
    accused = nonneg("accused_count")
    out = cases.join(home, on="unit_id", how="left").select(
        "fir_id", "unit_id",
        F.col("home_district").alias("district_name"),
        F.col("home_unit").alias("unit_name"),
        F.trim("district_name").alias("report_district"),
        F.trim("crime_group_name").alias("crime_group_name"),
        F.trim("crime_head_name").alias("crime_head_name"),
        F.trim("fir_type").alias("gravity"),
        F.trim("fir_stage").alias("case_status_name"),
        F.col("fir_stage").alias("raw_stage"),
        "fir_year", "fir_month", "fir_day",
        registered_date(F.col("fir_year"), F.col("fir_month"), F.col("fir_day"))
        .alias("registered_date"),
        "latitude", "longitude", "act_section", "io_name", "kgid",
        accused.cast("long").alias("accused"),
        (nonneg("male") + nonneg("female") + nonneg("boy") + nonneg("girl"))
        .cast("long").alias("victims"),
        F.least(nonneg("arrested_count"), accused).cast("long").alias("arrests"),
        F.when(F.col("chargesheeted_count") > 0, 1).otherwise(0).cast("long")
        .alias("chargesheeted"),
        nonneg("male").alias("male"), nonneg("female").alias("female"),
        nonneg("boy").alias("boy"), nonneg("girl").alias("girl"),
        F.col("arrested_count"), F.col("accused_count"), F.col("chargesheeted_count"),
    )
    return (out.withColumn("crime_year", F.year("registered_date"))
            .withColumn("has_coords", F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def cases(spark: SparkSession, base: str) -> DataFrame:
    return case_frame(reports(spark, base))

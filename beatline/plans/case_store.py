"""The nightly rebuild of the case store, the loading of new reports, and the checks of a release.

``rebuild_case_store`` builds every table from the raw reports and publishes all of them as
one version; ``load_station_files`` does so after merging new reports.
``check_published_tables`` reads what was published, not fresh results.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators.cases import distinct_reports, reports
from beatline.operators.lineage import cut_lineage
from beatline.plans import dimensions, facts, forecasting, hotspots, network, people, staging
from beatline.sources.report_lines import import_report, parsed_lines
from beatline.sources.store import Builder, publish_tables, published_tables, stored_tables
from beatline.sources.tables import FIR_RECORDS, read_table, table_path
from beatline.streaming.sinks import scratch_folder

#: Tables that follow from the reports by fixed rules.
CASE_TABLES = {
    "stage_fir_records": staging.stage_fir_records,
    "build_district_dim": dimensions.build_district_dim,
    "build_unit_dim": dimensions.build_unit_dim,
    "build_crime_head_dim": dimensions.build_crime_head_dim,
    "build_crime_sub_head_dim": dimensions.build_crime_sub_head_dim,
    "build_case_status_dim": dimensions.build_case_status_dim,
    "build_gravity_dim": dimensions.build_gravity_dim,
    "build_act_dim": dimensions.build_act_dim,
    "build_section_dim": dimensions.build_section_dim,
    "build_head_act_section": dimensions.build_head_act_section,
    "build_employee_dim": dimensions.build_employee_dim,
    "parse_act_sections": dimensions.parse_act_sections,
    "build_case_master": facts.build_case_master,
    "synthesize_accused": people.synthesize_accused,
    "synthesize_victims": people.synthesize_victims,
    "synthesize_complainants": people.synthesize_complainants,
    "synthesize_arrests": people.synthesize_arrests,
    "synthesize_chargesheets": people.synthesize_chargesheets,
    "build_case_wide": facts.build_case_wide,
    "build_fact_crime_agg": facts.build_fact_crime_agg,
    "build_fact_crime_geo": facts.build_fact_crime_geo,
    "crime_monthly": forecasting.crime_monthly,
}


def forecast_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    benchmark, forecast = forecasting.model_benchmark_and_forecast(spark, base)
    return {"trend_model_benchmark": benchmark, "trend_forecast": forecast}


#: Courts, links and what models make of the cases; a builder may give several tables.
MODEL_TABLES = {
    "build_court_dim": dimensions.build_court_dim,
    "link_case_officer_court": facts.link_case_officer_court,
    "build_network_summary": network.build_network_summary,
    "forecasts": forecast_tables,
    "hotspots": hotspots.selected_hotspots,
}

#: What the release checks read.
RELEASE_TABLES = {name: (CASE_TABLES | MODEL_TABLES)[name]
                  for name in ("stage_fir_records", "synthesize_chargesheets", "forecasts", "hotspots")}


def builders(spark: SparkSession, base: str, models: bool) -> dict[str, Builder]:
    tables = CASE_TABLES | (MODEL_TABLES if models else {})
    return {name: partial(build, spark, base) for name, build in tables.items()}


def rebuild_case_store(spark: SparkSession, base: str, store: str | None = None,
                       models: bool = True) -> DataFrame:
    """Build and publish every table of the case store; one row with its size for each case table.

    ``store`` is the folder of the store, by default a new one below the cluster's shared
    folder.  Run again with the same folder, all tables are replaced at once; if a run breaks off, readers
    keep the tables of the one before.  Without ``models`` the co-accused network,
    forecasts, hotspots and courts are left out.
    """
    store = store or scratch_folder(spark, "case-store")
    publish_tables(spark, store, builders(spark, base, models))
    tables = published_tables(spark, store)
    return row_counts({name: tables[name] for name in CASE_TABLES}, "row_count")


def row_counts(tables: dict[str, DataFrame], column: str) -> DataFrame:
    """One row per table: its name and number of rows."""
    return reduce(DataFrame.unionByName, (
        df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
        for name, df in tables.items()))


def load_station_files(spark: SparkSession, base: str, store: str | None = None,
                       models: bool = True) -> DataFrame:
    """Merge the stations' new report lines into the case table and bring every published table up to date.

    One row per record number delivered: added, replaced, or unchanged if the case table has
    the same values.  Of lines with one record number the last counts.  The case table is the one that the store
    has published as ``fir_records``, or the given reports the first time.  All tables, the rejected lines and a
    report per file are published as one version; if no case changes, nothing is.
    """
    store = store or scratch_folder(spark, "case-store")
    lines = read_table(spark, base, "report_lines")
    parsed = cut_lineage(parsed_lines(lines))
    record = F.struct(*FIR_RECORDS.names)
    delivered = parsed.where("reason IS NULL").groupBy("record.fir_id").agg(
        F.max("line_id").alias("line_id"), F.max_by("record", "line_id").alias("record"))
    stored = stored_tables(spark, store).get("fir_records")
    known = distinct_reports(reports(spark, base)) if stored is None else stored
    before = known.select("fir_id", record.alias("before"))
    action = F.when(F.col("before").isNull(), "added").when(
        F.col("before").eqNullSafe(F.col("record")), "unchanged").otherwise("replaced")
    loaded = cut_lineage(delivered.join(before, "fir_id", "left").select("fir_id", "line_id", action.alias("action"), "record"))
    if stored is None or not loaded.where("action <> 'unchanged'").isEmpty():
        source = f"{store.rstrip('/')}/sources/{uuid.uuid4().hex}"
        merged = known.join(loaded.select("fir_id"), "fir_id", "left_anti").select(FIR_RECORDS.names)
        merged.unionByName(loaded.select("record.*")).write.parquet(table_path(source, "fir_records"))
        read_table(spark, base, "district_geo").write.parquet(table_path(source, "district_geo"))
        publish_tables(spark, store, builders(spark, source, models) | {
            "fir_records": lambda: table_path(source, "fir_records"),
            "rejected_lines": lambda: parsed.where("reason IS NOT NULL").drop("record"),
            "import_report": lambda: import_report(lines, parsed)})
    return loaded.drop("record")


class ReleaseError(RuntimeError):
    """Published tables break a release rule."""


def check_published_tables(spark: SparkSession, base: str, store: str | None = None,
                           stop: bool = True) -> DataFrame:
    """Check published chargesheets, forecasts and hotspots; one row per rule.

    ``store`` is a folder that ``rebuild_case_store`` has published to; by default the tables needed are
    published to a new one first.  A null breaks a rule.  With ``stop``, a broken rule raises ReleaseError.
    """
    if store is None:
        store = scratch_folder(spark, "release")
        publish_tables(spark, store, {name: partial(build, spark, base) for name, build in RELEASE_TABLES.items()})
    checks = release_checks(published_tables(spark, store))
    # A few rows; kept so that the checks don't run again for the caller.
    found = spark.createDataFrame(checks.collect(), checks.schema)
    broken = [row["check_name"] for row in found.collect() if not row["passed"]]
    if stop and broken:
        raise ReleaseError(f"release stopped: {', '.join(broken)}")
    return found


def release_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The release rules over ``tables``, by the names of the published tables."""
    bench = tables["hotspot_model_benchmark"]
    chosen = bench.where("is_selected_model")
    noisy = ~F.coalesce(F.col("noise_ratio") <= hotspots.NOISE_FLOOR, F.lit(False))
    quiet = bench.where(F.col("noise_ratio") <= hotspots.NOISE_FLOOR).select("district_name").distinct()
    quiet = quiet.withColumn("has_quiet", F.lit(True))
    selected = chosen.select("district_name", "model").distinct().withColumn("is_chosen", F.lit(True))
    points = tables["hotspot_clusters"]
    reported = tables["stage_fir_records"].where(~F.col("lat_imputed")).select("fir_id").withColumn("is_real", F.lit(True))
    small = F.col("real_coord_case_count") < hotspots.SMALL_CLUSTER
    return reduce(DataFrame.unionByName, [
        _rule("chargesheet_codes", tables["synthesize_chargesheets"], F.col("cstype").isin("A", "B", "C")),
        _rule("forecast_models", tables["trend_forecast"], F.col("best_model").isin("Naive", *forecasting.MODEL_ORDER)),
        _rule("small_cluster_flag", tables["hotspot_summary"], F.col("low_confidence_review_flag") == small),
        _rule("one_selected_model", bench.groupBy("district_name").agg(F.count_if("is_selected_model").alias("n")),
              F.col("n") == 1),
        _rule("noise_floor", chosen.join(quiet, "district_name", "left"), ~noisy | F.col("has_quiet").isNull()),
        _rule("clusters_match_selection", points.join(selected, ["district_name", "model"], "left"), F.col("is_chosen")),
        _rule("real_points_only", points.join(reported, "fir_id", "left"), F.col("is_real")),
    ])


def _rule(name: str, rows: DataFrame, holds: Column) -> DataFrame:
    broken = F.count_if(~F.coalesce(holds, F.lit(False)))
    return rows.agg(F.count(F.lit(1)).alias("checked"), broken.alias("violations")).select(
        F.lit(name).alias("check_name"), "checked", "violations", (F.col("violations") == 0).alias("passed"))

"""The case store: one version at a time, release checks, new reports, and scoped SQL on it."""

from __future__ import annotations

import os
import tempfile

import pytest

from beatline.plans import case_store
from tests.conftest import data_dir


def new_store() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="beatline-store-"), "store")


@pytest.fixture(scope="module")
def store(spark):
    """A store with the case tables of the odd reports, and what the rebuild returned."""
    path = new_store()
    return path, case_store.rebuild_case_store(spark, data_dir("odd"), path, models=False).collect()


def released(spark) -> dict:
    """Small made-up tables that keep all release rules."""
    rows = {
        "synthesize_chargesheets": ("case_fir_id long, cstype string", [(1, "A"), (2, "C")]),
        "trend_forecast": ("district string, best_model string", [("X", "Naive"), ("Y", "SARIMA")]),
        "hotspot_summary": ("real_coord_case_count long, low_confidence_review_flag boolean", [(29, True), (30, False)]),
        "hotspot_model_benchmark": ("district_name string, model string, noise_ratio double, is_selected_model boolean",
                                    [("X", "DBSCAN", 0.7, True), ("X", "KMeans", 0.9, False),
                                     ("Y", "DBSCAN", 0.8, True), ("Y", "KMeans", 0.9, False)]),
        "hotspot_clusters": ("fir_id long, district_name string, model string", [(1, "X", "DBSCAN"), (2, "Y", "DBSCAN")]),
        "stage_fir_records": ("fir_id long, lat_imputed boolean", [(1, False), (2, False), (3, True)]),
    }
    return {name: spark.createDataFrame(values, schema) for name, (schema, values) in rows.items()}


WRONG = [
    ("chargesheet_codes", "synthesize_chargesheets", (3, "D")),
    ("chargesheet_codes", "synthesize_chargesheets", (3, None)),
    ("forecast_models", "trend_forecast", ("Z", "Guess")),
    ("small_cluster_flag", "hotspot_summary", (30, True)),
    ("small_cluster_flag", "hotspot_summary", (29, None)),
    ("one_selected_model", "hotspot_model_benchmark", ("Z", "DBSCAN", 0.1, False)),
    ("noise_floor", "hotspot_model_benchmark", ("Y", "HDBSCAN", 0.2, False)),
    ("clusters_match_selection", "hotspot_clusters", (1, "X", "KMeans")),
    ("real_points_only", "hotspot_clusters", (3, "X", "DBSCAN")),
]


@pytest.mark.parametrize("check, table, row", WRONG)
def test_one_wrong_row_fails_its_check_alone(spark, check, table, row):
    tables = released(spark)
    assert all(r.passed for r in case_store.release_checks(tables).collect())
    tables[table] = tables[table].unionByName(spark.createDataFrame([row], tables[table].schema))
    assert [r.check_name for r in case_store.release_checks(tables).collect() if not r.passed] == [check]


def csv_line(row) -> str:
    return ",".join("" if v is None else '"' + str(v).replace('"', '""') + '"' for v in row)

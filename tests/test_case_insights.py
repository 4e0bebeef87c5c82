"""Case files and links, sections charged together, near repeats, patrols at hotspots, station risk."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from beatline.functions.dates import registered_date
from beatline.plans import  near_repeat, patrols, station_risk
from beatline.plans.dimensions import build_court_dim
from beatline.plans.hotspots import dbscan_hotspots
from beatline.sources.tables import read_table, table_path
from tests.conftest import _key, _norm, data_dir, duck, rows_of


def test_a_dense_patch_is_counted_without_pairs(spark):
    """Cases made up in one yard and a few around it."""
    rng = random.Random(3)
    near = [(i, "theft", 12.0 + rng.random() * 2e-4, 75.0 + rng.random() * 2e-4, rng.randrange(60)) for i in range(2000)]
    edge = [(5000 + i, "theft", 12.0 + rng.random() * 4e-3, 75.0 + rng.random() * 4e-3, rng.randrange(60)) for i in range(300)]
    cases = spark.createDataFrame(near + edge, "fir_id long, grp string, lat double, lon double, day int")
    cells = near_repeat.located_blocks(cases, 200.0, 14)
    pairs = near_repeat.block_pairs(cells, 200.0)
    compared = cells.join(pairs.where("NOT whole"), near_repeat.BLOCK).agg(F.sum("n")).first()[0]
    assert compared < 2300 ** 2 / 20
    cases.createOrReplaceTempView("dense_cases")
    want = spark.sql("""
        SELECT a.fir_id, a.day, count(*) AS precursors, max((b.day, b.fir_id)) AS latest
        FROM dense_cases a JOIN dense_cases b ON (b.day, b.fir_id) < (a.day, a.fir_id) AND b.day >= a.day - 14
         AND 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 200
        GROUP BY a.fir_id, a.day""")
    assert rows_of(near_repeat.near_repeats(cases, 200.0, 14)) == rows_of(want)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_patrol_coverage_matches_sql(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    con.register("spots", dbscan_hotspots(spark, base).where("cluster_id <> -1").toPandas())
    want = con.execute(patrols.HOTSPOT_PATROL_COVERAGE_SQL).fetchall()
    got = rows_of(patrols.hotspot_patrol_coverage(spark, base))
    assert got == sorted((tuple(map(_norm, r)) for r in want), key=_key) and any(r[3] for r in got)


def test_risk_beats_a_constant_and_sees_no_later_cases(spark):
    base, out, fewer = data_dir("sf0.01"), *(tempfile.mkdtemp(prefix="beatline-risk-") for _ in range(2))
    risk = station_risk.predict_station_risk(spark, base, out)
    error = spark.read.parquet(f"{out}/station_risk_error").first()
    assert error.error < error.error_of_constant
    months = sorted(r[0] for r in risk.select("month").distinct().collect())
    assert len(months) == 7 and {r[0] for r in risk.where("happened IS NULL").select("month").collect()} == {months[-1]}
    assert risk.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    # Without most cases of the months held out, their chances stay the same.
    reports = read_table(spark, base, "fir_records")
    day = registered_date(F.col("fir_year"), F.col("fir_month"), F.col("fir_day"))
    last = day >= F.lit(months[5])
    reports.where((day < F.lit(months[0])) | last).write.parquet(table_path(fewer, "fir_records"))
    held = lambda df: {(r.unit_id, r.month): r.probability for r in df.where("happened IS NOT NULL").collect()}
    all_cases, few = held(risk), held(station_risk.predict_station_risk(spark, fewer))
    assert few and all(few[k] == pytest.approx(all_cases[k], abs=1e-12) for k in few)


def test_a_short_past_gives_shares(spark):
    """Cases made up over two months."""
    folder = tempfile.mkdtemp(prefix="beatline-risk-")
    rows = [(1, 7, 2020, 1, 3, "Heinous"), (2, 7, 2020, 2, 3, "Non Heinous"), (3, 8, 2020, 2, 3, " heinous "), (4, 9, 2020, 2, 31, "Heinous")]
    cases = spark.createDataFrame(rows, "fir_id long, unit_id long, fir_year int, fir_month int, fir_day int, fir_type string")
    read_table(spark, data_dir("sf0.001"), "fir_records").limit(0).unionByName(cases, allowMissingColumns=True).write.parquet(
        table_path(folder, "fir_records"))
    found = {(r.unit_id, r.month): r.happened for r in station_risk.predict_station_risk(spark, folder).collect()}
    feb, march = dt.date(2020, 2, 1), dt.date(2020, 3, 1)
    assert found == {(7, feb): False, (8, feb): True, (7, march): None, (8, march): None}

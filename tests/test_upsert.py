"""Delivered report files merge into one row per fir_id, across restarts and replays."""

import os
import tempfile

from pyspark.sql import functions as F

from beatline.sources.tables import read_table
from beatline.sources.upsert import upsert_fir_records
from tests.conftest import data_dir, rows_of


def test_deliveries_and_restart(spark):
    base = data_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="beatline-upsert-")
    fir = read_table(spark, base, "fir_records")
    src = os.path.join(scratch, "incoming")
    # Three deliveries: the third re-delivers part of the first.
    a = fir.where(F.pmod("fir_id", F.lit(3)) == 0)
    b = fir.where(F.pmod("fir_id", F.lit(3)) != 0)
    a.coalesce(1).write.parquet(os.path.join(src, "d1"))
    out, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    upsert_fir_records(spark, base, out, cp, source=src + "/*")
    b.coalesce(1).write.parquet(os.path.join(src, "d2"))
    a.limit(50).coalesce(1).write.parquet(os.path.join(src, "d3"))
    upsert_fir_records(spark, base, out, cp, source=src + "/*")
    got = upsert_fir_records(spark, base, out, cp, source=src + "/*")
    want = fir.dropDuplicates(["fir_id"])
    assert got.count() == want.count()
    assert rows_of(got) == rows_of(want)

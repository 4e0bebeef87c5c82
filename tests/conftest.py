"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from beatline.session import build_session

TABLES = ["fir_records", "district_geo", "patrol_units", "incident_feed", "incident_updates",
          "unit_pings", "agent_audit", "chat_sessions", "chat_messages", "report_edits",
          "notifications", "request_log", "report_lines", "voice_turns"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="beatline-test-")
    s = build_session("beatline-tests", master="local[4]", shuffle_partitions=8,
                      checkpoint_dir=os.path.join(scratch, "checkpoints"),
                      extra={"spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_base():
    return data_dir("sf0.001")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dict):  # how DuckDB gives a struct
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(base: str, sql: str) -> list[tuple]:
    con = duck(base)
    try:
        return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def assert_same(df, base: str, sql: str):
    got, want = rows_of(df), sql_rows(base, sql)
    assert len(got) == len(want), f"{len(got)} rows, oracle {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)

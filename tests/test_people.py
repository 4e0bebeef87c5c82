"""Laws of the stand-in people tables (exact counts, ranges, repeat share)."""

from collections import Counter

import pytest

from beatline.plans import people as pl
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def case_counts(odd):
    con = duck(odd)
    rows = con.execute(
        "SELECT fir_id, greatest(coalesce(accused_count,0),0), greatest(coalesce(male,0),0), "
        "greatest(coalesce(female,0),0), greatest(coalesce(boy,0),0), greatest(coalesce(girl,0),0), "
        "least(greatest(coalesce(arrested_count,0),0), greatest(coalesce(accused_count,0),0)), "
        "chargesheeted_count FROM fir_records "
        "QUALIFY row_number() OVER (PARTITION BY fir_id) = 1").fetchall()
    return {r[0]: r[1:] for r in rows}


def test_accused_laws(spark, odd, case_counts):
    rows = pl.synthesize_accused(spark, odd).collect()
    per_case = Counter(r.case_fir_id for r in rows)
    assert {k: v for k, v in per_case.items()} == {k: v[0] for k, v in case_counts.items() if v[0]}
    assert len({r.accused_master_id for r in rows}) == len(rows)
    for r in rows:
        assert r.gender_id in ("M", "F", "T") and 18 <= r.age_year <= 64
        assert r.is_repeat_offender == (r.repeat_pool_id != -1)
        if r.is_repeat_offender:
            assert 1 <= r.repeat_pool_id <= 40000
    ids = sorted((r.case_fir_id, int(r.person_id[1:])) for r in rows)
    by_case = {}
    for c, k in ids:
        by_case.setdefault(c, []).append(k)
    assert all(v == list(range(1, len(v) + 1)) for v in by_case.values())
    share = sum(r.is_repeat_offender for r in rows) / len(rows)
    assert 0.13 <= share <= 0.17


def test_dq_repeat_rate(spark, odd):
    r = pl.dq_repeat_rate(spark, odd).collect()[0]
    assert r.passes and r.multi_case_pool_ids > 0


def test_victims_exact(spark, odd, case_counts):
    rows = pl.synthesize_victims(spark, odd).collect()
    got = Counter((r.case_fir_id, r.gender_id, r.is_minor) for r in rows)
    want = Counter()
    for fid, v in case_counts.items():
        for n, key in zip(v[1:5], [("M", False), ("F", False), ("M", True), ("F", True)]):
            if n:
                want[(fid, *key)] += n
    assert got == want
    assert all((1 <= r.age_year <= 16) if r.is_minor else (18 <= r.age_year <= 79) for r in rows)
    assert len({r.victim_master_id for r in rows}) == len(rows)


def test_arrests_and_chargesheets(spark, odd, case_counts):
    rows = pl.synthesize_arrests(spark, odd).collect()
    per_case = Counter(r.case_fir_id for r in rows)
    assert dict(per_case) == {k: v[5] for k, v in case_counts.items() if v[5]}
    seen = set()
    for r in rows:
        assert (r.case_fir_id, r.person_id) not in seen
        seen.add((r.case_fir_id, r.person_id))
        assert 1 <= int(r.person_id[1:]) <= case_counts[r.case_fir_id][0]
    cs = pl.synthesize_chargesheets(spark, odd).collect()
    assert sorted(r.case_fir_id for r in cs) == sorted(
        k for k, v in case_counts.items() if v[6] is not None and v[6] > 0)
    assert {r.cstype for r in cs} <= {"A", "B", "C"}


def test_complainants_and_bands(spark, odd, case_counts):
    rows = pl.synthesize_complainants(spark, odd).collect()
    assert sorted(r.case_fir_id for r in rows) == sorted(case_counts)
    assert all(18 <= r.age_year <= 74 and 1 <= r.occupation_id <= 12 and 1 <= r.religion_id <= 8
               and 1 <= r.caste_id <= 10 for r in rows)
    bands = pl.age_band_shares(spark, odd).collect()
    for who in ("accused", "victims"):
        assert abs(sum(r.pct for r in bands if r.who == who) - 100.0) < 1e-9


def test_masking(spark, odd):
    low = pl.masked_people(spark, odd, clearance=2).collect()
    high = pl.masked_people(spark, odd, clearance=3).collect()
    assert len(low) == len(high) and all(r.accused_name is None for r in low)
    assert all(r.accused_name for r in high)


def test_accused_are_stored_without_what_is_drawn(spark, monkeypatch):
    from beatline.operators import ids, people
    from beatline.operators.cases import cases
    stored, write = [], ids.written
    monkeypatch.setattr(ids, "written", lambda df: stored.append(df.columns) or write(df))
    found = people.accused(cases(spark, data_dir("sf0.001"))).orderBy("fir_id", "k").collect()
    assert [r.accused_master_id for r in found] == list(range(1, len(found) + 1))
    assert len(stored) == 1 and not {"accused_name", "age_year", "gender_id"} & set(stored[0])

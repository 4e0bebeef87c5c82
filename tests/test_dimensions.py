"""Dimension builders against SQL statements, plus laws of the stand-in ones."""

import pytest
from pyspark.sql import functions as F

from beatline.plans import dimensions as dm
from tests.conftest import assert_same, data_dir

CASES = [
    (dm.build_district_dim, dm.BUILD_DISTRICT_DIM_SQL),
    (dm.build_unit_dim, dm.BUILD_UNIT_DIM_SQL),
    (dm.build_crime_head_dim, dm.BUILD_CRIME_HEAD_DIM_SQL),
    (dm.build_crime_sub_head_dim, dm.BUILD_CRIME_SUB_HEAD_DIM_SQL),
    (dm.build_case_status_dim, dm.BUILD_CASE_STATUS_DIM_SQL),
    (dm.build_gravity_dim, dm.BUILD_GRAVITY_DIM_SQL),
    (dm.parse_act_sections, dm.PARSE_ACT_SECTIONS_SQL),
    (dm.build_act_dim, dm.BUILD_ACT_DIM_SQL),
    (dm.build_section_dim, dm.BUILD_SECTION_DIM_SQL),
    (dm.build_head_act_section, dm.BUILD_HEAD_ACT_SECTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, fn, sql):
    odd = data_dir("odd")
    assert_same(fn(spark, odd), odd, sql)


def test_unit_types(spark):
    from beatline.functions.codes import unit_type_id
    names = ["HSR TRAFFIC CIRCLE PS", "CITY CIRCLE", "CCB", "DAR UNIT", "CID HQ", "SUB-DIV 1",
             "AMENGAD PS"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(unit_type_id(F.col("n"))).collect()] == [6, 2, 5, 4, 7, 3, 1]


def test_employee_and_court_laws(spark):
    base = data_dir("odd")
    emp = dm.build_employee_dim(spark, base).collect()
    assert len({r.kgid for r in emp}) == len(emp)
    assert sorted(r.employee_id for r in emp) == list(range(1, len(emp) + 1))
    assert all(1 <= r.rank_id <= 12 and 1 <= r.designation_id <= 6 for r in emp)
    assert all(1965 <= r.employee_dob.year <= 2002 for r in emp)
    assert all(r.appointment_date.year <= 2024 for r in emp)
    courts = dm.build_court_dim(spark, base).collect()
    assert sorted(r.court_id for r in courts) == list(range(1, len(courts) + 1))
    per = {}
    for r in courts:
        per.setdefault(r.district_id, []).append(r.court_name)
    assert all(1 <= len(v) <= 3 and len(set(v)) == len(v) for v in per.values())
    again = dm.build_court_dim(spark, base).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, courts))


def test_act_section_assoc(spark):
    odd = data_dir("odd")
    assert_same(dm.build_act_section_assoc(spark, odd), odd, dm.BUILD_ACT_SECTION_ASSOC_SQL)

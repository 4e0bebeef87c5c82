"""Dashboard queries against their SQL statements on the same tables."""

import pytest

from beatline.plans import dashboard as d
from tests.conftest import assert_same

CASES = [
    (d.crime_volume_totals, d.CRIME_VOLUME_TOTALS_SQL),
    (d.crime_volume_breakdown, d.CRIME_VOLUME_BREAKDOWN_SQL),
    (d.chargesheet_rates, d.CHARGESHEET_RATES_SQL),
    (d.top_district_by_year, d.TOP_DISTRICT_BY_YEAR_SQL),
    (d.station_chargesheet_rank, d.STATION_CHARGESHEET_RANK_SQL),
    (d.crime_category_counts, d.CRIME_CATEGORY_COUNTS_SQL),
    (d.property_crime_share, d.PROPERTY_CRIME_SHARE_SQL),
    (d.stage_code_counts, d.STAGE_CODE_COUNTS_SQL),
    (d.hotspots_by_unit, d.HOTSPOTS_BY_UNIT_SQL),
    (d.kpi_hotspots, d.KPI_HOTSPOTS_SQL),
    (d.map_points, d.MAP_POINTS_SQL),
    (d.crime_patterns, d.CRIME_PATTERNS_SQL),
    (d.zone_risk, d.ZONE_RISK_SQL),
    (d.low_confidence_groups, d.LOW_CONFIDENCE_GROUPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, base, fn, sql):
    assert_same(fn(spark, base), base, sql)


@pytest.mark.parametrize("fn,sql", CASES[:3], ids=[f.__name__ for f, _ in CASES[:3]])
def test_odd_rows(spark, fn, sql):
    from tests.conftest import data_dir
    odd = data_dir("odd")
    assert_same(fn(spark, odd), odd, sql)


def test_map_markers(spark, base):
    assert_same(d.map_markers(spark, base), base, d.MAP_MARKERS_SQL)
    only = d.map_markers(spark, base, category="THEFT").collect()
    assert only and all(r.category == "THEFT" for r in only)

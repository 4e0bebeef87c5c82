"""Hotspot queries: SQL checks, brute-force DBSCAN and silhouette on real points."""

import math
from collections import defaultdict

import numpy as np
import pytest
from beatline.plans import hotspots as hs
from tests.conftest import assert_same, data_dir


def haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, h)))


def brute_dbscan(pts, eps=200.0, min_samples=25):
    """Reference DBSCAN on a list of (fir_id, lat, lon), same numbering rules."""
    n = len(pts)
    nb = [[j for j in range(n) if haversine(pts[i][1:], pts[j][1:]) <= eps] for i in range(n)]
    core = [len(x) >= min_samples for x in nb]
    comp = {}
    for i in range(n):
        if core[i] and i not in comp:
            stack, seen = [i], {i}
            while stack:
                x = stack.pop()
                for y in nb[x]:
                    if core[y] and y not in seen:
                        seen.add(y)
                        stack.append(y)
            label = min(pts[x][0] for x in seen)
            for x in seen:
                comp[x] = label
    order = sorted(set(comp.values()))
    cid = {i: order.index(l) for i, l in comp.items()}
    out = {}
    for i in range(n):
        if core[i]:
            out[pts[i][0]] = cid[i]
        else:
            near = [cid[j] for j in nb[i] if core[j]]
            out[pts[i][0]] = min(near) if near else -1
    return out


def test_points_and_top_districts(spark):
    odd = data_dir("odd")
    assert_same(hs.real_hotspot_points(spark, odd), odd, hs.REAL_HOTSPOT_POINTS_SQL)
    assert_same(hs.top_geo_districts(spark, odd), odd, hs.TOP_GEO_DISTRICTS_SQL)


def test_dbscan_matches_brute_force(spark):
    base = data_dir("sf0.01")
    labelled = hs.dbscan_points(spark, base)
    by_district = defaultdict(list)
    got = {}
    for r in labelled.collect():
        by_district[r.district_name].append((r.fir_id, r.latitude, r.longitude))
        got[r.fir_id] = r.cluster_id
    checked = 0
    for d, pts in sorted(by_district.items(), key=lambda kv: -len(kv[1]))[:3]:
        want = brute_dbscan(pts)
        assert {p[0]: got[p[0]] for p in pts} == want, d
        checked += len(pts)
    assert checked > 100


def test_selection_and_summary(spark):
    base = data_dir("sf0.001")
    bench, _ = hs.hotspot_benchmark(spark, base)
    rows = bench.collect()
    per = defaultdict(list)
    for r in rows:
        per[r.district_name].append(r)
    for d, rs in per.items():
        assert sum(r.is_selected_model for r in rs) == 1
        win = [r for r in rs if r.is_selected_model][0]
        ok = [r for r in rs if r.noise_ratio <= 0.70]
        if ok:
            assert win.noise_ratio <= 0.70 and win.silhouette == max(r.silhouette for r in ok)
    summ = hs.dbscan_cluster_summary(spark, base).collect()
    assert all(r.low_confidence_review_flag == (r.real_coord_case_count < 30) for r in summ)


def test_clusters_api(spark):
    base = data_dir("sf0.001")
    top = hs.top_geo_districts(spark, base, k=1).first()
    rows = hs.clusters_api(spark, base, top.district_name).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.real_coord_case_count >= rows[-1].real_coord_case_count for r in rows)


def test_largest_clusters_default_district(spark):
    base = data_dir("sf0.01")
    rows = hs.largest_dbscan_clusters(spark, base).collect()
    assert rows and [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(rows[i].size >= rows[i + 1].size for i in range(len(rows) - 1))


def test_clustering_keeps_its_steps_as_tables(spark, small_base):
    from pathlib import Path
    from urllib.parse import urlparse
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.glob("rdd-*")), set(folder.glob("table-*"))
    hs.dbscan_hotspots(spark, small_base).count()
    assert set(folder.glob("rdd-*")) == before[0] and set(folder.glob("table-*")) > before[1]

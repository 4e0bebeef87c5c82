"""Co-accused network queries against a brute-force build in plain Python."""

from collections import defaultdict

import pytest

from beatline.operators import graph as g
from tests.conftest import data_dir

DISTRICT = "Varunapura City"


@pytest.fixture(scope="module")
def brute(spark):
    """Edges, degrees and components computed directly from the accused rows."""
    base = data_dir("odd")
    from beatline.operators import people as pp
    from beatline.operators.cases import cases
    rows = pp.accused(cases(spark, base)).where(f"district_name = '{DISTRICT}'").collect()
    members = defaultdict(set)
    names = {}
    for r in rows:
        node = f"R{r.repeat_pool_id}" if r.is_repeat_offender else f"A{r.accused_master_id}"
        members[r.fir_id].add(node)
        key = (r.fir_id, r.person_id)
        if node not in names or key < names[node][0]:
            names[node] = (key, r.accused_name)
    edges = defaultdict(list)
    for case, nodes in members.items():
        ns = sorted(nodes)
        for i in range(len(ns)):
            for j in range(i + 1, len(ns)):
                edges[(ns[i], ns[j])].append(case)
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for n in names:
        if n in comp:
            continue
        stack, seen = [n], {n}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        label = min(seen)
        for x in seen:
            comp[x] = label
    return base, names, edges, adj, comp


def test_coaccused_fixture(spark):
    from beatline.operators import graph as g
    # case 1 {R1, R2, A3}, case 2 {R1, R2}
    rows = [("d", 1, "R1", "A1", "x", True, 1), ("d", 1, "R2", "A2", "y", True, 2),
            ("d", 1, "A3", "A3", "z", False, -1), ("d", 2, "R1", "A1", "x", True, 1),
            ("d", 2, "R2", "A2", "y", True, 2)]
    m = spark.createDataFrame(rows, "scope string, case_id long, node string, person_id string, "
                                    "accused_name string, is_repeat_offender boolean, "
                                    "repeat_pool_id long")
    e = {(r.src, r.dst): r.weight for r in g.graph_edges(m).collect()}
    assert e == {("R1", "R2"): 2, ("A3", "R1"): 1, ("A3", "R2"): 1}
    nodes = g.graph_nodes(m)
    for links in (g.graph_edges(m), g.case_links(m)):
        comp = g.connected_components(nodes, links).collect()
        assert {r.component for r in comp} == {"A3"}
    assert {r.node: r.degree for r in g.degrees(nodes, g.graph_edges(m)).collect()} == \
        {"R1": 2, "R2": 2, "A3": 2}


def test_louvain_planted(spark):
    from beatline.operators import graph as g
    # Two 5-cliques joined by one light edge, plus an isolated pair.
    rows = []
    for base_, tag in ((0, "a"), (10, "b")):
        ns = [f"{tag}{i}" for i in range(5)]
        for i in range(5):
            for j in range(i + 1, 5):
                rows.append(("s", ns[i], ns[j], 3))
    rows.append(("s", "a0", "b0", 1))
    edges = spark.createDataFrame(rows, "scope string, src string, dst string, weight long")
    names = sorted({r[1] for r in rows} | {r[2] for r in rows})
    nodes = spark.createDataFrame([("s", n) for n in names], "scope string, node string")
    lab = {r.node: r.comm for r in g.louvain(nodes, edges).collect()}
    assert len({lab[f"a{i}"] for i in range(5)}) == 1
    assert len({lab[f"b{i}"] for i in range(5)}) == 1
    assert lab["a0"] != lab["b0"]
    q = g.modularity(g.louvain(nodes, edges), edges).first().modularity
    single = spark.createDataFrame([("s", n, n) for n in names], "scope string, node string, comm string")
    assert q > g.modularity(single, edges).first().modularity and q > 0.3


def test_louvain_merges_communities_of_a_ring(spark):
    from beatline.operators import graph as g
    edges = spark.createDataFrame([("s", f"n{i}", f"n{(i + 1) % 300}", 1) for i in range(300)],
                                  "scope string, src string, dst string, weight long")
    nodes = spark.createDataFrame([("s", f"n{i}") for i in range(300)] + [("s", "alone")],
                                  "scope string, node string")
    labels = g.louvain(nodes, edges).cache()
    assert g.modularity(labels, edges).first().modularity > 0.8
    assert labels.count() == 301
    assert labels.where("node = 'alone' and comm = 'alone'").count() == 1


def test_components_of_a_long_path_take_few_rounds(spark, monkeypatch):
    tables, write = [], g.written
    monkeypatch.setattr(g, "written", lambda df: tables.append(df) or write(df))
    nodes = spark.range(400).selectExpr("'d' AS scope", "id AS node")
    links = spark.range(398).selectExpr("'d' AS scope", "id AS src", "id + 1 AS dst")
    found = {r.node: r.component for r in g.connected_components(nodes, links).collect()}
    assert found == {i: 399 if i == 399 else 0 for i in range(400)}
    assert 1 < len(tables) <= 14

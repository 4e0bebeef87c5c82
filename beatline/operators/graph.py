"""Co-accused graphs as node and edge DataFrames, and their components.

A graph is scoped by a ``scope`` column (the district): node keys are only
unique inside a scope.  Edges link the distinct people of one case, so the
self-join runs on (scope, case) and never pairs people of different cases.
Connected components turn links into stars; every round is written to a table
of its own, and the loop stops when a round changes no link (one row per round
reaches the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.lineage import written


def node_key():
    return F.when(F.col("is_repeat_offender"),
                  F.concat(F.lit("R"), F.col("repeat_pool_id").cast("string"))
                  ).otherwise(F.concat(F.lit("A"), F.col("accused_master_id").cast("string")))


def case_nodes(accused: DataFrame, scope: str = "district_name") -> DataFrame:
    """Distinct (scope, case, node) memberships with the person's details."""
    return accused.select(F.col(scope).alias("scope"), F.col("fir_id").alias("case_id"),
                          node_key().alias("node"), "person_id", "accused_name",
                          "is_repeat_offender", "repeat_pool_id")


def graph_nodes(members: DataFrame) -> DataFrame:
    """One row per (scope, node): name of its smallest (case, person) row, repeat flag."""
    first = F.min_by("accused_name", F.struct("case_id", "person_id"))
    return members.groupBy("scope", "node").agg(
        first.alias("name"), F.max("repeat_pool_id").alias("repeat_pool_id")
    ).withColumn("is_repeat", F.col("node").startswith("R"))


def graph_edges(members: DataFrame) -> DataFrame:
    """One row per unordered node pair sharing a case: weight and the shared cases."""
    m = members.select("scope", "case_id", "node").distinct()
    a, b = m.alias("a"), m.alias("b")
    pairs = a.join(b, (F.col("a.scope") == F.col("b.scope"))
                   & (F.col("a.case_id") == F.col("b.case_id"))
                   & (F.col("a.node") < F.col("b.node")))
    pairs = pairs.select(F.col("a.scope").alias("scope"), F.col("a.node").alias("src"),
                         F.col("b.node").alias("dst"), F.col("a.case_id").alias("case_id"))
    return pairs.groupBy("scope", "src", "dst").agg(
        F.count(F.lit(1)).alias("weight"),
        F.sort_array(F.collect_list("case_id")).alias("cases"))


def case_links(members: DataFrame) -> DataFrame:
    """Each person of a case linked to its first one: the components of ``graph_edges``
    from one link a person instead of all pairs."""
    m = members.select("scope", "case_id", "node").distinct()
    first = m.groupBy("scope", "case_id").agg(F.min("node").alias("src"))
    return (m.join(first, on=["scope", "case_id"]).where("node <> src")
            .select("scope", "src", F.col("node").alias("dst")).distinct())


def shared_cases_text(edges: DataFrame) -> DataFrame:
    """Shared case ids ascending (numerically), joined by commas."""
    return edges.withColumn("shared_cases", F.array_join(
        F.transform("cases", lambda x: x.cast("string")), ",")).drop("cases")


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    d = edges.select("scope", F.explode(F.array("src", "dst")).alias("node")).groupBy("scope", "node").agg(
        F.count(F.lit(1)).alias("degree"))
    return nodes.join(d, on=["scope", "node"], how="left").withColumn(
        "degree", F.coalesce(F.col("degree"), F.lit(0)).cast("long"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(scope, node, component) with component = smallest node key of the component.

    Each round links every node to the smallest node around it, first from its larger and
    then from its smaller neighbours, until all links are stars around the smallest node.
    The rounds grow with the logarithm of the longest path.
    """
    links = written(edges.select("scope", F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                    .where("u <> v").distinct())
    before, key = None, ["scope", "u"]
    while True:
        around = links.unionByName(links.select("scope", F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy(*key).agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (around.where("v > u").join(least, key)
                 .select("scope", F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        least = large.groupBy(*key).agg(F.min("v").alias("low"))
        links = written(large.join(least, key).where("v <> low").select("scope", F.col("v").alias("u"), F.col("low").alias("v"))
                        .unionByName(least.withColumnRenamed("low", "v")).distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("scope", "u", "v").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
    return nodes.select("scope", "node").join(links.withColumnRenamed("u", "node"), ["scope", "node"], "left").select(
        "scope", "node", F.coalesce("v", "node").alias("component"))


def rank_components(components: DataFrame, from_zero: bool = False) -> DataFrame:
    """Add component_size and component_rank (size desc, key asc) within each scope."""
    sizes = components.groupBy("scope", "component").agg(F.count(F.lit(1)).alias("component_size"))
    w = Window.partitionBy("scope").orderBy(F.desc("component_size"), F.asc("component"))
    start = 0 if from_zero else 1
    ranked = sizes.withColumn("component_rank",
                              (F.row_number().over(w) - 1 + start).cast("int"))
    return components.join(ranked, on=["scope", "component"])


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every weighted edge: (scope, src, dst, w)."""
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return edges.select("scope", F.inline(ways), F.col("weight").cast("double").alias("w"))


def modularity(labels: DataFrame, edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Weighted modularity per scope of a labelling (scope, node, comm)."""
    both = weighted_edges(edges)
    m = both.groupBy("scope").agg((F.sum("w") / 2).alias("m"))
    deg = both.groupBy("scope", F.col("src").alias("node")).agg(F.sum("w").alias("k"))
    lab = labels.select("scope", "node", "comm")
    inside = (both.join(lab.withColumnsRenamed({"node": "src", "comm": "c1"}), on=["scope", "src"])
              .join(lab.withColumnsRenamed({"node": "dst", "comm": "c2"}), on=["scope", "dst"])
              .where(F.col("c1") == F.col("c2")).groupBy("scope").agg((F.sum("w") / 2).alias("lin")))
    tot = (deg.join(lab, on=["scope", "node"]).groupBy("scope", "comm").agg(F.sum("k").alias("t"))
           .groupBy("scope").agg(F.sum(F.col("t") * F.col("t")).alias("t2")))
    return (m.join(inside, on="scope", how="left").join(tot, on="scope")
            .select("scope", (F.coalesce("lin", F.lit(0.0)) / F.col("m")
                              - F.lit(resolution) * F.col("t2") / (4 * F.col("m") * F.col("m")))
                    .alias("modularity")))


def louvain(nodes: DataFrame, edges: DataFrame, resolution: float = 1.0,
            seed: int = 42) -> DataFrame:
    """Weighted Louvain communities of all scopes at once: (scope, node, comm).

    Nodes move between communities until modularity stops rising; then every community
    becomes one node of a smaller graph, whose nodes move in turn, until a graph is left
    in which no move pays.  ``comm`` is the smallest node key of the community; a node
    without edges is a community of its own.
    """
    both = written(weighted_edges(edges))
    m = both.groupBy("scope").agg((F.sum("w") / 2).alias("m"))
    state = written(both.groupBy("scope", F.col("src").alias("node"))
                        .agg(F.sum("w").alias("k"), F.lit(0.0).alias("loop")).join(m, on="scope"))
    member = state.select("scope", "node", F.col("node").alias("comm"))
    while True:
        labels = _settled(state, both, resolution, seed)
        if labels is None:
            break
        to = labels.select("scope", "node", F.col("comm").alias("to"))
        member = written(member.join(to.withColumnRenamed("node", "comm"), on=["scope", "comm"])
                             .select("scope", "node", F.col("to").alias("comm")))
        merged = written(
            both.join(to.withColumnsRenamed({"node": "src", "to": "a"}), on=["scope", "src"])
            .join(to.withColumnsRenamed({"node": "dst", "to": "b"}), on=["scope", "dst"])
            .groupBy("scope", F.col("a").alias("src"), F.col("b").alias("dst"))
            .agg(F.sum("w").alias("w")))
        inner = merged.where("src = dst").select("scope", F.col("src").alias("node"),
                                                 F.col("w").alias("inner"))
        state = written(
            labels.groupBy("scope", F.col("comm").alias("node"))
            .agg(F.sum("k").alias("k"), F.sum("loop").alias("loop"), F.max("m").alias("m"))
            .join(inner, on=["scope", "node"], how="left")
            .withColumn("loop", F.col("loop") + F.coalesce("inner", F.lit(0.0))).drop("inner"))
        both = merged.where("src <> dst")
    names = member.groupBy("scope", "comm").agg(F.min("node").alias("name"))
    named = member.join(names, on=["scope", "comm"]).select("scope", "node", "name")
    return nodes.select("scope", "node").join(named, on=["scope", "node"], how="left").select(
        "scope", "node", F.coalesce("name", "node").alias("comm"))


def _settled(state: DataFrame, both: DataFrame, resolution: float, seed: int) -> DataFrame | None:
    """``state`` with the community ``comm`` of each node, or None if no move raises modularity.

    In each round a hashed half of the nodes, another one each time, moves to the
    neighbouring community with the largest gain.  As neighbours that move together can
    undo each other's gain, the best labelling is kept, and the rounds end when no node
    wants to move or several rounds in a row bring nothing better.
    """
    labels = state.withColumn("comm", F.col("node"))
    kept, best, idle, rounds = None, None, 0, 0
    while True:
        sigma = labels.groupBy("scope", "comm").agg(F.sum("k").alias("sigma"))
        around = both.join(labels.select("scope", F.col("node").alias("dst"), "comm"),
                           on=["scope", "dst"]).select("scope", F.col("src").alias("node"), "comm", "w")
        stay = labels.select("scope", "node", "comm", F.lit(0.0).alias("w"))
        options = (around.unionByName(stay).groupBy("scope", "node", "comm")
                   .agg(F.sum("w").alias("k_in")).join(sigma, on=["scope", "comm"])
                   .join(labels.withColumnRenamed("comm", "own"), on=["scope", "node"]))
        here = F.col("comm") == F.col("own")
        others = F.col("sigma") - F.when(here, F.col("k")).otherwise(0.0)
        value = F.col("k_in") / F.col("m") - resolution * F.col("k") * others / (2 * F.col("m") ** 2)
        share = ((F.col("k_in") + F.col("loop")) / (2 * F.col("m"))
                 - resolution * F.col("k") * F.col("sigma") / (4 * F.col("m") ** 2))
        moves = written(
            options.withColumn("value", value).groupBy("scope", "node").agg(
                F.max("k").alias("k"), F.max("loop").alias("loop"), F.max("m").alias("m"),
                F.max("own").alias("own"), F.max(F.when(here, share)).alias("share"),
                F.max_by("comm", F.struct("value", "comm")).alias("to"),
                (F.max("value") > F.max(F.when(here, F.col("value"))) + 1e-12).alias("wants")))
        quality, wanting = moves.agg(F.sum("share"), F.count_if("wants")).first()
        if best is None:
            best = quality
        elif quality > best + 1e-9:
            kept, best, idle = labels, quality, 0
        else:
            idle += 1
        if not wanting or idle == 5:
            return kept
        turn = F.pmod(F.xxhash64(F.lit(seed + rounds), "scope", "node"), F.lit(2)) == 0
        labels = moves.select("scope", "node", "k", "loop", "m",
                              F.when(F.col("wants") & turn, F.col("to")).otherwise(F.col("own"))
                              .alias("comm"))
        rounds += 1

"""A Merkle manifest: one digest that stands for every row of a dataset, and a proof for each row.

The rows of a group are the leaves of a tree; the roots of the groups are the leaves of one
more tree.  Builders work on aligned blocks of leaves and append each node to their log when
its last child is there (postorder), so no node is kept in memory or moved later.  The place of a node
in the log follows from the number of leaves before it alone; proofs read siblings from there.
The roots of the blocks are leaves of the next round, which has a thousand times fewer.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.common import read, saved
from beatline.operators.ids import sequential_ids

FANOUT, LEVELS = 2, 10
SIBLINGS = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))
PROOF = T.StructType().add("siblings", SIBLINGS).add("subroot", "string").add("root", "string")


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Hex SHA-256 of a row: ``-`` for a null, else the value's length in UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def height(leaves: int, fanout: int) -> int:
    """Levels above ``leaves`` leaves until one node is left."""
    levels = 0
    while fanout ** levels < leaves:
        levels += 1
    return levels


def postorder(leaves: Sequence[str], fanout: int, levels: int) -> list[str]:
    """All nodes over ``leaves``, each one after its last child; the last run of a level may be short."""
    log, runs = [], [[] for _ in range(levels + 1)]
    for count, node in enumerate(leaves, 1):
        for run in runs:
            log.append(node)
            run.append(node)
            if len(run) < fanout and count < len(leaves):
                break
            node = sha256("".join(run).encode()).hexdigest()
            run.clear()
    return log


def place(level: int, index: int, leaves: int, fanout: int) -> int:
    """Where ``postorder`` has a node: after all nodes that end at earlier leaves, and those below it."""
    before, at = min((index + 1) * fanout ** level, leaves) - 1, level
    while before:
        at += before
        before //= fanout
    return at


def sibling_runs(log: Sequence[str], leaves: int, fanout: int, levels: int, above: list[dict]) -> list[list[dict]]:
    """For each leaf, the other nodes of its run on every level, then ``above``."""
    paths = [above]
    for level in reversed(range(levels)):
        width = -(-leaves // fanout ** level)
        nodes = [log[place(level, i, leaves, fanout)] for i in range(width)]
        paths = [[{"before": "".join(nodes[i - i % fanout:i]),
                   "after": "".join(nodes[i + 1:i - i % fanout + fanout])}, *paths[i // fanout]] for i in range(width)]
    return paths


def node_logs(leaves: DataFrame, fanout: int, levels: int) -> list[DataFrame]:
    """The logs of all trees, by blocks: over the leaves, over the roots of their blocks, and so on.

    ``leaves`` has tree, block, at (from 0) and digest.  In the last log each tree has one block.
    """
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        first = rows["block"][0].as_py() == 0  # only this block can be a whole tree and end at a lower level
        log = postorder(rows["digest"].to_pylist(), fanout, height(len(rows), fanout) if first else levels)
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "leaves": [len(rows)],
                         "nodes": pa.array([log], pa.list_(pa.string()))})

    logs = []
    while True:
        logs.append(saved(leaves.select("tree", "block", "at", "digest").groupBy("tree", "block").applyInArrow(
            build, "tree string, block long, leaves long, nodes array<string>"), "merkle-log"))
        if logs[-1].where("block > 0").isEmpty():
            return logs
        leaves = blocks(logs[-1].select("tree", F.col("block").alias("at"), F.element_at("nodes", -1).alias("digest")),
                        fanout, levels)


def blocks(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    return leaves.withColumn("block", F.expr(f"at div {fanout ** levels}"))


def with_siblings(leaves: DataFrame, logs: Sequence[DataFrame], above: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Add ``proof`` to ``leaves``, given the ``proof`` of each tree's root in ``above``."""
    *lower, top = logs
    top = top.join(above, "tree")
    for log in reversed(lower):
        roots = blocks(log.select("tree", F.col("block").alias("at")), fanout, levels)
        proofs = _looked_up(roots, top, fanout, levels).select("tree", F.col("at").alias("block"), "proof")
        top = log.join(proofs, ["tree", "block"])
    return _looked_up(leaves, top, fanout, levels)


def _looked_up(leaves: DataFrame, log: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``leaves`` with their proofs, read from the log of their block."""
    runs = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
    kind = pa.struct({"siblings": runs, "subroot": pa.string(), "root": pa.string()})

    def look_up(rows: pa.Table, log: pa.Table) -> pa.Table:
        proofs = []
        if len(rows):
            block = log.to_pylist()[0]
            n, up = block["leaves"], block["proof"]
            tall = levels if block["block"] else height(n, fanout)
            start = block["block"] * fanout ** levels
            paths = sibling_runs(block["nodes"], n, fanout, tall, up["siblings"])
            proofs = [up | {"siblings": paths[at - start]} for at in rows["at"].to_pylist()]
        return rows.append_column("proof", pa.array(proofs, kind))

    return (leaves.groupBy("tree", "block").cogroup(log.groupBy("tree", "block"))
            .applyInArrow(look_up, T.StructType([*leaves.schema, T.StructField("proof", PROOF)])))


def prove(rows: DataFrame, digest: str, group: str, order: str, fanout: int = FANOUT,
          levels: int = LEVELS) -> DataFrame:
    """Add ``proof``: siblings on the way to the root, the root of the row's group, and the root of all.

    ``digest`` is a hex column such as ``row_digest`` gives.  In a group, leaves stand in the
    order of ``order``, then digest; groups stand in bytewise order; nulls come first in both.
    Each ``fanout`` nodes in a row become one, and so do those left over at the end, even a
    single one, until one node is left.  Equal rows are leaves of their own.  Other columns
    come through, whatever their names; pass narrow rows, as they are sorted.  An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = saved(rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"),
                               F.struct(*rows.columns).alias("row")), "merkle-leaves")
    placed = sequential_ids(packed, ["key", "digest"], "at", ["tree"], start=0).drop("key")
    leaves = blocks(placed, fanout, levels)
    logs = node_logs(leaves, fanout, levels)

    roots = logs[-1].select(F.col("tree").alias("name"), F.element_at("nodes", -1).alias("digest"))
    groups = blocks(sequential_ids(roots, ["name"], "at", start=0).withColumn("tree", F.lit("")), fanout, levels)
    tops = node_logs(groups, fanout, levels)
    root = tops[-1].select("tree", F.struct(F.array().cast(SIBLINGS).alias("siblings"),
                                            F.lit(None).cast("string").alias("subroot"),
                                            F.element_at("nodes", -1).alias("root")).alias("proof"))
    above = with_siblings(groups, tops, root, fanout, levels).select(
        F.col("name").alias("tree"), F.col("proof").withField("subroot", F.col("digest")).alias("proof"))
    proven = with_siblings(leaves, logs, above, fanout, levels)
    return proven.select(*(F.col("row")[c].alias(c) for c in rows.columns if c != "proof"), "proof")


def verified_documents(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of all documents by language, and whether each row still leads to its root.

    To show that a change is found, n_chars is one more in the rows checked whose id has a
    CRC-32 that 7 divides.
    """
    docs = read(spark, base, "documents")
    longer = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digest = lambda n_chars: row_digest(["doc_id", "source", "lang", n_chars, "text"])
    rows = prove(docs.select("doc_id", "lang", digest("n_chars").alias("leaf"), digest(longer).alias("found")),
                 "leaf", "lang", "doc_id")
    proof = F.col("proof")
    siblings = F.transform(proof["siblings"], lambda run: F.concat(run["before"], run["after"]))
    return rows.select(
        "doc_id", "leaf", proof["subroot"].alias("subroot"), proof["root"].alias("root"),
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("found"), proof["siblings"]).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

"""Groups of documents whose word shingles overlap, by prefixes under several token orders.

If two sets are similar enough, few tokens of either are missing from the other.  Under
any global order of the tokens, the first tokens of both must then share some.  So:

1. For one order after another, a document stays only if enough of its first tokens
   also occur among the first tokens of others.  What all orders leave are the documents
   that can have a partner at all; a short shared passage isn't enough.
2. Documents with equal sets become one class.  The tokens of a class are dealt into groups,
   few enough that most groups of two similar sets are equal.  The first groups of both, the
   fullest first, must then share one.  Classes that share a first group form families; a passage
   that many texts have in common seldom fills a group, so it ties few of them together.
3. Within families all classes are compared exactly, block by block, as products of
   token matrices.  Only a spanning star of each block's links is kept, never pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.common import read, saved
from beatline.llm.components import components
from beatline.llm.shingles import shingle_hashes

NO_ID = -(1 << 63)
#: Global orders of the tokens.  All put long shingles first, as few texts share one by
#: chance: the first by exact length, the others by rougher classes of it, each with an odd
#: factor that shuffles the hashes within a class.
ORDERS = ((0, 1), (2, 0xD6E8FEB86659FD93), (3, 0xA0761D6478BD642F))
HASH = np.uint64((1 << 56) - 1)
SMALL, BLOCK = 48, 384  # documents compared at a time: of many small families, of a large one


def at_least(n: int, percent: int) -> int:
    """How many of ``n`` tokens a partner must have."""
    return -(-n * percent // 100)


def ordered(tokens: np.ndarray, order: tuple[int, int]) -> np.ndarray:
    """The tokens under a global order, as keys that are equal only for equal tokens."""
    rough, factor = map(np.uint64, order)
    length = tokens >> np.uint64(56) >> rough << np.uint64(56)
    return np.sort(length | ((tokens & HASH) * factor & HASH))


def first_tokens(tokens: np.ndarray, order: tuple[int, int], percent: int) -> tuple[np.ndarray, int]:
    """The first tokens under an order, and how many of them a partner must share.

    A partner lacks at most ``n - at_least(n)`` tokens, so that many and ``more`` tokens
    hold at least ``more`` common ones.  A smaller partner may show fewer.
    """
    n = len(tokens)
    keys = ordered(tokens, order)
    more = max(1, n // 10)
    return keys[:n - at_least(n, percent) + more], max(1, at_least(n, percent) // 10)


def with_partners(docs: DataFrame, orders: Sequence[tuple[int, int]], width: int, percent: int) -> DataFrame:
    """``doc``, ``n_shingles``, ``sets`` and ``partner``: whether every order leaves the document a partner.

    ``sets`` has a digest of the shingles of each text of the document.
    """
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(text, width) for text in batch["text"]]
            docs = batch["doc"].to_numpy()
            for turn, order in enumerate(orders):
                firsts = [first_tokens(s, order, percent) for s in sets]
                lengths = [len(keys) for keys, _ in firsts]
                keys = np.concatenate([keys for keys, _ in firsts]) + np.uint64(turn)
                owner = np.repeat(np.arange(len(batch)), lengths)
                # Tokens that meet within the batch are settled here; one row stands for all.
                distinct, first, where, count = np.unique(
                    keys, return_index=True, return_inverse=True, return_counts=True)
                often = count > 1
                met = np.bincount(owner[often[where]], minlength=len(batch))
                yield pd.DataFrame({"token": distinct.view(np.int64), "doc": docs[owner[first]], "turn": turn,
                                    "shared": np.where(often, -1, 0), "n_shingles": 0, "needed": 0, "set": None})
                # One more row for each document, under a key of its own.
                yield pd.DataFrame({
                    "token": (docs.astype(np.uint64) * np.uint64(ORDERS[1][1])).view(np.int64), "doc": docs,
                    "turn": turn, "shared": met, "n_shingles": [len(s) for s in sets],
                    "needed": [needed for _, needed in firsts],
                    "set": None if turn else [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]})

    rows = docs.mapInPandas(
        tokens, "token long, doc long, turn int, shared long, n_shingles long, needed long, set binary")
    same = Window.partitionBy("token").orderBy("doc")
    token = F.col("needed") == 0
    beside = F.coalesce(F.lag(token).over(same), F.lead(token).over(same), F.lit(False))
    met = F.when(~token, F.col("shared")).when((F.col("shared") == 0) & beside, 1).otherwise(0)
    mine = [F.col("turn") == turn for turn in range(len(orders))]
    # Of several texts under one key, the one that needs least decides, so that none loses a partner.
    enough = [F.sum(F.when(m, F.col("met"))) >= F.min(F.when(m & ~token, F.col("needed"))) for m in mine]
    return (rows.withColumn("met", met).where("met > 0 or needed > 0")
            .groupBy("doc").agg(F.max("n_shingles").alias("n_shingles"), F.collect_set("set").alias("sets"),
                                reduce(Column.__and__, enough).alias("enough"))
            .select("doc", "n_shingles", "sets", ((F.col("n_shingles") > 0) & F.col("enough")).alias("partner")))


def size_levels(percent: int, longest: int = 1 << 40) -> list[int]:
    """Set sizes at which a new level begins; sets that can be similar are on one level or on neighbouring ones."""
    starts = [1]
    while starts[-1] < longest:
        starts.append(starts[-1] * 100 // min(percent, 95) + 1)
    return starts


def first_groups(tokens: np.ndarray, percent: int, levels: list[int]) -> np.ndarray:
    """Keys of a set's first groups of tokens, for its own size level and the next one.

    Two similar sets differ in ``d`` tokens at most, and thus in ``d`` groups, so that the first
    ``d + 1`` groups of both, under any order of all groups, share one.  Small sets go by
    single tokens, which are never empty.
    """
    n, keys = len(tokens), []
    spread = (tokens & HASH) * np.uint64(ORDERS[1][1])
    spread = (spread ^ (spread >> np.uint64(32))) * np.uint64(ORDERS[2][1])
    own = bisect_right(levels, n)
    for level in (own, own + 1) if n else ():
        largest = levels[level] - 1
        mark = np.uint64(level * ORDERS[2][1] % (1 << 64))
        if largest < 64:
            keys.append(tokens[:n - at_least(n, percent) + 1] + mark)
            continue
        count = 5 * (largest * (100 - percent) // percent) // 4 + 1
        group = (spread >> np.uint64(20)) % np.uint64(count)
        content = np.arange(count, dtype=np.uint64) * np.uint64(ORDERS[1][1]) + mark
        np.add.at(content, group, spread)
        size = np.bincount(group.astype(np.int64), minlength=count)
        keys.append(content[np.lexsort((content, -size))[:n * (100 - percent) // percent + 1]])
    return np.concatenate(keys) if keys else tokens


def families(classes: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc`` and ``family``: classes that share a first group of tokens, directly or through others."""
    levels = size_levels(percent)

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                keys = first_groups(shingle_hashes(text, width), percent, levels)
                yield pd.DataFrame({"token": keys.view(np.int64), "doc": doc})

    rows = saved(classes.select("doc", "text").mapInPandas(tokens, "token long, doc long"), "tokens")
    leader = rows.groupBy("token").agg(F.min("doc").alias("leader"), F.max("doc").alias("last"))
    links = rows.join(leader.where("leader < last"), "token").select("doc", "leader").distinct()
    return components(links, "doc", "leader").select(
        F.col("node").alias("doc"), F.col("component").alias("family"))


def with_blocks(members: DataFrame) -> DataFrame:
    """``members`` with a ``block``: about ``BLOCK`` documents of a family, of like set sizes.

    Only the counts by family and set size are put in order, so that no task sees all members
    of a large family; hashes part the documents of one size that are too many for a block.
    """
    sizes = members.groupBy("family", "n_shingles").agg(F.count("*").alias("docs"))
    before = F.sum("docs").over(Window.partitionBy("family").orderBy("n_shingles")) - F.col("docs")
    starts = sizes.select("family", "n_shingles", F.floor(before / BLOCK).alias("start"),
                          F.ceil(F.col("docs") / BLOCK).alias("parts"))
    return members.join(starts, ["family", "n_shingles"]).withColumn(
        "block", F.col("start") + F.pmod(F.xxhash64("doc"), "parts")).drop("start", "parts")


def linked(sets: list[np.ndarray], percent: int, chunk: int = 4096) -> np.ndarray:
    """Which pairs of sets have at least ``percent`` of their union in common."""
    tokens, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.cumsum(count > 1) - 1  # tokens of a single set can't be common
    held = count[where] > 1
    owner, at = owner[held], column[where[held]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((count > 1).sum()), chunk):
        part = slice(*np.searchsorted(at, (low, low + chunk)))
        matrix = np.zeros((len(sets), chunk), np.float32)
        matrix[owner[part], at[part] - low] = 1
        common += matrix @ matrix.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_star(links: np.ndarray) -> np.ndarray:
    """The position of the first member of each one's component."""
    label = np.arange(len(links))
    while True:
        lower = np.where(links, label[None, :], len(links)).min(axis=1)
        lower = np.minimum(lower, label)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def similar_groups(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4,
                   percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` percent of their union in common; the component is the smallest key that
    links lead to.  Texts without words, or null, have no shingles and no links.  Rows that
    share a key, or have none, count as one document that has all of their links; other
    columns are not looked at.
    """
    docs = df.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    profile = saved(with_partners(docs, ORDERS[:1], width, percent).drop("sets"), "profile", release=True)
    left = saved(docs.join(profile.where("partner").select("doc"), "doc"), "candidates",
                 release=True)
    sets = saved(with_partners(left, ORDERS[1:], width, percent).where("partner").select(
        "doc", F.explode("sets").alias("set")), "sets", release=True)
    member = sets.groupBy("set").agg(F.min("doc").alias("class"))
    same = sets.join(member, "set").select("doc", "class")
    # Texts are moved for one document of each class only.
    classes = saved(left.join(member.select(F.col("class").alias("doc")).distinct(), "doc"), "classes", release=True)
    family = families(classes, width, percent).join(
        profile.select("doc", "n_shingles"), "doc")

    # Small families are compared together, large ones in all pairs of their blocks.
    sized = family.join(family.groupBy("family").agg(F.count("*").alias("size")), "family")
    large = with_blocks(sized.where(F.col("size") > SMALL))
    small = sized.where(F.col("size") <= SMALL)
    bins = max(1, small.count() // SMALL)
    blocks = large.groupBy("family", "block").agg(F.min("n_shingles").alias("low"),
                                                  F.max("n_shingles").alias("high"))
    other = blocks.select("family", F.col("block").alias("other"), F.col("low").alias("low2"),
                          F.col("high").alias("high2"))
    pairs = (blocks.join(other, "family").where("block <= other")
             .where(100 * F.col("high") >= percent * F.col("low2"))
             .select("family", F.array_distinct(F.array("block", "other")).alias("both"))
             .withColumn("block", F.explode("both")))
    work = (large.join(pairs, ["family", "block"])
            .select("doc", "family", F.element_at("both", 1).alias("i"), F.element_at("both", -1).alias("j"))
            .union(small.select("doc", F.lit(NO_ID), F.pmod(F.xxhash64("family"), F.lit(bins)),
                                F.lit(0).cast("long"))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc")
        label = spanning_star(linked([shingle_hashes(t, width) for t in group["text"]], percent))
        docs = group["doc"].to_numpy()
        links = pd.DataFrame({"a": docs, "b": docs[label]})
        return links[links["a"] != links["b"]]

    links = (work.join(classes.select("doc", "text"), "doc").groupBy("family", "i", "j")
             .applyInPandas(compare, "a long, b long"))
    whole = components(links.union(same.where("doc <> class").select("doc", "class")))
    return profile.join(whole.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.when(F.col("doc") != NO_ID, F.col("doc")).alias(key), "n_shingles",
        F.coalesce("component", "doc").alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(read(spark, base, "documents"))

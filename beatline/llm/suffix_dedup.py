"""Removal of passages that occurred before, by sorting suffixes to a limited depth.

Two places repeat each other if the ``depth`` bytes from there on are equal, so suffixes
need no order beyond that depth.  They are sorted by most significant digits first, and
whatever a digit already tells apart leaves the sort:

1. The first digit of a place is the smallest hash among the short byte strings within
   its depth.  Neighbouring places mostly share it, so they travel as one run, and equal
   places always have equal digits.
2. The second digit is the hash of all bytes of the run.  Of equal runs all but the first
   are repeats as a whole; a run whose first digit nobody else has is unique.
3. What is left are runs that are equal in part.  Their places are sorted one by one by
   the hash of all ``depth`` bytes; equal neighbours are the repeated places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from beatline.llm.common import read, saved

NO_ID = -(1 << 63)
GRAM = 32         # bytes of the strings whose smallest hash is the first digit
BUFFER = 1 << 20  # bytes hashed at a time
PLACE = ["doc", "tag", "at"]  # key, hash of the text, position

BASE = 0x5851F42D4C957F2D
MIX = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hashes:
    """Hashes of any stretch of a buffer, from running sums modulo 2**64."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(Hashes.up):
            size = max(len(data) + 1, BUFFER + 1)
            Hashes.up, Hashes.down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hashes of the bytes from ``start`` to ``end``: arrays of places, or slices of them."""
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h = (h ^ (h >> np.uint64(32))) * MIX
        return h ^ (h >> np.uint64(29))


def smallest(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Value and place of the first smallest entry among each ``width`` neighbours."""
    place, reach = np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        less = values[step:] < values[:-step]
        values = np.where(less, values[step:], values[:-step])
        place = np.where(less, place[step:], place[:-step])
        reach += step
    return values, place


def runs_of(parts: list[np.ndarray], depth: int) -> pd.DataFrame:
    """Runs of places with the same first digit: ``part``, ``at``, ``n``, ``digit``, ``rest``."""
    starts = np.cumsum([0, *map(len, parts)])
    data = np.concatenate(parts)
    hashes, n = Hashes(data), len(data)
    grams = hashes.of(slice(0, n - GRAM + 1), slice(GRAM, n + 1))
    digit, place = smallest(grams, depth - GRAM + 1)
    inside = np.zeros(len(digit) + 1, bool)
    for low, high in zip(starts, starts[1:]):
        inside[low:high - depth + 1] = True
    inside[-1] = False
    turn = np.ones(len(digit) + 1, bool)
    turn[1:-1] = (place[1:] != place[:-1]) | ~inside[:-2]
    low = np.flatnonzero(turn[:-1] & inside[:-1])
    high = np.flatnonzero((turn[1:] | ~inside[1:]) & inside[:-1])
    part = np.searchsorted(starts, low, "right") - 1
    return pd.DataFrame({"part": part, "at": low - starts[part], "n": high - low + 1,
                         "digit": digit[low].view(np.int64),
                         "rest": hashes.of(low, high + depth).view(np.int64)})


def first_copies(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    """Mark all but the first of equal rows as known repeats, so that one row goes on for all.

    Known repeats get keys of their own: they needn't meet anything any more.  A place that
    comes twice, from a document delivered twice, is one place.
    """
    rows = rows.sort_values(PLACE, ignore_index=True)
    doc, tag, at = (rows[c].to_numpy() for c in PLACE)
    again = (doc[1:] == doc[:-1]) & (tag[1:] == tag[:-1]) & (at[1:] == at[:-1])
    if again.any():
        rows = rows[np.append(True, ~again)].reset_index(drop=True)
        doc, tag, at = (rows[c].to_numpy() for c in PLACE)
    rows["known"] = rows.duplicated(by)
    own = ((doc * 1_000_003 ^ tag) + at) * BASE_SIGNED
    rows["digit"] = np.where(rows["known"], own, rows["digit"])
    return rows


BASE_SIGNED = np.int64(BASE)


def segments(data: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of at most BUFFER bytes that overlap so that no place is lost."""
    for at in range(0, max(1, len(data) - depth + 1), BUFFER - depth + 1):
        yield at, data[at:at + BUFFER]


def came_again(order: WindowSpec) -> Column:
    """Whether the row before is the same place of the same document."""
    return F.coalesce(F.lag(F.struct(*PLACE)).over(order) == F.struct(*PLACE), F.lit(False))


def repeated_places(docs: DataFrame, depth: int) -> DataFrame:
    """``doc``, ``tag``, ``at``, ``n``: runs of ``n`` places whose next ``depth`` bytes occurred before.

    ``docs`` has ``doc``, ``tag`` and ``text``.  Rows that agree in ``doc`` and ``tag`` are one document.
    """
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(parts, owners) -> pd.DataFrame:
            found = runs_of(parts, depth)
            doc, tag, offset = np.array(owners, np.int64).T
            part = found.pop("part").to_numpy()
            return first_copies(found.assign(doc=doc[part], tag=tag[part], at=found["at"] + offset[part]),
                                ["digit", "rest"])

        for batch in batches:
            parts, owners, size = [], [], 0
            for doc, tag, text in zip(batch["doc"], batch["tag"], batch["text"]):
                for at, part in segments(np.frombuffer(text.encode(), np.uint8), depth):
                    if len(part) < depth:
                        continue
                    parts.append(part)
                    owners.append((doc, tag, at))
                    size += len(part)
                    if size >= BUFFER:
                        yield rows(parts, owners)
                        parts, owners, size = [], [], 0
            if parts:
                yield rows(parts, owners)

    found = docs.mapInPandas(runs, "digit long, rest long, doc long, tag long, at long, n int, known boolean")
    same = Window.partitionBy("digit").orderBy("rest", *PLACE)
    place = F.struct(*PLACE, "n")
    before = F.lag("rest").over(same)
    sorted_runs = saved(
        found.withColumn("before", before).withColumn("again", came_again(same)).withColumn("head", F.first(place).over(
            same.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("repeat", F.col("known") | F.coalesce(F.col("before") == F.col("rest"), F.lit(False)))
        # A run that differs from the one before leaves both it and the head of the group open.
        .where("not again and (repeat or before is not null)")
        .select("repeat", F.explode(F.when(F.col("repeat"), F.array(place))
                                    .otherwise(F.array(place, "head"))).alias("run"))
        .select("repeat", "run.*"), "runs", release=True)

    unsure = (sorted_runs.where("not repeat").groupBy("doc", "tag")
              .agg(F.collect_set(F.struct("at", "n")).alias("runs")))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                found = []
                for doc, text, tag, runs in batch.iloc[low:low + 500][
                        ["doc", "text", "tag", "runs"]].itertuples(index=False):
                    data = np.frombuffer(text.encode(), np.uint8)
                    for part in range(0, len(runs), 5000):
                        at, n = np.array([(r["at"], r["n"]) for r in runs[part:part + 5000]]).T
                        blocks = [data[a:a + m + depth - 1] for a, m in zip(at.tolist(), n.tolist())]
                        hashes = Hashes(np.concatenate(blocks))
                        start = np.cumsum([0, *map(len, blocks)])[:-1]
                        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                        first = np.repeat(start, n) + step
                        found.append(pd.DataFrame({
                            "digit": hashes.of(first, first + depth).view(np.int64),
                            "doc": doc, "tag": tag, "at": np.repeat(at, n) + step}))
                yield first_copies(pd.concat(found), ["digit"])

    same = Window.partitionBy("digit").orderBy(*PLACE)
    single = saved(
        docs.join(unsure, ["doc", "tag"])
        .mapInPandas(places, "digit long, doc long, tag long, at long, known boolean")
        .withColumn("repeat", F.col("known") | F.lag("doc").over(same).isNotNull())
        .withColumn("again", came_again(same))
        .where("repeat and not again").select(*PLACE, F.lit(1).alias("n")), "places", release=True)
    return sorted_runs.where("repeat").select(*PLACE, "n").union(single)


def cut(data: bytes, places, depth: int) -> tuple[bytes, int]:
    """``data`` without the ``depth`` bytes from each of the places on, and the spans removed."""
    edge = np.zeros(len(data) + 1, np.int64)
    at, n = np.array([(p["at"], p["n"]) for p in places], np.int64).T
    np.add.at(edge, at, 1)
    np.add.at(edge, at + n + depth - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return (np.frombuffer(data, np.uint8)[~gone].tobytes(),
            int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text",
                    depth: int = 100) -> DataFrame:
    """Add ``kept`` (binary) and ``n_spans``: the text without what occurred before it.

    A byte goes if it lies in ``depth`` bytes that also start earlier: in a row with a smaller
    ``key``, or earlier in the same text.  A null text is empty, a null key the smallest.
    Equal rows count as one document and get the same result; other rows that share a key
    are told apart by a 64-bit hash of their texts, which also puts them in order.
    """
    row = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID))
    content = F.coalesce(F.col(text), F.lit(""))
    tag = F.xxhash64(content)
    docs = df.select(row.alias("doc"), tag.alias("tag"), content.alias("text"))
    places = (repeated_places(docs, depth).groupBy(F.col("doc").alias("_doc"), F.col("tag").alias("_tag"))
              .agg(F.collect_list(F.struct("at", "n")).alias("_places")))

    @F.pandas_udf("kept binary, n_spans long")
    def trimmed(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t.encode(), 0) if p is None else cut(t.encode(), p, depth)
                             for t, p in zip(texts, places)], columns=["kept", "n_spans"])

    joined = df.withColumns({"_doc": row, "_tag": tag}).join(places, ["_doc", "_tag"], "left")
    return (joined.withColumn("_trimmed", trimmed(content, F.col("_places")))
            .select(*df.columns, "_trimmed.kept", "_trimmed.n_spans"))


def trimmed_documents(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once earlier passages are removed."""
    docs = read(spark, base, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return without_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))

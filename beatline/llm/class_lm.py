"""A class-based bigram language model, trained and applied over a whole corpus.

Each token belongs to a unit: every word that occurs often enough is a unit of its own, and
rarer words, seen or not, share one with the words that end in the same two bytes.  Exchange
clustering puts the units into classes: a unit moves to the class that raises the likelihood
of the class bigrams most, until nothing gains.  A token's probability is that of its class
after the class before it, times that of the word within its class.

Vocabulary and classes grow with the corpus.  Unit pairs are counted once and dealt into
parts, each with all neighbours of its units.  In every round, tasks count the neighbours of
their units by class and move half of the units; the class table is then summed up anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.common import read, saved
from beatline.llm.suffix_dedup import BUFFER, Hashes

END = 0  # unit that closes each text, and stands before its first word
COUNTS = "word_id long, ending int, n long"
HELD = 1 << 21  # words or pairs that a task counts at a time
PART = 1 << 20  # tokens for each part of the pairs
#: Added to each cell of the class table: a first count is then worth 0, as in x * log(x).
FIRST = np.exp(-1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def words(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash and ending of each word, and how many words each text has, some texts at a time.

    Words stand between ASCII white space; A-Z count as lower case.
    """
    def found(held: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = LOWER[np.frombuffer(b"\n".join([*held, b""]), np.uint8)]
        edges = np.flatnonzero(np.diff(~BLANK[data], prepend=False))
        start, end = edges[::2], edges[1::2]
        ending = data[end - 1] + np.where(end - start > 1, data[end - 2], 0).astype(np.uint16) * np.uint16(256)
        closed = np.cumsum([len(text) + 1 for text in held])
        return (Hashes(data).of(start, end).view(np.int64), ending,
                np.diff(np.searchsorted(start, closed), prepend=0))

    held, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if held and size + len(data) >= BUFFER:
            yield found(held)
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield found(held)


def word_counts(texts: DataFrame) -> DataFrame:
    """COUNTS of every word of ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def rows() -> pd.DataFrame:
            ids, ending = map(np.concatenate, zip(*held))
            order = np.argsort(ids)
            ids = ids[order]
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            return pd.DataFrame({"word_id": ids[first], "ending": ending[order[first]].astype(np.int32),
                                 "n": np.diff(first, append=len(ids))})

        for batch in batches:
            for ids, ending, _ in words(batch["text"]):
                held.append((ids, ending))
                size += len(ids)
                if size > HELD:
                    yield rows()
                    held, size = [], 0
        if size:
            yield rows()

    return (texts.select("text").mapInPandas(count, COUNTS).groupBy("word_id", "ending")
            .agg(F.sum("n").alias("n")))


@dataclass
class Units:
    """Numbers of the frequent words and of the endings that stand for all others."""

    ids: np.ndarray      # hashes of the frequent words in order; their units start at 1
    endings: np.ndarray  # by ending; rare endings share the last unit

    @property
    def size(self) -> int:
        return int(self.endings.max()) + 1

    def of(self, ids: np.ndarray, ending: np.ndarray) -> np.ndarray:
        if not len(self.ids):
            return self.endings[ending]
        at = np.searchsorted(self.ids, ids)
        known = self.ids[np.minimum(at, len(self.ids) - 1)] == ids
        return np.where(known, at + 1, self.endings[ending])


def with_ends(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The units of some texts in a row, with END before, between and after the texts."""
    out = np.full(len(units) + len(lengths) + 1, END, np.int32)
    out[np.arange(1, len(units) + 1) + np.repeat(np.arange(len(lengths)), lengths)] = units
    return out


def packed(entries: np.ndarray) -> bytes:
    """Three rows of 32-bit numbers, compressed with high bytes apart from low ones, after their length."""
    planes = entries.astype("<i4").view(np.uint8).reshape(3, entries.shape[1], 4).transpose(0, 2, 1)
    return entries.shape[1].to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="lz4", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=12 * n, codec="lz4"), np.uint8)
    planes = planes.reshape(3, 4, n).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view("<i4")[:, :, 0]


def unit_pairs(texts: DataFrame, units: Units, parts: int) -> DataFrame:
    """One row for each ``part``: units ``part``, ``part + parts`` and so on, with their neighbours.

    ``after`` and ``before`` hold the place of a unit in the part, a neighbour, and a count.
    """
    size, width = units.size, -(-units.size // parts)

    def dealt(unit: np.ndarray, other: np.ndarray) -> list[bytes]:
        keys = (unit % parts * width + unit // parts).astype(np.int64) * size + other
        keys, n = np.unique(keys, return_counts=True)
        place, other = np.divmod(keys, size)
        edges = np.searchsorted(place, np.arange(parts + 1) * width)
        entries = np.stack([place % width, other, n])
        return [packed(entries[:, low:high]) for low, high in zip(edges, edges[1:])]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def rows() -> pd.DataFrame:
            first, second = (np.concatenate(side) for side in zip(*((u[:-1], u[1:]) for u in held)))
            return pd.DataFrame({"part": np.arange(parts), "after": dealt(first, second),
                                 "before": dealt(second, first)})

        for batch in batches:
            for ids, ending, lengths in words(batch["text"]):
                held.append(with_ends(units.of(ids, ending), lengths))
                size += len(held[-1])
                if size > HELD:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": group["part"].iloc[:1], **{
            side: [packed(np.concatenate([unpacked(d) for d in group[side]], axis=1))]
            for side in ("after", "before")}})

    schema = "part int, after binary, before binary"
    return texts.select("text").mapInPandas(count, schema).groupBy("part").applyInPandas(whole, schema)


def class_table(pairs: DataFrame, parts: int, label: np.ndarray, classes: int) -> np.ndarray:
    """How often one class follows another (row before column)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(classes * classes)
        for batch in batches:
            for part, after in zip(batch["part"], batch["after"]):
                place, other, n = unpacked(after)
                total += np.bincount(label[part::parts][place] * classes + label[other], n, len(total))
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cell, "n": total[cell].astype(np.int64)})

    rows = (pairs.select("part", "after").mapInPandas(count, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(classes * classes)
    out[rows["cell"].to_numpy(np.int64)] = rows["n"]
    return out.reshape(classes, classes)


def best_classes(after: np.ndarray, before: np.ndarray, own: np.ndarray, old: np.ndarray,
                 table: np.ndarray) -> np.ndarray:
    """The class that suits each unit best, once the unit is taken out of its ``old`` one.

    ``after`` and ``before`` count its neighbours by class, without the ``own`` pairs it
    forms with itself.
    """
    n, row = FIRST * len(table), np.arange(len(old))
    cells, sums, columns = np.log(table + FIRST), table.sum(axis=1), table.sum(axis=0)
    right, left = after.sum(axis=1) + own, before.sum(axis=1) + own
    worth = (after @ cells.T + before @ cells + np.outer(own, np.diag(cells))
             - np.outer(right, np.log(sums + n)) - np.outer(left, np.log(columns + n)))
    rest, rest_before = table[old] - after, table.T[old] - before
    rest[row, old] -= before[row, old] + own
    rest_before[row, old] = rest[row, old]
    worth[row, old] = (
        (after * np.log(rest + FIRST)).sum(axis=1) + (before * np.log(rest_before + FIRST)).sum(axis=1)
        + own * np.log(rest[row, old] + FIRST)
        - right * np.log(sums[old] - right + n) - left * np.log(columns[old] - left + n))
    best = worth.argmax(axis=1)
    return np.where(worth[row, best] > worth[row, old] + 1e-6, best, old)


def moves(pairs: DataFrame, parts: int, label: np.ndarray, table: np.ndarray, turn: int) -> pd.DataFrame:
    """``unit`` and new ``label`` of the units that leave their class; every other part has its turn."""
    classes = len(table)

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, *sides in batch[["part", "after", "before"]].itertuples(index=False):
                units = np.arange(part, len(label), parts)
                if not len(units):
                    continue
                old, counts = label[units], []
                for side in sides:
                    place, other, n = unpacked(side)
                    same = units[place] == other
                    own = np.bincount(place[same], n[same], len(units))
                    cell = place[~same].astype(np.int64) * classes + label[other[~same]]
                    counts.append(np.bincount(cell, n[~same], len(units) * classes).reshape(-1, classes))
                new = best_classes(*counts, own, old, table)
                yield pd.DataFrame({"unit": units, "label": new})[new != old]

    return pairs.where(F.col("part") % 2 == turn).mapInPandas(move, "unit long, label long").toPandas()


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    return xlogx(table).sum() - xlogx(table.sum(axis=0)).sum() - xlogx(table.sum(axis=1)).sum()


def exchange(pairs: DataFrame, parts: int, label: np.ndarray, classes: int,
             gain: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Class of each unit and the class table, from the first classes in ``label``.

    A round counts only if it raises the likelihood.  It ends once neither half of the units
    adds more than the share ``gain``.
    """
    table = class_table(pairs, parts, label, classes)
    turn = idle = 0
    while idle < 2:
        moved = moves(pairs, parts, label, table, turn)
        new = label.copy()
        new[moved["unit"].to_numpy(np.int64)] = moved["label"]
        other = class_table(pairs, parts, new, classes) if len(moved) else table
        gained = likelihood(other) - likelihood(table)
        if gained > 0:
            label, table = new, other
        idle = 0 if gained > gain * xlogx(table).sum() else idle + 1
        turn = 1 - turn
    return label, table


@dataclass
class ClassModel:
    units: Units
    label: np.ndarray    # class of each unit
    follows: np.ndarray  # log10 probability of a word's share of its class after a class
    logs: np.ndarray     # log10(count + 1) of the frequent words, by unit
    counts: DataFrame
    n: int  # tokens, with the ends
    distinct: int
    documents: int


def train(texts: DataFrame, least: int = 10, endings: int = 300, classes: int | None = None,
          prior: float = 50.0) -> ClassModel:
    """Fit the model to the column ``text``.

    Words that occur ``least`` times are clustered one by one, rarer ones by their ending.
    Without a number of ``classes``, it grows with the root of the number of units.
    ``prior`` is the weight of a class's overall share among what follows a class.  An empty
    table gives a model in which every word is new.
    """
    counts = saved(word_counts(texts), "word-counts", release=True)
    documents = texts.count()
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, distinct = n + documents, distinct + (documents > 0)
    own = counts.where(F.col("n") >= least).select("word_id", "n").toPandas().sort_values("word_id")
    by_ending = (counts.where(F.col("n") < least).groupBy("ending")
                 .agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
                 .sort_values(["n", "ending"], ascending=[False, True]))
    often = by_ending["ending"].to_numpy(np.int64)[:endings]
    number = np.full(1 << 16, len(own) + 1 + len(often))
    number[often] = len(own) + 1 + np.arange(len(often))
    units = Units(own["word_id"].to_numpy(np.int64), number)

    # Add one to every word, and one unseen word to every ending.
    mass = np.zeros(units.size)
    mass[END] = documents + 1
    mass[1:len(own) + 1] = own["n"] + 1
    np.add.at(mass, number[by_ending["ending"].to_numpy(np.int64)], by_ending["n"] + by_ending["types"])
    mass[len(own) + 1:] += 1

    classes = classes or max(32, int(units.size ** 0.5 / 2))
    label = np.empty(units.size, np.int64)
    label[np.argsort(-mass, kind="stable")] = np.arange(units.size) % classes
    parts = 8 + n // PART
    pairs = saved(unit_pairs(texts, units, parts), "unit-pairs", release=True)
    label, seen = exchange(pairs, parts, label, classes)

    of_class = np.bincount(label, mass, classes)
    share = (seen + prior * of_class / of_class.sum()) / (seen.sum(axis=1, keepdims=True) + prior)
    with np.errstate(divide="ignore", invalid="ignore"):
        follows = np.log10(share) - np.log10(of_class)
    return ClassModel(units, label, follows, np.log10(mass[:len(own) + 1]), counts, n, distinct, documents)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of ``doc`` and ``text``.

    ``base_score`` is the log10 probability under single word counts plus one.
    """
    units, label, follows, logs = model.units, model.label, model.follows, model.logs
    end, trained = float(np.log10(model.documents + 1)), model.documents > 0

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low = 0
            for ids, ending, lengths in words(batch["text"]):
                docs = batch["doc"].to_numpy()[low:low + len(lengths)]
                low += len(lengths)
                found = units.of(ids, ending)
                classes = label[with_ends(found, lengths)]
                first = np.cumsum(lengths + 1) - lengths - 1
                owner = np.repeat(np.arange(len(docs)), lengths)
                rare = found >= len(logs)
                log = np.bincount(owner[~rare], logs[found[~rare]], len(docs))
                # Under a key of its own that no word has but by chance of 2**-64.
                yield pd.DataFrame({
                    "word_id": docs * 0x5851F42D + 77, "doc": docs, "n_tokens": lengths + 1,
                    "n_known": np.bincount(owner[~rare], minlength=len(docs)) + trained,
                    "steps": np.add.reduceat(follows[classes[:-1], classes[1:]], first), "log": end + log})
                yield pd.DataFrame({"word_id": ids[rare], "doc": docs[owner[rare]], "n_tokens": 0,
                                    "n_known": 0, "steps": 0.0, "log": 0.0})

    rows = docs.mapInPandas(
        parts, "word_id long, doc long, n_tokens long, n_known long, steps double, log double")
    met = rows.join(model.counts.select("word_id", "n"), "word_id", "left")
    rare = (F.col("n_tokens") == 0) & F.col("n").isNotNull()
    log = F.sum(F.col("log") + F.when(rare, F.log10(F.col("n") + 1)).otherwise(0.0))
    return met.groupBy("doc").agg(
        F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.count_if(rare)).alias("n_known"),
        (log - F.sum("n_tokens") * float(np.log10(model.n + model.distinct + 1))).alias("base_score"),
        (log + F.sum("steps")).alias("score"))


def held_out(key: Column) -> Column:
    """One document in seven, chosen by its id, is never learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 7 == 2


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document under the model and under single word counts."""
    docs = read(spark, base, "documents").select(F.col("doc_id").alias("doc"), "text")
    model = train(docs.where(~held_out(F.col("doc"))))
    return score(docs, model).select(
        F.col("doc").alias("doc_id"), held_out(F.col("doc")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score")

"""SentencePiece BPE encoding from a table of each prefix's last piece.

BPE gives every prefix of a text exactly one last piece.  An automaton over the vocabulary
names the pieces that end at a character; the one wanted is the piece that BPE leaves next
to the last piece of the text before it.  The table is filled from left to right, in time
that grows with the length of the text, and the ids are read off it backwards.

No piece of such a vocabulary goes on from another character to a space mark, and line feeds
are in no longer piece, so a text is encoded in stretches that begin with space marks or end at a
line feed, and what a stretch encodes to is kept for the next time.  For a vocabulary that has
pieces across these places, the whole text is one stretch.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.common import read

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_PIECE = float("-inf")
STRETCH = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}\n]+|{SPACE_MARK}+|\n")


class PieceBpe:
    """Encoder and decoder for one BPE model file with byte fallback, without symbols of the user's own.

    About ``keep`` pairs of pieces and twice as many stretches of up to 64 characters are remembered at a time.
    """

    def __init__(self, model_path: str, keep: int = 400_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=model_path)
        all_ids = range(library.get_piece_size())
        self.byte = {int(library.id_to_piece(i)[3:5], 16): i for i in all_ids if library.is_byte(i)}
        self.id = {library.id_to_piece(i): i for i in all_ids
                   if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.score = {piece: library.get_score(i) for piece, i in self.id.items()}
        self.automaton, self.known, self.pairs = ahocorasick.Automaton(), [], 0
        for piece in self.id:
            if len(piece) > 1:  # single characters need no search
                # The dict keeps which pieces BPE leaves next to this one.
                self.known.append({})
                self.automaton.add_word(piece, (len(piece), piece, self.known[-1]))
        self.automaton.make_automaton()
        whole = any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|.\n|\n.", piece, re.S) for piece in self.id)
        self.stretches = (lambda text: [text] if text else []) if whole else STRETCH.findall
        self.keep, self.seen, self.older = keep, {}, {}

    def merged(self, text: str) -> list[str]:
        """BPE by its definition: join the neighbours with the best score, the leftmost first."""
        parts, score = list(text), self.score.get
        pairs = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NO_PIECE:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def neighbours(self, left: str, right: str) -> bool:
        """Whether BPE leaves the two pieces as they are when they meet."""
        self.pairs += 1
        if self.pairs > self.keep:
            self.pairs = 0
            for known in self.known:
                known.clear()
        return self.merged(left + right) == [left, right]

    def last_pieces(self, text: str) -> list[str]:
        """For every prefix of ``text``, the last piece of its encoding.

        Where no longer piece fits, that is the last character, known to the model or not.
        """
        last, found = list(text), -1
        for end, (size, piece, known) in self.automaton.iter(text):  # of those that end together, the longest first
            if end > found:
                if size <= end:
                    left = last[end - size]
                    if (fits := known.get(left)) is None:
                        fits = known[left] = self.neighbours(left, piece)
                    if not fits:
                        continue
                last[end], found = piece, end
        return last

    def encode_stretch(self, text: str) -> bytes:
        last, at, ids = self.last_pieces(text), len(text) - 1, []
        while at >= 0:
            piece = last[at]
            at -= len(piece)
            if (known := self.id.get(piece)) is not None:
                ids.append(known)
            else:
                ids.extend(self.byte[b] for b in reversed(piece.encode()))
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without begin or end."""
        seen, stretches = self.seen, self.stretches(self.library.normalize(text))
        packed = list(map(seen.get, stretches))
        if None in packed:
            for i, stretch in enumerate(stretches):
                if packed[i] is None:
                    packed[i] = seen.get(stretch) or self.older.get(stretch) or self.encode_stretch(stretch)
                    if len(stretch) <= 64:
                        seen[stretch] = packed[i]
            if len(seen) > self.keep:  # what is used again moves on to the next dict
                self.older, self.seen = seen, {}
        return np.frombuffer(b"".join(packed), "i4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceBpe:
    """Built once in each Python worker."""
    return PieceBpe(model_path)


def encode(df: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the piece ids of ``text`` as an array, without begin or end.

    A null text counts as empty and has no ids.  Rows are independent of each other, so
    repeated rows and other columns come through as they are; a column that is called like
    ``ids`` is replaced.  ``model_path`` must be readable on every executor.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return coded(codec(model_path), texts, False)[0]

    return df.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode(df: DataFrame, model_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the text that ``ids`` stand for; null ids give an empty text."""
    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([codec(model_path).decode(row.values.to_numpy()) for row in rows], pa.string())

    return df.withColumn(out, decoded(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def encode_and_decode(df: DataFrame, model_path: str, text: str = "text", ids: str = "ids",
                      out: str = "decoded") -> DataFrame:
    """Add what ``encode`` and then ``decode`` add, in one pass with one Python worker a task."""
    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(coded(codec(model_path), texts, True), ["ids", "decoded"])

    found = df.withColumn(ids, both(F.coalesce(F.col(text), F.lit(""))))
    return found.withColumns({ids: F.col(ids)["ids"], out: F.col(ids)["decoded"]})


def coded(model: PieceBpe, texts: pa.Array, back: bool) -> list[pa.Array]:
    """The ids of each text and, if ``back``, what they decode to; one text at a time is held in Python."""
    flat, ends, decoded = array("i"), array("i", [0]), []
    for text in texts:
        ids = model.encode(text.as_py())
        flat.frombytes(ids.tobytes())
        ends.append(len(flat))
        if back:
            decoded.append(model.decode(ids))
    lists = pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, "i4")), pa.array(np.frombuffer(flat, "i4")))
    return [lists, pa.array(decoded, pa.string())] if back else [lists]


def encoded_documents(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = encode_and_decode(read(spark, base, "documents").select("doc_id", "text"), path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

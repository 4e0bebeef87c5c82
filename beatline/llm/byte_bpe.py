"""Byte-level BPE encoding and decoding as a reduction over a tree of halves.

A long text is halved until the parts are small, the parts are encoded by
themselves, and neighbours are joined on the way up.  Near a cut the tokens of
the two sides may differ from those of the whole text, so a join encodes a
window around the cut again.  The window grows on both sides until it reaches a
place where the split pattern always ends a match; tokens beyond such a place
depend only on text beyond it, so they are final.  Decoding concatenates the
token bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.common import read

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Split pattern that belongs to the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")

#: Places where every match of PATTERN ends: no alternative goes on from a letter
#: to something else, from a digit to something else, or from text to white space.
SETTLED = (r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"
           r"|(?<=[\p{L}\p{N}\p{P}])(?=[\x20\x09-\x0D])")


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks_path: str, leaf_chars: int = 8192):
        import regex
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in (line.split() for line in lines if line.strip())}
        self.leaf_chars = leaf_chars
        self.settled = regex.compile(SETTLED)
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={})
        self.token = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.library.encode_ordinary(text)
        cut = len(text) // 2
        return self._join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def _join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        start, end = self._settled_before(text, cut), self._settled_after(text, cut)
        keep = len(left) - self._tokens_in(reversed(left), text[start:cut])
        skip = self._tokens_in(right, text[cut:end])
        return left[:keep] + self.encode_window(text[start:end]) + right[skip:]

    def encode_window(self, text: str) -> list[int]:
        return self.library.encode_ordinary(text) if text else []

    def _tokens_in(self, tokens, text: str) -> int:
        """How many of ``tokens``, from the first on, make up the bytes of ``text``."""
        left, n = len(text.encode()), 0
        for token in tokens if left else ():
            left -= len(self.token[token])
            n += 1
            if left <= 0:
                break
        return n

    def _settled_before(self, text: str, cut: int) -> int:
        reach = 64
        while True:
            at = max(0, cut - reach)
            # One character more than the window lets the look-ahead see past the cut.
            found = [m.start() + at for m in self.settled.finditer(text[at:cut + 1])]
            if found or not at:
                return found[-1] if found else 0
            reach *= 2

    def _settled_after(self, text: str, cut: int) -> int:
        reach, at = 64, max(0, cut - 1)
        while True:
            found = self.settled.search(text[at:cut + reach])
            if found or cut + reach >= len(text):
                return found.start() + at if found else len(text)
            reach *= 2

    def decode(self, ids) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.library.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def codec(ranks_path: str) -> ByteBpe:
    """Built once in each Python worker."""
    return ByteBpe(ranks_path)


def pack(bpe: ByteBpe, text: str) -> bytes:
    return np.array(bpe.encode(text), "<u4").tobytes()


def unpack(bpe: ByteBpe, ids: bytes) -> bytes:
    return bpe.decode(np.frombuffer(ids, "<u4").tolist())


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  Rows are independent of each
    other, so repeated rows and other columns come through as they are.
    ``ranks_path`` must be readable on every executor.
    """
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        bpe = codec(ranks_path)
        return pd.Series([pack(bpe, t) for t in texts], dtype=object)

    return df.withColumn(ids, packed(F.coalesce(F.col(text), F.lit(""))))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that the packed ``ids`` stand for; null ids give no bytes."""
    @F.pandas_udf("binary")
    def unpacked(packs: pd.Series) -> pd.Series:
        bpe = codec(ranks_path)
        return pd.Series([unpack(bpe, p) for p in packs], dtype=object)

    return df.withColumn(out, unpacked(F.coalesce(F.col(ids), F.lit(b""))))


def encode_and_decode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
                      out: str = "decoded") -> DataFrame:
    """Add what ``encode`` and then ``decode`` add, in one pass.

    One Python worker for each task does both, where two calls would keep two of them, each
    with a vocabulary of its own in memory.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def coded(texts: pd.Series) -> pd.DataFrame:
        bpe = codec(ranks_path)
        packs = [pack(bpe, t) for t in texts]
        return pd.DataFrame({"ids": packs, "decoded": [unpack(bpe, p) for p in packs]}, dtype=object)

    return (df.withColumn("_coded", coded(F.coalesce(F.col(text), F.lit(""))))
            .withColumns({ids: F.col("_coded.ids"), out: F.col("_coded.decoded")}).drop("_coded"))


def encoded_documents(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read(spark, base, "documents").select("doc_id", "text")
    return encode_and_decode(docs, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

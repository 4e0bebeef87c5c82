"""Token ids on disk: documents in id order, each compressed by itself.

One zstandard dictionary, trained on serialized id arrays, is shared by all
documents, so that short ones compress well and can still be read alone.

A shard file holds, all integers little-endian:

* ``MAGIC`` and the SHA-256 of the dictionary (32 bytes);
* one zstandard frame for each document: its ids as unsigned 32-bit integers;
* the index: document ids (int64), id counts (int64), frame offsets (int64, one more);
* the number of documents (int64) and ``MAGIC`` again.

Tasks write shards under names that no other attempt uses.  The manifest, a Parquet
table that Spark commits as a whole, lists the shards of the attempts that counted.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.common import file_system, read, shared_folder
from beatline.llm.pieces import encoder

TOKENIZER_FILE = "byte_bpe_50k.json"
MAGIC = b"TOKENS01"
HEAD = len(MAGIC) + 32
NO_ID = -(1 << 63)  # stands for a null document id


def train_dictionary(df: DataFrame, tokenizer_path: str, text: str = "text",
                     sample: int = 500, max_chars: int = 20_000, size: int = 32_768) -> bytes:
    """A dictionary from the id arrays of at most ``sample`` texts of 1 to ``max_chars`` letters.

    Only the compression depends on the sample, never what is stored.
    """
    import zstandard

    rows = (df.where(F.length(text).between(1, max_chars)).select(text)
            .orderBy(F.xxhash64(text)).limit(sample).collect())
    arrays = [encoder(tokenizer_path).encode(row[0]) for row in rows]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: use them as they are
        return b"".join(arrays)[:size] or MAGIC


def write_tokens(df: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, closed by ``end_id``, to the new folder ``folder``.

    A null text has no ids but the closing one; rows with a null id come first; rows
    that share an id are kept, in the order of their texts.  An empty table gives an
    empty manifest.
    """
    import zstandard

    docs = df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer_path)
    digest, end = hashlib.sha256(dictionary).digest(), np.array([end_id], "<u4").tobytes()
    fs, path = file_system(folder)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/dictionary-{digest.hex()}") as out:
        out.write(dictionary)

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        squeeze = zstandard.ZstdCompressor(
            level=1, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        fs, path = file_system(folder)
        name, out, at = f"shard-{uuid.uuid4().hex}", None, HEAD
        ids, counts, offsets = [], [], [HEAD]
        for batch in batches:
            if out is None:
                out = fs.open_output_stream(f"{path}/{name}")
                out.write(MAGIC + digest)
            for key, content in zip(batch["doc_id"], batch["text"]):
                packed = encode(content) + end
                frame = squeeze(packed)
                out.write(frame)
                at += len(frame)
                ids.append(key)
                counts.append(len(packed) // 4)
                offsets.append(at)
        if out is not None:
            for values in (ids, counts, offsets, [len(ids)]):
                out.write(np.array(values, "<i8").tobytes())
            out.write(MAGIC)
            out.close()
            yield pd.DataFrame({"shard": [name], "n_docs": [len(ids)], "n_ids": [sum(counts)]})

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(shard, "shard string, n_docs long, n_ids long")
     .withColumn("part", F.spark_partition_id())
     .write.parquet(f"{folder}/manifest"))


class Shard:
    """One shard file, opened for reading; ``len`` and ``[position]`` reach single documents."""

    def __init__(self, fs, folder: str, name: str):
        import zstandard

        self.file = fs.open_input_file(f"{folder}/{name}")
        size = self.file.size()
        if self.file.read_at(8, size - 8) != MAGIC:
            raise ValueError(f"{name} is not a whole shard")
        n = int(np.frombuffer(self.file.read_at(8, size - 16), "<i8")[0])
        index = np.frombuffer(self.file.read_at(24 * n + 8, size - 24 - 24 * n), "<i8")
        self.ids, self.counts, self.offsets = index[:n], index[n:2 * n], index[2 * n:]
        digest = self.file.read_at(32, len(MAGIC)).hex()
        with fs.open_input_file(f"{folder}/dictionary-{digest}") as file:
            dictionary = zstandard.ZstdCompressionDict(file.read())
        self.expand = zstandard.ZstdDecompressor(dict_data=dictionary).decompress

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, at: int) -> bytes:
        """The packed ids of the document at this position."""
        start, end = self.offsets[at:at + 2].tolist()
        return self.expand(self.file.read_at(end - start, start))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a token folder: ``doc_id``, ``start`` (the ids before it), ``ids`` (packed)."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard, so a single task can number them.
    shards = spark.read.parquet(f"{folder}/manifest").select(
        "shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = file_system(folder)
        for batch in batches:
            for name, start in zip(batch["shard"], batch["start"]):
                shard = Shard(fs, path, name)
                starts = start + np.cumsum(shard.counts) - shard.counts
                for at in range(0, len(shard), 1000):
                    part = range(at, min(at + 1000, len(shard)))
                    yield pd.DataFrame({
                        "doc_id": pd.array([None if shard.ids[i] == NO_ID else shard.ids[i]
                                            for i in part], "Int64"),
                        "start": starts[at:at + 1000], "ids": [shard[i] for i in part]})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks).mapInPandas(documents, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, base: str, tokenizer_path: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Write all documents as token ids, read them back, and list where each begins."""
    folder = folder or shared_folder(spark, "tokens")
    write_tokens(read(spark, base, "documents"), folder,
                 tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))

"""Token counts through a cache that is keyed by what was counted.

A count depends on the text and on the tokenizer alone, so the cache holds it under
the digest of the text and the digest of the tokenizer file.  Each run joins its rows
to the cache, encodes every distinct text that is missing once, appends those counts,
and reads all counts from the cache.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.common import read, shared_folder
from beatline.llm.pieces import encoder

TOKENIZER_FILE = "word_bpe_49k.json"
CACHE_SCHEMA = "version string, digest binary, n_tokens long"


def count_tokens(df: DataFrame, tokenizer_path: str, cache: str, text: str = "text",
                 out: str = "n_tokens") -> DataFrame:
    """Add ``out``: the number of tokens of ``text`` without added special tokens.

    ``cache`` is a Parquet folder that grows with each run; it may not exist yet.  A
    null text counts as empty.  Repeated texts are encoded once.  Nothing but a null is
    folded before the digest, as tokenizers tell all other texts apart.  Two runs that
    append the same text at once leave two equal rows, which are read as one.
    ``tokenizer_path`` must be readable on every executor.
    """
    spark = df.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()

    @F.pandas_udf("long")
    def encoded(texts: pd.Series) -> pd.Series:
        count = encoder(tokenizer_path, True).encode
        return pd.Series([count(t) for t in texts], dtype="int64")

    def counts() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
        return rows.groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias(out))

    content = F.coalesce(F.col(text), F.lit(""))
    keyed = df.withColumn("_digest", F.unhex(F.sha2(content, 256)))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    misses = (keyed.select("_digest", content.alias("_text"))
              .join(counts(), "_digest", "left_anti").dropDuplicates(["_digest"]))
    (misses.select(F.lit(version).alias("version"), F.col("_digest").alias("digest"),
                   encoded("_text").alias("n_tokens"))
     .write.mode("append").parquet(cache))
    return keyed.join(counts(), "_digest").drop("_digest")


def document_token_counts(spark: SparkSession, base: str, limit: int = 2048,
                          tokenizer_path: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read(spark, base, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = count_tokens(docs, path, cache or shared_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))

"""Benchmark items inside documents, by MinHash containment.

A document that holds a share of an item's shingles lacks only the rest.  So among the
item's smallest shingle hashes, one more than may be missing, at least one must occur in
the document.  Items are partitioned by size, and each partition has a sketch just long
enough for that: short items need a few hashes, however long the documents are.  The
documents' shingles are joined to the sketches, and the pairs found are verified by exact
containment of all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.common import ascii_lower, read, saved

#: Digits, letters and everything beyond ASCII: punctuation and case don't hide an item.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
#: Tables of up to so many rows of a few dozen bytes are sent to all executors.
BROADCAST_ROWS = 200_000


def shingles(df: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``key`` and ``shingle``: the hash of every ``width`` words in a row."""
    words = df.select(key, F.regexp_extract_all(
        ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD)).alias("words"))

    def row(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *(F.get("words", at + k) for k in range(1, width)))

    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(0)))
    return words.select(key, F.explode(F.transform(starts, row)).alias("shingle"))


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is counted to be small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5,
                    share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles`` and ``containment`` of each item in a document.

    A pair counts if the document has at least ``share`` of the item's distinct shingles of
    ``width`` words.  Items with fewer words, and texts that are null or empty, are never
    found.  Rows that share an id are read as one text with the shingles of all; rows without
    an id are left out, as nothing could refer to them.
    """
    parts = saved(shingles(items.where("item_id is not null"), "item_id", "text", width).distinct()
                  .withColumn("n_shingles", F.count("*").over(Window.partitionBy("item_id"))),
                  "item-shingles")
    # Sizes from 2**k on form a partition; its largest item sets the length of the sketches.
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
    sketches = parts.withColumn("rank", rank).where(
        F.col("rank") <= F.floor((1 - share) * largest + 1e-9) + 1).select("item_id", "shingle")
    known = docs.where("doc_id is not null").select("doc_id", "text")
    pairs = saved(shingles(known, "doc_id", "text", width).join(small(sketches), "shingle")
                  .select("doc_id", "item_id").distinct(), "candidates")
    suspects = known.join(small(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    common = (shingles(suspects, "doc_id", "text", width).join(small(parts), "shingle")
              .join(pairs, ["doc_id", "item_id"], "left_semi")
              .groupBy("doc_id", "item_id", "n_shingles")
              .agg(F.count_distinct("shingle").alias("common")))
    containment = F.col("common") / F.col("n_shingles")
    return common.where(containment >= share).select(
        "doc_id", "item_id", "n_shingles", containment.alias("containment"))


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(read(spark, base, "documents"), read(spark, base, "benchmark"))

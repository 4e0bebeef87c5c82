"""From raw documents to encoded training text.

Each stage gets the table that its predecessor wrote, so a run that breaks off has lost one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import byte_bpe, decontaminate, jaccard_join, quality_rules, suffix_dedup
from beatline.llm.common import read, saved


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the base rules and those learned from the labels."""
    rules = quality_rules.learn_rules(docs, read(spark, base, "labels"))
    return quality_rules.judge(docs, rules).where("kept").select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row`` number of its own for each row, as ids can be missing or shared.

    It is written, because the numbers would change if the rows came in another order.
    """
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered", release=True)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; one without an id comes last."""
    rows = numbered(docs)
    groups = jaccard_join.similar_groups(rows, "row", width=5, percent=80)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Texts without passages that an earlier document has; characters cut in two go as well."""
    trimmed = suffix_dedup.without_repeats(docs)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = F.col("n_spans") > 0
    return trimmed.withColumn("text", F.when(changed, text).otherwise(F.col("text"))).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    rows = numbered(docs)
    texts = rows.select(F.col("row").alias("doc_id"), "text")
    leaks = decontaminate.contained_items(texts, read(spark, base, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document that is left, with its token ids and the bytes they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    coded = byte_bpe.encode_and_decode(docs, path)
    return coded.select(*docs.columns, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Pass the documents of ``base`` through all stages."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base), name.replace(" ", "-").lower(), release=True)
    return STAGES[-1][1](spark, docs, base)

"""License phrases and notices in documents, found by diagonal voting.

Every pair of neighbouring words of a document is joined to the places where license
templates have that pair.  A pair at word i of the document and word j of the template
votes for the diagonal i - j.  Words that were added or left out shift the diagonal a
little, so neighbouring diagonals are merged.  The span is verified by the share of the
template's pairs that it holds: all for short phrases, most for notices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.common import ascii_lower, read

#: Digits, lower-case letters and everything beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"

#: Phrases that must stand word by word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that may be changed a little; labels of their own.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
}


def template_pairs(spark: SparkSession, phrases: dict[str, str],
                   notices: dict[str, str]) -> DataFrame:
    """One row for each pair of neighbouring words of each template."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            words = text.split()
            rows += [(text, label, exact, len(words), at, " ".join(words[at:at + 2]))
                     for at in range(len(words) - 1)]
    return spark.createDataFrame(
        rows, "template string, label string, exact boolean, length int, at int, pair string")


def license_spans(df: DataFrame, key: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  share: float = 0.8, shift: int = 3) -> DataFrame:
    """One row per document and license span, and one without a span for each document.

    Columns: ``key``, ``n_words``, ``label``, ``exact``, ``start`` (first word of the span),
    ``score`` (the share of the template's word pairs found).  Notices count from ``share``
    on; diagonals up to ``shift`` apart are one span.  A null text has no words.  ``key``
    must tell the documents apart: rows that share one are read as one text.
    """
    pairs = template_pairs(df.sparkSession, PHRASES if phrases is None else phrases,
                           NOTICES if notices is None else notices)
    words = df.select(key, F.regexp_extract_all(
        ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD)).alias("words"))
    # The templates are a parameter of a few hundred rows at most: safe to broadcast.
    # The first place of each document stays without a match, to carry its word count.
    votes = (words.select(key, F.size("words").alias("n_words"), F.posexplode_outer(F.transform(
                 "words", lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1)))))
             .withColumnRenamed("col", "pair")
             .join(F.broadcast(pairs), "pair", "left")
             .where("template is not null or coalesce(pos, 0) = 0")
             .withColumn("diagonal", F.col("pos") - F.col("at")))
    of_template = Window.partitionBy(key, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(of_template) > F.when(
        F.col("exact"), 0).otherwise(shift)
    spans = (votes.withColumn("new", F.when(apart, 1).otherwise(0))
             .withColumn("span", F.sum("new").over(of_template))
             .groupBy(key, "n_words", "template", "label", "exact", "length", "span")
             .agg(F.min("pos").alias("start"), F.count_distinct("at").alias("found")))
    score = F.col("found") / (F.col("length") - 1)
    return (spans.withColumn("score", F.coalesce(score, F.lit(0.0)))
            .withColumn("valid", F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(share))
            .select(key, "n_words", "exact", "score", F.when(F.col("valid"), F.col("label"))
                    .alias("label"), F.when(F.col("valid"), F.col("start")).alias("start")))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Places and labels of license phrases in every document."""
    spans = license_spans(read(spark, base, "documents").select("doc_id", "text"))
    exact = F.col("exact") & F.col("label").isNotNull()
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(exact, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("score").alias("score"))

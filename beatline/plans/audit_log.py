"""Keeping the assistant's audit log: questions asked in chat are added, spoken ones are marked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.operators.ids import sequential_ids, with_next
from beatline.plans.assistant import audit_rows
from beatline.sources.store import append_batch, appended_rows, publish_tables, published_tables, stored_tables
from beatline.sources.tables import read_table

LOG = "agent_audit"
CHAT_QUESTIONS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("audit_id", T.LongType()), ("message_id", T.LongType()), ("timestamp", T.TimestampType()),
    ("question", T.StringType()), ("final_answer", T.StringType()), ("input_mode", T.StringType()),
    ("detected_language", T.StringType()), ("session_id", T.StringType()))])


def append_audit_rows(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Log rows for the questions asked in chat, with the ids that follow the log's highest.

    The answer is the assistant's message right after the question.  With ``store``, the rows are
    appended there, also as JSON lines; questions that it has already are left out, so a second run over the same
    messages adds nothing.  Rows once logged never change.
    """
    messages = read_table(spark, base, "chat_messages").drop("thinking")
    followed = with_next(messages, ["session_id"], ["created_at", "id"], {"answered_by": "sender", "answer": "text"})
    questions = followed.where(F.col("sender") == "user").withColumn(
        "final_answer", F.when(F.col("answered_by") == "assistant", F.col("answer")))

    top = read_table(spark, base, "agent_audit").agg(F.max("audit_id")).first()[0] or 0
    if store:
        added = appended_rows(spark, store, LOG, CHAT_QUESTIONS)
        top = max(top, added.agg(F.max("audit_id")).first()[0] or 0)
        questions = questions.join(added.select(F.col("message_id").alias("id")), "id", "left_anti")
    rows = sequential_ids(questions, ["created_at", "id"], "audit_id", start=top + 1).select(
        "audit_id", F.col("id").alias("message_id"), F.col("created_at").alias("timestamp"),
        F.col("text").alias("question"), "final_answer", F.lit("text").alias("input_mode"),
        F.lit("en-IN").alias("detected_language"), "session_id")
    if store and not rows.isEmpty():
        append_batch(rows, store, LOG)
    return rows


APPEND_AUDIT_ROWS_SQL = """
WITH m AS (SELECT *, lead(sender) OVER w AS next_sender, lead(text) OVER w AS next_text
           FROM chat_messages WINDOW w AS (PARTITION BY session_id ORDER BY created_at, id))
SELECT (SELECT coalesce(max(audit_id), 0) FROM agent_audit) + row_number() OVER (ORDER BY created_at, id) AS audit_id,
       id AS message_id, created_at AS timestamp, text AS question,
       CASE WHEN next_sender = 'assistant' THEN next_text END AS final_answer,
       'text' AS input_mode, 'en-IN' AS detected_language, session_id
FROM m WHERE sender = 'user'
"""


def with_spoken_questions(log: DataFrame, turns: DataFrame) -> DataFrame:
    """``log`` with input mode and language of each question's last voice turn, if it has one."""
    last = turns.where(F.col("audit_id").isNotNull()).groupBy("audit_id").agg(
        F.max_by(F.struct("detected_language"), F.struct("at", "voice_id")).alias("turn"))
    spoken = F.col("turn").isNotNull()
    return log.join(last, "audit_id", "left").withColumns({
        "input_mode": F.when(spoken, "voice").otherwise(F.col("input_mode")),
        "detected_language": F.when(spoken, F.col("turn.detected_language")).otherwise(F.col("detected_language")),
    }).select(log.columns)


def mark_voice_questions(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Mark the logged questions that were spoken, with the language heard.

    With ``store``, the log last published there is updated, or the given one if there is
    none, and published with all its columns as a new version.  The same turns give the same log again.
    """
    log, turns = audit_rows(spark, base), read_table(spark, base, "voice_turns")
    if store:
        update = lambda: with_spoken_questions(stored_tables(spark, store).get(LOG, log), turns)
        publish_tables(spark, store, {LOG: update})
        marked = published_tables(spark, store)[LOG]
    else:
        marked = with_spoken_questions(log, turns)
    return marked.select("audit_id", "input_mode", "detected_language", "session_id")


MARK_VOICE_QUESTIONS_SQL = """
WITH a AS (SELECT * FROM agent_audit QUALIFY row_number() OVER (PARTITION BY audit_id) = 1),
t AS (SELECT audit_id, detected_language FROM voice_turns WHERE audit_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY "at" DESC NULLS LAST, voice_id DESC) = 1)
SELECT a.audit_id, CASE WHEN t.audit_id IS NULL THEN a.input_mode ELSE 'voice' END AS input_mode,
       CASE WHEN t.audit_id IS NULL THEN a.detected_language ELSE t.detected_language END AS detected_language,
       a.session_id
FROM a LEFT JOIN t USING (audit_id)
"""

"""Alerts for new incidents that no patrol unit was assigned to in time.

The two feeds run as one stream, and Spark's state keeps one row per incident: what it is,
its first assignment and the latest time seen.  All of these are minima and maxima, so copies and
late messages change nothing.  Each micro-batch looks at the incidents it touched and
those still waiting, and logs an alert, a change of it, or its withdrawal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.sources.tables import read_table
from beatline.streaming.feeds import _folders, _run, feed_stream, table_glob

ALERT = ["incident_id", "severity", "station_id", "deadline", "assigned_at"]
ALERTS = "incident_id string, severity string, station_id string, deadline timestamp, assigned_at timestamp"


def incident_states(feed: DataFrame, updates: DataFrame, units: DataFrame, minutes: float) -> DataFrame:
    """One row per incident: ``what`` it is if it came in as new, when it was assigned, the latest time seen."""
    opened = F.struct("severity", F.col("stationId").alias("station_id"),
                      F.timestamp_micros(F.unix_micros("timestamp") + F.lit(round(minutes * 6e7))).alias("deadline"))
    arrived = feed.select(F.col("id").alias("incident_id"), F.when(F.col("status") == "new", opened).alias("what"),
                          F.lit(None).cast("timestamp").alias("assigned_at"), F.col("timestamp").alias("seen"))
    known = updates.join(units.select(F.col("id").alias("unit_id"), F.lit(True).alias("known")), "unit_id", "left")
    sent = F.when((F.col("action") == "assign") & F.col("known"), F.col("at"))
    changed = known.select("incident_id", F.lit(None).cast(arrived.schema["what"].dataType).alias("what"),
                           sent.alias("assigned_at"), F.col("at").alias("seen"))
    return arrived.unionByName(changed).groupBy("incident_id").agg(
        F.max("what").alias("what"), F.min("assigned_at").alias("assigned_at"), F.max("seen").alias("seen"))


def _before(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that earlier micro-batches wrote."""
    schema = f"{schema}, batch long"
    if not batch_id:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).where(F.col("batch") < batch_id)


def log_alerts(states: DataFrame, batch_id: int, out: str) -> None:
    """Write what the micro-batch ``batch_id`` changes: the clock, the incidents waiting, and the alerts.

    All is computed from earlier micro-batches and this one, so one that is repeated
    after a restart writes the same again.
    """
    spark = states.sparkSession

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")

    write(states, "touched")
    states = spark.read.schema(states.schema).parquet(f"{out}/touched/batch={batch_id}")
    write(states.agg(F.max("seen").alias("now")), "clock")
    now = F.lit(spark.read.schema("now timestamp, batch long").parquet(f"{out}/clock").where(
        F.col("batch") <= batch_id).agg(F.max("now")).first()[0])
    touched = states.where("what IS NOT NULL").select("incident_id", "what.*", "assigned_at")
    waiting = _before(spark, f"{out}/waiting", ALERTS, batch_id).where(F.col("batch") == batch_id - 1).select(ALERT)
    looked_at = touched.unionByName(waiting.join(touched, "incident_id", "left_anti")).select(ALERT)

    late = F.col("assigned_at").isNull() | (F.col("assigned_at") > F.col("deadline"))
    write(looked_at.where(F.col("assigned_at").isNull() & (F.col("deadline") >= now)), "waiting")
    overdue = looked_at.withColumn("overdue", (F.col("deadline") < now) & late)
    raised = current_alerts(_before(spark, f"{out}/alerts", f"{ALERTS}, overdue boolean", batch_id))
    last = raised.select("incident_id", F.col("assigned_at").alias("was_assigned"), F.lit(True).alias("raised"))
    news = overdue.join(last, "incident_id", "left").where(
        (F.col("overdue") & (F.col("raised").isNull() | ~F.col("assigned_at").eqNullSafe(F.col("was_assigned"))))
        | (~F.col("overdue") & F.col("raised")))
    write(news.select(*ALERT, "overdue"), "alerts")


def current_alerts(log: DataFrame) -> DataFrame:
    """The alerts that stand after all entries of the log."""
    return log.groupBy("incident_id").agg(
        F.max_by(F.struct(*ALERT[1:], "overdue"), "batch").alias("a")).where("a.overdue").select(
        "incident_id", *(f"a.{c}" for c in ALERT[1:]))


def overdue_incident_alerts(spark: SparkSession, base: str, minutes: float = 12, out_dir: str | None = None,
                            checkpoint: str | None = None, feed: str | None = None,
                            updates: str | None = None) -> DataFrame:
    """New incidents without a patrol unit ``minutes`` after their report, by the latest time in the feeds.

    ``<out_dir>/alerts`` is the log of alerts, where each micro-batch adds those it raises, changes or
    withdraws.  Run again with the same folders, the job goes on where it stopped.
    """
    out, cp = _folders(spark, "overdue", out_dir, checkpoint)
    states = incident_states(
        feed_stream(spark, feed or table_glob(base, "incident_feed"), "incident_feed"),
        feed_stream(spark, updates or table_glob(base, "incident_updates"), "incident_updates"),
        read_table(spark, base, "patrol_units"), minutes)
    _run(states.writeStream.outputMode("update").foreachBatch(lambda df, batch: log_alerts(df, batch, out)), cp)
    return current_alerts(spark.read.schema(f"{ALERTS}, overdue boolean, batch long").parquet(f"{out}/alerts"))


OVERDUE_INCIDENT_ALERTS_SQL = """
WITH i AS (SELECT * FROM incident_feed WHERE status = 'new' QUALIFY row_number() OVER (PARTITION BY id) = 1),
a AS (SELECT incident_id, min("at") AS assigned_at FROM incident_updates
      WHERE action = 'assign' AND unit_id IN (SELECT id FROM patrol_units) GROUP BY 1),
now AS (SELECT greatest((SELECT max(timestamp) FROM incident_feed), (SELECT max("at") FROM incident_updates)) AS t)
SELECT i.id AS incident_id, i.severity, i.stationId AS station_id, i.timestamp + INTERVAL 12 MINUTE AS deadline,
       a.assigned_at
FROM i LEFT JOIN a ON a.incident_id = i.id, now
WHERE i.timestamp + INTERVAL 12 MINUTE < now.t
  AND (a.assigned_at IS NULL OR a.assigned_at > i.timestamp + INTERVAL 12 MINUTE)
"""

"""Operational queries: requests, audit entries, notifications, reports, incidents, units.

Every feed table may hold repeated deliveries; incidents, updates and audit
rows are reduced to one row per id first.  "Now" is always a parameter
(``as_of``), never the wall clock, so a rerun gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.operators.frames import side_by_side
from beatline.operators.ids import sequential_ids
from beatline.operators.topk import top_k_per_group
from beatline.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-01 12:00:00"
OPEN_STATUSES = ["new", "dispatched", "in-progress"]
SKIPPED_PATH_PREFIXES = ["/docs", "/redoc", "/openapi", "/health", "/auth/login"]
STATE_CHANGING = ["POST", "PATCH", "PUT", "DELETE"]


def _ts(value: str):
    return F.to_timestamp(F.lit(value))


def incidents(spark: SparkSession, base: str) -> DataFrame:
    """Incident messages, one row per id (repeated deliveries are identical)."""
    return read_table(spark, base, "incident_feed").dropDuplicates(["id"])


def updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "incident_updates").dropDuplicates(["update_id"])


def request_trail(spark: SparkSession, base: str) -> DataFrame:
    """State-changing requests with the action text recorded for them."""
    r = read_table(spark, base, "request_log").dropDuplicates(["request_id"])
    skip = F.lit(False)
    for p in SKIPPED_PATH_PREFIXES:
        skip = skip | F.col("path").startswith(p)
    r = r.where(F.col("method").isin(STATE_CHANGING) & ~skip)
    elapsed = F.format_string("%.1f", F.bround("elapsed_ms", 1))
    action = F.concat(F.col("method"), F.lit(" "), F.col("path"), F.lit(" ("),
                      F.col("status_code").cast("string"), F.lit(") ["), elapsed, F.lit("ms]"))
    last = F.element_at(F.split("path", "/"), -1)
    return r.select("request_id", "ts", action.alias("action"),
                    F.when(F.length(last) > 0, last).otherwise(F.col("path")).alias("resource"))


REQUEST_TRAIL_SQL = """
SELECT request_id, ts,
       method || ' ' || path || ' (' || status_code || ') [' || printf('%.1f', round_even(elapsed_ms, 1))
         || 'ms]' AS action,
       CASE WHEN string_split(path, '/')[-1] <> '' THEN string_split(path, '/')[-1] ELSE path END
         AS resource
FROM request_log
WHERE method IN ('POST', 'PATCH', 'PUT', 'DELETE')
  AND NOT (starts_with(path, '/docs') OR starts_with(path, '/redoc') OR starts_with(path, '/openapi')
           OR starts_with(path, '/health') OR starts_with(path, '/auth/login'))
"""


def entry_hash(*cols) -> F.Column:
    """'0x' + the first 12 hex digits (upper case) of SHA-256 of the text."""
    text = F.concat_ws(":", *cols)
    return F.concat(F.lit("0x"), F.upper(F.substring(F.sha2(text, 256), 1, 12)))


def audit_entries_from_updates(spark: SparkSession, base: str) -> DataFrame:
    """Numbered, hashed audit entries for applied status changes and assignments."""
    inc = incidents(spark, base).select(F.col("id").alias("incident_id"))
    units = read_table(spark, base, "patrol_units").select(F.col("id").alias("unit_id"))
    u = updates(spark, base).join(inc, on="incident_id", how="left_semi")
    status = u.where(F.col("action") == "status").select(
        "update_id", "at", "incident_id",
        F.concat(F.lit("Updated incident status to "), F.coalesce("new_status", F.lit("")))
        .alias("action"))
    assign = u.where(F.col("action") == "assign").join(units, on="unit_id", how="left_semi").select(
        "update_id", "at", "incident_id",
        F.concat(F.lit("Assigned "), F.col("unit_id"), F.lit(" to "), F.col("incident_id"))
        .alias("action"))
    entries = sequential_ids(status.unionByName(assign), ["at", "update_id"], "n")
    n = F.col("n").cast("string")
    ident = F.concat(F.lit("AUD-"), F.when(F.length(n) >= 3, n).otherwise(F.lpad(n, 3, "0")))
    out = entries.select(ident.alias("id"), "at", "action",
                         F.col("incident_id").alias("resource"))
    return out.withColumn("hash", entry_hash(F.col("id"), F.col("action"), F.col("resource")))


AUDIT_ENTRIES_FROM_UPDATES_SQL = """
WITH u AS (SELECT * FROM incident_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1),
i AS (SELECT DISTINCT id FROM incident_feed),
a AS (
  SELECT update_id, "at", incident_id, 'Updated incident status to ' || coalesce(new_status, '') AS action
  FROM u WHERE action = 'status' AND incident_id IN (SELECT id FROM i)
  UNION ALL
  SELECT update_id, "at", incident_id, 'Assigned ' || unit_id || ' to ' || incident_id
  FROM u WHERE action = 'assign' AND incident_id IN (SELECT id FROM i)
    AND unit_id IN (SELECT id FROM patrol_units)),
n AS (SELECT *, row_number() OVER (ORDER BY "at", update_id) AS n FROM a),
e AS (SELECT CASE WHEN length(n::VARCHAR) >= 3 THEN 'AUD-' || n ELSE 'AUD-' || lpad(n::VARCHAR, 3, '0') END AS id,
             "at", action, incident_id AS resource FROM n)
SELECT id, "at", action, resource,
       '0x' || upper(substring(sha256(id || ':' || action || ':' || resource), 1, 12)) AS hash
FROM e
"""


def latest_alerts(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` newest notifications per user as alert lines."""
    n = read_table(spark, base, "notifications")
    top = top_k_per_group(n, ["user_id"], [F.desc("created_at"), F.desc("id")], k, ["id"])
    return top.select("user_id", "rank", "id",
                      F.concat(F.col("title"), F.lit(": "), F.col("message")).alias("text"),
                      "created_at")


LATEST_ALERTS_SQL = """
SELECT user_id, rank::INT AS rank, id, title || ': ' || message AS text, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank
  FROM notifications) WHERE rank <= 5
"""


def unread_counts(spark: SparkSession, base: str) -> DataFrame:
    n = read_table(spark, base, "notifications")
    return n.groupBy("user_id", "category").agg(F.count_if(~F.col("read")).alias("unread"),
                                                 F.count(F.lit(1)).alias("total"))


UNREAD_COUNTS_SQL = """
SELECT user_id, category, count(*) FILTER (WHERE NOT read) AS unread, count(*) AS total
FROM notifications GROUP BY ALL
"""


def current_reports(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "report_edits")
    key = F.struct("edited_at", "edit_id")
    last = F.max_by(F.struct("title", "case_id", "status", "type", "sections", "edited_by",
                             "edited_at"), key)
    g = e.groupBy("report_id").agg(last.alias("l"), F.min("edited_at").alias("created_at"),
                                   F.count(F.lit(1)).alias("version"))
    return g.select("report_id", "l.*", "created_at", "version")


def report_search(spark: SparkSession, base: str, term: str | None = "report",
                  status: str | None = None) -> DataFrame:
    """Current reports whose title or case id contains ``term``, newest first."""
    r = current_reports(spark, base)
    t = (term or "").strip().lower()
    if t:
        r = r.where(F.lower("title").contains(t) | F.lower("case_id").contains(t))
    if status is not None:
        r = r.where(F.col("status") == status)
    r = sequential_ids(r, [F.desc("edited_at"), "report_id"], "position")
    return r.select(F.col("position").cast("int"), "report_id", "title",
                    "case_id", "status", F.col("edited_at").alias("updated_at"))


REPORT_SEARCH_SQL = """
WITH cur AS (SELECT * FROM report_edits
             QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT row_number() OVER (ORDER BY edited_at DESC, report_id)::INT AS position, report_id, title,
       case_id, status, edited_at AS updated_at
FROM cur WHERE contains(lower(title), 'report') OR contains(lower(case_id), 'report')
"""


def report_versions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each report's current state and its numbered version history."""
    out = _report_versions(spark, base)
    if out_dir:
        from beatline.sources.sinks import publish
        return publish(out, out_dir, "reports")
    return out


def _report_versions(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "report_edits")
    key = F.struct("edited_at", "edit_id")
    g = e.groupBy("report_id").agg(
        F.count(F.lit(1)).cast("int").alias("version"),
        F.min("edited_at").alias("created_at"),
        F.max_by(F.struct("edited_at", "edited_by", "title", "status", "type", "case_id",
                          "sections"), key).alias("l"),
        F.sort_array(F.collect_list(F.struct("edited_at", "edit_id", "edited_by", "note")))
        .alias("h"))
    history = F.transform("h", lambda x, i: F.struct(
        (i + 1).cast("int").alias("version"), x["edited_at"].alias("editedAt"),
        x["edited_by"].alias("editedBy"), x["note"].alias("note")))
    return g.select("report_id", "version", "created_at", F.col("l.edited_at").alias("updated_at"),
                    F.col("l.edited_by").alias("last_edited_by"), "l.title", "l.status", "l.type",
                    "l.case_id", "l.sections", history.alias("history"))


def open_incidents(spark: SparkSession, base: str, severity: str | None = None,
                   status: str | None = None) -> DataFrame:
    i = incidents(spark, base).where(F.col("status") != "resolved")
    if severity is not None:
        i = i.where(F.col("severity") == severity)
    if status is not None:
        i = i.where(F.col("status") == status)
    i = sequential_ids(i, [F.desc("timestamp"), "id"], "position")
    return i.select(F.col("position").cast("int"), "id", "type",
                    "severity", "status", "timestamp", "stationId")


OPEN_INCIDENTS_SQL = """
WITH i AS (SELECT * FROM incident_feed QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT row_number() OVER (ORDER BY timestamp DESC, id)::INT AS position, id, type, severity, status,
       timestamp, stationId
FROM i WHERE status <> 'resolved'
"""

SLOTS = ["00-06", "06-12", "12-18", "18-24"]


def incident_time_slots(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per six-hour slot of the day (UTC), all four slots always present."""
    i = incidents(spark, base)
    counts = i.groupBy(F.floor(F.hour("timestamp") / 6).cast("int").alias("s")).agg(
        F.count(F.lit(1)).alias("incidents"))
    slots = spark.range(len(SLOTS)).select(F.col("id").cast("int").alias("s"))
    j = slots.join(counts, on="s", how="left").withColumn(
        "incidents", F.coalesce("incidents", F.lit(0)).cast("long"))
    total = F.sum("incidents").over(Window.partitionBy())
    labels = F.array(*[F.lit(x) for x in SLOTS])
    return j.select(F.element_at(labels, F.col("s") + 1).alias("slot"), "incidents",
                    F.try_divide(F.lit(100.0) * F.col("incidents"), total).alias("pct"))


INCIDENT_TIME_SLOTS_SQL = """
WITH i AS (SELECT * FROM incident_feed QUALIFY row_number() OVER (PARTITION BY id) = 1),
c AS (SELECT floor(hour(timestamp) / 6)::INT AS s, count(*) AS n FROM i GROUP BY 1),
s AS (SELECT range::INT AS s FROM range(4))
SELECT ['00-06', '06-12', '12-18', '18-24'][s.s + 1] AS slot, coalesce(c.n, 0) AS incidents,
       100.0 * coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (), 0) AS pct
FROM s LEFT JOIN c USING (s)
"""


def shift_remaining(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whole minutes from ``as_of`` until each unit's next shift end."""
    u = read_table(spark, base, "patrol_units")
    now = _ts(as_of)
    valid = F.col("shiftEnd").rlike(r"^([01]?\d|2[0-3]):[0-5]\d$")
    end_today = F.try_to_timestamp(F.concat(F.date_format(now, "yyyy-MM-dd"), F.lit(" "),
                                            F.col("shiftEnd")), F.lit("yyyy-MM-dd H:mm"))
    end = F.when(end_today <= now, end_today + F.expr("INTERVAL 1 DAY")).otherwise(end_today)
    secs = F.unix_timestamp(end) - F.unix_timestamp(now)
    minutes = F.when(valid, F.floor(secs / 60)).cast("int")
    return u.select("id", F.col("shiftEnd").alias("shift_end"), minutes.alias("minutes_left"))


SHIFT_REMAINING_SQL = f"""
WITH u AS (SELECT id, shiftEnd,
             CASE WHEN regexp_matches(shiftEnd, '^([01]?\\d|2[0-3]):[0-5]\\d$')
                  THEN TIMESTAMP '{DEFAULT_AS_OF[:10]}' + to_minutes(
                         (split_part(shiftEnd, ':', 1)::INT * 60 + split_part(shiftEnd, ':', 2)::INT))
             END AS e FROM patrol_units)
SELECT id, shiftEnd AS shift_end,
       (floor(epoch(CASE WHEN e <= TIMESTAMP '{DEFAULT_AS_OF}' THEN e + INTERVAL 1 DAY ELSE e END
                   - TIMESTAMP '{DEFAULT_AS_OF}') / 60))::INT AS minutes_left
FROM u
"""


def kpi_summary(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open, closed and today's incidents, clearance rate, unit duty and response time."""
    i = incidents(spark, base)
    midnight = F.to_timestamp(F.to_date(_ts(as_of)))
    inc = i.agg(
        F.count_if(F.col("status").isin(OPEN_STATUSES)).alias("active_cases"),
        F.count_if(F.col("status") == "resolved").alias("closed_cases"),
        F.count_if(F.col("timestamp") >= midnight).alias("alerts_today"),
        F.count(F.lit(1)).alias("_n"))
    u = read_table(spark, base, "patrol_units").agg(
        F.count_if(F.col("status") != "off-duty").alias("on_duty_units"),
        F.count_if(F.col("status") == "off-duty").alias("off_duty_units"),
        F.avg("avgResponseTime").alias("_avg"))
    one = side_by_side(inc, u)
    return one.select(
        "active_cases", "closed_cases", "alerts_today",
        F.coalesce(F.bround(F.try_divide(F.lit(100.0) * F.col("closed_cases"), F.col("_n")), 1),
                   F.lit(0.0)).alias("clearance_rate"),
        "on_duty_units", "off_duty_units",
        F.coalesce(F.bround("_avg", 1), F.lit(0.0)).alias("avg_response_time"))


KPI_SUMMARY_SQL = f"""
WITH i AS (SELECT * FROM incident_feed QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT
  (SELECT count(*) FROM i WHERE status IN ('new', 'dispatched', 'in-progress')) AS active_cases,
  (SELECT count(*) FROM i WHERE status = 'resolved') AS closed_cases,
  (SELECT count(*) FROM i WHERE timestamp >= TIMESTAMP '{DEFAULT_AS_OF[:10]}') AS alerts_today,
  coalesce((SELECT round_even(100.0 * count(*) FILTER (WHERE status = 'resolved') / nullif(count(*), 0), 1)
            FROM i), 0.0) AS clearance_rate,
  (SELECT count(*) FROM patrol_units WHERE status <> 'off-duty') AS on_duty_units,
  (SELECT count(*) FROM patrol_units WHERE status = 'off-duty') AS off_duty_units,
  coalesce((SELECT round_even(avg(avgResponseTime), 1) FROM patrol_units), 0.0) AS avg_response_time
"""


#: Days that each range of the dashboard summary covers.
RANGES = {"today": 1, "7d": 7, "30d": 30}


def kpi_summary_range(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, range: str = "7d") -> DataFrame:
    """The dashboard summary over the last days up to ``as_of``, and how the clearance rate has changed.

    The rate is compared with that of as many whole days before.
    """
    if range not in RANGES:
        raise ValueError(f"range {range!r} is none of {', '.join(RANGES)}")
    days, now = RANGES[range], _ts(as_of)
    today = F.to_date(now)
    midnight, start, before = (F.date_sub(today, n).cast("timestamp") for n in (0, days - 1, 2 * days - 1))
    at, closed = F.col("timestamp"), F.col("status") == "resolved"
    mine, previous = at.between(start, now), (at >= before) & (at < start)
    inc = incidents(spark, base).where(at.between(before, now)).agg(
        F.count_if(mine & F.col("status").isin(OPEN_STATUSES)).alias("active_cases"),
        F.count_if(mine & closed).alias("closed_cases"),
        F.count_if(at >= midnight).alias("alerts_today"), F.count_if(mine).alias("_n"),
        F.count_if(previous & closed).alias("_closed_before"), F.count_if(previous).alias("_n_before"))

    def rate(part: str, whole: str):
        return F.coalesce(F.try_divide(F.lit(100.0) * F.col(part), F.col(whole)), F.lit(0.0))

    current = rate("closed_cases", "_n")
    units = kpi_summary(spark, base, as_of).select("on_duty_units", "off_duty_units", "avg_response_time")
    return side_by_side(inc, units).select(
        "active_cases", "closed_cases", "alerts_today", F.bround(current, 1).alias("clearance_rate"),
        F.bround(current - rate("_closed_before", "_n_before"), 1).alias("clearance_rate_trend"),
        "on_duty_units", "off_duty_units", "avg_response_time")


KPI_SUMMARY_RANGE_SQL = f"""
WITH i AS (SELECT *, timestamp BETWEEN TIMESTAMP '{DEFAULT_AS_OF[:10]}' - INTERVAL 6 DAY
                       AND TIMESTAMP '{DEFAULT_AS_OF}' AS mine,
             timestamp >= TIMESTAMP '{DEFAULT_AS_OF[:10]}' - INTERVAL 13 DAY
               AND timestamp < TIMESTAMP '{DEFAULT_AS_OF[:10]}' - INTERVAL 6 DAY AS previous
           FROM incident_feed QUALIFY row_number() OVER (PARTITION BY id) = 1),
s AS (SELECT count(*) FILTER (mine AND status IN ('new', 'dispatched', 'in-progress')) AS active_cases,
             count(*) FILTER (mine AND status = 'resolved') AS closed_cases,
             count(*) FILTER (mine AND timestamp >= TIMESTAMP '{DEFAULT_AS_OF[:10]}') AS alerts_today,
             coalesce(100.0 * count(*) FILTER (mine AND status = 'resolved')
                      / nullif(count(*) FILTER (mine), 0), 0) AS rate,
             coalesce(100.0 * count(*) FILTER (previous AND status = 'resolved')
                      / nullif(count(*) FILTER (previous), 0), 0) AS rate_before FROM i)
SELECT active_cases, closed_cases, alerts_today, round_even(rate, 1) AS clearance_rate,
       round_even(rate - rate_before, 1) AS clearance_rate_trend,
       (SELECT count(*) FROM patrol_units WHERE status <> 'off-duty') AS on_duty_units,
       (SELECT count(*) FROM patrol_units WHERE status = 'off-duty') AS off_duty_units,
       coalesce((SELECT round_even(avg(avgResponseTime), 1) FROM patrol_units), 0.0) AS avg_response_time
FROM s
"""


def kpi_trend_days(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                   days: int = 7) -> DataFrame:
    """Incidents per UTC day over the last ``days`` days up to ``as_of``'s date."""
    i = incidents(spark, base)
    last = F.to_date(_ts(as_of))
    cal = spark.range(1).select(F.explode(F.sequence(F.date_sub(last, days - 1), last)).alias("day"))
    counts = i.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    j = cal.join(counts, on="day", how="left")
    return j.select("day", F.date_format("day", "MMM dd").alias("label"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("incidents"))


KPI_TREND_DAYS_SQL = f"""
WITH i AS (SELECT * FROM incident_feed QUALIFY row_number() OVER (PARTITION BY id) = 1),
cal AS (SELECT unnest(generate_series(DATE '{DEFAULT_AS_OF[:10]}' - 6, DATE '{DEFAULT_AS_OF[:10]}',
                                      INTERVAL 1 DAY))::DATE AS day),
c AS (SELECT CAST(timestamp AS DATE) AS day, count(*) AS n FROM i GROUP BY 1)
SELECT cal.day, strftime(cal.day, '%b %d') AS label, coalesce(c.n, 0) AS incidents
FROM cal LEFT JOIN c USING (day)
"""

BUCKETS = ["00:00", "06:00", "12:00", "18:00"]


def kpi_trend_today(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Incidents of ``as_of``'s UTC date in four six-hour buckets."""
    i = incidents(spark, base).where(F.to_date("timestamp") == F.to_date(_ts(as_of)))
    counts = i.groupBy(F.floor(F.hour("timestamp") / 6).cast("int").alias("b")).agg(
        F.count(F.lit(1)).alias("n"))
    cal = spark.range(len(BUCKETS)).select(F.col("id").cast("int").alias("b"))
    labels = F.array(*[F.lit(x) for x in BUCKETS])
    return cal.join(counts, on="b", how="left").select(
        F.element_at(labels, F.col("b") + 1).alias("bucket"),
        F.coalesce("n", F.lit(0)).cast("long").alias("incidents"))


KPI_TREND_TODAY_SQL = f"""
WITH i AS (SELECT * FROM incident_feed QUALIFY row_number() OVER (PARTITION BY id) = 1),
c AS (SELECT floor(hour(timestamp) / 6)::INT AS b, count(*) AS n FROM i
      WHERE CAST(timestamp AS DATE) = DATE '{DEFAULT_AS_OF[:10]}' GROUP BY 1)
SELECT ['00:00', '06:00', '12:00', '18:00'][r.b + 1] AS bucket, coalesce(c.n, 0) AS incidents
FROM (SELECT range::INT AS b FROM range(4)) r LEFT JOIN c USING (b)
"""

STATUS_PRIORITY = {"on-patrol": 1, "responding": 2, "on-break": 3, "off-duty": 4}
SHIFT_BY_START = {"06:00": "Morning", "14:00": "Afternoon", "22:00": "Night", "09:00": "Day"}


def unit_roster(spark: SparkSession, base: str) -> DataFrame:
    u = read_table(spark, base, "patrol_units")
    prio = F.create_map(*[F.lit(x) for kv in STATUS_PRIORITY.items() for x in kv])
    shift = F.create_map(*[F.lit(x) for kv in SHIFT_BY_START.items() for x in kv])
    u = sequential_ids(u, [F.desc("incidentsThisMonth"), "id"], "perf_rank")
    return u.select("id", "status",
                    F.coalesce(F.element_at(prio, F.col("status")), F.lit(5)).cast("int")
                    .alias("priority"),
                    F.element_at(shift, F.col("shiftStart")).alias("shift"),
                    F.col("status").isin("on-patrol", "on-break").alias("available"),
                    F.size("officers").cast("int").alias("officer_count"),
                    F.col("perf_rank").cast("int"))


UNIT_ROSTER_SQL = """
SELECT id, status,
       (CASE status WHEN 'on-patrol' THEN 1 WHEN 'responding' THEN 2 WHEN 'on-break' THEN 3
                    WHEN 'off-duty' THEN 4 ELSE 5 END)::INT AS priority,
       CASE shiftStart WHEN '06:00' THEN 'Morning' WHEN '14:00' THEN 'Afternoon'
                       WHEN '22:00' THEN 'Night' WHEN '09:00' THEN 'Day' END AS shift,
       status IN ('on-patrol', 'on-break') AS available, len(officers)::INT AS officer_count,
       row_number() OVER (ORDER BY incidentsThisMonth DESC, id)::INT AS perf_rank
FROM patrol_units
"""


def incident_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Each incident's status, unit and timeline after its updates, in (at, update_id) order."""
    from beatline.streaming.lifecycle import fold_updates
    units = read_table(spark, base, "patrol_units").select(F.col("id").alias("unit_id"))
    return fold_updates(incidents(spark, base), updates(spark, base), units)


INCIDENT_LIFECYCLE_SQL = """
WITH i AS (SELECT * FROM incident_feed QUALIFY row_number() OVER (PARTITION BY id) = 1),
u AS (SELECT * FROM incident_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1),
ap AS (SELECT u.* FROM u JOIN i ON i.id = u.incident_id
       WHERE u.action = 'status'
          OR (u.action = 'assign' AND u.unit_id IN (SELECT id FROM patrol_units))),
agg AS (SELECT incident_id, count(*) AS n, max("at") AS last_at,
               list(CASE WHEN action = 'status' THEN new_status ELSE 'dispatched' END
                    ORDER BY "at", update_id)[-1] AS last_status,
               list(unit_id ORDER BY "at", update_id) FILTER (WHERE action = 'assign')[-1] AS last_unit
        FROM ap GROUP BY incident_id)
SELECT i.id, CASE WHEN agg.incident_id IS NOT NULL THEN agg.last_status ELSE i.status END AS status,
       coalesce(agg.last_unit, i.assignedUnitId) AS assigned_unit_id,
       (len(i.timeline) + coalesce(agg.n, 0))::INT AS timeline_length, agg.last_at AS last_update_at
FROM i LEFT JOIN agg ON agg.incident_id = i.id
"""

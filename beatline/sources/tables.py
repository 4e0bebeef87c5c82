"""Declared schemas of the input tables and their readers.

Every table is read with an explicit ``StructType``: a schema is never
inferred, so a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FIR_RECORDS = _struct(
    ("fir_id", L), ("district_name", S), ("unit_name", S), ("unit_id", L),
    ("fir_year", I), ("fir_month", I), ("fir_day", I), ("fir_type", S), ("fir_stage", S),
    ("crime_group_name", S), ("crime_head_name", S), ("latitude", D), ("longitude", D),
    ("act_section", S), ("io_name", S), ("kgid", S), ("male", I), ("female", I),
    ("boy", I), ("girl", I), ("accused_count", I), ("arrested_count", I),
    ("chargesheeted_count", I))

DISTRICT_GEO = _struct(("district_name", S), ("latitude", D), ("longitude", D), ("area_km2", D))

POSITION = _struct(("lat", D), ("lng", D))
PATROL_UNITS = _struct(
    ("id", S), ("callsign", S), ("officers", T.ArrayType(S)), ("vehicle", S), ("status", S),
    ("zone", S), ("stationId", S), ("position", POSITION), ("shiftStart", S), ("shiftEnd", S),
    ("incidentsThisMonth", I), ("avgResponseTime", D), ("sparkline", T.ArrayType(I)))

LOCATION = _struct(("lat", D), ("lng", D), ("zone", S), ("address", S))
TIMELINE_ENTRY = _struct(("time", TS), ("action", S), ("by", S))
INCIDENT_FEED = _struct(
    ("id", S), ("type", S), ("severity", S), ("status", S), ("location", LOCATION),
    ("timestamp", TS), ("description", S), ("source", S), ("assignedUnitId", S),
    ("stationId", S), ("timeline", T.ArrayType(TIMELINE_ENTRY)))

INCIDENT_UPDATES = _struct(
    ("update_id", L), ("incident_id", S), ("at", TS), ("action", S), ("new_status", S),
    ("unit_id", S), ("note", S), ("by", S))

UNIT_PINGS = _struct(("unit_id", S), ("ts", TS), ("lat", D), ("lng", D), ("status", S),
                     ("speed_kmh", D))

AGENT_AUDIT = _struct(
    ("audit_id", L), ("timestamp", TS), ("question", S), ("route_taken", S),
    ("generated_sql", S), ("model_used", S), ("row_count_returned", I), ("final_answer", S),
    ("role", S), ("scope_id", I), ("input_mode", S), ("detected_language", S),
    ("session_id", S))

CHAT_SESSIONS = _struct(
    ("id", S), ("user_badge_id", S), ("title", S), ("is_pinned", B), ("is_starred", B),
    ("tag_label", S), ("tag_color", S), ("created_at", TS))

CHAT_MESSAGES = _struct(("id", L), ("session_id", S), ("sender", S), ("text", S),
                        ("thinking", S), ("created_at", TS))

SECTION = _struct(("heading", S), ("content", S))
REPORT_EDITS = _struct(
    ("edit_id", L), ("report_id", S), ("edited_at", TS), ("edited_by", S), ("title", S),
    ("case_id", S), ("type", S), ("status", S), ("sections", T.ArrayType(SECTION)),
    ("note", S))

NOTIFICATIONS = _struct(
    ("id", L), ("user_id", L), ("title", S), ("message", S), ("category", S),
    ("resource", S), ("read", B), ("created_at", TS))

REQUEST_LOG = _struct(
    ("request_id", L), ("ts", TS), ("user_badge_id", S), ("method", S), ("path", S),
    ("status_code", I), ("elapsed_ms", D))

REPORT_LINES = _struct(("line_id", L), ("file", S), ("line", S))

VOICE_TURNS = _struct(("voice_id", L), ("audit_id", L), ("at", TS), ("detected_language", S),
                      ("transcript", S))

SCHEMAS: dict[str, T.StructType] = {
    "fir_records": FIR_RECORDS,
    "district_geo": DISTRICT_GEO,
    "patrol_units": PATROL_UNITS,
    "incident_feed": INCIDENT_FEED,
    "incident_updates": INCIDENT_UPDATES,
    "unit_pings": UNIT_PINGS,
    "agent_audit": AGENT_AUDIT,
    "chat_sessions": CHAT_SESSIONS,
    "chat_messages": CHAT_MESSAGES,
    "report_edits": REPORT_EDITS,
    "notifications": NOTIFICATIONS,
    "request_log": REQUEST_LOG,
    "report_lines": REPORT_LINES,
    "voice_turns": VOICE_TURNS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` as parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))

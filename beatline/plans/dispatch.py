"""Dispatch: free patrol units near an incident, measured response times and the current roster.

To find the closest free unit, a unit's state lasts from one position report to the next.  States are filed by the slots
of time that they touch and by cells of space; incidents look for free units in the cells around
them, and those that found none close enough look again in cells four times as wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.geo import EARTH_RADIUS_M, haversine_m
from beatline.operators.ids import with_next
from beatline.operators.lineage import cut_lineage
from beatline.plans.operations import incidents, updates
from beatline.sources.sinks import publish
from beatline.sources.tables import read_table

FREE = ["on-patrol", "on-break"]


def _slot(ts: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_timestamp(ts) / seconds)


def _cell(lat: str, lon: str, metres: float) -> list[Column]:
    """Cube of space with this edge that a place on the globe lies in."""
    a, b = F.radians(lat), F.radians(lon)
    axes = F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)
    return [F.floor(EARTH_RADIUS_M * axis / metres) for axis in axes]


def free_units(pings: DataFrame, until: Column | str) -> DataFrame:
    """States of free units: where each was, from when and until when.

    Of reports with one time, the greatest counts; a unit's last state lasts until ``until``.
    """
    at = pings.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("ts").isNotNull()).groupBy(
        "unit_id", "ts").agg(F.max(F.struct("lat", "lng", "status", "speed_kmh")).alias("s"))
    states = with_next(at, ["unit_id"], ["ts"], {"next_ts": "ts"}).where(F.col("s.status").isin(FREE))
    return states.select("unit_id", "ts", "next_ts", "s.lat", "s.lng", F.coalesce("next_ts", until).alias("end")).where("ts <= end")


def by_slot(states: DataFrame) -> tuple[DataFrame, int]:
    """``states`` once for each slot of time they touch, and the seconds of a slot.

    A slot lasts as long as the mean state, so there are at most about two rows a state, and few
    states of a unit in a slot however often it reports.
    """
    lasting = F.unix_timestamp("end") - F.unix_timestamp("ts")
    seconds = max(1, round(states.agg(F.avg(lasting)).first()[0] or 1))
    return states.withColumn("slot", F.explode(F.sequence(_slot("ts", seconds), _slot("end", seconds)))).drop("end"), seconds


def closest_units(places: DataFrame, states: DataFrame, metres: float = 2000.0) -> DataFrame:
    """For each of ``places`` (id, at, y, x) the closest of ``states`` then free; ties go to the smaller unit.

    The search begins in cubes of ``metres`` and ends with one that holds the globe.
    """
    states, seconds = by_slot(states)
    left, found, steps = places.withColumn("slot", _slot("at", seconds)), [], F.array(*map(F.lit, (-1, 0, 1)))
    while True:
        cell = ["c0", "c1", "c2"]
        filed = states.withColumns(dict(zip(cell, _cell("lat", "lng", metres))))
        around = left.withColumns(dict(zip(cell, _cell("y", "x", metres))))
        for c in cell:
            around = around.withColumn("step", F.explode(steps)).withColumn(c, F.col(c) + F.col("step")).drop("step")
        # Both sides hold many more rows than their tables' sizes suggest: neither may be broadcast.
        free = around.join(filed.hint("merge"), ["slot", *cell]).where(
            (F.col("ts") <= F.col("at")) & (F.col("next_ts").isNull() | (F.col("next_ts") > F.col("at"))))
        away = haversine_m(F.col("y"), F.col("x"), F.col("lat"), F.col("lng"))
        best = free.select("id", F.struct(away.alias("distance_m"), "unit_id", F.col("ts").alias("position_at")).alias("u"))
        # Whatever lies outside the cubes searched is farther than their edge.
        last = metres > 2 * EARTH_RADIUS_M
        best = cut_lineage(best.groupBy("id").agg(F.min("u").alias("u")).where(F.lit(last) | (F.col("u.distance_m") <= metres)))
        found.append(best)
        left = cut_lineage(left.join(best.select("id"), "id", "left_anti"))
        if last or left.isEmpty():
            break
        metres *= 4
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("id", "u.*")


def nearest_available_units(spark: SparkSession, base: str) -> DataFrame:
    """Each incident's closest free unit at its time, the distance, and when the unit had reported its place.

    Incidents without a place, or at whose time no unit was free, have none.
    """
    i = incidents(spark, base).select("id", F.col("timestamp").alias("at"), F.col("location.lat").alias("y"),
                                      F.col("location.lng").alias("x"))
    last = i.agg(F.max("at")).first()[0]
    states = cut_lineage(free_units(read_table(spark, base, "unit_pings"), F.lit(last).cast("timestamp")))
    located = i.where(F.col("y").isNotNull() & F.col("x").isNotNull() & F.col("at").isNotNull())
    return i.select("id").join(closest_units(located, states), "id", "left").select(
        F.col("id").alias("incident_id"), "unit_id", "distance_m", "position_at")


NEAREST_AVAILABLE_UNITS_SQL = """
WITH i AS (SELECT id, timestamp AS "at", location.lat AS y, location.lng AS x FROM incident_feed
           QUALIFY row_number() OVER (PARTITION BY id) = 1),
p AS (SELECT * FROM unit_pings WHERE lat IS NOT NULL AND lng IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY unit_id, ts ORDER BY lat DESC, lng DESC, status DESC NULLS LAST,
                                 speed_kmh DESC NULLS LAST) = 1),
s AS (SELECT *, lead(ts) OVER (PARTITION BY unit_id ORDER BY ts) AS next_ts FROM p),
d AS (SELECT i.id, s.unit_id, s.ts,
             2 * 6371000 * asin(sqrt(least(1, sin(radians(s.lat - i.y) / 2) ** 2
               + cos(radians(i.y)) * cos(radians(s.lat)) * sin(radians(s.lng - i.x) / 2) ** 2))) AS m
      FROM i JOIN s ON s.ts <= i."at" AND (s.next_ts IS NULL OR s.next_ts > i."at")
      WHERE s.status IN ('on-patrol', 'on-break') AND i.y IS NOT NULL AND i.x IS NOT NULL)
SELECT i.id AS incident_id, d.unit_id, d.m AS distance_m, d.ts AS position_at
FROM i LEFT JOIN (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY m, unit_id) = 1) d USING (id)
"""


def _minutes(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(6e7)


def station_response_times(spark: SparkSession, base: str) -> DataFrame:
    """Per station, how long its incidents waited for a first unit and until they were resolved.

    Updates dated before their incident and assignments of unknown units don't count.
    """
    units = read_table(spark, base, "patrol_units").select(F.col("id").alias("unit_id"))
    u = updates(spark, base)
    assigned = u.where(F.col("action") == "assign").join(units, "unit_id", "left_semi")
    resolved = u.where((F.col("action") == "status") & (F.col("new_status") == "resolved"))
    steps = assigned.unionByName(resolved).select(F.col("incident_id").alias("id"), "action", "at")
    i = incidents(spark, base).select("id", "timestamp", "stationId")
    waited = F.when(F.col("at") >= F.col("timestamp"), _minutes("timestamp", "at"))
    each = i.join(steps, "id", "left").groupBy("id", "stationId").agg(*(
        F.min(F.when(F.col("action") == action, waited)).alias(name)
        for action, name in (("assign", "response"), ("status", "resolution"))))
    return each.groupBy(F.col("stationId").alias("station_id")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count("response").alias("responded"),
        F.count("resolution").alias("resolved"), F.avg("response").alias("avg_response_minutes"),
        F.avg("resolution").alias("avg_resolution_minutes"))


STATION_RESPONSE_TIMES_SQL = """
WITH i AS (SELECT * FROM incident_feed QUALIFY row_number() OVER (PARTITION BY id) = 1),
u AS (SELECT DISTINCT update_id, incident_id, "at", action, new_status, unit_id FROM incident_updates),
e AS (SELECT i.id, i.stationId,
             min(epoch_us(u."at") - epoch_us(i.timestamp))
               FILTER (u.action = 'assign' AND u.unit_id IN (SELECT id FROM patrol_units)) / 6e7 AS response,
             min(epoch_us(u."at") - epoch_us(i.timestamp))
               FILTER (u.action = 'status' AND u.new_status = 'resolved') / 6e7 AS resolution
      FROM i LEFT JOIN u ON u.incident_id = i.id AND u."at" >= i.timestamp GROUP BY ALL)
SELECT stationId AS station_id, count(*) AS incidents, count(response) AS responded, count(resolution) AS resolved,
       avg(response) AS avg_response_minutes, avg(resolution) AS avg_resolution_minutes
FROM e GROUP BY stationId
"""


def refreshed_roster(units: DataFrame, pings: DataFrame, taken: DataFrame, now: Column) -> DataFrame:
    """``units`` with their state at ``now`` and the figures of the month up to then.

    ``taken`` has an assignment in each row: unit_id, incident_id, at, and the incident's
    timestamp.  Where there is no report of a unit, its values stay.
    """
    report = F.struct("ts", "lat", "lng", "status", "speed_kmh")
    placed = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    last = pings.where(F.col("ts") <= now).groupBy("unit_id").agg(
        F.max(report).alias("ping"), F.max(F.when(placed, report)).alias("place"))
    first = taken.where(F.col("at") <= now).groupBy("unit_id", "incident_id", "timestamp").agg(
        F.min("at").alias("at"), F.max("at").alias("again"))
    month, age = F.trunc("at", "month") == F.trunc(now, "month"), F.datediff(now, F.col("at"))
    waited = F.when(month & (F.col("at") >= F.col("timestamp")), _minutes("timestamp", "at"))
    work = first.groupBy("unit_id").agg(
        F.max("again").alias("sent"), F.count_if(month).cast("int").alias("taken"), F.avg(waited).alias("waited"),
        F.array(*(F.count_if(age == days) for days in range(6, -1, -1))).cast("array<int>").alias("week"))
    sent = F.col("sent").isNotNull() & (F.col("ping").isNull() | (F.col("sent") > F.col("ping.ts")))
    place = F.when(F.col("place").isNotNull(), F.struct("place.lat", "place.lng")).otherwise(F.col("position"))
    state = units.join(last.withColumnRenamed("unit_id", "id"), "id", "left").join(
        work.withColumnRenamed("unit_id", "id"), "id", "left")
    return state.withColumns({
        "status": F.when(sent, "dispatched").otherwise(F.coalesce("ping.status", "status")),
        "position": place, "avgResponseTime": F.col("waited"),
        "incidentsThisMonth": F.coalesce("taken", F.lit(0)),
        "sparkline": F.coalesce("week", F.array_repeat(F.lit(0), 7)),
    }).select(units.columns)


def refresh_unit_roster(spark: SparkSession, base: str, as_of: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Each patrol unit's status and place at ``as_of``, and its measured figures of that month.

    ``as_of`` is by default the time of the latest position report.  With ``out_dir``, the
    roster is written with all its columns.
    """
    pings = read_table(spark, base, "unit_pings")
    now = F.lit(as_of or pings.agg(F.max("ts")).first()[0]).cast("timestamp")
    taken = updates(spark, base).where(F.col("action") == "assign").select("unit_id", "incident_id", "at").join(
        incidents(spark, base).select(F.col("id").alias("incident_id"), "timestamp"), "incident_id")
    roster = refreshed_roster(read_table(spark, base, "patrol_units"), pings, taken, now)
    if out_dir:
        roster = publish(roster, out_dir, "patrol_units")
    return roster.select("id", "status", "position.lat", "position.lng", "incidentsThisMonth", "avgResponseTime",
                         "sparkline")


REFRESH_UNIT_ROSTER_SQL = """
WITH now AS (SELECT max(ts) AS t FROM unit_pings),
last AS (SELECT * FROM unit_pings QUALIFY row_number() OVER (PARTITION BY unit_id
           ORDER BY ts DESC, lat DESC NULLS LAST, lng DESC NULLS LAST, status DESC NULLS LAST) = 1),
place AS (SELECT * FROM unit_pings WHERE lat IS NOT NULL AND lng IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY ts DESC, lat DESC, lng DESC) = 1),
i AS (SELECT DISTINCT id, timestamp FROM incident_feed),
a AS (SELECT u.unit_id, u.incident_id, i.timestamp, min(u."at") AS first, max(u."at") AS last
      FROM incident_updates u JOIN i ON i.id = u.incident_id, now
      WHERE u.action = 'assign' AND u."at" <= now.t GROUP BY ALL),
w AS (SELECT unit_id, max(last) AS sent,
             count(*) FILTER (date_trunc('month', first) = date_trunc('month', now.t)) AS n,
             avg((epoch_us(first) - epoch_us(timestamp)) / 6e7)
               FILTER (date_trunc('month', first) = date_trunc('month', now.t) AND first >= timestamp) AS waited,
             list(now.t::DATE - first::DATE) AS ages
      FROM a, now GROUP BY unit_id)
SELECT p.id, CASE WHEN w.sent IS NOT NULL AND (last.ts IS NULL OR w.sent > last.ts) THEN 'dispatched'
                  ELSE coalesce(last.status, p.status) END AS status,
       coalesce(place.lat, p.position.lat) AS lat, coalesce(place.lng, p.position.lng) AS lng,
       coalesce(w.n, 0)::INT AS incidentsThisMonth, w.waited AS avgResponseTime,
       list_transform([6, 5, 4, 3, 2, 1, 0], lambda d: len(list_filter(coalesce(w.ages, []), lambda x: x = d))::INT)
         AS sparkline
FROM patrol_units p LEFT JOIN last ON last.unit_id = p.id LEFT JOIN place ON place.unit_id = p.id
LEFT JOIN w ON w.unit_id = p.id
"""

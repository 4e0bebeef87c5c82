"""Which crime hotspots patrols reach, how often and when last.

Positions reported and cases are put into small tiles.  If two tiles lie wholly within the
distance, all positions of one visit the hotspot of the other; only tiles at the edge of the
distance are compared place by place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.geo import BOX, EARTH_RADIUS_M, STATE_LAT, box_distances_m, box_of, haversine_m
from beatline.operators.lineage import cut_lineage
from beatline.plans.hotspots import dbscan_hotspots
from beatline.sources.tables import read_table

SPOT = ["district_name", "cluster_id"]


def visits(cases: DataFrame, pings: DataFrame, metres: float) -> DataFrame:
    """Pairs of a hotspot and a position report at most ``metres`` from one of its cases, each pair once.

    ``cases`` have district_name, cluster_id, lat and lon, ``pings`` lat and lon; all other columns of theirs come through.
    """
    reach = math.degrees(metres / EARTH_RADIUS_M)
    side = max(reach, 1e-6) * 1.001 / 4
    wide = side / math.cos(math.radians(min(STATE_LAT[1] + reach, 89.0)))  # as wide as that in the north as well
    tile = {"y": F.floor(F.col("lat") / side), "x": F.floor(F.col("lon") / wide)}
    pings = cut_lineage(pings.withColumns(tile)).withColumn("ping", F.monotonically_increasing_id())
    cases = cut_lineage(cases.select(*SPOT, "lat", "lon").distinct().withColumns(tile))

    coarse = {"cy": F.floor(F.col("y") / 4), "cx": F.floor(F.col("x") / 4)}
    around = F.array(*(F.struct(F.lit(j).alias("j"), F.lit(i).alias("i")) for j in (-1, 0, 1) for i in (-1, 0, 1)))
    seen = pings.groupBy("y", "x").agg(*box_of("lat", "lon")).withColumns(coarse).withColumn("s", F.explode(around)).select(
        "y", "x", F.struct(*BOX).alias("a"), (F.col("cy") + F.col("s.j")).alias("cy"), (F.col("cx") + F.col("s.i")).alias("cx"))
    spots = cases.groupBy(*SPOT, F.struct("y", "x").alias("b")).agg(*box_of("lat", "lon")).withColumns(
        {k: F.floor(F.col(f"b.{c}") / 4) for k, c in (("cy", "y"), ("cx", "x"))})
    nearest, farthest = box_distances_m({c: F.col(f"a.{c}") for c in BOX}, {c: F.col(c) for c in BOX})
    # A tile that lies wholly near one tile of a hotspot needs no look at the hotspot's others.
    tiles = cut_lineage(seen.join(spots, ["cy", "cx"]).where(nearest <= metres).groupBy("y", "x", *SPOT).agg(
        F.bool_or(farthest <= metres).alias("whole"), F.collect_list("b").alias("edges")))
    edge = tiles.where("NOT whole").select("y", "x", *SPOT, F.explode("edges").alias("b"))
    places = cases.select(*SPOT, F.struct("y", "x").alias("b"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    close = (pings.select("ping", "y", "x", "lat", "lon").join(edge, ["y", "x"]).join(places, [*SPOT, "b"])
             .where(haversine_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= metres)
             .select(*SPOT, "ping").distinct())
    whole = pings.join(tiles.where("whole").select("y", "x", *SPOT), ["y", "x"])
    rest = pings.join(close, "ping").select(whole.columns)
    return whole.unionByName(rest).drop("y", "x", "ping")


def hotspot_patrol_coverage(spark: SparkSession, base: str, metres: float = 200.0) -> DataFrame:
    """Position reports, units and days at each hotspot, and the last visit; hotspots without any included.

    Units off duty don't count, and identical reports count once.
    """
    cases = cut_lineage(dbscan_hotspots(spark, base).where("cluster_id <> -1").select(
        *SPOT, F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    pings = read_table(spark, base, "unit_pings").where(
        "lat IS NOT NULL AND lng IS NOT NULL AND status <> 'off-duty'").distinct().select(
        "unit_id", "ts", "lat", F.col("lng").alias("lon"))
    days = visits(cases, pings, metres).groupBy(*SPOT, "unit_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pings"), F.max("ts").alias("last"))
    found = days.groupBy(*SPOT).agg(
        F.sum("pings").alias("pings"), F.count_distinct("unit_id").alias("units"),
        F.count_distinct("day").alias("patrol_days"), F.max("last").alias("last_visit"))
    return cases.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("cases")).join(found, SPOT, "left").fillna(
        0, ["pings", "units", "patrol_days"])


#: Visits of hotspots whose cases are the table ``spots``.
HOTSPOT_PATROL_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT * FROM unit_pings WHERE lat IS NOT NULL AND lng IS NOT NULL AND status <> 'off-duty'),
v AS (SELECT DISTINCT s.district_name, s.cluster_id, p.* FROM p JOIN spots s
      ON 2 * 6371000 * asin(sqrt(least(1, sin(radians(s.latitude - p.lat) / 2) ** 2
           + cos(radians(p.lat)) * cos(radians(s.latitude)) * sin(radians(s.longitude - p.lng) / 2) ** 2))) <= 200)
SELECT h.*, count(v.unit_id) AS pings, count(DISTINCT v.unit_id) AS units, count(DISTINCT v.ts::DATE) AS patrol_days,
       max(v.ts) AS last_visit
FROM (SELECT district_name, cluster_id, count(*) AS cases FROM spots GROUP BY ALL) h
LEFT JOIN v ON v.district_name = h.district_name AND v.cluster_id = h.cluster_id GROUP BY ALL
"""

"""Near repeats: cases that follow others of their kind close by within days.

Cases fall into blocks: a small cell of the map, one crime group, one stretch of days.  If two blocks
lie wholly within the distance, a case's precursors in the other block are counted by
running totals over its cases in time order; only blocks at the edge of the distance are
compared case by case.  A dense patch therefore doesn't cost the square of its cases.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.dates import registered_date
from beatline.functions.geo import BOX, EARTH_RADIUS_M, STATE_LAT, box_distances_m, box_of, haversine_m, in_box
from beatline.operators.cases import distinct_reports, reports
from beatline.operators.lineage import cut_lineage

BLOCK = ["grp", "stretch", "y", "x"]


def located_cases(fir: DataFrame) -> DataFrame:
    """Cases with a real position, an existing date and a crime group."""
    c = distinct_reports(fir).select(
        "fir_id", F.lower(F.trim("crime_group_name")).alias("grp"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.unix_date(registered_date(F.col("fir_year"), F.col("fir_month"), F.col("fir_day"))).alias("day"))
    return c.where(in_box(F.col("lat"), F.col("lon")) & F.col("day").isNotNull() & F.col("grp").isNotNull())


def block_pairs(cases: DataFrame, metres: float) -> DataFrame:
    """Pairs of blocks that can hold a case and its precursor; ``whole`` if all their cases are near enough."""
    blocks = cut_lineage(cases.groupBy(*BLOCK).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("day", "fir_id")).alias("last"), *box_of("lat", "lon")))
    # Four blocks make a coarse cell as wide as the distance, so only the cells around it matter.
    coarse = {"cy": F.floor(F.col("y") / 4), "cx": F.floor(F.col("x") / 4)}
    steps = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in (("t", t), ("j", j), ("i", i))))
                      for t in (0, -1) for j in (-1, 0, 1) for i in (-1, 0, 1)))
    right = blocks.withColumns(coarse)
    left = blocks.select(F.struct(*blocks.columns).alias("a"), "grp", F.explode(steps).alias("s"), *(
        c.alias(k) for k, c in coarse.items()), "stretch").select(
        "a", "grp", (F.col("stretch") + F.col("s.t")).alias("stretch"), (F.col("cy") + F.col("s.j")).alias("cy"),
        (F.col("cx") + F.col("s.i")).alias("cx"))
    both = left.join(right, ["grp", "stretch", "cy", "cx"])

    nearest, farthest = box_distances_m({c: F.col(f"a.{c}") for c in BOX}, {c: F.col(c) for c in BOX})
    return both.where(nearest <= metres).select(
        F.col("grp"), *(F.col(f"a.{c}").alias(c) for c in BLOCK[1:]),
        F.struct(*BLOCK[1:]).alias("b"), "n", "last", (farthest <= metres).alias("whole"))


def located_blocks(cases: DataFrame, metres: float, days: int) -> DataFrame:
    """``cases`` with the block that each lies in."""
    side = math.degrees(metres / EARTH_RADIUS_M) * 1.001 / 4
    wide = side / math.cos(math.radians(STATE_LAT[1]))  # as wide as that in the north as well
    return cases.withColumns({"stretch": F.floor(F.col("day") / max(days, 1)), "y": F.floor(F.col("lat") / side),
                              "x": F.floor(F.col("lon") / wide)})


def near_repeats(cases: DataFrame, metres: float, days: int) -> DataFrame:
    """Number of precursors and the latest one, for each of the ``located_cases`` that has any."""
    cases = cut_lineage(located_blocks(cases, metres, days))
    pairs = cut_lineage(block_pairs(cases, metres))
    met = cases.join(pairs, BLOCK).withColumn("earlier", F.col("b.stretch") < F.col("stretch"))

    # In the case's own stretch all earlier cases count, in the one before those from the first day on.
    probes = met.where("whole").select(
        "grp", "b", F.when(F.col("earlier"), F.col("day") - days).otherwise(F.col("day")).alias("at"),
        F.when(~F.col("earlier"), F.col("fir_id")).alias("id"), F.lit(0).alias("item"),
        F.struct("fir_id", "day", "earlier", "n", "last").alias("probe"))
    items = cases.select("grp", F.struct(*BLOCK[1:]).alias("b"), F.col("day").alias("at"), F.col("fir_id").alias("id"),
                         F.lit(1).alias("item"))
    so_far = Window.partitionBy("grp", "b").orderBy("at", "id", "item").rowsBetween(Window.unboundedPreceding, 0)
    counted = probes.unionByName(items, allowMissingColumns=True).select(
        "probe", F.sum("item").over(so_far).alias("before"),
        F.max(F.when(F.col("item") == 1, F.struct(F.col("at").alias("day"), F.col("id").alias("fir_id"))))
        .over(so_far).alias("latest")).where(F.col("probe").isNotNull())
    earlier = F.col("probe.earlier")
    totals = counted.select(
        "probe.fir_id", "probe.day",
        F.when(earlier, F.col("probe.n") - F.col("before")).otherwise(F.col("before")).alias("n"),
        F.when(earlier, F.col("probe.last")).otherwise(F.col("latest")).alias("latest")).where("n > 0")

    other = cases.select("grp", F.struct(*BLOCK[1:]).alias("b"), F.struct("day", "fir_id").alias("latest"),
                         F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    single = met.where("NOT whole").select("grp", "b", "fir_id", "day", "lat", "lon").join(other, ["grp", "b"]).where(
        (F.col("latest") < F.struct("day", "fir_id")) & (F.col("latest.day") >= F.col("day") - days)
        & (haversine_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= metres))
    return totals.unionByName(single.select("fir_id", "day", F.lit(1).cast("long").alias("n"), "latest")).groupBy(
        "fir_id", "day").agg(F.sum("n").alias("precursors"), F.max("latest").alias("latest"))


def near_repeat_cases(spark: SparkSession, base: str, metres: float = 200.0, days: int = 14) -> DataFrame:
    """Cases with earlier ones of the same crime group within ``metres`` and ``days``.

    On one day the smaller record number is the earlier.
    """
    found = near_repeats(located_cases(reports(spark, base)), metres, days)
    return found.select("fir_id", F.date_from_unix_date("day").alias("registered_date"), "precursors",
                        F.col("latest.fir_id").alias("latest_precursor"))


NEAR_REPEAT_CASES_SQL = """
WITH r AS (SELECT * FROM fir_records QUALIFY row_number() OVER (PARTITION BY fir_id) = 1),
c AS (SELECT fir_id, lower(trim(crime_group_name)) AS grp, radians(latitude) AS lat, radians(longitude) AS lon,
             try_strptime(printf('%04d-%02d-%02d', fir_year, fir_month, fir_day), '%Y-%m-%d')::DATE AS d
      FROM r WHERE latitude BETWEEN 11 AND 19 AND longitude BETWEEN 73 AND 79 AND crime_group_name IS NOT NULL
        AND fir_year IS NOT NULL AND fir_month IS NOT NULL AND fir_day IS NOT NULL)
SELECT a.fir_id, a.d AS registered_date, count(*) AS precursors,
       max_by(b.fir_id, (b.d, b.fir_id)) AS latest_precursor
FROM c a JOIN c b ON a.grp = b.grp AND (b.d, b.fir_id) < (a.d, a.fir_id) AND b.d >= a.d - 14
  AND 2 * 6371000 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 200
GROUP BY a.fir_id, a.d
"""

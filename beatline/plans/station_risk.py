"""How likely each station is to register a heinous case in a coming month, learned from past cases.

A logistic regression sees, at a point in time, how many months with a heinous case a station
had before, in all and lately, and how the whole state did lately.  It learns from
earlier points in time what came after them, in stretches as long as those it predicts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.dates import registered_date
from beatline.operators.cases import distinct_reports, reports
from beatline.operators.lineage import cut_lineage
from beatline.sources.sinks import publish

#: Months predicted at a time, and months that count as lately.
AHEAD, LATELY = 6, 12
#: Months of the state's average that each station's own history is mixed with.
PRIOR_MONTHS = 5
FEATURES = ["own", "own_lately", "state_lately"]


def station_months(fir: DataFrame) -> DataFrame:
    """Stations with the months, counted from year 0, in which they have cases, and whether one is heinous."""
    day = registered_date(F.col("fir_year"), F.col("fir_month"), F.col("fir_day"))
    heinous = F.coalesce(F.lower(F.trim("fir_type")) == "heinous", F.lit(False))
    return distinct_reports(fir).select("unit_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"),
                                        heinous.alias("heinous")).where("month IS NOT NULL").groupBy(
        "unit_id", "month").agg(F.bool_or("heinous").alias("heinous"))


def _log_odds(share: Column) -> Column:
    kept = F.least(F.greatest(share, F.lit(0.001)), F.lit(0.999))
    return F.log(kept / (1 - kept))


def histories(months: DataFrame, stations: DataFrame, first: int, points: list[int]) -> DataFrame:
    """What is known of each of ``stations`` at each of ``points`` in time, and the number of bad months after it."""
    known = months.where("heinous").withColumn("point", F.explode(F.array(*map(F.lit, points)))).where(
        F.col("month") < F.col("point") + AHEAD)
    past = F.col("month") < F.col("point")
    counts = known.groupBy("unit_id", "point").agg(
        F.count_if(past).alias("ever"), F.count_if(past & (F.col("month") >= F.col("point") - LATELY)).alias("lately"),
        F.count_if(~past).alias("bad"))
    every = stations.withColumn("point", F.explode(F.array(*map(F.lit, points)))).join(
        counts, ["unit_id", "point"], "left").fillna(0, ["ever", "lately", "bad"])
    # Stations without a case before a point would depend on what came later, so they don't count for the state.
    began = months.groupBy("unit_id").agg(F.min("month").alias("began"))
    every = cut_lineage(every.join(began, "unit_id"))
    state = every.where("began < point").groupBy("point").agg(F.avg("ever").alias("s_ever"), F.avg("lately").alias("s_lately"))
    span = F.col("point") - first
    recent = F.least(span, F.lit(LATELY))

    def mixed(count: str, average: str, length: Column) -> Column:
        return (F.col(count) + PRIOR_MONTHS * F.col(average) / length) / (length + PRIOR_MONTHS)

    own = mixed("ever", "s_ever", span)
    return every.join(state, "point").select(
        "unit_id", "point", "began", "bad", own.alias("share"), _log_odds(own).alias("own"),
        _log_odds(mixed("lately", "s_lately", recent)).alias("own_lately"),
        _log_odds(F.col("s_lately") / recent).alias("state_lately"))


def station_risk(months: DataFrame, stations: DataFrame, first: int, point: int) -> DataFrame:
    """Chance of a heinous case in each month from ``point`` on, learned from the months before it only.

    Where the past is too short to learn from, it is the station's share of months with one.
    """
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    now = vector.transform(histories(months, stations, first, [point]))
    earlier = list(range(point - AHEAD, first + LATELY - 1, -AHEAD))
    if earlier:
        before = months.where(F.col("month") < point)
        seen = vector.transform(histories(before, before.select("unit_id").distinct(), first, earlier).where("began < point"))
        outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("bad").cast("double").alias("weight")),
                           F.struct(F.lit(0.0).alias("label"), (AHEAD - F.col("bad")).cast("double").alias("weight")))
        rows = cut_lineage(seen.select("features", F.inline(outcomes)).where("weight > 0"))
        if rows.select("label").distinct().count() == 2:
            model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows)
            return model.transform(now).select("unit_id", vector_to_array("probability")[1].alias("probability"))
    return now.select("unit_id", F.col("share").alias("probability"))


def predict_station_risk(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each station's chance of a heinous case in the last six months, as seen before them, and in the month after.

    With ``out_dir``, the chances are written, and the error over the six months beside that of a constant.
    """
    months = cut_lineage(station_months(reports(spark, base)))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    stations = months.select("unit_id").distinct()
    if first is None:
        return stations.select("unit_id", F.lit(None).cast("date").alias("month"), F.lit(0.0).alias("probability"),
                               F.lit(None).cast("boolean").alias("happened"))
    start = max(last + 1 - AHEAD, first + 1)  # something has to come before the months predicted
    held = station_risk(months, stations, first, start).withColumn("month", F.explode(F.sequence(F.lit(start), F.lit(last))))
    held = held.join(months, ["unit_id", "month"], "left").withColumn("happened", F.coalesce("heinous", F.lit(False)))
    coming = station_risk(months, stations, first, last + 1).withColumn("month", F.lit(last + 1))
    risk = held.unionByName(coming, allowMissingColumns=True).select(
        "unit_id", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "probability", "happened")
    if out_dir:
        risk = publish(risk, out_dir, "station_risk")
        publish(holdout_error(risk, months, first, start), out_dir, "station_risk_error")
    return risk


def holdout_error(risk: DataFrame, months: DataFrame, first: int, start: int) -> DataFrame:
    """Mean squared error over the months held out, beside that of the share of bad months before them."""
    share = months.agg(F.count_if(F.col("heinous") & (F.col("month") < start))
                       / (F.count_distinct("unit_id") * (start - first))).first()[0]
    happened = F.col("happened").cast("int")
    return risk.where("happened IS NOT NULL").agg(
        F.avg(F.pow(F.col("probability") - happened, 2)).alias("error"),
        F.avg(F.pow(F.lit(share) - happened, 2)).alias("error_of_constant"))

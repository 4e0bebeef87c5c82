"""Incident lifecycle: status changes and unit assignments folded per incident.

The fold is order-insensitive once written as aggregates: the final status is
that of the last applied update in (at, update_id) order, the unit that of the
last applied assignment, the timeline grows by one entry per applied update.
So the same aggregation serves the batch table and the stream, and updates
arriving before their incident or out of order give the same final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _key():
    return F.struct("at", "update_id")


def applied_updates(updates: DataFrame, units: DataFrame) -> DataFrame:
    """Status changes, and assignments of known units; notes change nothing."""
    known = units.select(F.col("unit_id").alias("_u"))
    assigns = (updates.where(F.col("action") == "assign")
               .join(known, F.col("unit_id") == F.col("_u"), "left_semi"))
    status = updates.where(F.col("action") == "status")
    return status.unionByName(assigns)


def update_state(applied: DataFrame) -> DataFrame:
    """Per incident: applied count, last time, last status, last assigned unit."""
    new_status = F.when(F.col("action") == "status", F.col("new_status")).otherwise(F.lit("dispatched"))
    return applied.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("n_applied"),
        F.max("at").alias("last_update_at"),
        F.max_by(new_status, _key()).alias("last_status"),
        F.max_by(F.when(F.col("action") == "assign", F.col("unit_id")),
                 F.when(F.col("action") == "assign", _key())).alias("last_unit"),
        F.collect_set(F.when(F.col("action") == "assign", F.col("unit_id"))).alias("units"))


def unit_statuses(units: DataFrame, incidents: DataFrame, state: DataFrame) -> DataFrame:
    """Patrol units with the status 'dispatched' for every unit an applied assignment named."""
    known = state.join(incidents.select(F.col("id").alias("incident_id")), on="incident_id",
                       how="left_semi")
    sent = known.select(F.explode("units").alias("id")).distinct().withColumn("sent", F.lit(True))
    return units.join(sent, on="id", how="left").withColumn(
        "status", F.when(F.col("sent"), F.lit("dispatched")).otherwise(F.col("status"))
    ).drop("sent")


def apply_state(incidents: DataFrame, state: DataFrame) -> DataFrame:
    j = incidents.join(state.withColumnRenamed("incident_id", "id"), on="id", how="left")
    return j.select(
        "id", F.when(F.col("n_applied") > 0, F.col("last_status")).otherwise(F.col("status")).alias("status"),
        F.coalesce("last_unit", "assignedUnitId").alias("assigned_unit_id"),
        (F.coalesce(F.size("timeline"), F.lit(0)) + F.coalesce("n_applied", F.lit(0)))
        .cast("int").alias("timeline_length"),
        "last_update_at")


def fold_updates(incidents: DataFrame, updates: DataFrame, units: DataFrame) -> DataFrame:
    """Batch fold: every incident with its final status, unit and timeline length."""
    known = updates.join(incidents.select(F.col("id").alias("incident_id")), on="incident_id",
                         how="left_semi")
    return apply_state(incidents, update_state(applied_updates(known, units)))


def dispatched_units(updates: DataFrame, incidents: DataFrame, units: DataFrame) -> DataFrame:
    """Units whose status an applied assignment set to dispatched."""
    known = updates.join(incidents.select(F.col("id").alias("incident_id")), on="incident_id",
                         how="left_semi")
    a = applied_updates(known, units).where(F.col("action") == "assign")
    return a.groupBy("unit_id").agg(F.max("at").alias("dispatched_at")).withColumn(
        "status", F.lit("dispatched"))

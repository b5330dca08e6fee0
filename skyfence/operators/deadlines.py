"""Silence deadlines: arming on reports, disarming after an alert, and the overdue test.

The deadline table has one row per drone. A report arms its drone's deadline
to the report time plus the timeout; a sweep sets the deadline of each drone it
reports to NULL so the same silence is not reported twice; the next newer
report arms it again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import SILENCE_TIMEOUT


def interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def interval_seconds(text: str) -> float:
    """Seconds in an interval written as ``"<number> <unit>"`` (second, minute, hour or day)."""
    value, unit = text.split()
    return float(value) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def newest_times(locations: DataFrame, name: str = "event_timestamp") -> DataFrame:
    """Newest event time per drone. Partial aggregation keeps a busy drone cheap."""
    return locations.groupBy("drone_id").agg(F.max("event_timestamp").alias(name))


def upsert_deadlines(
    drones: DataFrame,
    reports: DataFrame,
    timeout: str = SILENCE_TIMEOUT,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Arm each reporting drone's deadline to its newest report plus ``timeout``.

    ``latest`` gives each drone's newest time already known to the store; a
    drone whose newest report is no newer is left unchanged, so a late report
    never moves a deadline back or re-arms a reported silence. A deadline that
    is already later stays; a NULL one is re-armed; new drones are added.
    """
    newest = newest_times(reports, "_n")
    if latest is not None:
        newest = (
            newest.join(latest.select("drone_id", F.col("event_timestamp").alias("_p")), "drone_id", "left")
            .where(F.col("_p").isNull() | (F.col("_n") > F.col("_p")))
            .select("drone_id", "_n")
        )
    joined = drones.select("drone_id", "declare_missing_date").join(newest, "drone_id", "full")
    armed = F.greatest(F.col("_n") + interval(timeout), F.col("declare_missing_date"))
    return joined.select(
        "drone_id",
        F.when(F.col("_n").isNull(), F.col("declare_missing_date")).otherwise(armed).alias("declare_missing_date"),
    )


def mark_missing(drones: DataFrame, found: DataFrame) -> DataFrame:
    """Disarm (set to NULL) the deadline of every drone in ``found``; others unchanged."""
    hit = found.select("drone_id").distinct().withColumn("_found", F.lit(True))
    return drones.join(hit, "drone_id", "left").select(
        "drone_id",
        F.when(F.col("_found"), F.lit(None).cast("timestamp"))
        .otherwise(F.col("declare_missing_date"))
        .alias("declare_missing_date"),
    )


def overdue_gate(drones: DataFrame, as_of: datetime) -> DataFrame:
    """One row with the latest armed deadline if it is strictly before ``as_of``, else none."""
    return (
        drones.agg(F.max("declare_missing_date").alias("declare_missing_date"))
        .where(F.col("declare_missing_date") < F.lit(as_of))
    )


def overdue_drones(drones: DataFrame, as_of: datetime) -> DataFrame:
    """Drones whose deadline is armed and strictly before ``as_of``; NULL never matches."""
    return drones.where(F.col("declare_missing_date") < F.lit(as_of))

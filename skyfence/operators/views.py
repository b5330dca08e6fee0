"""The store's summary views and its two read procedures.

Each view is a grouped aggregation with partial (map-side) aggregation, so a
busy minute or drone is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import utc_floor
from ..schemas import LOCATION_COLUMNS


def drone_activity(hot: DataFrame) -> DataFrame:
    """Location rows per UTC minute. Counts rows, not distinct drones."""
    return hot.groupBy(utc_floor("event_timestamp", "minute").alias("activity_minute")).agg(
        F.count(F.lit(1)).alias("how_many")
    )


def status_activity(hot: DataFrame) -> DataFrame:
    """First status result: activity per minute, ascending."""
    return drone_activity(hot).withColumnRenamed("activity_minute", "last_active").orderBy("last_active")


def missing_drone_stats(drones: DataFrame) -> DataFrame:
    """Drones per deadline minute; the NULL group is the drones already reported missing."""
    return drones.groupBy(utc_floor("declare_missing_date", "minute").alias("declare_missing_date")).agg(
        F.count(F.lit(1)).alias("how_many")
    )


def missing_drone_maxdate(drones: DataFrame) -> DataFrame:
    """Exactly one row: the latest armed deadline, NULL when none is armed."""
    return drones.agg(F.max("declare_missing_date").alias("declare_missing_date"))


def status_missing_count(drones: DataFrame) -> DataFrame:
    """Second status result: drones already reported missing; no row when there are none."""
    return (
        drones.where(F.col("declare_missing_date").isNull())
        .groupBy(F.lit(True).alias("_all"))
        .agg(F.count(F.lit(1)).alias("how_many"))
        .select("how_many")
    )


def latest_drone_activity(hot: DataFrame) -> DataFrame:
    """Newest report time per drone."""
    return hot.groupBy("drone_id").agg(F.max("event_timestamp").alias("event_timestamp"))


def get_drone(hot: DataFrame, drone_id: int) -> DataFrame:
    """One drone's retained track, newest first. The key filter reaches the Parquet scan."""
    return (
        hot.where(F.col("drone_id") == F.lit(drone_id).cast("long"))
        .select(*LOCATION_COLUMNS)
        .orderBy(F.col("event_timestamp").desc())
    )

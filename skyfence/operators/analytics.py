"""Fleet analytics over alerts and reports: rollups, visits, approximate distinct counts
and quantiles, and delivery delay.

Every aggregate here is a grouped aggregation with a partial (map-side) phase;
the approximate ones (HyperLogLog++ and Greenwald-Khanna sketches) merge
fixed-size sketches, so a busy zone, hour or drone never needs its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import SILENCE_TIMEOUT
from ..functions.timeutil import utc_date, utc_floor
from .deadlines import interval, interval_seconds
from .sequence import DEFAULT_BUCKET_SECONDS, with_gap_sessions, with_neighbours

# Sketch accuracy for approximate percentiles: rank error at most count / accuracy (0.1%),
# ten times inside the 1% allowed, with sketches small enough to keep one per drone.
PERCENTILE_ACCURACY = 1_000
# Relative standard deviation of the HyperLogLog++ distinct count. 0.5% keeps small hours within
# a drone or two; the sketch is one fixed-size register set per hour, whatever the fleet size.
DISTINCT_RSD = 0.005


def _seconds(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def incursion_counts_by_zone_day(incursions: DataFrame) -> DataFrame:
    """Alerts and distinct offending drones per zone and UTC day."""
    return incursions.groupBy("location_name", utc_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("incursions"), F.countDistinct("drone_id").alias("drones")
    )


def top_incursion_drones(incursions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` drones with the most alerts; ties go to the smaller drone_id.

    The top-n is taken per partition before the final merge, so only n rows
    per partition travel.
    """
    per_drone = incursions.groupBy("drone_id").agg(
        F.count(F.lit(1)).alias("incursions"), F.countDistinct("location_name").alias("zones")
    )
    top = per_drone.orderBy(F.col("incursions").desc(), "drone_id").limit(n)
    # At most n rows remain, so a window without partition is cheap.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("incursions").desc(), "drone_id")).cast("int")
    )
    return ranked.select("rank", "drone_id", "incursions", "zones")


def incursion_episodes(
    incursions: DataFrame, gap: str = SILENCE_TIMEOUT, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Group a drone's alerts in one zone into visits split at gaps longer than ``gap``."""
    keys = ["drone_id", "location_name"]
    tagged = with_gap_sessions(
        incursions, keys, interval_seconds(gap), bucket_seconds=bucket_seconds, out_col="entered_at"
    )
    return tagged.groupBy("drone_id", "location_name", "entered_at").agg(
        F.max("event_timestamp").alias("last_seen_at"),
        F.count(F.lit(1)).alias("reports"),
        F.min("distance_from_metres").alias("closest_metres"),
    )


def approx_incursion_distance_quantiles(incursions: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per zone: exact alert count and approximate 10th, 50th and 90th percentile depth."""
    q = F.percentile_approx("distance_from_metres", [0.1, 0.5, 0.9], accuracy)
    return (
        incursions.groupBy("location_name")
        .agg(F.count(F.lit(1)).alias("incursions"), q.alias("_q"))
        .select(
            "location_name",
            "incursions",
            F.col("_q")[0].cast("long").alias("p10_metres"),
            F.col("_q")[1].cast("long").alias("p50_metres"),
            F.col("_q")[2].cast("long").alias("p90_metres"),
        )
    )


def distinct_active_drones_per_minute(locations: DataFrame) -> DataFrame:
    """Distinct reporting drones and report count per UTC minute."""
    return locations.groupBy(utc_floor("event_timestamp", "minute").alias("activity_minute")).agg(
        F.countDistinct("drone_id").alias("drones"), F.count(F.lit(1)).alias("reports")
    )


def approx_active_drones_per_hour(locations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct reporting drones per UTC hour (HyperLogLog++)."""
    return locations.groupBy(utc_floor("event_timestamp", "hour").alias("activity_hour")).agg(
        F.approx_count_distinct("drone_id", rsd).alias("drones_estimate")
    )


def approx_report_gap_quantiles(
    locations: DataFrame, accuracy: int = PERCENTILE_ACCURACY, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per drone: exact gap count and approximate median and 95th percentile gap in seconds."""
    rows = with_neighbours(locations, ["drone_id"], bucket_seconds=bucket_seconds)
    gaps = rows.where(F.col("next_ts").isNotNull()).select(
        "drone_id", _seconds(F.col("next_ts"), F.col("event_timestamp")).alias("gap_s")
    )
    q = F.percentile_approx("gap_s", [0.5, 0.95], accuracy)
    return (
        gaps.groupBy("drone_id")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
        .select("drone_id", "gaps", F.col("_q")[0].alias("p50_gap_s"), F.col("_q")[1].alias("p95_gap_s"))
    )


def delivery_delay_by_hour(raw: DataFrame, late_after: str = "1 minute") -> DataFrame:
    """Per arrival hour: reports received, reports later than ``late_after``, and the largest delay."""
    delay = _seconds(F.col("received_at"), F.col("event_timestamp"))
    late = F.col("received_at") > F.col("event_timestamp") + interval(late_after)
    return raw.groupBy(utc_floor("received_at", "hour").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(delay).alias("max_delay_s"),
    )

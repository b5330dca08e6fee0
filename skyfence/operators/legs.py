"""Legs: what a drone flew between two of its reports.

A leg joins two consecutive reports of one drone that are no further apart than
the silence timeout. Its path is the shorter great-circle arc between the two
positions. A leg flown faster than any drone can is a position error: it counts
as time in the air but not as distance, and its path is not looked at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import EARTH_RADIUS_M
from ..functions.geo import arc_distance_m, haversine_m, midpoint
from ..functions.timeutil import utc_date
from .geofence import near_zones
from .sequence import with_previous

LONGEST_LEG_SECONDS = 120
MAX_SPEED_MPS = 100
# Legs are looked up by their middle. Half of each is at most one of these: short ones need not look as far for zones.
_HALF_LENGTHS_M = (100, 1_000, LONGEST_LEG_SECONDS * MAX_SPEED_MPS // 2)


def with_legs(locations: DataFrame) -> DataFrame:
    """Location rows with the leg that ends at each: ``prev_event_timestamp, prev_lon, prev_lat, seconds, metres``.

    All five are NULL on the first report of a flight. ``metres`` alone is NULL
    on a leg that would need more than ``MAX_SPEED_MPS``.
    """
    flat = locations.withColumns({"lon": F.col("drone_location.lon"), "lat": F.col("drone_location.lat")})
    rows = with_previous(flat, ["drone_id"], ["lon", "lat"])
    seconds = (F.unix_micros("event_timestamp") - F.unix_micros("prev_event_timestamp")) / 1_000_000
    rows = rows.withColumn("seconds", F.when(seconds <= LONGEST_LEG_SECONDS, seconds))
    flown = F.col("seconds").isNotNull()
    rows = rows.withColumns({c: F.when(flown, F.col(c)) for c in ("prev_event_timestamp", "prev_lon", "prev_lat")})
    metres = haversine_m(F.col("prev_lon"), F.col("prev_lat"), F.col("lon"), F.col("lat"))
    return rows.withColumn("metres", metres).withColumn(
        "metres", F.when(F.col("metres") <= F.col("seconds") * MAX_SPEED_MPS, F.col("metres"))
    )


def zone_crossings(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Legs whose path enters a zone although the reports at both ends lie outside it.

    Every point of a path is at most half its length from its middle, so the
    zones, widened by that much, are looked up in the grid by the middle alone:
    a leg is one row however many cells it crosses, and is never shuffled.
    """
    ends = [(F.col("prev_lon"), F.col("prev_lat")), (F.col("lon"), F.col("lat"))]
    half = reduce(lambda longer, m: F.when(F.col("metres") <= 2 * m, F.lit(m)).otherwise(longer), reversed(_HALF_LENGTHS_M[:-1]), F.lit(_HALF_LENGTHS_M[-1]))
    paths = legs.where(F.col("metres") > 0).withColumns({"middle": midpoint(*ends[0], *ends[1]), "half": half})
    radius = F.col("location_exclusion_zone_radius_m")
    wide = (
        zones.where(radius > 0)
        .withColumns({"radius": radius, "half": F.explode(F.array(*(F.lit(m) for m in _HALF_LENGTHS_M)))})
        .withColumn("location_exclusion_zone_radius_m", F.col("radius").cast("double") + F.col("half") + 5)  # a few metres for rounding
    )
    near = near_zones(paths, wide, "middle", same=("half",))
    lon, lat, radius = F.col("zone.lon"), F.col("zone.lat"), F.col("zone.radius")
    # The difference in latitude rules out most zones before any distance is computed, the distance from the middle most others.
    in_reach_m = radius + F.col("metres") / 2 + 5
    near = near.where(F.radians(F.abs(F.col("middle.lat") - lat)) * EARTH_RADIUS_M < in_reach_m)
    near = near.where(haversine_m(F.col("middle.lon"), F.col("middle.lat"), lon, lat) < in_reach_m)
    for end in ends:
        near = near.where(haversine_m(*end, lon, lat) >= radius)
    return (
        near.withColumn("closest", arc_distance_m(*ends[0], *ends[1], lon, lat))
        .where(F.col("closest") < radius)
        .select(
            "drone_id",
            F.col("prev_event_timestamp").alias("left_at"),
            F.col("event_timestamp").alias("reached_at"),
            "zone.location_name",
            F.col("closest").cast("long").alias("closest_metres"),
        )
    )


def flight_log(legs: DataFrame, incursions: DataFrame) -> DataFrame:
    """One row per drone and UTC day with a report: what it flew that day and how often it raised an alert.

    A leg counts on the day of its later report, a flight on the day it starts.
    Both inputs are added up together, so a drone's day is one small group.
    """
    flown = legs.select(
        "drone_id",
        utc_date("event_timestamp").alias("day"),
        F.lit(1).alias("report"),
        F.col("seconds").isNull().cast("int").alias("flight"),
        F.coalesce("seconds", F.lit(0.0)).alias("seconds"),
        F.coalesce("metres", F.lit(0.0)).alias("metres"),
        F.lit(0).alias("incursion"),
    )
    nothing = {"report": F.lit(0), "flight": F.lit(0), "seconds": F.lit(0.0), "metres": F.lit(0.0)}
    alerts = incursions.select("drone_id", utc_date("event_timestamp").alias("day"), F.lit(1).alias("incursion")).withColumns(nothing)
    return (
        flown.unionByName(alerts)
        .groupBy("drone_id", "day")
        .agg(
            F.sum("report").alias("reports"),
            F.sum("flight").alias("flights"),
            F.sum("seconds").alias("airborne_seconds"),
            F.sum("metres").alias("metres_flown"),
            F.sum("incursion").alias("incursions"),
        )
    )

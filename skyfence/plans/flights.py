"""Jobs over what drones fly between their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import written_once
from ..operators.encounters import near_misses
from ..operators.geofence import find_incursions
from ..operators.legs import flight_log, with_legs, zone_crossings
from .intake import valid_locations
from .sql_fragments import CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, haversine_sql, incursions_sql, with_ctes
from .zoning import first_load_zones


def unseen_zone_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drones that flew through a zone between two reports, so that neither report raised an alert."""
    return zone_crossings(with_legs(valid_locations(spark, tables_dir)), first_load_zones(spark, tables_dir))


def drone_flight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, time in the air, distance and alerts of each drone and day."""
    valid = written_once(valid_locations(spark, tables_dir), "valid")
    return flight_log(with_legs(valid), find_incursions(valid, first_load_zones(spark, tables_dir)))


def drone_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters of two drones less than 100 metres apart."""
    return near_misses(valid_locations(spark, tables_dir))


_BEARING = (
    "atan2(sin(radians({lon2} - {lon1})) * cos(radians({lat2})), sin(radians({lat2} - {lat1}))"
    " + 2 * sin(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
)

# Each valid report with the leg that ends at it: seconds and metres are NULL where they do not count.
LEGS_CTE = f"""
reports_in_order AS (
  SELECT drone_id, event_timestamp, drone_location.lon AS lon, drone_location.lat AS lat,
         lag(event_timestamp) OVER w AS left_at, lag(drone_location.lon) OVER w AS lon0, lag(drone_location.lat) OVER w AS lat0
  FROM valid_reports WINDOW w AS (PARTITION BY drone_id ORDER BY event_timestamp)
),
timed AS (
  SELECT *, CASE WHEN event_timestamp <= left_at + INTERVAL 2 MINUTE THEN epoch_us(event_timestamp - left_at) / 1e6 END AS seconds,
         {haversine_sql("lon0", "lat0", "lon", "lat")} AS apart
  FROM reports_in_order
),
legs AS (SELECT *, CASE WHEN apart <= 100 * seconds THEN apart END AS metres FROM timed)"""

UNSEEN_ZONE_CROSSINGS_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, LEGS_CTE)
    + f""",
pairs AS (
  SELECT l.*, z.location_name, z.location_exclusion_zone_radius_m AS radius,
         {haversine_sql("l.lon0", "l.lat0", "z.lon", "z.lat")} / 6371008.8 AS angle,
         {haversine_sql("l.lon", "l.lat", "z.lon", "z.lat")} AS from_end,
         {_BEARING.format(lon1="l.lon0", lat1="l.lat0", lon2="z.lon", lat2="z.lat")}
           - {_BEARING.format(lon1="l.lon0", lat1="l.lat0", lon2="l.lon", lat2="l.lat")} AS turn
  FROM legs l JOIN first_load_zones z ON l.metres > 0 AND z.location_exclusion_zone_radius_m > 0
)
SELECT drone_id, left_at, event_timestamp AS reached_at, location_name,
       CAST(floor(abs(asin(sin(angle) * sin(turn))) * 6371008.8) AS BIGINT) AS closest_metres
FROM pairs
WHERE angle * 6371008.8 >= radius AND from_end >= radius AND abs(asin(sin(angle) * sin(turn))) * 6371008.8 < radius
  AND atan2(sin(angle) * cos(turn), cos(angle)) * 6371008.8 BETWEEN 0 AND metres"""
)

DRONE_FLIGHT_LOG_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, LEGS_CTE)
    + f""",
alerts AS ({incursions_sql("valid_reports", "first_load_zones")}),
alert_days AS (SELECT drone_id, CAST(event_timestamp AS DATE) AS day, count(*) AS n FROM alerts GROUP BY 1, 2)
SELECT l.drone_id, CAST(l.event_timestamp AS DATE) AS day, count(*) AS reports,
       count(*) FILTER (WHERE l.seconds IS NULL) AS flights,
       CAST(coalesce(sum(l.seconds), 0) AS DOUBLE) AS airborne_seconds, coalesce(sum(l.metres), 0) AS metres_flown,
       coalesce(max(a.n), 0) AS incursions
FROM legs l LEFT JOIN alert_days a ON a.drone_id = l.drone_id AND a.day = CAST(l.event_timestamp AS DATE)
GROUP BY 1, 2"""
)

# Pairs are looked up by time alone, in slices of 10 seconds.
DRONE_NEAR_MISSES_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE)
    + f""",
fixes AS (
  SELECT drone_id, event_timestamp AS t, drone_location.lon AS lon, drone_location.lat AS lat,
         epoch_us(event_timestamp) // 10000000 AS slice
  FROM valid_reports WHERE NOT (drone_location.lon = 0 AND drone_location.lat = 0)
),
copies AS (SELECT * REPLACE (slice + k AS slice) FROM fixes, (VALUES (-1), (0), (1)) AS near(k)),
conflicts AS (
  SELECT a.drone_id AS drone_a, b.drone_id AS drone_b, greatest(a.t, b.t) AS met_at,
         {haversine_sql("a.lon", "a.lat", "b.lon", "b.lat")} AS metres
  FROM fixes a JOIN copies b ON a.slice = b.slice AND a.drone_id < b.drone_id
  WHERE abs(epoch_us(a.t) - epoch_us(b.t)) <= 10000000 AND metres < 100
),
marked AS (
  SELECT *, coalesce(met_at > lag(met_at) OVER w + INTERVAL 2 MINUTE, true) AS starts
  FROM conflicts WINDOW w AS (PARTITION BY drone_a, drone_b ORDER BY met_at)
),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY drone_a, drone_b ORDER BY met_at) AS encounter FROM marked)
SELECT drone_a, drone_b, min(met_at) AS started_at, max(met_at) AS ended_at, CAST(floor(min(metres)) AS BIGINT) AS closest_metres
FROM numbered GROUP BY drone_a, drone_b, encounter"""
)

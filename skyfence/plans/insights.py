"""Fleet insight jobs: alert rollups, visits, activity and delivery delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics
from ..sources import tables
from .geofencing import INCURSIONS_CTE, find_incursions
from .intake import valid_locations
from .sql_fragments import CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, with_ctes


def incursion_counts_by_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily geofence load per zone: alerts and distinct offending drones."""
    return analytics.incursion_counts_by_zone_day(find_incursions(spark, tables_dir))


def top_incursion_drones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten drones with the most geofence alerts."""
    return analytics.top_incursion_drones(find_incursions(spark, tables_dir), 10)


def incursion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drone's visits to each zone, so every intrusion is reported once."""
    return analytics.incursion_episodes(find_incursions(spark, tables_dir))


def approx_incursion_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of how deep alerts reach into each zone."""
    return analytics.approx_incursion_distance_quantiles(find_incursions(spark, tables_dir))


def distinct_active_drones_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting drones and reports per minute."""
    return analytics.distinct_active_drones_per_minute(valid_locations(spark, tables_dir))


def approx_active_drones_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting drones per hour."""
    return analytics.approx_active_drones_per_hour(valid_locations(spark, tables_dir))


def approx_report_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each drone's time between reports."""
    return analytics.approx_report_gap_quantiles(valid_locations(spark, tables_dir))


def delivery_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late reports arrive, per arrival hour."""
    return analytics.delivery_delay_by_hour(tables.position_reports(spark, tables_dir))


_INCURSIONS = with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, INCURSIONS_CTE)

INCURSION_COUNTS_BY_ZONE_DAY_SQL = (
    _INCURSIONS
    + """
SELECT location_name, CAST(event_timestamp AS DATE) AS day, count(*) AS incursions,
       count(DISTINCT drone_id) AS drones
FROM incursions GROUP BY 1, 2"""
)

TOP_INCURSION_DRONES_SQL = (
    _INCURSIONS
    + """
SELECT CAST(row_number() OVER (ORDER BY incursions DESC, drone_id) AS INTEGER) AS rank,
       drone_id, incursions, zones
FROM (SELECT drone_id, count(*) AS incursions, count(DISTINCT location_name) AS zones
      FROM incursions GROUP BY 1)
ORDER BY incursions DESC, drone_id LIMIT 10"""
)

INCURSION_EPISODES_SQL = (
    _INCURSIONS
    + """,
marked AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                   OR event_timestamp > lag(event_timestamp) OVER w + INTERVAL 2 MINUTE
                 THEN 1 ELSE 0 END AS is_start
  FROM incursions WINDOW w AS (PARTITION BY drone_id, location_name ORDER BY event_timestamp)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY drone_id, location_name ORDER BY event_timestamp) AS visit
  FROM marked
)
SELECT drone_id, location_name, min(event_timestamp) AS entered_at, max(event_timestamp) AS last_seen_at,
       count(*) AS reports, min(distance_from_metres) AS closest_metres
FROM numbered GROUP BY drone_id, location_name, visit"""
)

DISTINCT_ACTIVE_DRONES_PER_MINUTE_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE)
    + """
SELECT date_trunc('minute', event_timestamp) AS activity_minute, count(DISTINCT drone_id) AS drones,
       count(*) AS reports
FROM valid_reports GROUP BY 1"""
)

DELIVERY_DELAY_BY_HOUR_SQL = """
SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS received,
       count(*) FILTER (WHERE received_at > event_timestamp + INTERVAL 1 MINUTE) AS late,
       max((epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6) AS max_delay_s
FROM position_reports GROUP BY 1"""

# Exact counterparts of the approximate jobs, for tests that check the allowed error.
EXACT_ACTIVE_DRONES_PER_HOUR_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE)
    + """
SELECT date_trunc('hour', event_timestamp) AS activity_hour, count(DISTINCT drone_id) AS drones
FROM valid_reports GROUP BY 1"""
)

EXACT_REPORT_GAPS_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE)
    + """
SELECT drone_id, (epoch_us(next_ts) - epoch_us(event_timestamp)) / 1e6 AS gap_s
FROM (SELECT drone_id, event_timestamp,
             lead(event_timestamp) OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS next_ts
      FROM valid_reports)
WHERE next_ts IS NOT NULL"""
)

EXACT_INCURSION_DISTANCES_SQL = _INCURSIONS + "\nSELECT location_name, distance_from_metres FROM incursions"

"""Geofence jobs: alerts for reports inside exclusion zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import backtest, geofence, zones
from ..sources import tables
from .intake import valid_locations
from .sql_fragments import CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, haversine_sql, incursions_sql, with_ctes
from .zoning import first_load_zones

INCURSIONS_CTE = "incursions AS (" + incursions_sql("valid_reports", "first_load_zones") + "\n)"

FIND_INCURSIONS_SQL = with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, INCURSIONS_CTE) + "\nSELECT * FROM incursions"

INCURSIONS_VERSIONED_ZONES_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE)
    + incursions_sql(
        "valid_reports",
        "zone_history",
        "AND (z.valid_from IS NULL OR z.valid_from <= r.event_timestamp)"
        " AND (z.valid_to IS NULL OR z.valid_to > r.event_timestamp)",
    )
)

ZONE_CHANGE_BACKTEST_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE)
    + f""",
changes AS (
  SELECT *, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0, lag(location_exclusion_zone_radius_m) OVER w AS radius0
  FROM zone_history WINDOW w AS (PARTITION BY location_name ORDER BY valid_from NULLS FIRST)
),
judged AS (
  SELECT c.location_name, c.valid_from, r.drone_id,
         {haversine_sql("r.drone_location.lon", "r.drone_location.lat", "c.lon", "c.lat")}
           < c.location_exclusion_zone_radius_m AS is_in,
         coalesce({haversine_sql("r.drone_location.lon", "r.drone_location.lat", "c.lon0", "c.lat0")} < c.radius0, false) AS was_in
  FROM changes c CROSS JOIN valid_reports r WHERE c.valid_from IS NOT NULL
)
SELECT location_name, valid_from, count(*) FILTER (WHERE is_in AND was_in) AS kept,
       count(*) FILTER (WHERE is_in AND NOT was_in) AS gained, count(*) FILTER (WHERE was_in AND NOT is_in) AS lost,
       count(DISTINCT drone_id) FILTER (WHERE is_in AND NOT was_in) AS drones_gained
FROM judged GROUP BY 1, 2"""
)


def find_incursions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid report strictly inside a first-load zone, one alert per (report, zone)."""
    return geofence.find_incursions(valid_locations(spark, tables_dir), first_load_zones(spark, tables_dir))


def incursions_versioned_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts where each report is tested against the zone versions in force at its event time."""
    versions = zones.zone_versions(tables.exclusion_zones(spark, tables_dir), tables.zone_updates(spark, tables_dir))
    return geofence.find_incursions(valid_locations(spark, tables_dir), versions)


def zone_change_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each zone change would have gained and lost over the whole report history."""
    versions = zones.zone_versions(tables.exclusion_zones(spark, tables_dir), tables.zone_updates(spark, tables_dir))
    return backtest.zone_change_effects(valid_locations(spark, tables_dir), versions)

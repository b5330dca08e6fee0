"""Report intake jobs: building location rows, and validating reports into accepted and quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import new_work_path
from ..operators import reports as ops
from ..sources import store, tables
from .sql_fragments import CLASSIFIED_REPORTS_CTE, with_ctes

INGEST_REPORTS_SQL = """
SELECT drone_id, event_timestamp, {'lon': longitude, 'lat': latitude} AS drone_location,
       drone_speed_mps, CAST(NULL AS INTEGER) AS location_is_stale, received_at
FROM position_reports"""

VALID_REPORTS_SQL = with_ctes(CLASSIFIED_REPORTS_CTE) + "\nSELECT * FROM valid_reports"

REJECTED_REPORTS_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE)
    + """
SELECT drone_id, event_timestamp, latitude, longitude, drone_speed_mps, received_at, reason
FROM classified_reports WHERE reason IS NOT NULL"""
)


def valid_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week's accepted reports as location rows: the valid reports other jobs build on."""
    valid, _ = ops.reject_reports(tables.position_reports(spark, tables_dir))
    return valid


def ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw report as a location row, nothing dropped, with its arrival time."""
    return ops.ingest_reports(tables.position_reports(spark, tables_dir))


def reject_reports_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports: no NULL field, possible coordinates, one row per (drone, time) key."""
    return valid_locations(spark, tables_dir)


def reject_reports_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of raw reports that fail validation, written with the first reason that applies."""
    _, rejected = ops.reject_reports(tables.position_reports(spark, tables_dir))
    return store.saved_run(rejected, f"{new_work_path(spark, 'store')}/quarantine")

"""Status reads of the tracking store: activity views, deadline views and one drone's track."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import WEEK_END, new_work_path
from ..operators import views
from ..sources import store, tables
from .sql_fragments import CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, with_ctes
from .store import STORE_CTE, run_report_batch
from .sweeps import sweep_store

DEFAULT_DRONE_ID = 7299999000007


def get_drone(spark: SparkSession, tables_dir: str, drone_id: int = DEFAULT_DRONE_ID) -> DataFrame:
    """One drone's retained track, all columns, newest first."""
    return views.get_drone(tables.retained_locations(spark, tables_dir), drone_id)


def drone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained location rows per minute."""
    return views.drone_activity(tables.retained_locations(spark, tables_dir))


def status_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First status result: activity per minute, ascending."""
    return views.status_activity(tables.retained_locations(spark, tables_dir))


def missing_drone_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drones per deadline minute, NULL group for silences already reported."""
    return views.missing_drone_stats(tables.drone_deadlines(spark, tables_dir))


def missing_drone_maxdate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest armed deadline, NULL when none is armed."""
    return views.missing_drone_maxdate(tables.drone_deadlines(spark, tables_dir))


def status_missing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second status result: drones already reported missing."""
    return views.status_missing_count(tables.drone_deadlines(spark, tables_dir))


def latest_drone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest retained report time per drone."""
    return views.latest_drone_activity(tables.retained_locations(spark, tables_dir))


def store_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """The status report of a store as its newest commit left it.

    Rows of section ``activity`` count hot rows per UTC minute, in ascending
    order; then one of section ``missing`` counts the drones already reported,
    unless there are none.
    """
    held = store.current_tables(spark, store_dir)
    activity = views.status_activity(spark.read.parquet(held["hot"])).select(F.lit("activity").alias("section"), "last_active", "how_many")
    missing = views.status_missing_count(spark.read.parquet(held["deadlines"]))
    missing = missing.select(F.lit("missing").alias("section"), F.lit(None).cast("timestamp").alias("last_active"), "how_many")
    return activity.unionByName(missing).orderBy("section", "last_active")


def store_track(spark: SparkSession, store_dir: str, drone_id: int) -> DataFrame:
    """One drone's track in a store as its newest commit left it, newest first."""
    return views.get_drone(spark.read.parquet(store.current_tables(spark, store_dir)["hot"]), drone_id)


def current_status(spark: SparkSession, tables_dir: str, as_of: datetime = WEEK_END) -> DataFrame:
    """Apply the week's reports to a store, sweep it for silent drones, and report its status."""
    store_dir = new_work_path(spark, "store")
    run_report_batch(spark, tables_dir, store_dir, exports=False, alerts=False)
    sweep_store(spark, store_dir, as_of)
    return store_status(spark, store_dir)


CURRENT_STATUS_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, STORE_CTE)
    + """
SELECT 'activity' AS section, date_trunc('minute', event_timestamp) AS last_active, count(*) AS how_many
FROM new_hot GROUP BY ALL
UNION ALL
SELECT 'missing', NULL, count(*) FROM new_deadlines
WHERE declare_missing_date IS NULL OR declare_missing_date < TIMESTAMPTZ '2024-03-11 00:00:00+00' HAVING count(*) > 0
ORDER BY section, last_active"""
)

GET_DRONE_SQL = f"""
SELECT drone_id, event_timestamp, drone_location, drone_speed_mps, location_is_stale
FROM retained_locations WHERE drone_id = {DEFAULT_DRONE_ID} ORDER BY event_timestamp DESC"""

DRONE_ACTIVITY_SQL = """
SELECT date_trunc('minute', event_timestamp) AS activity_minute, count(*) AS how_many
FROM retained_locations GROUP BY 1"""

STATUS_ACTIVITY_SQL = """
SELECT date_trunc('minute', event_timestamp) AS last_active, count(*) AS how_many
FROM retained_locations GROUP BY 1 ORDER BY 1"""

MISSING_DRONE_STATS_SQL = """
SELECT date_trunc('minute', declare_missing_date) AS declare_missing_date, count(*) AS how_many
FROM drone_deadlines GROUP BY 1"""

MISSING_DRONE_MAXDATE_SQL = "SELECT max(declare_missing_date) AS declare_missing_date FROM drone_deadlines"

STATUS_MISSING_COUNT_SQL = """
SELECT count(*) AS how_many FROM drone_deadlines WHERE declare_missing_date IS NULL HAVING count(*) > 0"""

LATEST_DRONE_ACTIVITY_SQL = """
SELECT drone_id, max(event_timestamp) AS event_timestamp FROM retained_locations GROUP BY 1"""

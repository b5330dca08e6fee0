"""Missing-drone sweeps over the stored deadlines and hot locations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SWEEP_BAND, SWEEP_LIMIT, WEEK_END, WEEK_START, new_work_path
from ..operators import deadlines, reports, sweep
from ..sources import store, tables
from .sql_fragments import CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, with_ctes
from .store import STORE_CTE, deliver_exports, run_report_batch


def run_sweep(drones: DataFrame, hot: DataFrame, as_of: datetime, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sweep once and write the results; returns the new deadlines and the alerts as written.

    One commit makes the alerts count together with the deadlines that disarm
    their drones, so a run that stops in between has raised none. The alerts are
    exported after it.
    """
    spark, attempt = drones.sparkSession, store.new_version_name().split("=", 1)[1]
    new_deadlines, alerts = sweep.sweep_missing(drones, hot, as_of)
    added = {"missing": store.append_run(alerts, f"{store_dir}/missing", attempt)}
    written = {"deadlines": store.write_version(new_deadlines, f"{store_dir}/deadlines")}
    store.commit(spark, store_dir, f"sweep-{attempt}", written, added)
    deliver_exports(spark, store_dir)
    return spark.read.parquet(written["deadlines"]), spark.read.schema(alerts.schema).parquet(added["missing"])


def sweep_store(spark: SparkSession, store_dir: str, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Sweep the store as its newest commit left it."""
    held = store.current_tables(spark, store_dir)
    return run_sweep(spark.read.parquet(held["deadlines"]), spark.read.parquet(held["hot"]), as_of, store_dir)


def _week_start_sweep(spark: SparkSession, tables_dir: str, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    drones, hot = tables.drone_deadlines(spark, tables_dir), tables.retained_locations(spark, tables_dir)
    return run_sweep(drones, hot, as_of, new_work_path(spark, "store"))


def sweep_alerts(spark: SparkSession, tables_dir: str, as_of: datetime = WEEK_START) -> DataFrame:
    """One uncapped sweep, written: every overdue drone with its last retained position."""
    return _week_start_sweep(spark, tables_dir, as_of)[1]


def sweep_deadlines(spark: SparkSession, tables_dir: str, as_of: datetime = WEEK_START) -> DataFrame:
    """Deadlines after one sweep, as written: alerted drones disarmed."""
    return _week_start_sweep(spark, tables_dir, as_of)[0]


def overdue_gate(spark: SparkSession, tables_dir: str, as_of: datetime = WEEK_START) -> DataFrame:
    """The latest armed deadline, returned only when it has already passed."""
    return deadlines.overdue_gate(tables.drone_deadlines(spark, tables_dir), as_of)


def sweep_band_pass(spark: SparkSession, tables_dir: str, as_of: datetime = WEEK_START) -> DataFrame:
    """One literal pass: gate, 500 ms band below the latest deadline, at most 300."""
    return sweep.band_pass(
        tables.drone_deadlines(spark, tables_dir),
        tables.retained_locations(spark, tables_dir),
        as_of,
        SWEEP_BAND,
        SWEEP_LIMIT,
    )


def sweep_capped_drain(spark: SparkSession, tables_dir: str, as_of: datetime = WEEK_START) -> DataFrame:
    """Overdue sweeps capped at 300 alerts per pass, numbered by pass."""
    return sweep.capped_drain(
        tables.drone_deadlines(spark, tables_dir), tables.retained_locations(spark, tables_dir), as_of
    )


def week_end_sweep_alerts(spark: SparkSession, tables_dir: str, as_of: datetime = WEEK_END) -> DataFrame:
    """Apply the week's reports to the store, then sweep what that wrote at the week's end."""
    store_dir = new_work_path(spark, "store")
    run_report_batch(spark, tables_dir, store_dir, exports=False, alerts=False)
    return sweep_store(spark, store_dir, as_of)[1]


def known_drones_silent_all_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drones known before the week that sent no valid report during it."""
    valid, _ = reports.reject_reports(tables.position_reports(spark, tables_dir))
    # Distinct ids first: partial aggregation shrinks a busy drone to one row per partition
    # before anything is shuffled by drone.
    active = valid.where(F.col("event_timestamp") >= F.lit(WEEK_START)).select("drone_id").distinct()
    last_retained = deadlines.newest_times(tables.retained_locations(spark, tables_dir), "last_retained_at")
    return (
        tables.drone_deadlines(spark, tables_dir)
        .join(active, "drone_id", "left_anti")
        .join(last_retained, "drone_id", "left")
        .select("drone_id", "declare_missing_date", "last_retained_at")
    )


_NEWEST_RETAINED_CTE = """
newest_retained AS (
  SELECT drone_id, event_timestamp, drone_location, drone_speed_mps,
         CAST(NULL AS INTEGER) AS location_is_stale
  FROM (SELECT *, row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp DESC) AS rk
        FROM retained_locations) WHERE rk = 1
),
sweep_alerts AS (
  SELECT n.* FROM newest_retained n JOIN drone_deadlines d USING (drone_id)
  WHERE d.declare_missing_date < TIMESTAMPTZ '2024-03-04 00:00:00+00'
)"""

SWEEP_ALERTS_SQL = with_ctes(_NEWEST_RETAINED_CTE) + "\nSELECT * FROM sweep_alerts"

SWEEP_DEADLINES_SQL = (
    with_ctes(_NEWEST_RETAINED_CTE)
    + """
SELECT d.drone_id,
       CASE WHEN a.drone_id IS NOT NULL THEN NULL ELSE d.declare_missing_date END AS declare_missing_date
FROM drone_deadlines d LEFT JOIN sweep_alerts a USING (drone_id)"""
)

OVERDUE_GATE_SQL = """
SELECT declare_missing_date FROM (SELECT max(declare_missing_date) AS declare_missing_date FROM drone_deadlines)
WHERE declare_missing_date < TIMESTAMPTZ '2024-03-04 00:00:00+00'"""

SWEEP_BAND_PASS_SQL = (
    with_ctes(_NEWEST_RETAINED_CTE)
    + """,
gate AS (
  SELECT declare_missing_date AS g FROM (SELECT max(declare_missing_date) AS declare_missing_date
                                         FROM drone_deadlines)
  WHERE declare_missing_date < TIMESTAMPTZ '2024-03-04 00:00:00+00'
)
SELECT n.* FROM newest_retained n JOIN drone_deadlines d USING (drone_id), gate
WHERE d.declare_missing_date BETWEEN gate.g - INTERVAL 500 MILLISECOND AND gate.g
ORDER BY n.drone_id, n.event_timestamp LIMIT 300"""
)

SWEEP_CAPPED_DRAIN_SQL = (
    with_ctes(_NEWEST_RETAINED_CTE)
    + """
SELECT *, CAST(1 + (row_number() OVER (ORDER BY drone_id, event_timestamp) - 1) // 300 AS INTEGER) AS pass
FROM sweep_alerts"""
)

WEEK_END_SWEEP_ALERTS_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, STORE_CTE)
    + """
SELECT h.drone_id, h.event_timestamp, h.drone_location, h.drone_speed_mps, h.location_is_stale
FROM (SELECT *, row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp DESC) AS rk FROM new_hot) h
JOIN new_deadlines d USING (drone_id)
WHERE h.rk = 1 AND d.declare_missing_date < TIMESTAMPTZ '2024-03-11 00:00:00+00'"""
)

KNOWN_DRONES_SILENT_ALL_WEEK_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE)
    + """
SELECT d.drone_id, d.declare_missing_date,
       (SELECT max(event_timestamp) FROM retained_locations r WHERE r.drone_id = d.drone_id) AS last_retained_at
FROM drone_deadlines d
WHERE NOT EXISTS (SELECT 1 FROM valid_reports v
                  WHERE v.drone_id = d.drone_id AND v.event_timestamp >= TIMESTAMPTZ '2024-03-04 00:00:00+00')"""
)

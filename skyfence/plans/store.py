"""The batch report job: apply a batch of raw reports to the tracking store.

For a whole batch at once it does what the store does per report: validate
(quarantining bad rows and keys it already holds), arm silence deadlines,
append locations, geofence the accepted reports and move all but each drone's
10 newest locations to the archive. Accepted reports are geofenced before
retention, so a report that goes straight to the archive still alerts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import KEEP_PER_DRONE, SILENCE_TIMEOUT, new_work_path
from ..operators import deadlines, geofence, reports, retention, zones
from ..schemas import DRONE_LOCATIONS, LOCATION_COLUMNS
from ..sources import csv_export, store, tables
from .sql_fragments import CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, incursions_sql, with_ctes


@dataclass
class ReportBatch:
    """Outputs of one batch report job, each a lazily planned DataFrame.

    ``hot`` and ``archive`` are planned on first access, so a caller that only
    needs the deadlines or the alerts never pays for the archive's cutoff check.
    """

    rejected: DataFrame
    accepted: DataFrame
    incursions: DataFrame
    deadlines: DataFrame
    store_rows: DataFrame
    keep: int = KEEP_PER_DRONE

    @cached_property
    def hot(self) -> DataFrame:
        return retention.newest_per_drone(self.store_rows, self.keep).select(*LOCATION_COLUMNS)

    @cached_property
    def archive(self) -> DataFrame:
        return retention.migrate_locations(self.store_rows, self.keep)[1]


def report_locations(
    drones: DataFrame,
    hot: DataFrame,
    zone_set: DataFrame,
    raw: DataFrame,
    keep: int = KEEP_PER_DRONE,
    timeout: str = SILENCE_TIMEOUT,
) -> ReportBatch:
    """Apply ``raw`` reports to the store state (``drones`` deadlines, ``hot`` locations)."""
    classified = reports.classify_reports(raw, held_keys=hot)
    accepted = reports.accepted_locations(classified)
    store_rows = hot.select(*LOCATION_COLUMNS).withColumn("location_is_stale", F.lit(None).cast("int")).unionByName(
        accepted
    )
    latest_held = deadlines.newest_times(hot)
    return ReportBatch(
        rejected=reports.rejected_reports(classified),
        accepted=accepted,
        incursions=geofence.find_incursions(accepted, zone_set),
        deadlines=deadlines.upsert_deadlines(drones, accepted, timeout, latest=latest_held),
        store_rows=store_rows,
        keep=keep,
    )


# The export of each insert-only target that has one.
EXPORTS = {"incursions": csv_export.incursion_lines, "archive": csv_export.location_lines, "missing": csv_export.location_lines}


def deliver_exports(spark: SparkSession, store_dir: str) -> None:
    """Write the export lines of every committed run that has none yet, into ``export/<target>``.

    Nothing is exported before it is committed, so a job that stops and runs again
    delivers its lines once. A stop in the middle of this may deliver lines twice.
    """
    for done in store.commits(spark, store_dir):
        for target in done.added.keys() & EXPORTS.keys():
            folder = f"{store_dir}/export/{target}/{done.added[target].rsplit('/', 1)[1]}"
            if not store.is_complete(spark, folder):
                EXPORTS[target](spark.read.parquet(done.added[target])).write.mode("append").text(folder)


def run_report_batch(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str,
    run_id: str | None = None,
    keep: int = KEEP_PER_DRONE,
    timeout: str = SILENCE_TIMEOUT,
    raw: DataFrame | None = None,
    zone_set: DataFrame | None = None,
    exports: bool = True,
    alerts: bool = True,
) -> dict[str, str]:
    """Run the batch report job and write every output; returns the folders written.

    State comes from the newest commit in ``store_dir`` (the initial tables in
    ``tables_dir`` before the first); the reports are ``raw`` or, by default, all
    of ``position_reports``. The classified reports and the per-drone ranking of
    the store rows are written once to the shared folder, so each shuffle runs
    once for all outputs and later stages do not depend on their lineage.

    The commit comes last. A job that stops before it can be run again, with or
    without a ``run_id``, and leaves each alert once; a ``run_id`` that is already
    committed is not applied again. Without one, the files of ``position_reports``
    stand for it, so the same files are applied once; ``raw`` has no such name.
    ``exports`` and ``alerts`` leave out the export lines and the geofence.
    """
    if run_id is None:
        run_id = store.files_id(spark, tables.table_path(tables_dir, "position_reports")) if raw is None else uuid.uuid4().hex
    for done in store.commits(spark, store_dir):
        if done.run_id == run_id:
            if exports:
                deliver_exports(spark, store_dir)
            return done.tables | done.added
    held = store.current_tables(spark, store_dir)
    hot = spark.read.parquet(held["hot"]) if "hot" in held else tables.retained_locations(spark, tables_dir)
    drones = spark.read.parquet(held["deadlines"]) if "deadlines" in held else tables.drone_deadlines(spark, tables_dir)
    if zone_set is None:
        zone_set = zones.load_zones(tables.exclusion_zones(spark, tables_dir))
    if raw is None:
        raw = tables.position_reports(spark, tables_dir)

    staging = new_work_path(spark, "report-batch")
    reports.classify_reports(raw, held_keys=hot).write.parquet(f"{staging}/classified")
    classified = spark.read.parquet(f"{staging}/classified")
    accepted = reports.accepted_locations(classified)
    store_rows = hot.select(*LOCATION_COLUMNS).withColumn("location_is_stale", F.lit(None).cast("int")).unionByName(
        accepted
    )
    retention.newest_per_drone(store_rows, keep + 1).write.parquet(f"{staging}/ranked")
    new_hot, archive = retention.migrate_locations(
        store_rows, keep, ranked=spark.read.parquet(f"{staging}/ranked")
    )
    new_deadlines = deadlines.upsert_deadlines(drones, accepted, timeout, latest=deadlines.newest_times(hot))
    rows = {"quarantine": reports.rejected_reports(classified), "archive": archive}
    if alerts:
        rows["incursions"] = geofence.find_incursions(accepted, zone_set)
    attempt = store.new_version_name().split("=", 1)[1]
    added = {name: store.append_run(df, f"{store_dir}/{name}", attempt) for name, df in rows.items()}
    written = {
        "deadlines": store.write_version(new_deadlines, f"{store_dir}/deadlines"),
        "hot": store.write_version(new_hot, f"{store_dir}/hot"),
    }
    store.commit(spark, store_dir, run_id, written, added)
    if exports:
        deliver_exports(spark, store_dir)
    return written | added


def week_batch(spark: SparkSession, tables_dir: str) -> ReportBatch:
    """The week's reports applied to the store as it was when the week began."""
    return report_locations(
        tables.drone_deadlines(spark, tables_dir),
        tables.retained_locations(spark, tables_dir),
        zones.load_zones(tables.exclusion_zones(spark, tables_dir)),
        tables.position_reports(spark, tables_dir),
    )


def report_batch_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the batch job, written: invalid reports and reports whose key the store holds."""
    return store.saved_run(week_batch(spark, tables_dir).rejected, f"{new_work_path(spark, 'store')}/quarantine")


def report_batch_incursions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geofence alerts of every accepted report against the first-load zones, written and exported."""
    store_dir = new_work_path(spark, "store")
    alerts = store.saved_run(week_batch(spark, tables_dir).incursions, f"{store_dir}/incursions")
    csv_export.export_csv(alerts, "incursions", f"{store_dir}/export")
    return alerts


def report_batch_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new version of the hot table: each drone's 10 newest of old store rows and accepted reports."""
    return store.saved_version(week_batch(spark, tables_dir).hot, f"{new_work_path(spark, 'store')}/hot")


def report_batch_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows moved out of the hot table, as the batch job writes and exports them: all but each drone's 10 newest."""
    written = run_report_batch(spark, tables_dir, new_work_path(spark, "store"), alerts=False)
    return spark.read.schema(DRONE_LOCATIONS).parquet(written["archive"])


def report_batch_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new version of the deadlines: reporting drones re-armed to newest report plus 2 minutes."""
    return store.saved_version(week_batch(spark, tables_dir).deadlines, f"{new_work_path(spark, 'store')}/deadlines")


def retention_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drone, the time of its 11th-newest location after the batch."""
    return retention.retention_cutoff(week_batch(spark, tables_dir).store_rows, KEEP_PER_DRONE)


def last_known_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drone's newest known location from the old store and the week's accepted reports."""
    newest = retention.newest_location(week_batch(spark, tables_dir).store_rows)
    return newest.select(
        "drone_id",
        "event_timestamp",
        F.col("drone_location.lon").alias("lon"),
        F.col("drone_location.lat").alias("lat"),
        "drone_speed_mps",
    )


# Reference SQL. The store rows are the old hot table plus the accepted reports.
STORE_CTE = """
accepted AS (
  SELECT v.* FROM valid_reports v
  WHERE NOT EXISTS (SELECT 1 FROM retained_locations r
                    WHERE r.drone_id = v.drone_id AND r.event_timestamp = v.event_timestamp)
),
store_rows AS (
  SELECT drone_id, event_timestamp, drone_location, drone_speed_mps,
         CAST(NULL AS INTEGER) AS location_is_stale
  FROM retained_locations
  UNION ALL SELECT * FROM accepted
),
ranked_store AS (
  SELECT *, row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp DESC) AS newest_rank
  FROM store_rows
),
new_hot AS (
  SELECT drone_id, event_timestamp, drone_location, drone_speed_mps, location_is_stale
  FROM ranked_store WHERE newest_rank <= 10
),
new_deadlines AS (
  SELECT coalesce(d.drone_id, u.drone_id) AS drone_id,
    CASE WHEN u.n IS NULL THEN d.declare_missing_date
         WHEN d.declare_missing_date IS NULL OR d.declare_missing_date < u.n + INTERVAL 2 MINUTE
           THEN u.n + INTERVAL 2 MINUTE
         ELSE d.declare_missing_date END AS declare_missing_date
  FROM drone_deadlines d FULL JOIN (
    SELECT a.drone_id, a.n FROM (SELECT drone_id, max(event_timestamp) AS n FROM accepted GROUP BY 1) a
    LEFT JOIN (SELECT drone_id, max(event_timestamp) AS p FROM retained_locations GROUP BY 1) r
      ON a.drone_id = r.drone_id
    WHERE r.p IS NULL OR a.n > r.p
  ) u ON d.drone_id = u.drone_id
)"""

_STORE = with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, STORE_CTE)

REPORT_BATCH_REJECTED_SQL = (
    _STORE
    + """
SELECT drone_id, event_timestamp, latitude, longitude, drone_speed_mps, received_at, reason
FROM classified_reports WHERE reason IS NOT NULL
UNION ALL
SELECT c.drone_id, c.event_timestamp, c.latitude, c.longitude, c.drone_speed_mps, c.received_at,
       'duplicate_key'
FROM classified_reports c
WHERE c.reason IS NULL AND EXISTS (SELECT 1 FROM retained_locations r
      WHERE r.drone_id = c.drone_id AND r.event_timestamp = c.event_timestamp)"""
)

REPORT_BATCH_INCURSIONS_SQL = _STORE + incursions_sql("accepted", "first_load_zones")

REPORT_BATCH_HOT_SQL = _STORE + "\nSELECT * FROM new_hot"

REPORT_BATCH_ARCHIVE_SQL = (
    _STORE
    + """
SELECT drone_id, event_timestamp, drone_location, drone_speed_mps, location_is_stale
FROM ranked_store WHERE newest_rank > 10"""
)

REPORT_BATCH_DEADLINES_SQL = _STORE + "\nSELECT * FROM new_deadlines"

RETENTION_CUTOFF_SQL = (
    _STORE + "\nSELECT drone_id, event_timestamp AS cutoff_timestamp FROM ranked_store WHERE newest_rank = 11"
)

LAST_KNOWN_POSITIONS_SQL = (
    _STORE
    + """
SELECT drone_id, event_timestamp, drone_location.lon AS lon, drone_location.lat AS lat, drone_speed_mps
FROM ranked_store WHERE newest_rank = 1"""
)

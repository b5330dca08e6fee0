"""Export jobs: the three CSV targets of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import new_work_path
from ..sources import csv_export
from .sql_fragments import CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, incursions_sql, with_ctes
from .store import STORE_CTE, run_report_batch, week_batch
from .sweeps import _NEWEST_RETAINED_CTE, sweep_alerts


def _exported(rows: DataFrame, target: str) -> DataFrame:
    """Write the target's lines as text files and read them back."""
    folder = csv_export.export_csv(rows, target, new_work_path(rows.sparkSession, "export"))
    return rows.sparkSession.read.text(folder).toDF("line")


def export_incursions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines of the batch job's geofence alerts."""
    return _exported(week_batch(spark, tables_dir).incursions, "incursions")


def export_missing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines of one sweep's missing-drone alerts."""
    return _exported(sweep_alerts(spark, tables_dir), "missing")


def export_archive_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines of the rows the batch job moves to the archive, as it delivers them."""
    store_dir = new_work_path(spark, "store")
    run_report_batch(spark, tables_dir, store_dir, alerts=False)
    return spark.read.option("recursiveFileLookup", True).text(f"{store_dir}/export/archive").toDF("line")


def _wkt_sql(pt: str) -> str:
    def coord(x: str) -> str:
        trimmed = f"rtrim(rtrim(printf('%.12f', {x}), '0'), '.')"
        return f"CASE WHEN contains({trimmed}, '.') THEN {trimmed} ELSE {trimmed} || '.0' END"

    return f"'POINT (' || {coord(pt + '.lon')} || ' ' || {coord(pt + '.lat')} || ')'"


def _q(x: str) -> str:
    return f"'\"' || replace(CAST({x} AS VARCHAR), '\"', '\"\"') || '\"'"


_TIME = "strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%g')"


def _location_line_sql(relation: str) -> str:
    return f"""
SELECT {_q('drone_id')} || ',' || {_q(_TIME)} || ',' || {_q(_wkt_sql('drone_location'))} || ','
       || {_q('drone_speed_mps')} || ',' AS line
FROM {relation}"""


EXPORT_INCURSIONS_CSV_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, STORE_CTE)
    + f""",
batch_incursions AS ({incursions_sql("accepted", "first_load_zones")})
SELECT {_q('drone_id')} || ',' || {_q(_TIME)} || ',' || {_q(_wkt_sql('drone_location'))} || ','
       || {_q('drone_speed_mps')} || ',' || {_q('location_name')} || ',' || {_q('distance_from_metres')} AS line
FROM batch_incursions"""
)

EXPORT_MISSING_CSV_SQL = with_ctes(_NEWEST_RETAINED_CTE) + _location_line_sql("sweep_alerts")

EXPORT_ARCHIVE_CSV_SQL = (
    with_ctes(CLASSIFIED_REPORTS_CTE, ZONE_VERSIONS_CTE, STORE_CTE)
    + ",\narchived AS (SELECT * FROM ranked_store WHERE newest_rank > 10)"
    + _location_line_sql("archived")
)

"""Zone list jobs: the current zones, the rejected zone rows and every zone version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import new_work_path
from ..operators import zones as ops
from ..sources import store, tables
from .sql_fragments import ZONE_VERSIONS_CTE, with_ctes

LOAD_ZONES_SQL = (
    with_ctes(ZONE_VERSIONS_CTE)
    + """
SELECT location_name, lon, lat, location_exclusion_zone_radius_m
FROM zone_history WHERE valid_to IS NULL"""
)

LOAD_ZONES_REJECTED_SQL = (
    with_ctes(ZONE_VERSIONS_CTE)
    + """
SELECT source, location_name, location_wkt, location_exclusion_zone_radius_m, applied_at, reason
FROM zone_checked WHERE reason IS NOT NULL"""
)

ZONE_HISTORY_SQL = with_ctes(ZONE_VERSIONS_CTE) + "\nSELECT * FROM zone_history"


def first_load_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones as first loaded, before any timed update."""
    return ops.load_zones(tables.exclusion_zones(spark, tables_dir))


def load_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current zones, as a new version of the zone table: the first load with every timed update applied in order.

    Zone rows that fail validation are written to the quarantine beside it.
    """
    store_dir = new_work_path(spark, "store")
    store.saved_run(load_zones_rejected(spark, tables_dir), f"{store_dir}/zone_quarantine")
    current = ops.load_zones(tables.exclusion_zones(spark, tables_dir), tables.zone_updates(spark, tables_dir))
    return store.saved_version(current, f"{store_dir}/zones")


def load_zones_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows of either source that fail validation, with the reason."""
    return ops.zone_rejects(tables.exclusion_zones(spark, tables_dir), tables.zone_updates(spark, tables_dir))


def zone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every zone with the interval in which it was in force."""
    return ops.zone_versions(tables.exclusion_zones(spark, tables_dir), tables.zone_updates(spark, tables_dir))

"""Exclusion zones: loading the first list and its timed updates, with history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.validation import zone_reason
from ..functions.wkt import wkt_lat, wkt_lon

ZONE_COLUMNS = ["location_name", "lon", "lat", "location_exclusion_zone_radius_m"]
RAW_ZONE_COLUMNS = ["location_name", "location_wkt", "location_exclusion_zone_radius_m"]


def _tagged(first_load: DataFrame, updates: DataFrame | None) -> DataFrame:
    """Both zone sources in one frame, with ``source`` and ``applied_at`` (NULL for the first load)."""
    first = first_load.select(
        F.lit("exclusion_zones").alias("source"),
        *RAW_ZONE_COLUMNS,
        F.lit(None).cast("timestamp").alias("applied_at"),
    )
    if updates is None:
        return first
    upd = updates.select(F.lit("zone_updates").alias("source"), *RAW_ZONE_COLUMNS, "applied_at")
    return first.unionByName(upd)


def zone_versions(first_load: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Every version of every zone with the interval in which it was in force.

    A first-load zone is in force from the beginning (``valid_from`` NULL); a
    valid update starts a version at its ``applied_at``. Rows of one name and
    equal standing collapse to one: largest radius, then smallest longitude,
    then latitude. ``valid_to`` is the start of the name's next version.
    """
    tagged = _tagged(first_load, updates).withColumn("reason", zone_reason())
    valid = tagged.where(F.col("reason").isNull()).select(
        "location_name",
        wkt_lon(F.col("location_wkt")).alias("lon"),
        wkt_lat(F.col("location_wkt")).alias("lat"),
        "location_exclusion_zone_radius_m",
        F.col("applied_at").alias("valid_from"),
    )
    standing = Window.partitionBy("location_name", "valid_from").orderBy(
        F.col("location_exclusion_zone_radius_m").desc(), "lon", "lat"
    )
    versions = valid.withColumn("_rn", F.row_number().over(standing)).where("_rn = 1").drop("_rn")
    by_name = Window.partitionBy("location_name").orderBy(F.col("valid_from").asc_nulls_first())
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_name)).select(
        *ZONE_COLUMNS, "valid_from", "valid_to"
    )


def load_zones(first_load: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """The current zone set: first load with every update applied in time order."""
    return zone_versions(first_load, updates).where(F.col("valid_to").isNull()).select(*ZONE_COLUMNS)


def zone_rejects(first_load: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Zone rows that fail validation, with the source table and the first failed rule."""
    tagged = _tagged(first_load, updates).withColumn("reason", zone_reason())
    return tagged.where(F.col("reason").isNotNull()).select(
        "source", *RAW_ZONE_COLUMNS, "applied_at", "reason"
    )


def upsert_zones(
    first_load: DataFrame, updates: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(current zones, rejected zone rows)."""
    return load_zones(first_load, updates), zone_rejects(first_load, updates)

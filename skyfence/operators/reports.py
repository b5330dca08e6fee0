"""Ingest and validation of raw position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import point
from ..functions.validation import DUPLICATE_KEY, report_reason
from ..schemas import LOCATION_COLUMNS, REPORT_COLUMNS

KEY = ["drone_id", "event_timestamp"]


def ingest_reports(raw: DataFrame) -> DataFrame:
    """Turn raw reports into location rows with a built point, without validation.

    One row per input row. A NULL coordinate becomes a NULL field inside a
    non-NULL point; ``location_is_stale`` is always NULL.
    """
    return raw.select(
        "drone_id",
        "event_timestamp",
        point("longitude", "latitude").alias("drone_location"),
        "drone_speed_mps",
        F.lit(None).cast("int").alias("location_is_stale"),
        "received_at",
    )


def as_locations(reports: DataFrame) -> DataFrame:
    """Raw-report columns to the five columns of a location row."""
    return reports.select(
        "drone_id",
        "event_timestamp",
        point("longitude", "latitude").alias("drone_location"),
        "drone_speed_mps",
        F.lit(None).cast("int").alias("location_is_stale"),
    )


def classify_reports(raw: DataFrame, held_keys: DataFrame | None = None) -> DataFrame:
    """Raw reports with a ``reason`` column: NULL for an accepted report.

    Reasons, first that applies: ``null_field``, ``bad_coordinate``,
    ``duplicate_key``. Among the otherwise valid rows of one (drone, time) key
    the smallest (longitude, latitude, speed) is kept and every other copy is a
    duplicate. With ``held_keys`` (the store's keys), a kept report whose key is
    already held is a duplicate too.

    The key window shuffles on the nearly unique (drone_id, event_timestamp), so
    one busy drone is spread over many tasks; the join with the held keys reuses
    that partitioning. Rows without an event time are spread by their arrival.
    """
    base = raw.select(*REPORT_COLUMNS).withColumn("reason", report_reason()).withColumn("_at", F.coalesce("event_timestamp", "received_at"))
    # Valid rows sort first, so the first valid row of a key is the one kept.
    # Arrival time only orders exact re-deliveries, keeping the earliest.
    by_key = Window.partitionBy("drone_id", "_at").orderBy(
        F.col("reason").isNotNull(), "longitude", "latitude", "drone_speed_mps", "received_at"
    )
    ranked = base.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.row_number().over(by_key) > 1, F.lit(DUPLICATE_KEY))
        .otherwise(F.lit(None).cast("string")),
    )
    if held_keys is None:
        return ranked.drop("_at")
    held = held_keys.select("drone_id", F.col("event_timestamp").alias("_at")).distinct().withColumn("_held", F.lit(True))
    return (
        ranked.join(held, ["drone_id", "_at"], "left")
        .withColumn(
            "reason",
            F.when(F.col("reason").isNull() & F.col("_held"), F.lit(DUPLICATE_KEY)).otherwise(F.col("reason")),
        )
        .select(*REPORT_COLUMNS, "reason")
    )


def reject_reports(raw: DataFrame, held_keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw reports into (valid location rows, rejected raw rows with a reason)."""
    classified = classify_reports(raw, held_keys)
    return accepted_locations(classified), rejected_reports(classified)


def accepted_locations(classified: DataFrame) -> DataFrame:
    return as_locations(classified.where(F.col("reason").isNull()))


def rejected_reports(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*REPORT_COLUMNS, "reason")


def stream_valid(raw: DataFrame) -> DataFrame:
    """Rows that pass the row-local rules (no NULL field, possible coordinates).

    Repeated keys need other rows, so they are not checked here; this is the
    rule a stream applies to each report as it arrives.
    """
    return raw.where(report_reason().isNull())


__all__ = [
    "KEY",
    "LOCATION_COLUMNS",
    "accepted_locations",
    "as_locations",
    "classify_reports",
    "ingest_reports",
    "reject_reports",
    "rejected_reports",
    "stream_valid",
]

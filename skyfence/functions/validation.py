"""Validity rules for reports and zone rows, as column expressions giving a reason or NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MAX_ZONE_NAME_LENGTH
from .wkt import wkt_lat, wkt_lon

NULL_FIELD = "null_field"
BAD_COORDINATE = "bad_coordinate"
DUPLICATE_KEY = "duplicate_key"
BAD_NAME = "bad_name"
BAD_WKT = "bad_wkt"


def coordinate_ok(lat: Column, lon: Column) -> Column:
    """Latitude within [-90, 90] and longitude within [-180, 180], neither NaN."""
    return (~F.isnan(lat)) & lat.between(-90.0, 90.0) & (~F.isnan(lon)) & lon.between(-180.0, 180.0)


def report_reason() -> Column:
    """First failed rule of a raw report, or NULL for a stream-valid report.

    Repeated keys are a separate rule that needs the other rows of the key.
    """
    any_null = (
        F.col("drone_id").isNull()
        | F.col("event_timestamp").isNull()
        | F.col("latitude").isNull()
        | F.col("longitude").isNull()
        | F.col("drone_speed_mps").isNull()
    )
    return (
        F.when(any_null, F.lit(NULL_FIELD))
        .when(~coordinate_ok(F.col("latitude"), F.col("longitude")), F.lit(BAD_COORDINATE))
        .otherwise(F.lit(None).cast("string"))
    )


def zone_reason() -> Column:
    """First failed rule of a zone row (first load or update), or NULL when valid."""
    wkt = F.col("location_wkt")
    lon, lat = wkt_lon(wkt), wkt_lat(wkt)
    any_null = (
        F.col("location_name").isNull() | wkt.isNull() | F.col("location_exclusion_zone_radius_m").isNull()
    )
    return (
        F.when(any_null, F.lit(NULL_FIELD))
        .when(F.char_length("location_name") > MAX_ZONE_NAME_LENGTH, F.lit(BAD_NAME))
        .when(
            lon.isNull() | lat.isNull() | ~coordinate_ok(lat, lon),
            F.lit(BAD_WKT),
        )
        .otherwise(F.lit(None).cast("string"))
    )

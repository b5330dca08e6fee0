"""Declared schemas of every table the engine reads or writes.

Schemas are fixed and never inferred. A point is a struct with longitude first,
``STRUCT<lon DOUBLE, lat DOUBLE>``; all times are UTC timestamps with microseconds.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POINT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])

# Raw position reports as they arrive from drones.
POSITION_REPORTS = StructType(
    [
        StructField("drone_id", LongType()),
        StructField("event_timestamp", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("drone_speed_mps", IntegerType()),
        StructField("received_at", TimestampType()),
    ]
)

# The hot table of retained locations, its archive and the missing-drone alerts.
DRONE_LOCATIONS = StructType(
    [
        StructField("drone_id", LongType()),
        StructField("event_timestamp", TimestampType()),
        StructField("drone_location", POINT),
        StructField("drone_speed_mps", IntegerType()),
        StructField("location_is_stale", IntegerType()),
    ]
)

# One silence deadline per drone; NULL once its silence has been reported.
DRONE_DEADLINES = StructType(
    [
        StructField("drone_id", LongType()),
        StructField("declare_missing_date", TimestampType()),
    ]
)

# Raw rows of the zone list as first loaded.
EXCLUSION_ZONES = StructType(
    [
        StructField("location_name", StringType()),
        StructField("location_wkt", StringType()),
        StructField("location_exclusion_zone_radius_m", IntegerType()),
    ]
)

# Timed changes to the zone list.
ZONE_UPDATES = StructType(
    [
        StructField("location_name", StringType()),
        StructField("location_wkt", StringType()),
        StructField("location_exclusion_zone_radius_m", IntegerType()),
        StructField("applied_at", TimestampType()),
    ]
)

# Parsed zones: one row per zone.
ZONES = StructType(
    [
        StructField("location_name", StringType()),
        StructField("lon", DoubleType()),
        StructField("lat", DoubleType()),
        StructField("location_exclusion_zone_radius_m", IntegerType()),
    ]
)

# Geofence alerts. drone_location is the zone's centre; reported_location is the drone's.
LOCATION_INCURSIONS = StructType(
    [
        StructField("drone_id", LongType()),
        StructField("event_timestamp", TimestampType()),
        StructField("drone_location", POINT),
        StructField("drone_speed_mps", IntegerType()),
        StructField("location_name", StringType()),
        StructField("distance_from_metres", LongType()),
        StructField("reported_location", POINT),
    ]
)

TABLE_SCHEMAS = {
    "position_reports": POSITION_REPORTS,
    "retained_locations": DRONE_LOCATIONS,
    "drone_deadlines": DRONE_DEADLINES,
    "exclusion_zones": EXCLUSION_ZONES,
    "zone_updates": ZONE_UPDATES,
}

LOCATION_COLUMNS = [f.name for f in DRONE_LOCATIONS.fields]
REPORT_COLUMNS = [f.name for f in POSITION_REPORTS.fields]
INCURSION_COLUMNS = [f.name for f in LOCATION_INCURSIONS.fields]

"""Geographic column expressions: points and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import EARTH_RADIUS_M


def point(lon: Column | str, lat: Column | str) -> Column:
    """A point struct, longitude first."""
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return F.struct(lon_c.alias("lon"), lat_c.alias("lat"))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius.

    Built from JVM functions so it stays inside whole-stage code generation.
    Inputs must be validated first: a NULL or NaN coordinate gives NULL or NaN.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push a just above 1 for antipodal points; asin would give NaN.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def bearing(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Direction from the first point to the second at the first, in radians from north."""
    phi1, phi2, dlmb = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    # Written with the latitude difference, so that points a few metres apart keep their direction.
    north = F.sin(F.radians(lat2 - lat1)) + 2 * F.sin(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.atan2(F.sin(dlmb) * F.cos(phi2), north)


def midpoint(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """The point halfway along the shorter great-circle arc between two points."""
    phi1, phi2, dlmb = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    x, y = F.cos(phi1) + F.cos(phi2) * F.cos(dlmb), F.cos(phi2) * F.sin(dlmb)
    lon = lon1 + F.degrees(F.atan2(y, x))
    lon = F.when(lon > 180.0, lon - 360.0).when(lon < -180.0, lon + 360.0).otherwise(lon)
    return point(lon, F.degrees(F.atan2(F.sin(phi1) + F.sin(phi2), F.sqrt(x * x + y * y))))


def arc_distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, lon: Column, lat: Column) -> Column:
    """Metres from a point to the nearest point of the shorter great-circle arc between two others."""
    to_point = haversine_m(lon1, lat1, lon, lat)
    length = haversine_m(lon1, lat1, lon2, lat2)
    angle = to_point / EARTH_RADIUS_M
    turn = bearing(lon1, lat1, lon, lat) - bearing(lon1, lat1, lon2, lat2)
    along = F.atan2(F.sin(angle) * F.cos(turn), F.cos(angle)) * EARTH_RADIUS_M
    across = F.abs(F.asin(F.sin(angle) * F.sin(turn))) * EARTH_RADIUS_M
    return F.when((along > 0) & (along < length), across).otherwise(F.least(to_point, haversine_m(lon2, lat2, lon, lat)))


def latitude_reach_deg(radius_m: float) -> float:
    """Largest latitude difference, in degrees, of any point within ``radius_m`` of a centre.

    A great circle between two points is at least as long as their meridian
    difference, so a point inside the zone lies within this many degrees of
    latitude from its centre. A small margin absorbs floating-point error.
    """
    return math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9) + 1e-9

"""Well-known-text points: parsing zone centres and formatting exported points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# POINT(lon lat): keyword in any case, spaces around and inside the parentheses,
# two decimal numbers with an optional minus, separated by spaces.
_NUMBER = r"(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
POINT_WKT_PATTERN = r"(?i)^\s*POINT\s*\(\s*" + _NUMBER + r"\s+" + _NUMBER + r"\s*\)\s*$"

# Java DecimalFormat pattern for exported coordinates: no exponent, at least one
# decimal, trailing zeros dropped, at most 12 decimals.
COORDINATE_FORMAT = "0.0###########"


def wkt_lon(wkt: Column) -> Column:
    """Longitude of a WKT point, NULL when the text is not a point."""
    return F.when(wkt.rlike(POINT_WKT_PATTERN), F.regexp_extract(wkt, POINT_WKT_PATTERN, 1)).try_cast("double")


def wkt_lat(wkt: Column) -> Column:
    """Latitude of a WKT point, NULL when the text is not a point."""
    return F.when(wkt.rlike(POINT_WKT_PATTERN), F.regexp_extract(wkt, POINT_WKT_PATTERN, 2)).try_cast("double")


def format_coordinate(x: Column, text: Column | None = None) -> Column:
    """``text`` may name a column that holds the number's own text already."""
    text = x.cast("string") if text is None else text
    # A number's own text is the same unless it has an exponent or more than 12 decimals, and is far cheaper.
    plain = (F.length(text) <= 14) & F.abs(x).between(0.001, 1000.0)
    return F.when(plain, text).otherwise(F.call_function("format_number", x, F.lit(COORDINATE_FORMAT)))


def point_to_wkt(pt: Column, lon_text: Column | None = None, lat_text: Column | None = None) -> Column:
    """``POINT (lon lat)`` text of a point struct."""
    return F.concat(
        F.lit("POINT ("), format_coordinate(pt["lon"], lon_text), F.lit(" "), format_coordinate(pt["lat"], lat_text), F.lit(")")
    )

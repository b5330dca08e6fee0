"""UTC time buckets that do not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; the
store's minutes, hours and days are UTC, so buckets are computed on epoch
microseconds instead, which give the same result under any session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"millisecond": 1_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(c: Column | str, unit: str) -> Column:
    """The timestamp truncated to the start of its UTC millisecond, minute, hour or day."""
    step = _MICROS[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(step)).cast("long") * F.lit(step))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS["day"])).cast("int"))


def utc_text(c: Column | str) -> Column:
    """The UTC time as ``yyyy-MM-dd HH:mm:ss.SSS``, cut to milliseconds."""
    # Whole seconds, as a time without a zone writes no fraction for them.
    seconds = F.timestamp_add("SECOND", F.unix_seconds(_col(c)), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    millis = F.pmod(F.unix_millis(_col(c)), F.lit(1_000)).cast("string")
    return F.concat(seconds.cast("string"), F.lit("."), F.lpad(millis, 3, "0"))

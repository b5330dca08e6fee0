"""CSV exports of alerts, missing drones and archived locations in the exporter's line format.

No header; every present field in double quotes with inner quotes doubled;
times as ``yyyy-MM-dd HH:mm:ss.SSS`` UTC (truncated to milliseconds); points as
``POINT (lon lat)``. A NULL ``location_is_stale`` is an empty unquoted field,
so location lines end with a comma. Lines are built as a column, so the same
text can be inspected, compared and written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import utc_text
from ..functions.wkt import point_to_wkt, wkt_lat, wkt_lon


def quoted(c: Column) -> Column:
    text = c.cast("string")
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _plain(c: Column) -> Column:
    """A value without quotes of its own, such as a number, in quotes."""
    return F.concat(F.lit('"'), c.cast("string"), F.lit('"'))


def _point_text() -> Column:
    return point_to_wkt(F.col("drone_location"), F.col("_lon"), F.col("_lat"))


def _with_coordinate_texts(rows: DataFrame) -> DataFrame:
    """Coordinates as text in columns of their own, or Spark writes each out for every time that its text is used."""
    return rows.withColumns({"_lon": F.col("drone_location.lon").cast("string"), "_lat": F.col("drone_location.lat").cast("string")})


def _optional(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("")).otherwise(quoted(c))


def incursion_lines(incursions: DataFrame) -> DataFrame:
    """Six fields per alert; the point is the zone's centre. The drone's own position is not written."""
    return _with_coordinate_texts(incursions).select(
        F.concat_ws(
            ",",
            _plain(F.col("drone_id")),
            _plain(utc_text("event_timestamp")),
            _plain(_point_text()),
            _plain(F.col("drone_speed_mps")),
            quoted(F.col("location_name")),
            _plain(F.col("distance_from_metres")),
        ).alias("line")
    )


def location_lines(locations: DataFrame) -> DataFrame:
    """Five fields per location row (missing drones, archived rows)."""
    return _with_coordinate_texts(locations).select(
        F.concat_ws(
            ",",
            _plain(F.col("drone_id")),
            _plain(utc_text("event_timestamp")),
            _plain(_point_text()),
            _plain(F.col("drone_speed_mps")),
            _optional(F.col("location_is_stale")),
        ).alias("line")
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append export lines as UTF-8 text files into a target folder.

    Appending new files never rewrites what an exporter already delivered;
    a rerun after a failure may deliver a line again (at least once).
    """
    lines.write.mode("append").text(folder)


EXPORT_TARGETS = ("incursions", "missing", "archive")


def export_csv(df: DataFrame, target: str, outdir: str) -> str:
    """Append a target's rows as export lines into ``outdir/target``; returns that folder.

    ``incursions`` takes alert rows (six fields); ``missing`` and ``archive`` take
    location rows (five fields).
    """
    if target not in EXPORT_TARGETS:
        raise ValueError(f"unknown export target {target!r}")
    lines = incursion_lines(df) if target == "incursions" else location_lines(df)
    folder = f"{outdir.rstrip('/')}/{target}"
    write_lines(lines, folder)
    return folder


_LOCATION_FIELDS = "drone_id long, event_time string, location string, drone_speed_mps int, location_is_stale int"


def read_location_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Location rows from the export lines in ``folder`` and its sub-folders: ``drone_id, event_timestamp, lon, lat, drone_speed_mps``.

    Times are read as UTC whatever the session's time zone. A line that was
    delivered twice gives two rows.
    """
    lines = spark.read.schema(_LOCATION_FIELDS).options(recursiveFileLookup=True, quote='"', escape='"', mode="FAILFAST").csv(folder)
    return lines.select(
        "drone_id",
        F.concat("event_time", F.lit("Z")).cast("timestamp").alias("event_timestamp"),
        wkt_lon(F.col("location")).alias("lon"),
        wkt_lat(F.col("location")).alias("lat"),
        "drone_speed_mps",
    )

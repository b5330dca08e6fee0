"""Near misses: drones that came dangerously close to each other in the air.

Reports are compared only within boxes of space and time. Space is cut in three
dimensions, through the Earth, so that boxes have the same size everywhere and
neither the date line nor the poles need a rule of their own. Each report lies in
one box; a copy of it goes to every box that its reach touches from its own time on,
which finds each pair of nearby reports by a plain equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import EARTH_RADIUS_M, written_once
from ..functions.geo import haversine_m
from .sequence import with_gap_sessions

CLOSE_METRES = 100
CLOSE_SECONDS = 10
ENCOUNTER_GAP_SECONDS = 120

# Boxes are this many times as wide as the reach: wider ones need fewer copies but compare more reports.
_REACHES_PER_BOX = 5
_BOX = ["t", "x", "y", "z"]


def _placed(locations: DataFrame) -> DataFrame:
    """Reports with their time in seconds and their place in metres from the Earth's centre."""
    lon, lat = F.radians("drone_location.lon"), F.radians("drone_location.lat")
    return locations.select(
        "drone_id",
        "event_timestamp",
        F.col("drone_location.lon").alias("lon"),
        F.col("drone_location.lat").alias("lat"),
        (F.unix_micros("event_timestamp") / 1_000_000).alias("t"),
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_M).alias("z"),
    )


def conflicts(locations: DataFrame, metres: float = CLOSE_METRES, seconds: float = CLOSE_SECONDS) -> DataFrame:
    """Times at which two drones were closer than ``metres``: ``drone_a, drone_b, at, metres``.

    Two reports conflict if they are at most ``seconds`` apart; ``at`` is the later
    of their times. A pair of drones has one row per time, with the least distance.
    Reports at exactly (0, 0) are missing position fixes and are left out.
    """
    fixed = locations.where("NOT (drone_location.lon = 0 AND drone_location.lat = 0)")
    rows = _placed(written_once(fixed.select("drone_id", "event_timestamp", "drone_location"), "fixed"))
    # A little more than the reach, for rounding; a straight line is never longer than the way over the ground.
    reach = {"t": seconds + 0.001, "x": metres + 0.01, "y": metres + 0.01, "z": metres + 0.01}

    def box(at, axis: str):
        return F.floor(at / (_REACHES_PER_BOX * reach[axis]))

    def columns(side: str):
        return [F.col(c).alias(f"{side}_{c}") for c in ("drone_id", "event_timestamp", "lon", "lat")]

    # One number stands for a box. Should two boxes share it, their reports are compared in vain, or once more.
    number = F.xxhash64(*_BOX).alias("box")
    home = rows.withColumns({c: box(F.col(c), c) for c in _BOX}).select(number, *columns("a"))
    copies = rows
    for c in _BOX:
        # The earlier report of a pair meets the later one in the latter's box.
        first = F.col(c) if c == "t" else F.col(c) - reach[c]
        copies = copies.withColumn(c, F.explode(F.sequence(box(first, c), box(F.col(c) + reach[c], c))))
    copies = copies.select(number, *columns("b"))
    later = F.unix_micros("a_event_timestamp") - F.unix_micros("b_event_timestamp")
    return (
        home.join(copies, "box")
        .where((F.col("a_drone_id") != F.col("b_drone_id")) & later.between(0, int(seconds * 1_000_000)))
        .withColumn("metres", haversine_m(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat")))
        .where(F.col("metres") < metres)
        .groupBy(
            F.least("a_drone_id", "b_drone_id").alias("drone_a"),
            F.greatest("a_drone_id", "b_drone_id").alias("drone_b"),
            F.col("a_event_timestamp").alias("at"),
        )
        .agg(F.min("metres").alias("metres"))
    )


def near_misses(locations: DataFrame, gap_seconds: float = ENCOUNTER_GAP_SECONDS) -> DataFrame:
    """One row per encounter of two drones: conflicts of a pair that follow each other within ``gap_seconds``."""
    pair = ["drone_a", "drone_b"]
    return (
        with_gap_sessions(conflicts(locations), pair, gap_seconds, ts_col="at", out_col="started_at")
        .groupBy(*pair, "started_at")
        .agg(F.max("at").alias("ended_at"), F.min("metres").cast("long").alias("closest_metres"))
    )

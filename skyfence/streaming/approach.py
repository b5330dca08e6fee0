"""Live early warning: drones that will enter an exclusion zone soon if they keep their course and speed.

Each drone's state is its newest position alone; drones are handled in parts
(see the fleet module). A report newer than that is a
move from there, and the drone is assumed to fly on along the same great circle
at the move's average speed. Zones, widened by the farthest a drone can get in
the time looked ahead, are looked up in the geofence's grid, so a move is
compared only with zones near it and never shuffled to meet them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..config import EARTH_RADIUS_M
from ..functions.geo import bearing, haversine_m, point
from ..operators.geofence import near_zones
from ..operators.legs import LONGEST_LEG_SECONDS, MAX_SPEED_MPS
from ..operators.reports import stream_valid
from .fleet import apply_by_part, greatest_so_far, held_rows, hold, records, starts
from .retention import in_arrival_order
from .source import read_report_stream, write_batch

LOOK_AHEAD_SECONDS = 60
# Zones are widened for the fastest drone of a band, so that the many slow ones meet only zones close by.
SPEED_BANDS_MPS = (5.0, 20.0, float(MAX_SPEED_MPS))

_MOVE = "drone_id long, event_us long, lon double, lat double, prev_us long, prev_lon double, prev_lat double"
_REPORT = np.dtype([("drone_id", "i8"), ("received_us", "i8"), ("event_us", "i8"), ("lon", "f8"), ("lat", "f8"), ("drone_speed_mps", "i4")])


def _moves(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # The newest position of each drone so far, then its reports.
    rows = np.concatenate([held_rows(state, _REPORT), in_arrival_order(records(batches, _REPORT))])
    rows = rows[np.argsort(rows["drone_id"], kind="stable")]
    # Of equal times the first counts, so that only a later time is greater.
    newest = greatest_so_far(-np.arange(len(rows)), rows["event_us"], rows["drone_id"])
    path = rows[newest == np.arange(len(rows))]
    first = starts(path["drone_id"])
    hold(state, path[np.append(first[1:], True)])
    here, before = path[1:][~first[1:]], path[:-1][~first[1:]]
    if len(here):
        found = {"drone_id": here["drone_id"], "event_us": here["event_us"], "lon": here["lon"], "lat": here["lat"]}
        yield pd.DataFrame({**found, "prev_us": before["event_us"], "prev_lon": before["lon"], "prev_lat": before["lat"]})


def moves(valid: DataFrame) -> DataFrame:
    """Stream of each drone's moves from its newest position to a newer one, from stream-valid raw reports."""
    rows = valid.select(
        "drone_id",
        F.unix_micros("event_timestamp").alias("event_us"),
        F.unix_micros("received_at").alias("received_us"),
        F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"),
        "drone_speed_mps",
    )
    return apply_by_part(rows, _moves, _MOVE, GroupStateTimeout.NoTimeout)


def zone_warnings(moved: DataFrame, zones: DataFrame, seconds_ahead: int = LOOK_AHEAD_SECONDS) -> DataFrame:
    """Moves that lead from outside a zone into it within ``seconds_ahead``, with the seconds until its edge is reached.

    Moves that took longer than the silence timeout, led nowhere or were faster
    than a drone can fly give no warning.
    """
    here, before = (F.col("lon"), F.col("lat")), (F.col("prev_lon"), F.col("prev_lat"))
    seconds = (F.col("event_us") - F.col("prev_us")) / 1_000_000
    flying = (
        moved.withColumn("speed", haversine_m(*before, *here) / seconds)
        .where((seconds <= LONGEST_LEG_SECONDS) & (F.col("speed") > 0) & (F.col("speed") <= MAX_SPEED_MPS))
        .withColumn("reported_location", point("lon", "lat"))
        .withColumn("band", F.coalesce(*(F.when(F.col("speed") <= b, F.lit(b)) for b in SPEED_BANDS_MPS)))
    )
    radius = F.col("location_exclusion_zone_radius_m")
    wide = zones.where(radius > 0).withColumn("radius", radius).withColumn("band", F.explode(F.array(*map(F.lit, SPEED_BANDS_MPS))))
    wide = wide.withColumn("location_exclusion_zone_radius_m", radius.cast("double") + F.col("band") * seconds_ahead + 5)  # a few metres for rounding
    in_reach_m = F.col("zone.radius") + F.col("speed") * seconds_ahead + 5

    centre = F.col("zone.lon"), F.col("zone.lat")
    away, reach = F.col("away") / EARTH_RADIUS_M, F.col("zone.radius") / EARTH_RADIUS_M
    # Ahead is where the last position is not.
    turn = bearing(*here, *centre) - bearing(*here, *before) + math.pi
    aside = F.sin(away) * F.sin(turn)
    # The path is nearest to the centre at `abeam`, and inside the zone for `half` before and after that.
    abeam = F.atan2(F.sin(away) * F.cos(turn), F.cos(away))
    inside = F.sin(reach) * F.sin(reach) - aside * aside
    half = F.atan2(F.sqrt(inside), F.cos(reach))
    # An edge just behind is a drone on the edge; one further behind is met again only around the Earth.
    slack = 1e-12
    to_edge = F.greatest(F.pmod(abeam - half + slack, F.lit(2 * math.pi)) - slack, F.lit(0.0))
    return (
        near_zones(flying, wide, "reported_location", same=("band",))
        # The difference in latitude alone rules out most zones, before any distance is computed.
        .where(F.radians(F.abs(F.col("lat") - F.col("zone.lat"))) * EARTH_RADIUS_M < in_reach_m)
        .withColumn("away", haversine_m(*here, *centre))
        .where(F.col("away") < in_reach_m)
        .where((F.col("away") >= F.col("zone.radius")) & (inside > 0))
        .withColumn("seconds_to_entry", to_edge * EARTH_RADIUS_M / F.col("speed"))
        .where(F.col("seconds_to_entry") < seconds_ahead)
        .select("drone_id", F.timestamp_micros("event_us").alias("event_timestamp"), "reported_location", "zone.location_name", "seconds_to_entry")
    )


def start_zone_warnings(
    spark: SparkSession, landing_dir: str, zones: DataFrame, root: str, trigger: dict, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Write warnings to ``root/warnings``, a folder per micro-batch."""
    found = zone_warnings(moves(stream_valid(read_report_stream(spark, landing_dir, files_per_trigger))), zones)
    writer = found.writeStream.option("checkpointLocation", f"{root}/checkpoints/warnings").trigger(**trigger)
    return writer.foreachBatch(lambda batch, batch_id: write_batch(batch, f"{root}/warnings", batch_id)).start()

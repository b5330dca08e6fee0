"""Count-based retention: each drone keeps its newest locations, the rest move to an archive.

Ranking per drone would send every row of a drone to one task, and one drone
may send a large share of all reports. The plans here avoid that: a
``row_number() <= n`` filter lets Spark cut each map partition to the drone's
``n`` newest rows before the shuffle (a partial window group limit), so the
shuffle carries at most ``n`` rows per drone per partition. The archive, which
is not bounded, is found by comparing each row with its drone's cutoff time,
a one-row-per-drone table that is broadcast when its size is proven small and
otherwise joined with adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import KEEP_PER_DRONE
from ..schemas import LOCATION_COLUMNS

KEY = ["drone_id", "event_timestamp"]


def newest_per_drone(locations: DataFrame, n: int) -> DataFrame:
    """Each drone's ``n`` newest rows by event time, with their rank ``_rank`` (1 = newest)."""
    newest_first = Window.partitionBy("drone_id").orderBy(F.col("event_timestamp").desc())
    return locations.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n)


def append_locations(hot: DataFrame, reports: DataFrame) -> DataFrame:
    """Add location rows to the hot table; a row whose key the table holds loses to it."""
    new = reports.select(*LOCATION_COLUMNS).join(hot.select(*KEY), KEY, "left_anti")
    return hot.select(*LOCATION_COLUMNS).unionByName(new)


def retention_cutoff(locations: DataFrame, keep: int = KEEP_PER_DRONE) -> DataFrame:
    """Per drone with more than ``keep`` rows, the time of its (keep+1)-th newest row.

    Rows at or before the cutoff leave the hot table.
    """
    return (
        newest_per_drone(locations, keep + 1)
        .where(F.col("_rank") == keep + 1)
        .select("drone_id", F.col("event_timestamp").alias("cutoff_timestamp"))
    )


def migrate_locations(
    locations: DataFrame,
    keep: int = KEEP_PER_DRONE,
    ranked: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split location rows (unique keys) into (hot, archive).

    ``hot`` holds each drone's ``keep`` newest rows and ``archive`` every other
    row; they are disjoint and together equal the input. ``hot`` and the
    cutoffs both come from the ``keep + 1`` newest rows per drone (a ranking
    cut to ``keep + 1`` rows per drone in every partition before the shuffle),
    and the archive joins the input with the cutoffs; how is left to adaptive
    execution, which knows their measured size. A job that writes several outputs
    stages ``newest_per_drone(locations, keep + 1)`` once (for example as a
    written table) and passes it as ``ranked``.
    """
    top = ranked if ranked is not None else newest_per_drone(locations, keep + 1)
    hot = top.where(F.col("_rank") <= keep).select(*LOCATION_COLUMNS)
    cutoffs = top.where(F.col("_rank") == keep + 1).select(
        "drone_id", F.col("event_timestamp").alias("cutoff_timestamp")
    )
    archive = (
        locations.select(*LOCATION_COLUMNS)
        .join(cutoffs, "drone_id", "inner")
        .where(F.col("event_timestamp") <= F.col("cutoff_timestamp"))
        .select(*LOCATION_COLUMNS)
    )
    return hot, archive


def newest_location(locations: DataFrame) -> DataFrame:
    """Each drone's newest location row, all five columns."""
    return newest_per_drone(locations, 1).select(*LOCATION_COLUMNS)

"""The missing-drone sweep: find overdue drones, alert with their last position, disarm.

``sweep_missing`` is the sweep as intended: every overdue drone in one pass.
The literal pass of the store (gate on the latest deadline, a 500 ms band below
it, at most 300 drones) is kept as ``band_pass``; ``capped_drain`` numbers the passes of an overdue sweep that is
limited to 300 alerts per pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import SWEEP_BAND, SWEEP_LIMIT
from ..schemas import LOCATION_COLUMNS
from .deadlines import interval, mark_missing, overdue_drones
from .ranking import global_row_number
from .retention import newest_location


def missing_records(found: DataFrame) -> DataFrame:
    """The alert row: the drone's last retained report. Detection time is not recorded."""
    return found.select(
        "drone_id",
        "event_timestamp",
        "drone_location",
        "drone_speed_mps",
        F.lit(None).cast("int").alias("location_is_stale"),
    )


def sweep_alerts(drones: DataFrame, hot: DataFrame, as_of: datetime) -> DataFrame:
    """Newest retained row of every drone whose armed deadline is strictly before ``as_of``.

    Overdue drones without a retained row give no alert.
    """
    overdue = overdue_drones(drones, as_of).select("drone_id")
    newest = newest_location(hot.join(overdue, "drone_id", "left_semi"))
    return missing_records(newest)


def find_missing(
    drones: DataFrame,
    hot: DataFrame,
    as_of: datetime,
    mode: str = "overdue",
    band: str = SWEEP_BAND,
    limit: int | None = None,
) -> DataFrame:
    """Last retained positions of the drones a sweep reports.

    ``mode="overdue"`` takes every drone whose armed deadline is before
    ``as_of``; ``mode="band"`` is the literal pass (gate on the latest deadline,
    ``band`` below it). ``limit`` caps one pass, taking the lowest
    (drone_id, event_timestamp) first, as a per-partition top-k.
    """
    if mode == "band":
        return band_pass(drones, hot, as_of, band, limit)
    if mode != "overdue":
        raise ValueError(f"unknown sweep mode {mode!r}")
    alerts = sweep_alerts(drones, hot, as_of)
    if limit is None:
        return alerts  # uncapped: no global sort needed
    return alerts.orderBy("drone_id", "event_timestamp").limit(limit)


def sweep_missing(
    drones: DataFrame,
    hot: DataFrame,
    as_of: datetime,
    mode: str = "overdue",
    band: str = SWEEP_BAND,
    limit: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One sweep pass: (deadlines with the alerted drones disarmed, alerts).

    A second pass on the returned deadlines never repeats an alert.
    """
    alerts = find_missing(drones, hot, as_of, mode, band, limit)
    return mark_missing(drones, alerts), alerts


def band_pass(
    drones: DataFrame,
    hot: DataFrame,
    as_of: datetime,
    band: str = SWEEP_BAND,
    limit: int | None = SWEEP_LIMIT,
) -> DataFrame:
    """One literal pass: if the latest armed deadline g is before ``as_of``, alert drones
    with a deadline in [g - band, g] that have a retained row, first ``limit`` by
    (drone_id, event_timestamp).

    The gate is a scalar subquery, so the whole pass is one plan.
    """
    g = drones.agg(F.max("declare_missing_date")).scalar()
    d = F.col("declare_missing_date")
    in_band = (g < F.lit(as_of)) & (d >= g - interval(band)) & (d <= g)
    chosen = drones.where(in_band).select("drone_id")
    newest = newest_location(hot.join(chosen, "drone_id", "left_semi"))
    out = missing_records(newest).orderBy("drone_id", "event_timestamp")
    return out.limit(limit) if limit is not None else out


def capped_drain(drones: DataFrame, hot: DataFrame, as_of: datetime, limit: int = SWEEP_LIMIT) -> DataFrame:
    """Overdue sweeps of at most ``limit`` alerts, repeated until none is left.

    Each pass takes the lowest remaining (drone_id, event_timestamp), so the
    pass of an alert follows from its rank: 1 + (rank - 1) // limit.
    """
    alerts = sweep_alerts(drones, hot, as_of)
    ranked = global_row_number(alerts, ["drone_id", "event_timestamp"], "_r")
    return ranked.withColumn("pass", (F.floor((F.col("_r") - 1) / limit) + 1).cast("int")).select(
        *LOCATION_COLUMNS, "pass"
    )

"""Live silence detection by arrival time, which goes on when no drone reports at all.

A drone is armed by each report it sends and raises one alert when the clock
passes the report's arrival by more than the timeout. The clock is the latest
arrival time read from the landing folder. So that it also runs while the whole
fleet is quiet, the folder gets heartbeats: rows with nothing but
``received_at``. As they arrive in line with the reports, the clock never runs
ahead of reports that wait to be read, also after a stop or a long backlog.

Each drone's state is its last arrival, whether it is armed, and its newest
position; drones are handled in parts (see the fleet module). Which reports share a micro-batch does not change the alerts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..config import SILENCE_TIMEOUT
from ..functions.geo import point
from ..functions.validation import report_reason
from ..schemas import POSITION_REPORTS
from ..sources.csv_export import location_lines
from .fleet import apply_by_part, greatest_so_far, held_rows, hold, records, starts
from .silence import _interval_us, with_clock
from .source import read_report_stream, write_batch

_ALERT = "drone_id long, received_us long, event_us long, lon double, lat double, speed int"
# A drone's last arrival, whether it is armed, and its newest position.
_REPORT = np.dtype([("drone_id", "i8"), ("received_us", "i8"), ("event_us", "i8"), ("lon", "f8"), ("lat", "f8"), ("speed", "i4"), ("armed", "?")])


def _watch(timeout_us: int):
    def apply(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clock_us = state.getCurrentWatermarkMs()  # in microseconds, see with_clock
        held = held_rows(state, _REPORT)
        new = records(() if state.hasTimedOut else batches, _REPORT)
        new = new[new["armed"]]  # without heartbeats and rejected rows
        new = new[np.argsort(new["received_us"], kind="stable")]
        rows = np.concatenate([held, new])
        if not len(rows):
            return
        order = np.argsort(rows["drone_id"], kind="stable")
        rows, reported = rows[order], order >= len(held)
        first = starts(rows["drone_id"])
        last = np.append(first[1:], True)
        # No report arrives before those that the drone's state already counts.
        received = np.maximum(rows["received_us"], rows["received_us"][first][np.cumsum(first) - 1])
        # The newest position so far, at each arrival; of equal times the smallest position.
        rows_so_far = rows[greatest_so_far(-rows["speed"], -rows["lat"], -rows["lon"], rows["event_us"], rows["drone_id"])]
        rows_so_far["received_us"], rows_so_far["armed"] = received, rows["armed"]
        silent = np.append(received[1:] - received[:-1] > timeout_us, False)
        # A drone that sent nothing is silent once the clock has passed its deadline.
        silent[last] = ~reported[last] & (received[last] + timeout_us < clock_us)
        silent &= rows["armed"]
        if silent.any():
            yield pd.DataFrame(rows_so_far[silent]).drop(columns="armed")
        rows_so_far["armed"] &= ~silent
        now = rows_so_far[last]
        hold(state, now)
        if now["armed"].any():
            state.setTimeoutTimestamp(max(int(now["received_us"][now["armed"]].min()) + timeout_us, clock_us))

    return apply


def silences_by_clock(arrivals: DataFrame, timeout: str = SILENCE_TIMEOUT) -> DataFrame:
    """One alert per silence from a stream of raw reports and heartbeats.

    ``last_received_at`` is the arrival that armed the drone; the other columns
    are its newest position among the reports received until then. Rows that fail
    validation count for the clock only.
    """
    rows = with_clock(arrivals, "received_at").select(
        F.unix_micros("received_at").alias("received_us"),
        # Rows that only count for the clock have no NULL either, as pandas would turn whole numbers beside one into floats.
        *(
            F.coalesce(value, F.lit(0)).alias(name)
            for name, value in {
                "drone_id": F.col("drone_id"),
                "event_us": F.unix_micros("event_timestamp"),
                "lon": F.col("longitude"),
                "lat": F.col("latitude"),
                "speed": F.col("drone_speed_mps"),
            }.items()
        ),
        report_reason().isNull().alias("armed"),
        "_clock",
    )
    alerts = apply_by_part(rows, _watch(_interval_us(timeout)), _ALERT, GroupStateTimeout.EventTimeTimeout)
    return alerts.select(
        "drone_id",
        F.timestamp_micros("received_us").alias("last_received_at"),
        F.timestamp_micros("event_us").alias("event_timestamp"),
        point("lon", "lat").alias("drone_location"),
        F.col("speed").alias("drone_speed_mps"),
    )


def start_silence_clock(
    spark: SparkSession, landing_dir: str, root: str, trigger: dict, timeout: str = SILENCE_TIMEOUT, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Write alerts to ``root/missing`` and their export lines to ``root/export/missing``, a folder per micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.persist()
        write_batch(alerts, f"{root}/missing", batch_id)
        write_batch(location_lines(alerts.withColumn("location_is_stale", F.lit(None).cast("int"))), f"{root}/export/missing", batch_id, "text")
        alerts.unpersist()

    arrivals = read_report_stream(spark, landing_dir, files_per_trigger, heartbeats=True)
    writer = silences_by_clock(arrivals, timeout).writeStream.option("checkpointLocation", f"{root}/checkpoints/missing")
    return writer.trigger(**trigger).foreachBatch(sink).start()


def heartbeats(times: DataFrame) -> DataFrame:
    """A heartbeat row, shaped like a raw report, for each ``received_at``."""
    return times.select(*(F.col(f.name) if f.name == "received_at" else F.lit(None).cast(f.dataType).alias(f.name) for f in POSITION_REPORTS))


def start_heartbeats(spark: SparkSession, landing_dir: str, root: str, interval: str = "30 seconds") -> StreamingQuery:
    """Add a heartbeat with the present time to the landing folder once per ``interval``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        now = batch.sparkSession.range(1).select(F.current_timestamp().alias("received_at"))
        heartbeats(now).coalesce(1).write.mode("append").parquet(landing_dir)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return ticks.writeStream.option("checkpointLocation", f"{root}/checkpoints/heartbeats").trigger(processingTime=interval).foreachBatch(sink).start()

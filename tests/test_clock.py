"""Silence detection by arrival time: while nothing arrives, across stops, and for any batching."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skyfence.schemas import POSITION_REPORTS
from skyfence.streaming.clock import start_heartbeats, start_silence_clock
from skyfence.streaming.source import run_available

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
NOW = {"availableNow": True}


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def land(spark, folder, rows):
    """Add a file of (drone, event second, received second, latitude); a drone of None makes it a heartbeat."""
    data = [
        (d, None if d is None else at(e), None if d is None else y, None if d is None else 1.0, None if d is None else 3, at(r)) for d, e, r, y in rows
    ]
    names = ["drone_id", "event_timestamp", "latitude", "longitude", "drone_speed_mps", "received_at"]
    frame = spark.createDataFrame([dict(zip(names, r, strict=True)) for r in data], POSITION_REPORTS)
    frame.coalesce(1).write.mode("append").parquet(folder)


def alerts(spark, root):
    rows = spark.read.parquet(f"{root}/missing")
    seconds = [F.unix_millis(c) / 1000 - NOON.timestamp() for c in ("last_received_at", "event_timestamp")]
    return sorted(tuple(r) for r in rows.select("drone_id", *seconds, "drone_location.lat").collect())


def test_alert_comes_while_the_whole_fleet_is_quiet(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, [(1, 50, 60, 1.0), (1, 55, 58, 2.0), (2, 0, 100, 3.0), (2, 0, 100, 3.0), (3, 9, 10, 95.0)])
    run_available([start_silence_clock(spark, landing, root, NOW)])
    assert alerts(spark, root) == []
    land(spark, landing, [(None, None, 180, None)])  # exactly at the deadline of drone 1
    run_available([start_silence_clock(spark, landing, root, NOW)])
    assert alerts(spark, root) == []
    land(spark, landing, [(None, None, 181, None)])
    run_available([start_silence_clock(spark, landing, root, NOW)])
    assert alerts(spark, root) == [(1, 60.0, 55.0, 2.0)]
    land(spark, landing, [(1, 20, 200, 4.0), (None, None, 900, None)])
    run_available([start_silence_clock(spark, landing, root, NOW)])
    # The late report arms drone 1 again but is not its newest position.
    assert alerts(spark, root) == [(1, 60.0, 55.0, 2.0), (1, 200.0, 55.0, 2.0), (2, 100.0, 0.0, 3.0)]
    lines = [r.value for r in spark.read.text(f"{root}/export/missing").collect()]
    assert len(lines) == 3 and '"1","2024-03-04 12:00:55.000","POINT (1.0 2.0)","3",' in lines


@pytest.mark.parametrize("files", [1, None])
def test_alerts_follow_from_gaps_between_arrivals(spark, tmp_path, files):
    rng = random.Random(6)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = sorted(((rng.randrange(6), rng.randrange(3000), rng.randrange(3000), float(rng.randrange(9))) for _ in range(150)), key=lambda r: r[2])
    for start in range(0, 150, 30):
        land(spark, landing, rows[start : start + 30])
    land(spark, landing, [(None, None, 4000, None)])
    run_available([start_silence_clock(spark, landing, root, NOW, files_per_trigger=files)])
    expected = []
    for drone in range(6):
        own = [r for r in rows if r[0] == drone]
        times = sorted({r[2] for r in own})
        for i, t in enumerate(times):
            if i + 1 == len(times) or times[i + 1] > t + 120:
                newest = max((r for r in own if r[2] <= t), key=lambda r: (r[1], -r[3]))
                expected.append((drone, float(t), float(newest[1]), newest[3]))
    assert alerts(spark, root) == sorted(expected)


def test_heartbeats_land_as_rows_without_a_report(spark, tmp_path):
    landing = str(tmp_path / "landing")
    query = start_heartbeats(spark, landing, str(tmp_path / "out"), "1 second")
    try:
        while not query.lastProgress or query.lastProgress["batchId"] < 2:
            query.awaitTermination(1)
    finally:
        query.stop()
    beats = spark.read.schema(POSITION_REPORTS).parquet(landing)
    assert beats.where("received_at is not null and drone_id is null").count() == beats.count() >= 1

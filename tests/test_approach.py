"""Early warnings: the time to a zone's edge against a path walked in small steps, and a stream that stops and goes on."""

import math
import random
from datetime import datetime, timedelta, timezone

from skyfence.config import EARTH_RADIUS_M
from skyfence.schemas import POSITION_REPORTS
from skyfence.streaming.approach import start_zone_warnings, zone_warnings
from skyfence.streaming.source import run_available

from .test_legs import ZONE, apart, vector

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
MOVE = "drone_id long, event_us long, lon double, lat double, prev_us long, prev_lon double, prev_lat double"


def first_inside(before, here, seconds, centre, radius, step=0.02):
    """Seconds until a path walked on from ``here`` is inside the zone, up to 61; None if it never is."""
    angle = apart(before, here) / EARTH_RADIUS_M
    ahead = [(h * math.cos(angle) - b) / math.sin(angle) for b, h in zip(before, here, strict=True)]
    for i in range(int(61 / step)):
        s = angle / seconds * i * step
        if apart([h * math.cos(s) + a * math.sin(s) for h, a in zip(here, ahead, strict=True)], centre) < radius:
            return i * step
    return None


def test_time_to_the_edge_matches_a_path_walked_in_steps(spark):
    rng = random.Random(8)
    zones, rows, expected = [], [], {}
    for i, (lon, lat) in enumerate([(0.0, 51.5), (179.995, -16.0), (20.0, 89.97), (33.0, 0.0)]):
        zones.append((f"zone {i}", lon, lat, rng.choice([150, 400, 1000])))
        wide = math.cos(math.radians(lat))
        for k in range(60):
            east, north = rng.uniform(-0.02, 0.02), rng.uniform(-0.02, 0.02)
            x, y = lon + east / wide, lat + north
            # Roughly towards the zone, so that many paths meet it and others just miss.
            px, py = x + (0.15 * east + rng.uniform(-0.001, 0.001)) / wide, y + 0.15 * north + rng.uniform(-0.001, 0.001)
            x, px, y, py = (x + 180) % 360 - 180, (px + 180) % 360 - 180, min(y, 90.0), min(py, 90.0)
            seconds = rng.choice([6, 10, 120])
            rows.append((i * 100 + k, seconds * 1_000_000, x, y, 0, px, py))
            here, before, centre = vector(x, y), vector(px, py), vector(lon, lat)
            if apart(before, here) <= 100 * seconds and apart(here, centre) >= zones[i][3]:
                entry = first_inside(before, here, seconds, centre, zones[i][3])
                if entry is not None:
                    expected[i * 100 + k] = entry
    found = {r.drone_id: r.seconds_to_entry for r in zone_warnings(spark.createDataFrame(rows, MOVE), spark.createDataFrame(zones, ZONE)).collect()}
    # Steps may jump over a corner of a zone, and end a little after the last second looked at.
    surely = {d for d, s in expected.items() if s < 59.9}
    assert surely <= found.keys() and len(found) > 20 and len(found.keys() - expected.keys()) <= 1
    assert all(abs(found[d] - expected[d]) < 0.05 for d in surely)


def test_warnings_follow_the_newest_position_across_a_stop(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    zones = spark.createDataFrame([("Yard", 10.0, 10.0, 500), ("Off", 10.0, 10.0, 0)], ZONE)
    metre = 360 / (2 * math.pi * EARTH_RADIUS_M)

    def report(*rows):
        """Rows of drone, seconds after noon, metres south of the zone's centre and arrival."""
        rows = [(d, NOON + timedelta(seconds=s), 10 - south * metre, 10.0, 5, NOON + timedelta(seconds=r)) for d, s, south, r in rows]
        spark.createDataFrame(rows, POSITION_REPORTS).coalesce(1).write.mode("append").parquet(landing)

    def warned():
        run_available([start_zone_warnings(spark, landing, zones, root, {"availableNow": True}, 1)])
        rows = spark.read.parquet(f"{root}/warnings").collect()
        return sorted((r.drone_id, round((r.event_timestamp.replace(tzinfo=timezone.utc) - NOON).total_seconds()), r.location_name, round(r.seconds_to_entry, 3)) for r in rows)

    report((1, 0, 1500, 1), (1, 10, 1300, 11), (1, 10, 1300, 12), (2, 0, 1500, 1))
    first = [(1, 10, "Yard", 40.0)]  # 800 metres to the edge at 20 m/s
    assert warned() == first
    # Drone 1 repeats a row, sends an old one late and moves on; 2 flies away, 3 stands still, 4 was silent too long.
    report((1, 10, 1300, 20), (1, 5, 9000, 21), (1, 20, 1200, 22), (2, 10, 1600, 11), (3, 0, 900, 1), (3, 5, 900, 6), (4, 0, 900, 1), (4, 121, 600, 122))
    assert warned() == first  # at 10 m/s the edge is 70 seconds away
    report((1, 30, 1000, 31), (1, 35, 450, 36))  # 550 metres in 5 seconds is no flight, and ends inside
    assert warned() == [*first, (1, 30, "Yard", 25.0)] and len(warned()) == 2

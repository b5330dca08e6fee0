"""A geofence that follows zone changes while it runs, across a stop, with reports judged by when they arrive."""

from datetime import datetime, timedelta, timezone

from skyfence.schemas import EXCLUSION_ZONES, POSITION_REPORTS, ZONE_UPDATES
from skyfence.streaming.source import run_available
from skyfence.streaming.zones import start_live_zones

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def test_zone_changes_take_effect_without_a_restart(spark, tmp_path):
    landing, changes, root = (str(tmp_path / name) for name in ("landing", "changes", "out"))
    first = spark.createDataFrame([("Yard", "POINT(0 51)", 500)], EXCLUSION_ZONES)

    def report(*arrivals):
        rows = [(drone, at(event), 51.0, 0.0, 3, at(received)) for drone, event, received in arrivals]
        spark.createDataFrame(rows, POSITION_REPORTS).coalesce(1).write.mode("append").parquet(landing)

    def change(*rows):
        spark.createDataFrame([(n, "POINT(0 51)", radius, at(m)) for n, radius, m in rows], ZONE_UPDATES).coalesce(1).write.mode("append").parquet(changes)

    def alerts():
        run_available([start_live_zones(spark, landing, changes, first, root, {"availableNow": True}, 1)])
        rows = spark.read.parquet(f"{root}/incursions").select("drone_id", "location_name", "received_at").collect()
        return sorted((r.drone_id, r.location_name, (r.received_at.astimezone(timezone.utc) - NOON).seconds // 60) for r in rows)

    change()
    report((1, 0, 1), (1, 0, 1))
    seen = [(1, "Yard", 1)] * 2  # an exact copy alerts again
    assert alerts() == seen
    # The old zone goes off at minute 10 and a new one comes at 20; both are read before some reports of that time.
    change(("Yard", 0, 10), ("Mast", 100, 20))
    report((2, 0, 9), (3, 0, 10), (4, 30, 15))
    seen += [(2, "Yard", 9)]
    assert alerts() == seen
    report((5, 0, 20))
    seen += [(5, "Mast", 20)]
    assert alerts() == seen and alerts() == seen
    assert spark.read.text(f"{root}/export/incursions").count() == len(seen)

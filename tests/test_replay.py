"""Hour-by-hour replay of the batch job on small made-up tables."""

import tempfile
from datetime import datetime, timedelta, timezone

from skyfence.plans.replay import report_arrival_batches
from skyfence.schemas import TABLE_SCHEMAS

BASE = datetime(2024, 3, 4, tzinfo=timezone.utc)


def t(seconds):
    return BASE + timedelta(seconds=seconds)


def test_replay_checks_keys_held_at_each_hour(spark):
    folder = tempfile.mkdtemp(prefix="replay-")
    reports = [(1, t(60 * k), 51.0, 0.0, 1, t(60 * k + 5)) for k in range(12)]  # hour 0: 12 reports
    reports += [
        (1, t(660), 51.0, 0.0, 1, t(3600 + 10)),  # hour 1: re-delivery of a held key
        (1, t(0), 51.0, 0.0, 1, t(3600 + 20)),  # hour 1: re-delivery of an archived key
        (2, t(7300), 51.0, 0.0, 1, t(7300 + 1)),  # hour 2: a new drone
        (3, t(7310), None, 0.0, 1, t(7310 + 1)),  # hour 2: NULL latitude
    ]
    rows = {
        "position_reports": reports,
        "retained_locations": [(9, t(-100), {"lon": 1.0, "lat": 50.0}, 2, None)],
        "drone_deadlines": [(9, t(20))],
        "exclusion_zones": [("Far", "POINT(10 10)", 100)],
        "zone_updates": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    got = [
        (r.received, r.accepted, r.rejected, r.archived, r.hot_rows, r.armed_deadlines)
        for r in report_arrival_batches(spark, folder).orderBy("arrival_hour").collect()
    ]
    assert got == [
        (12, 12, 0, 2, 11, 2),  # drone 1 keeps 10 of 12; drone 9 keeps its retained row
        (2, 1, 1, 1, 11, 2),  # the held key is rejected; the archived one is accepted and archived again
        (2, 1, 1, 0, 12, 3),  # drone 2 arrives; the NULL row is quarantined
    ]

import random
from datetime import datetime, timedelta, timezone

from skyfence.operators import analytics

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
LOC = "drone_id long, event_timestamp timestamp, drone_location struct<lon:double,lat:double>, drone_speed_mps int, location_is_stale int"


def t(seconds):
    return BASE + timedelta(seconds=seconds)


def locs(spark, pairs, speed=1):
    return spark.createDataFrame([(d, t(s), {"lon": 0.0, "lat": 51.0}, speed, None) for d, s in pairs], LOC)


def secs(ts):
    return int((ts.replace(tzinfo=None) - BASE.replace(tzinfo=None)).total_seconds())


EPISODE_INPUT = [(1, 0), (1, 120), (2, 0), (2, 121), (3, 0), (3, 60), (4, 600), (1, 700), (4, 710)]


def test_visits_split_at_gaps(spark):
    inc = spark.createDataFrame(
        [(1, t(s), "Z", d) for s, d in [(0, 50), (60, 40), (300, 70), (310, 20)]],
        "drone_id long, event_timestamp timestamp, location_name string, distance_from_metres long",
    )
    got = analytics.incursion_episodes(inc, bucket_seconds=45).collect()
    assert sorted((secs(r.entered_at), secs(r.last_seen_at), r.reports, r.closest_metres) for r in got) == [
        (0, 60, 2, 40), (300, 310, 2, 20)]

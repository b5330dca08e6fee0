"""Near misses against a comparison of all pairs, over the date line, the poles and the limits of time and distance."""

import random
from datetime import datetime, timedelta, timezone

from skyfence.operators.encounters import conflicts, near_misses
from skyfence.schemas import DRONE_LOCATIONS

from .test_legs import apart, vector

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
DEGREE = 111_195  # metres of latitude


def reports(spark, rows):
    """Rows of drone, seconds after noon, longitude and latitude."""
    return spark.createDataFrame([(d, NOON + timedelta(seconds=s), (float(x), float(y)), 5, None) for d, s, x, y in rows], DRONE_LOCATIONS)


def test_conflicts_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for lon, lat in [(0.0, 51.5), (180.0, -16.0), (20.0, 90.0), (-70.0, -89.9995), (0.0, 0.0)]:
        for _ in range(150):
            x, y = lon + rng.uniform(-0.002, 0.002) * (1000 if abs(lat) > 89 else 1), lat + rng.uniform(-0.002, 0.002)
            rows.append((rng.randrange(40), round(rng.uniform(-60, 60), 3), (x + 180) % 360 - 180, min(90.0, max(-90.0, y))))
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs(round(a[1] * 1000) - round(b[1] * 1000)) <= 10_000:
                metres = apart(vector(*a[2:]), vector(*b[2:]))
                if metres < 100:
                    key = (a[0], b[0], round(max(a[1], b[1]) * 1000))
                    expected[key] = min(metres, expected.get(key, 100))
    found = {(r.drone_a, r.drone_b, round((r.at.replace(tzinfo=timezone.utc) - NOON).total_seconds() * 1000)): r.metres for r in conflicts(reports(spark, rows)).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    assert all(abs(found[k] - expected[k]) < 0.01 for k in found)


def test_limits_of_an_encounter(spark):
    near, far = 99.5 / DEGREE, 100.5 / DEGREE
    rows = [
        *[(7, 0, 1, 10), (3, 10, 1, 10 + near)],  # just in time; the later report gives the time
        *[(7, 130, 1, 10), (3, 130, 1, 10)],  # 2 minutes later: the same encounter
        *[(7, 250.001, 1, 10), (3, 250.001, 1, 10 + near)],  # a new one
        *[(4, 0, 2, 10), (5, 0, 2, 10 + far)],  # too far apart
        *[(4, 500, 2, 10), (5, 510.000001, 2, 10)],  # too late
        *[(8, 0, 3, 10), (8, 1, 3, 10)],  # one drone alone
        *[(1, 0, 0, 0), (2, 0, 0, 0)],  # no position fix
    ]
    found = near_misses(reports(spark, rows)).orderBy("started_at").collect()
    seconds = [[round((t.replace(tzinfo=timezone.utc) - NOON).total_seconds(), 3) for t in (r.started_at, r.ended_at)] for r in found]
    assert [(r.drone_a, r.drone_b, r.closest_metres) for r in found] == [(3, 7, 0), (3, 7, 99)]
    assert seconds == [[10, 130], [250.001, 250.001]]
    assert near_misses(reports(spark, rows[:0])).count() == 0


def test_reports_meet_by_one_number_for_their_box(spark):
    plan = conflicts(reports(spark, [(1, 0, 0.5, 51.0), (2, 5, 0.5, 51.0)]))
    joined = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert len(joined) == 1 and "(box#" in joined[0] and "(x#" not in joined[0]

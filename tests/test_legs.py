"""Paths between reports: against points walked along the arc, at the date line and the poles, and at the limits."""

import math
import random
import re
from datetime import datetime, timedelta, timezone

from skyfence.config import EARTH_RADIUS_M
from skyfence.operators.geofence import find_incursions
from skyfence.operators.legs import flight_log, with_legs, zone_crossings
from skyfence.schemas import DRONE_LOCATIONS

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
ZONE = "location_name string, lon double, lat double, location_exclusion_zone_radius_m int"


def vector(lon, lat):
    lon, lat = math.radians(lon), math.radians(lat)
    return (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))


def apart(a, b):
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.dist(a, b) / 2))


def nearest(a, b, centre, steps=4000):
    """The least distance to the centre of many points of the arc from a to b."""
    best = math.inf
    for i in range(steps + 1):
        p = [x + (y - x) * i / steps for x, y in zip(a, b, strict=True)]
        size = math.hypot(*p)
        best = min(best, apart([x / size for x in p], centre))
    return best


def reports(spark, rows):
    """Rows of drone, seconds after noon, longitude and latitude."""
    return spark.createDataFrame([(d, NOON + timedelta(seconds=s), (x, y), 5, None) for d, s, x, y in rows], DRONE_LOCATIONS)


def test_crossings_match_points_walked_along_the_path(spark):
    rng = random.Random(2)
    zones, rows = [], []
    for i, (lon, lat) in enumerate([(0.0, 51.5), (179.99, -16.0), (-179.995, 10.0), (20.0, 89.9), (33.0, 0.0)]):
        zones.append((f"zone {i}", lon, lat, rng.choice([60, 400, 3000])))
        for k in range(120):
            degrees = rng.choice([0.002, 0.02, 0.05])
            ends = [(lon + rng.uniform(-1, 1) * degrees / math.cos(math.radians(lat)), lat + rng.uniform(-1, 1) * degrees) for _ in range(2)]
            rows += [(i * 200 + k, t * 119, (x + 180) % 360 - 180, min(y, 90.0)) for t, (x, y) in enumerate(ends)]
    legs = with_legs(reports(spark, rows))
    found = {(r.drone_id, r.location_name): r.closest_metres for r in zone_crossings(legs, spark.createDataFrame(zones, ZONE)).collect()}
    expected = {}
    for (drone, _, *a), (_, _, *b) in zip(rows[::2], rows[1::2], strict=True):
        a, b = vector(*a), vector(*b)
        for name, lon, lat, radius in zones:
            centre = vector(lon, lat)
            if apart(a, b) <= 11_900 and min(apart(a, centre), apart(b, centre)) >= radius and (d := nearest(a, b, centre)) < radius:
                expected[drone, name] = d
    assert found.keys() == expected.keys() and len(found) > 30
    assert all(abs(found[k] - expected[k]) <= 2 for k in found)


def test_only_legs_a_drone_can_fly_count(spark):
    step = 0.01  # about 1,112 metres of latitude
    rows = [
        *[(1, 0, 10.0, 10 - step), (1, 120, 10.0, 10 + step)],  # just in time
        *[(2, 0, 10.0, 10 - step), (2, 120.000001, 10.0, 10 + step)],  # a new flight
        *[(3, 0, 10.0, 10 - step), (3, 22, 10.0, 10 + step)],  # faster than 100 m/s
        *[(4, 0, 10.0, 10 - step), (4, 30, 10.0, 10.0), (4, 60, 10.0, 10 + step)],  # seen inside
        *[(5, 0, 10.0, 10 + step), (5, 60, 10.0, 10 + step)],  # did not move
    ]
    zones = spark.createDataFrame([("Here", 10.0, 10.0, 500), ("Off", 10.0, 10.0, 0)], ZONE)
    legs = with_legs(reports(spark, rows))
    assert [(r.drone_id, r.location_name, r.closest_metres) for r in zone_crossings(legs, zones).collect()] == [(1, "Here", 0)]
    log = {r.drone_id: r for r in flight_log(legs, find_incursions(reports(spark, rows), zones)).collect()}
    assert [(log[d].reports, log[d].flights, log[d].airborne_seconds, round(log[d].metres_flown), log[d].incursions) for d in range(1, 6)] == [
        (2, 1, 120.0, 2224, 0),
        (2, 2, 0.0, 0, 0),
        (2, 1, 22.0, 0, 0),
        (3, 1, 60.0, 2224, 1),
        (2, 1, 60.0, 0, 0),
    ]
    assert str(log[1].day) == "2024-03-04"

import math
import random
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyfence.operators import geofence, reports, zones
from skyfence.sources.csv_export import incursion_lines

T0 = datetime(2019, 12, 16, 9, 13, 51, tzinfo=timezone.utc)

# The three seed zones of the store, with the uneven spacing of their text.
SEED_ZONES = [
    ("Buckingham Palace", "POINT( -0.1436013 51.5013606)", 1000),
    ("10 Downing St", "POINT( -0.1298188 51.5033668)", 200),
    ("Parliament", "POINT(-0.1276976 51.4997138)", 500),
]


def seed(spark):
    return zones.load_zones(spark.createDataFrame(SEED_ZONES, "location_name string, location_wkt string, location_exclusion_zone_radius_m int"))


def raw(spark, rows):
    return spark.createDataFrame(
        rows,
        "drone_id long, event_timestamp timestamp, latitude double, longitude double, drone_speed_mps int, received_at timestamp",
    )


def generator_report(drone_id, speed, ms):
    ts = T0.replace(microsecond=ms * 1000)
    return (drone_id, ts, 51.5097138, -0.1436013 + drone_id / 10000, speed, ts)


def alerts(spark, rows, zone_df=None):
    valid, _ = reports.reject_reports(raw(spark, rows))
    return geofence.find_incursions(valid, zone_df if zone_df is not None else seed(spark))


def test_golden_incursions_truncate_distance(spark):
    rows = [generator_report(15, 2, 414), generator_report(21, 3, 417), generator_report(34, 7, 422),
            generator_report(38, 3, 423), generator_report(40, 9, 424), generator_report(41, 5, 424)]
    got = {r.drone_id: (r.location_name, r.distance_from_metres) for r in alerts(spark, rows).collect()}
    assert got == {15: ("Buckingham Palace", 934), 21: ("Buckingham Palace", 940), 34: ("Buckingham Palace", 958),
                   38: ("Buckingham Palace", 965), 40: ("Buckingham Palace", 969), 41: ("Buckingham Palace", 971)}


def test_golden_export_line_holds_zone_centre(spark):
    line = incursion_lines(alerts(spark, [generator_report(15, 2, 414)])).collect()[0].line
    assert line == '"15","2019-12-16 09:13:51.414","POINT (-0.1436013 51.5013606)","2","Buckingham Palace","934"'


def test_zone_edge_is_strict(spark):
    got = alerts(spark, [generator_report(53, 1, 0), generator_report(54, 1, 1)]).collect()
    assert [(r.drone_id, r.distance_from_metres) for r in got] == [(53, 998)]


def test_overlapping_zones_each_alert(spark):
    ts = T0
    got = alerts(spark, [(1, ts, 51.5033668, -0.1298188, 4, ts)]).collect()
    assert sorted((r.location_name, r.distance_from_metres) for r in got) == [
        ("10 Downing St", 0), ("Buckingham Palace", 979), ("Parliament", 431)]


def test_zero_radius_never_matches(spark):
    z = zones.load_zones(spark.createDataFrame([("Nowhere", "POINT(1 50)", 0)], "location_name string, location_wkt string, location_exclusion_zone_radius_m int"))
    assert alerts(spark, [(1, T0, 50.0, 1.0, 1, T0)], z).count() == 0


def test_large_zones_have_few_cells(spark):
    rows = [("London", 0.0, 51.5, 1_000_000), ("Pole", 10.0, 89.9, 400_000), ("Half", 0.0, 0.0, 10_000_000), ("Yard", 0.0, 51.5, 200)]
    zdf = spark.createDataFrame(rows, "location_name string, lon double, lat double, location_exclusion_zone_radius_m int")
    cells = {r.location_name: r["count"] for r in geofence.zone_cells(zdf).groupBy("location_name").count().collect()}
    assert cells.keys() == {"London", "Pole", "Half", "Yard"}
    assert max(cells.values()) <= 1200 and cells["Yard"] <= 4


def _brute(points, zone_rows):
    """Every (point, zone) pair tested directly; pairs within a micrometre of the edge are ambiguous."""
    inside, ambiguous = set(), set()
    for i, (lat, lon) in enumerate(points):
        for name, zlon, zlat, radius in zone_rows:
            p1, p2 = math.radians(lat), math.radians(zlat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(zlon - lon) / 2) ** 2
            d = 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, a)))
            if abs(d - radius) <= 1e-6:
                ambiguous.add((i, name))
            elif d < radius:
                inside.add((i, name))
    return inside, ambiguous


@settings(max_examples=5, deadline=None)
@given(seed_value=st.integers(0, 10_000))
def test_cell_join_equals_nested_loop(spark, seed_value):
    rng = random.Random(seed_value)
    # Zones near the poles, across the antimeridian, huge and tiny.
    zone_rows = [
        ("north", rng.uniform(-180, 180), rng.uniform(85, 90), rng.choice([50_000, 900_000])),
        ("dateline", rng.choice([179.99, -179.99]), rng.uniform(-60, 60), rng.choice([20_000, 300_000])),
        ("small", rng.uniform(-1, 1), rng.uniform(50, 54), rng.choice([100, 2_000])),
        ("south", rng.uniform(-180, 180), rng.uniform(-90, -80), 1_500_000),
    ]
    points = []
    for name, zlon, zlat, radius in zone_rows:
        for _ in range(60):
            dlat = rng.uniform(-2, 2) * radius / 111_000
            dlon = rng.uniform(-2, 2) * radius / 111_000 / max(0.05, math.cos(math.radians(zlat)))
            lat = max(-90.0, min(90.0, zlat + dlat))
            lon = ((zlon + dlon + 180) % 360) - 180
            points.append((lat, lon))
    zdf = spark.createDataFrame(zone_rows, "location_name string, lon double, lat double, location_exclusion_zone_radius_m int")
    locs = spark.createDataFrame(
        [(i, T0, {"lon": lon, "lat": lat}, 1, None) for i, (lat, lon) in enumerate(points)],
        "drone_id long, event_timestamp timestamp, drone_location struct<lon:double,lat:double>, drone_speed_mps int, location_is_stale int",
    )
    got = {(r.drone_id, r.location_name) for r in geofence.find_incursions(locs, zdf).collect()}
    inside, ambiguous = _brute(points, zone_rows)
    assert got - ambiguous == inside


def test_versioned_zones_apply_by_event_time(spark):
    first = spark.createDataFrame([("Gate", "POINT(0.0 51.0)", 100)], "location_name string, location_wkt string, location_exclusion_zone_radius_m int")
    upd = spark.createDataFrame(
        [("Gate", "POINT(0.0 51.0)", 5000, datetime(2024, 3, 5, tzinfo=timezone.utc))],
        "location_name string, location_wkt string, location_exclusion_zone_radius_m int, applied_at timestamp",
    )
    versions = zones.zone_versions(first, upd)
    before = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
    after = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)
    rows = [(1, before, 51.01, 0.0, 1, before), (1, after, 51.01, 0.0, 1, after)]
    valid, _ = reports.reject_reports(raw(spark, rows))
    got = geofence.find_incursions(valid, versions).select(F.col("event_timestamp")).collect()
    assert [r.event_timestamp.replace(tzinfo=None) for r in got] == [after.replace(tzinfo=None)]


def test_reports_are_not_multiplied_when_zones_share_a_grid(spark, capsys):
    here = spark.sql("SELECT named_struct('lon', -0.1436013D, 'lat', 51.5013606D) AS drone_location")
    near = geofence.near_zones(here, seed(spark))
    near.explain()
    assert "inline(" not in capsys.readouterr().out
    assert "Buckingham Palace" in [r.zone.location_name for r in near.collect()]


def test_cells_of_all_grids_have_keys_of_their_own(spark):
    places = [(lat, lon) for lat in (-90.0, -0.01, 0.0, 33.3, 90.0) for lon in (-180.0, -0.01, 0.0, 77.7, 180.0)]
    cells = [(deg, math.floor(lat / deg), math.floor(lon / deg)) for deg in geofence.GRIDS_DEG for lat, lon in places]
    rows = spark.createDataFrame(cells, "deg double, lat long, lon long").distinct()
    assert rows.select(geofence._cell_key(*map(F.col, rows.columns))).distinct().count() == rows.count() == len(set(cells))

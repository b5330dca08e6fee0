from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skyfence.operators import deadlines, reports, retention, sweep, views, zones
from skyfence.plans.store import report_locations
from skyfence.sources.csv_export import location_lines

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
RAW = "drone_id long, event_timestamp timestamp, latitude double, longitude double, drone_speed_mps int, received_at timestamp"
LOC = "drone_id long, event_timestamp timestamp, drone_location struct<lon:double,lat:double>, drone_speed_mps int, location_is_stale int"
DRONES = "drone_id long, declare_missing_date timestamp"


def t(seconds):
    return BASE + timedelta(seconds=seconds)


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def locs(spark, pairs):
    return spark.createDataFrame([(d, t(s), {"lon": 0.0, "lat": 51.0}, 1, None) for d, s in pairs], LOC)


def test_bad_reports_get_first_reason_and_no_effect(spark):
    rows = [
        (1, t(0), 51.0, 0.0, None, t(1)),  # NULL speed
        (2, t(0), 91.0, 0.0, 1, t(1)),  # latitude beyond 90
        (3, t(0), 51.0, float("nan"), 1, t(1)),  # NaN longitude
        (4, t(0), 51.0, 0.2, 1, t(1)),
        (4, t(0), 51.0, 0.1, 1, t(2)),  # same key, smaller longitude: kept
        (5, t(0), 0.0, 0.0, -3, t(1)),  # (0, 0) and negative speed are valid
        (6, None, 95.0, 0.0, 1, t(1)),  # NULL field wins over a bad coordinate
    ]
    valid, rejected = reports.reject_reports(spark.createDataFrame(rows, RAW))
    reasons = sorted((r.drone_id, r.reason) for r in rejected.collect())
    assert reasons == [(1, "null_field"), (2, "bad_coordinate"), (3, "bad_coordinate"), (4, "duplicate_key"), (6, "null_field")]
    kept = {r.drone_id: r.drone_location.lon for r in valid.collect()}
    assert kept == {4: 0.1, 5: 0.0}
    assert valid.count() + rejected.count() == len(rows)


def test_batch_job_rejects_held_keys_and_they_do_nothing(spark):
    hot = locs(spark, [(1, 0)])
    drones = spark.createDataFrame([(1, t(120))], DRONES)
    zone_set = zones.load_zones(spark.createDataFrame([("Z", "POINT(0 51)", 1000)], "location_name string, location_wkt string, location_exclusion_zone_radius_m int"))
    raw = spark.createDataFrame([(1, t(0), 51.0, 0.0, 1, t(5)), (2, t(10), 51.0, 0.0, 1, t(11))], RAW)
    batch = report_locations(drones, hot, zone_set, raw)
    assert [(r.drone_id, r.reason) for r in batch.rejected.collect()] == [(1, "duplicate_key")]
    assert [r.drone_id for r in batch.incursions.collect()] == [2]
    got = {r.drone_id: naive(r.declare_missing_date) for r in batch.deadlines.collect()}
    assert got == {1: naive(t(120)), 2: naive(t(130))}


def test_zone_upsert_replaces_and_rejects(spark):
    first = spark.createDataFrame(
        [("Buckingham Palace", "POINT( -0.1436013 51.5013606)", 1000), ("10 Downing St", "POINT( -0.1298188 51.5033668)", 200),
         ("Parliament", "POINT(-0.1276976 51.4997138)", 500)],
        "location_name string, location_wkt string, location_exclusion_zone_radius_m int",
    )
    upd = spark.createDataFrame(
        [("Parliament", "point ( -0.1276976   51.4997138 )", 600, t(10)), ("Bad", "POINT(1)", 100, t(10)),
         ("A name of twenty-one!", "POINT(0 0)", 100, t(10))],
        "location_name string, location_wkt string, location_exclusion_zone_radius_m int, applied_at timestamp",
    )
    current, rejected = zones.upsert_zones(first, upd)
    assert {r.location_name: r.location_exclusion_zone_radius_m for r in current.collect()} == {
        "Buckingham Palace": 1000, "10 Downing St": 200, "Parliament": 600}
    assert sorted(r.reason for r in rejected.collect()) == ["bad_name", "bad_wkt"]


@pytest.mark.parametrize("count,cutoff,archived", [(10, None, 0), (11, 0, 1), (13, 2, 3)])
def test_retention_edges(spark, count, cutoff, archived):
    rows = locs(spark, [(7, s) for s in range(count)])
    cut = retention.retention_cutoff(rows).collect()
    assert [naive(r.cutoff_timestamp) for r in cut] == ([] if cutoff is None else [naive(t(cutoff))])
    hot, archive = retention.migrate_locations(rows)
    assert hot.count() == 10 and archive.count() == archived
    assert hot.join(archive, ["drone_id", "event_timestamp"]).count() == 0


def test_alerts_before_retention(spark):
    zone_set = zones.load_zones(spark.createDataFrame([("Z", "POINT(0 51)", 1000)], "location_name string, location_wkt string, location_exclusion_zone_radius_m int"))
    raw = spark.createDataFrame([(15, t(s), 51.0, 0.0, 2, t(s)) for s in range(13)], RAW)
    batch = report_locations(spark.createDataFrame([], DRONES), locs(spark, []), zone_set, raw)
    assert (batch.incursions.count(), batch.hot.count(), batch.archive.count()) == (13, 10, 3)


def test_time_ordered_batches_give_the_same_archive(spark):
    pairs = [(d, s) for d in (1, 2, 3) for s in range(0, 40, 3)]
    whole_hot, whole_archive = retention.migrate_locations(locs(spark, pairs))
    hot = locs(spark, [])
    archived = []
    for lo in range(0, 40, 10):
        part = locs(spark, [(d, s) for d, s in pairs if lo <= s < lo + 10])
        hot, arch = retention.migrate_locations(retention.append_locations(hot, part))
        hot = spark.createDataFrame(hot.collect(), LOC)
        archived += [(r.drone_id, r.event_timestamp) for r in arch.collect()]
    assert sorted(archived) == sorted((r.drone_id, r.event_timestamp) for r in whole_archive.collect())


def _band_case(spark, extra=()):
    drones = spark.createDataFrame(
        [(1, t(100)), (2, t(100.4)), (3, t(100.9)), (4, None), *extra], DRONES
    )
    hot = locs(spark, [(1, 1), (2, 2), (3, 3), (4, 4), *[(d, 5) for d, _ in extra]])
    return drones, hot


def test_sweep_alerts_each_overdue_drone_once(spark):
    drones, hot = _band_case(spark)
    new_drones, alerts = sweep.sweep_missing(drones, hot, t(200))
    assert sorted(r.drone_id for r in alerts.collect()) == [1, 2, 3]
    _, again = sweep.sweep_missing(new_drones, hot, t(200))
    assert again.count() == 0


def test_gate_held_shut(spark):
    drones, hot = _band_case(spark, extra=[(5, t(300))])
    assert deadlines.overdue_gate(drones, t(200)).count() == 0
    assert sweep.band_pass(drones, hot, t(200)).count() == 0
    assert sorted(r.drone_id for r in sweep.sweep_alerts(drones, hot, t(200)).collect()) == [1, 2, 3]


def test_pass_cap(spark):
    drones = spark.createDataFrame([(d, t(10)) for d in range(1, 302)], DRONES)
    hot = locs(spark, [(d, 1) for d in range(1, 302)])
    first = sweep.band_pass(drones, hot, t(200), limit=300).collect()
    assert [r.drone_id for r in first] == list(range(1, 301))
    capped = {r.drone_id: r["pass"] for r in sweep.capped_drain(drones, hot, t(200)).collect()}
    assert capped[300] == 1 and capped[301] == 2


def test_rearming_and_old_report(spark):
    drones = spark.createDataFrame([], DRONES)
    hot = locs(spark, [(1, 0)])
    drones = deadlines.upsert_deadlines(drones, locs(spark, [(1, 0)]))
    drones, a1 = sweep.sweep_missing(drones, hot, t(200))
    assert [naive(r.event_timestamp) for r in a1.collect()] == [naive(t(0))]
    # A report older than the newest held one neither moves nor re-arms the deadline.
    stale = deadlines.upsert_deadlines(drones, locs(spark, [(1, -50)]), latest=deadlines.newest_times(hot))
    assert [r.declare_missing_date for r in stale.collect()] == [None]
    hot2 = retention.append_locations(hot, locs(spark, [(1, 300)]))
    drones = deadlines.upsert_deadlines(drones, locs(spark, [(1, 300)]), latest=deadlines.newest_times(hot))
    _, a2 = sweep.sweep_missing(drones, hot2, t(500))
    assert [naive(r.event_timestamp) for r in a2.collect()] == [naive(t(300))]


def test_status_views_edges(spark):
    armed = spark.createDataFrame([(1, t(10)), (2, t(70))], DRONES)
    assert views.status_missing_count(armed).count() == 0
    empty = spark.createDataFrame([], DRONES)
    assert [r.declare_missing_date for r in views.missing_drone_maxdate(empty).collect()] == [None]
    assert deadlines.overdue_gate(empty, t(0)).count() == 0
    mixed = spark.createDataFrame([(1, None), (2, None), (3, t(10))], DRONES)
    assert [r.how_many for r in views.status_missing_count(mixed).collect()] == [2]


def test_falling_activity_counts(spark):
    hot = locs(spark, [(1, 0), (1, 10)])
    for new, expected in [((1, 60), {0: 1, 1: 1}), ((1, 130), {1: 1, 2: 1})]:
        hot, _ = retention.migrate_locations(retention.append_locations(hot, locs(spark, [new])), keep=2)
        hot = spark.createDataFrame(hot.collect(), LOC)
        got = {int((r.activity_minute.replace(tzinfo=None) - naive(BASE)).total_seconds() // 60): r.how_many
               for r in views.drone_activity(hot).collect()}
        assert got == expected


def test_wkt_near_zero_and_missing_line(spark):
    df = spark.createDataFrame([(9, t(0), {"lon": 0.0001, "lat": 51.0}, 3, None)], LOC)
    line = location_lines(df).collect()[0].line
    assert line == '"9","2024-01-01 00:00:00.000","POINT (0.0001 51.0)","3",'
    assert df.select(F.lit(1)).count() == 1


def test_band_mode_and_cap_through_one_entry_point(spark):
    drones, hot = _band_case(spark)
    assert [r.drone_id for r in sweep.find_missing(drones, hot, t(200), mode="band").collect()] == [2, 3]
    assert [r.drone_id for r in sweep.find_missing(drones, hot, t(200), limit=2).collect()] == [1, 2]
    left, alerts = sweep.sweep_missing(drones, hot, t(200), mode="band")
    assert sorted(r.drone_id for r in alerts.collect()) == [2, 3]
    assert [r.drone_id for r in sweep.find_missing(left, hot, t(200), mode="band").collect()] == [1]


def test_export_csv_round_trip(spark, tmp_path):
    from skyfence.sources.csv_export import export_csv

    df = spark.createDataFrame([(9, t(0), {"lon": -0.5, "lat": 51.25}, 3, None)], LOC)
    folder = export_csv(df, "archive", str(tmp_path))
    back = spark.read.csv(folder, schema="id string, ts string, point string, speed string, stale string")
    row = back.collect()[0]
    assert (row.id, row.ts, row.point, row.speed, row.stale) == ("9", "2024-01-01 00:00:00.000", "POINT (-0.5 51.25)", "3", None)

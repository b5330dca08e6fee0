from datetime import datetime, timezone

from skyfence.functions.timeutil import utc_text
from skyfence.operators import analytics, views

LOC = "drone_id long, event_timestamp timestamp, drone_location struct<lon:double,lat:double>, drone_speed_mps int, location_is_stale int"


def test_buckets_are_utc_under_any_session_zone(spark):
    ts = datetime(2024, 3, 4, 23, 30, 15, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, ts, {"lon": 0.0, "lat": 51.0}, 1, None)], LOC)
    inc = spark.createDataFrame([(1, ts, "Z")], "drone_id long, event_timestamp timestamp, location_name string")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ["UTC", "America/St_Johns", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            minute = views.drone_activity(df).selectExpr("unix_micros(activity_minute) AS m").collect()[0].m
            hour = analytics.approx_active_drones_per_hour(df).selectExpr("unix_micros(activity_hour) AS h").collect()[0].h
            day = analytics.incursion_counts_by_zone_day(inc).selectExpr("unix_date(day) AS d").collect()[0].d
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
        results.append((minute, hour, day))
    expected_minute = int(datetime(2024, 3, 4, 23, 30, tzinfo=timezone.utc).timestamp()) * 1_000_000
    expected_hour = int(datetime(2024, 3, 4, 23, tzinfo=timezone.utc).timestamp()) * 1_000_000
    expected_day = (datetime(2024, 3, 4) - datetime(1970, 1, 1)).days
    assert results == [(expected_minute, expected_hour, expected_day)] * 3


def test_export_times_are_utc_in_any_session(spark):
    # 02:30 UTC on the day New York's clocks go forward.
    rows = spark.sql("SELECT timestamp_micros(1710037800123999) AS t UNION ALL SELECT timestamp_micros(-1000000) UNION ALL SELECT NULL")
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found = [r[0] for r in rows.select(utc_text("t")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
        assert found == ["2024-03-10 02:30:00.123", "1969-12-31 23:59:59.000", None]

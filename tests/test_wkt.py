"""Coordinates as the export writes them."""

from pyspark.sql import functions as F

from skyfence.functions.geo import point
from skyfence.functions.wkt import COORDINATE_FORMAT, format_coordinate
from skyfence.sources.csv_export import location_lines


def test_coordinates_have_no_exponent_and_at_most_12_decimals(spark):
    values = [0.0, -0.0, 53.0, -0.0848248, 0.001, 0.00099, 1e-13, 179.9999999999999, -12.345678901234, 0.1234567890125, 0.123456789012, 12345678.5, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(
        format_coordinate(F.col("x")).alias("found"), F.call_function("format_number", "x", F.lit(COORDINATE_FORMAT)).alias("expected")
    )
    found = rows.collect()
    assert [r.found for r in found] == [r.expected for r in found]
    assert found[3].found == "-0.0848248" and found[5].found == "0.00099"


def test_export_lines_write_each_coordinate_out_once(spark):
    rows = spark.range(1, 2).select(
        (F.col("id") + 6).alias("drone_id"),
        F.timestamp_micros(F.col("id") * 1234567).alias("event_timestamp"),
        point(F.col("id") * 0.00001, F.col("id") + 50.5).alias("drone_location"),
        (F.col("id") + 2).cast("int").alias("drone_speed_mps"),
        F.lit(None).cast("int").alias("location_is_stale"),
    )
    lines = location_lines(rows)
    assert lines.first().line == '"7","1970-01-01 00:00:01.234","POINT (0.00001 51.5)","3",'
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(".lon as string)") == plan.count(".lat as string)") == 1

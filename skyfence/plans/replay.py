"""The batch report job as it would run once per arrival hour, worked out in one plan.

The store applies reports as they arrive. Fed in hourly batches rather than
once a week, it checks a report against the keys held at its hour, and accepts
a key again that was re-delivered after it was archived.

No run has to wait for the one before. After any hour a drone's hot rows are
its newest distinct keys among those retained and received so far, so a valid
report is accepted unless its key came earlier and was still among them. Only a
drone's newest keys of each hour are folded in order, which is bounded by the
number of hours, however many reports the drone sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import KEEP_PER_DRONE, new_work_path
from ..functions.geo import point
from ..functions.validation import report_reason
from ..operators import deadlines, geofence, zones
from ..sources import tables

SECONDS_PER_HOUR = 3600
KEY = ["drone_id", "event_timestamp"]
# The hour of what the store held before the first run.
BEFORE = -1


def _held_by_hour(first_seen: DataFrame, keep: int) -> DataFrame:
    """Per drone, how its hot rows changed: ``states`` of ``hour``, rows ``grown`` and ``oldest`` time of a full set."""
    newest_first = Window.partitionBy("drone_id", "hour").orderBy(F.col("event_timestamp").desc())
    newest = first_seen.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= keep)
    by_hour = newest.groupBy("drone_id", "hour").agg(F.collect_list("event_timestamp").alias("times"))
    steps = F.array_sort(F.collect_list(F.struct("hour", "times")))

    def add_hour(states: Column, step: Column) -> Column:
        held = F.coalesce(F.try_element_at(states, F.lit(-1))["held"], F.array().cast("array<timestamp>"))
        now = F.slice(F.sort_array(F.concat(held, step["times"]), asc=False), 1, keep)
        state = F.struct(step["hour"].alias("hour"), now.alias("held"), (F.size(now) - F.size(held)).alias("grown"))
        return F.concat(states, F.array(state))

    none = F.array().cast("array<struct<hour:bigint,held:array<timestamp>,grown:int>>")
    return by_hour.groupBy("drone_id").agg(steps.alias("steps")).select(
        "drone_id",
        F.transform(
            F.aggregate("steps", none, add_hour),
            lambda s: F.struct(s["hour"].alias("hour"), s["grown"].alias("grown"), F.get(s["held"], F.lit(keep - 1)).alias("oldest")),
        ).alias("states"),
    )


def _accepted(sent: DataFrame, first_seen: DataFrame, held: DataFrame) -> DataFrame:
    """Of one report per key and hour, those whose key the store does not hold at that hour."""
    known = sent.join(first_seen.withColumnRenamed("hour", "first_hour"), KEY)
    again = known.where("hour > first_hour").join(held, "drone_id")
    last = F.array_max(F.filter("states", lambda s: s["hour"] < F.col("hour")))
    archived = again.where(F.col("event_timestamp") < last["oldest"])
    return known.where("hour = first_hour").select(*sent.columns).unionByName(archived.select(*sent.columns))


def _alerts(accepted: DataFrame, zone_set: DataFrame) -> DataFrame:
    """Alerts by hour; a report accepted in several hours is checked once and counts in each."""
    same = [*KEY, "drone_speed_mps", "reported_location"]
    alerts = geofence.find_incursions(accepted.drop("hour").distinct(), zone_set).groupBy(*same).count()
    return accepted.withColumnRenamed("drone_location", "reported_location").join(alerts, same).select("hour", F.col("count").alias("n"))


def _newly_armed(first_seen: DataFrame, hot: DataFrame, drones: DataFrame) -> DataFrame:
    """The hour in which each deadline is first armed: when a report newer than all retained ones comes in."""
    retained = deadlines.newest_times(hot, "_newest")
    newer = first_seen.where(F.col("hour") > BEFORE).join(retained, "drone_id", "left")
    newer = newer.where(F.col("_newest").isNull() | (F.col("event_timestamp") > F.col("_newest")))
    armed = drones.where(F.col("declare_missing_date").isNotNull()).select("drone_id").withColumn("hour", F.lit(BEFORE).cast("long"))
    return newer.select("drone_id", "hour").unionByName(armed).groupBy("drone_id").agg(F.min("hour").alias("hour"))


def arrival_batches(
    drones: DataFrame, hot: DataFrame, zone_set: DataFrame, raw: DataFrame, keep: int = KEEP_PER_DRONE
) -> DataFrame:
    """Counts of the batch report job for each UTC arrival hour of ``raw``, on the state the earlier hours leave.

    ``hot`` holds at most ``keep`` rows per drone. Reports without an arrival
    time belong to no hour and are left out.
    """
    work = new_work_path(raw.sparkSession, "arrival-hours")
    hour = F.floor(F.unix_seconds("received_at") / SECONDS_PER_HOUR).cast("long")
    reports = raw.where(F.col("received_at").isNotNull()).withColumn("hour", hour)
    kept = F.min(F.struct("longitude", "latitude", "drone_speed_mps")).alias("kept")
    valid = reports.where(report_reason().isNull()).groupBy(*KEY, "hour").agg(kept)
    valid.select(
        *KEY, "hour", "kept.drone_speed_mps", point("kept.longitude", "kept.latitude").alias("drone_location")
    ).write.parquet(f"{work}/sent")
    sent = raw.sparkSession.read.parquet(f"{work}/sent")

    before = hot.select(*KEY, F.lit(BEFORE).cast("long").alias("hour"))
    first_seen = sent.select(*KEY, "hour").unionByName(before).groupBy(*KEY).agg(F.min("hour").alias("hour"))
    _held_by_hour(first_seen, keep).write.parquet(f"{work}/held")
    held = raw.sparkSession.read.parquet(f"{work}/held")
    _accepted(sent, first_seen, held).write.parquet(f"{work}/accepted")
    accepted = raw.sparkSession.read.parquet(f"{work}/accepted")

    one = F.lit(1).alias("n")
    counted = {
        "received": reports.select("hour", one),
        "accepted": accepted.select("hour", one),
        "incursions": _alerts(accepted, zone_set),
        "grown": held.select(F.explode("states").alias("s")).select("s.hour", F.col("s.grown").alias("n")),
        "armed": _newly_armed(first_seen, hot, drones).select("hour", one),
    }
    hours = None
    for name, rows in counted.items():
        sums = rows.groupBy("hour").agg(F.sum("n").alias(name))
        hours = sums if hours is None else hours.join(sums, "hour", "full")
    hours = hours.na.fill(0)
    # One row per hour: what is summed up in order is bounded by the time span.
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.select(
        "hour",
        F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("arrival_hour"),
        "received",
        "accepted",
        (F.col("received") - F.col("accepted")).alias("rejected"),
        "incursions",
        (F.col("accepted") - F.col("grown")).alias("archived"),
        F.sum("grown").over(so_far).alias("hot_rows"),
        F.sum("armed").over(so_far).alias("armed_deadlines"),
    ).where(F.col("hour") > BEFORE).drop("hour")


def report_arrival_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week's reports applied hour by hour of arrival: one row per hour.

    Returns ``arrival_hour``, ``received`` reports, ``accepted``, ``rejected``,
    ``incursions``, ``archived``, and after the hour ``hot_rows`` and
    ``armed_deadlines``.
    """
    return arrival_batches(
        tables.drone_deadlines(spark, tables_dir),
        tables.retained_locations(spark, tables_dir),
        zones.load_zones(tables.exclusion_zones(spark, tables_dir)),
        tables.position_reports(spark, tables_dir),
    )

"""What a change of the zone list would have meant for past reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .geofence import near_zones, zone_distance_m

_CIRCLE = ["lon", "lat", "location_exclusion_zone_radius_m"]


def zone_change_effects(locations: DataFrame, versions: DataFrame) -> DataFrame:
    """Every version that replaced or added a zone, with the reports it would gain and lose against the one before.

    ``versions`` is the zone history. All reports count for every change, whatever
    their time. They are read once: a report inside a version is held against the
    version before it, which tells kept from gained, and against the one after
    it, which tells what that one lost.
    """
    by_name = Window.partitionBy("location_name").orderBy(F.col("valid_from").asc_nulls_first())
    chain = versions.select(
        "location_name",
        *_CIRCLE,
        "valid_from",
        F.lag(F.struct(*_CIRCLE)).over(by_name).alias("before"),
        F.lead(F.struct(*_CIRCLE, "valid_from")).over(by_name).alias("after"),
    )

    def inside(zone: str):
        return F.coalesce(zone_distance_m(zone=zone) < F.col(f"{zone}.location_exclusion_zone_radius_m"), F.lit(False))

    held = near_zones(locations.select("drone_id", "drone_location"), chain).where(inside("zone"))
    as_new = F.struct(F.col("zone.valid_from").alias("valid_from"), F.when(inside("zone.before"), "kept").otherwise("gained").alias("effect"))
    as_old = F.struct(F.col("zone.after.valid_from").alias("valid_from"), F.when(~inside("zone.after"), "lost").alias("effect"))
    effects = held.select("drone_id", "zone.location_name", F.inline(F.array(as_new, as_old))).where("valid_from is not null and effect is not null")
    counts = effects.groupBy("location_name", "valid_from").agg(
        *(F.count(F.when(F.col("effect") == e, 1)).alias(e) for e in ("kept", "gained", "lost")),
        F.countDistinct(F.when(F.col("effect") == "gained", F.col("drone_id"))).alias("drones_gained"),
    )
    changes = versions.where(F.col("valid_from").isNotNull()).select("location_name", "valid_from")
    return changes.join(counts, ["location_name", "valid_from"], "left").na.fill(0)

"""Geofencing: which reports lie strictly inside a circular exclusion zone.

The zone list is small and fixed in size, the reports are the big side. Each
zone is expanded into the grid cells its circle can touch, on the finest of a
few grids whose cells are not small against the circle, so even a zone of
continental size has at most about a thousand cells. Each report computes its
cell on every grid that has zones. The join is then an equi-join on the cell, broadcast when
the expanded zone table is proven small, followed by the exact haversine test.
Compared with a nested-loop join against every zone, a report is only tested
against the few zones near it, and no report is ever shuffled for the geofence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import EARTH_RADIUS_M
from ..functions.geo import haversine_m, point
from ..schemas import INCURSION_COLUMNS

# Cell sizes of the grids in degrees, finest first.
GRIDS_DEG = (0.05, 0.8, 12.8)
# A circle that reaches further than this many cells from its centre goes to the next grid.
MAX_REACH_CELLS = 16
# Largest zone cell table that is broadcast.
CELL_BROADCAST_ROW_LIMIT = 500_000
# Relative and absolute slack, in degrees, so rounding never loses a cell.
_SLACK_REL = 1e-9
_SLACK_ABS = 1e-9


def _cell(x: Column, cell_deg: Column) -> Column:
    return F.floor(x / cell_deg).cast("long")


def _grid_of(reach: Column) -> Column:
    """The finest grid on which ``reach`` degrees are at most ``MAX_REACH_CELLS`` cells, else the coarsest."""
    fits = [F.when(reach <= deg * MAX_REACH_CELLS, F.lit(deg)) for deg in GRIDS_DEG[:-1]]
    return F.coalesce(*fits, F.lit(GRIDS_DEG[-1]))


def zone_cells(zones: DataFrame) -> DataFrame:
    """One row per (zone, grid cell) that the zone's circle can reach, all on the zone's own grid ``cell_deg``.

    The circle of angular radius d around latitude p spans latitudes p +- d and,
    unless it covers a pole, longitudes within asin(sin d / cos p) of the
    centre; ranges that cross the antimeridian wrap. Zones with a radius of 0
    or less can never match and are dropped.
    """
    radius = F.col("location_exclusion_zone_radius_m").cast("double")
    ang = radius / F.lit(EARTH_RADIUS_M)  # radians
    reach_lat = F.degrees(ang) * (1 + _SLACK_REL) + _SLACK_ABS
    lat_lo = F.greatest(F.col("lat") - reach_lat, F.lit(-90.0))
    lat_hi = F.least(F.col("lat") + reach_lat, F.lit(90.0))
    polar = (F.abs(F.col("lat")) + F.degrees(ang)) >= 90.0
    ratio = F.sin(ang) / F.cos(F.radians(F.col("lat")))
    reach_lon = F.when(ratio >= 1.0, F.lit(180.0)).otherwise(
        F.degrees(F.asin(ratio)) * (1 + _SLACK_REL) + _SLACK_ABS
    )
    cell_deg = F.col("cell_deg")
    lo = F.col("lon") - reach_lon
    hi = F.col("lon") + reach_lon
    west, east = _cell(F.lit(-180.0), cell_deg), _cell(F.lit(180.0), cell_deg)
    lon_cells = (
        F.when(polar | (reach_lon >= 180.0), F.sequence(west, east))
        .when(lo < -180.0, F.concat(F.sequence(_cell(lo + 360.0, cell_deg), east), F.sequence(west, _cell(hi, cell_deg))))
        .when(hi > 180.0, F.concat(F.sequence(_cell(lo, cell_deg), east), F.sequence(west, _cell(hi - 360.0, cell_deg))))
        .otherwise(F.sequence(_cell(lo, cell_deg), _cell(hi, cell_deg)))
    )
    return (
        zones.where(F.col("location_exclusion_zone_radius_m") > 0)
        .withColumn("cell_deg", _grid_of(F.when(polar, F.lit(180.0)).otherwise(F.greatest(reach_lat, reach_lon))))
        .withColumn("lat_cell", F.explode(F.sequence(_cell(lat_lo, cell_deg), _cell(lat_hi, cell_deg))))
        .withColumn("lon_cell", F.explode(F.array_distinct(lon_cells)))
    )


def _broadcast_checked(cells: DataFrame, row_limit: int) -> tuple[DataFrame, list[float]]:
    """The zone cell table as a broadcast side when a small job counts at most
    ``row_limit`` rows in it, otherwise as a distributed (shuffled) side; and the
    grids that it may use."""
    found = cells.limit(row_limit + 1).agg(F.count("*").alias("rows"), F.collect_set("cell_deg").alias("grids")).first()
    return (cells, list(GRIDS_DEG)) if found.rows > row_limit else (F.broadcast(cells), sorted(found.grids) or list(GRIDS_DEG[:1]))


def _cell_key(cell_deg: Column, lat_cell: Column, lon_cell: Column) -> Column:
    """A cell as one whole number, by which Spark looks up zones several times faster than by three columns."""
    grid = F.coalesce(*(F.when(cell_deg == deg, F.lit(i)) for i, deg in enumerate(GRIDS_DEG))).cast("long")
    return F.shiftleft(lat_cell, 22).bitwiseOR(F.shiftleft(lon_cell.bitwiseAND(F.lit((1 << 20) - 1)), 2)).bitwiseOR(grid)


def _with_cells(rows: DataFrame, location: str, grids: list[float]) -> DataFrame:
    """Each row with the cell of its position on each grid, as a row of its own."""
    lat, lon = F.col(f"{location}.lat"), F.col(f"{location}.lon")
    cells = [_cell_key(g, _cell(lat, g), _cell(lon, g)) for g in map(F.lit, grids)]
    # Zones of like size share a grid, and then rows need not be multiplied.
    return rows.withColumn("_cell", cells[0] if len(cells) == 1 else F.explode(F.array(*cells)))


def near_zones(
    rows: DataFrame, zones: DataFrame, position: str = "drone_location", broadcast_row_limit: int = CELL_BROADCAST_ROW_LIMIT, same: tuple[str, ...] = ()
) -> DataFrame:
    """Each row with every zone that shares a grid cell with its ``position``, as a struct ``zone`` of all zone columns.

    Every zone that holds the position is among them, once; others must be told
    apart by distance. Rows near no zone are left out, and rows never shuffle
    while the zone cells are few enough to broadcast. A row meets only zones that
    equal it in the columns ``same``.
    """
    key = _cell_key(F.col("cell_deg"), F.col("lat_cell"), F.col("lon_cell")).alias("_cell")
    cells = zone_cells(zones).select("cell_deg", key, *same, F.struct(*zones.columns).alias("zone"))
    cells, grids = _broadcast_checked(cells, broadcast_row_limit)
    return _with_cells(rows, position, grids).join(cells.drop("cell_deg"), ["_cell", *same]).drop("_cell")


def zone_distance_m(position: str = "drone_location", zone: str = "zone") -> Column:
    """Metres from a position to a zone's centre; NULL if there is no zone."""
    return haversine_m(F.col(f"{position}.lon"), F.col(f"{position}.lat"), F.col(f"{zone}.lon"), F.col(f"{zone}.lat"))


def find_incursions(
    locations: DataFrame,
    zones: DataFrame,
    broadcast_row_limit: int = CELL_BROADCAST_ROW_LIMIT,
    judged_at: str = "event_timestamp",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Alerts for every (location, zone) pair with distance strictly below the radius.

    ``locations`` are valid location rows; ``zones`` has ``location_name, lon,
    lat, location_exclusion_zone_radius_m`` and, for versioned zones, optional
    ``valid_from``/``valid_to`` columns that limit a version to the reports whose
    ``judged_at`` time is in its interval. ``drone_location`` of an alert is the
    zone's centre, ``reported_location`` the drone's position, and the distance
    is truncated to whole metres. Columns named in ``keep`` follow unchanged.
    """
    versioned = "valid_from" in zones.columns
    zone_cols = ["location_name", "lon", "lat", "location_exclusion_zone_radius_m"]
    if versioned:
        zone_cols += ["valid_from", "valid_to"]
    columns = {"drone_id", "event_timestamp", "drone_speed_mps", "drone_location", judged_at, *keep}
    joined = near_zones(locations.select(*sorted(columns)), zones.select(*zone_cols), broadcast_row_limit=broadcast_row_limit)
    if versioned:
        joined = joined.where(
            (F.col("zone.valid_from").isNull() | (F.col("zone.valid_from") <= F.col(judged_at)))
            & (F.col("zone.valid_to").isNull() | (F.col("zone.valid_to") > F.col(judged_at)))
        )
    return (
        joined.withColumn("_dist", zone_distance_m())
        .where(F.col("_dist") < F.col("zone.location_exclusion_zone_radius_m"))
        .select(
            "drone_id",
            "event_timestamp",
            point("zone.lon", "zone.lat").alias("drone_location"),
            "drone_speed_mps",
            "zone.location_name",
            F.col("_dist").cast("long").alias("distance_from_metres"),
            F.col("drone_location").alias("reported_location"),
            *keep,
        )
        .select(*INCURSION_COLUMNS, *keep)
    )

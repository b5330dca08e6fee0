"""Shared pieces of the DuckDB reference SQL that tests compare the Spark jobs with.

Each fragment is a list of common table expressions over the store's tables,
registered as views under their own names (position_reports, retained_locations,
drone_deadlines, exclusion_zones, zone_updates).
"""

# Haversine distance in metres on the mean Earth radius between (lon1, lat1) and (lon2, lat2).
HAVERSINE_SQL = (
    "2 * 6371008.8 * asin(sqrt(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)"
    " + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)))"
)


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return HAVERSINE_SQL.format(lon1=lon1, lat1=lat1, lon2=lon2, lat2=lat2)


# Every raw report with the first rule it fails, or NULL when accepted.
CLASSIFIED_REPORTS_CTE = """
report_checks AS (
  SELECT *,
    CASE
      WHEN drone_id IS NULL OR event_timestamp IS NULL OR latitude IS NULL
           OR longitude IS NULL OR drone_speed_mps IS NULL THEN 'null_field'
      WHEN isnan(latitude) OR latitude < -90 OR latitude > 90
           OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'bad_coordinate'
    END AS row_reason
  FROM position_reports
),
classified_reports AS (
  SELECT drone_id, event_timestamp, latitude, longitude, drone_speed_mps, received_at,
    CASE
      WHEN row_reason IS NOT NULL THEN row_reason
      WHEN row_number() OVER (PARTITION BY drone_id, event_timestamp
             ORDER BY row_reason IS NOT NULL, longitude, latitude, drone_speed_mps, received_at) > 1
        THEN 'duplicate_key'
    END AS reason
  FROM report_checks
),
valid_reports AS (
  SELECT drone_id, event_timestamp, {'lon': longitude, 'lat': latitude} AS drone_location,
         drone_speed_mps, CAST(NULL AS INTEGER) AS location_is_stale
  FROM classified_reports WHERE reason IS NULL
)"""

# Zone rows of both sources with their first failed rule, parsed centres and standing.
_POINT_RE = r"(?i)^\s*POINT\s*\(\s*(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s+(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*\)\s*$"

ZONE_VERSIONS_CTE = (
    """
zone_rows AS (
  SELECT 'exclusion_zones' AS source, location_name, location_wkt,
         location_exclusion_zone_radius_m, CAST(NULL AS TIMESTAMPTZ) AS applied_at
  FROM exclusion_zones
  UNION ALL
  SELECT 'zone_updates', location_name, location_wkt, location_exclusion_zone_radius_m, applied_at
  FROM zone_updates
),
zone_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(location_wkt, '__RE__')
         THEN TRY_CAST(regexp_extract(location_wkt, '__RE__', 1) AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(location_wkt, '__RE__')
         THEN TRY_CAST(regexp_extract(location_wkt, '__RE__', 2) AS DOUBLE) END AS lat
  FROM zone_rows
),
zone_checked AS (
  SELECT *,
    CASE
      WHEN location_name IS NULL OR location_wkt IS NULL OR location_exclusion_zone_radius_m IS NULL
        THEN 'null_field'
      WHEN length(location_name) > 20 THEN 'bad_name'
      WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat)
           OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_wkt'
    END AS reason
  FROM zone_parsed
),
zone_versions_all AS (
  SELECT location_name, lon, lat, location_exclusion_zone_radius_m, applied_at AS valid_from, source
  FROM (
    SELECT *, row_number() OVER (PARTITION BY location_name, applied_at
              ORDER BY location_exclusion_zone_radius_m DESC, lon, lat) AS rn
    FROM zone_checked WHERE reason IS NULL
  ) WHERE rn = 1
),
zone_history AS (
  SELECT location_name, lon, lat, location_exclusion_zone_radius_m, valid_from,
         lead(valid_from) OVER (PARTITION BY location_name ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM zone_versions_all
),
first_load_zones AS (
  SELECT location_name, lon, lat, location_exclusion_zone_radius_m
  FROM zone_versions_all WHERE source = 'exclusion_zones'
)"""
).replace("__RE__", _POINT_RE)


def incursions_sql(reports: str, zones: str, extra_condition: str = "") -> str:
    """Alerts of ``reports`` (a relation of location rows) against ``zones``."""
    dist = haversine_sql("r.drone_location.lon", "r.drone_location.lat", "z.lon", "z.lat")
    return f"""
  SELECT r.drone_id, r.event_timestamp, {{'lon': z.lon, 'lat': z.lat}} AS drone_location,
         r.drone_speed_mps, z.location_name,
         CAST(floor({dist}) AS BIGINT) AS distance_from_metres,
         r.drone_location AS reported_location
  FROM {reports} r JOIN {zones} z
    ON {dist} < z.location_exclusion_zone_radius_m {extra_condition}"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)

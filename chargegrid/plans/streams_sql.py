"""DuckDB SQL for the output tables of the streaming jobs once all available input is processed."""

from chargegrid.plans.ingest_sql import NATIONAL_POINTS, REFRESHED_STATUSES
from chargegrid.plans.tables_sql import (
    AVAILABILITY_PCT,
    NEWEST_FIRST,
    NORMALIZED_REPORTS,
    REPORTS,
    RUN_AT,
    count_if_sql,
    normalize_status_sql,
)

CURRENT_STATUSES = f"SELECT point_id, status, reported_at FROM ({REFRESHED_STATUSES})"

LIVE_AVAILABILITY = f"""
WITH newest AS (
    SELECT * FROM ({NORMALIZED_REPORTS}) QUALIFY row_number() OVER (PARTITION BY point_key ORDER BY {NEWEST_FIRST}) = 1),
live AS (
    SELECT district, coalesce(newest.status, {normalize_status_sql("known.status")}) AS status
    FROM stored_points AS known LEFT JOIN newest ON point_key = point_id WHERE district IS NOT NULL)
SELECT district, count(*) AS points, {count_if_sql("status = 'Disponible'")} AS available,
       {count_if_sql("status = 'Occupé (en charge)'")} AS occupied, {AVAILABILITY_PCT} AS availability_pct
FROM live GROUP BY district"""

ARCHIVED_REPORTS = f"""
SELECT DISTINCT feed, point_key, status, snapshot_at, timezone('UTC', snapshot_at)::DATE AS report_date
FROM ({REPORTS}) WHERE point_key IS NOT NULL AND snapshot_at IS NOT NULL"""

HOURLY_AVAILABILITY = f"""
SELECT to_timestamp(floor(epoch(horodatage) / 3600) * 3600) AS hour_start, district, count(*) AS reports,
       {count_if_sql("occupation_pdc = 'libre'")} AS available, {count_if_sql("occupation_pdc = 'occupe'")} AS occupied
FROM (SELECT DISTINCT id_pdc_itinerance AS point_id, horodatage, occupation_pdc FROM national_status)
JOIN stored_points USING (point_id) WHERE horodatage IS NOT NULL AND district IS NOT NULL GROUP BY ALL"""

# All rows the streaming upsert could produce, since a new point may take its values from any one of its registry rows.
POSSIBLE_MERGED_POINTS = f"""
WITH incoming AS (
    SELECT * REPLACE ({normalize_status_sql("status")} AS status) FROM ({NATIONAL_POINTS}) WHERE point_id IS NOT NULL)
SELECT point_id, true AS inserted, source, status, {RUN_AT} AS updated_at, station_id, power_kw, district
FROM incoming ANTI JOIN stored_points USING (point_id)
UNION
SELECT point_id, false, known.source, coalesce(incoming.status, known.status),
       IF(incoming.status IS NULL, updated_at, {RUN_AT}), known.station_id, known.power_kw, known.district
FROM stored_points AS known LEFT JOIN incoming USING (point_id)"""

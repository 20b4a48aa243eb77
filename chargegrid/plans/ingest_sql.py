"""DuckDB SQL for the queries that load a store and keep its point table up to date."""

from chargegrid.plans.deliveries_sql import OUTLINE_EXTENTS
from chargegrid.plans.demand_sql import (
    build_pressure_sql,
    build_projections_sql,
    build_totals_sql,
)
from chargegrid.plans.history_sql import LATEST_STATUS
from chargegrid.plans.tables_sql import (
    ENERGY,
    FLEET,
    NEWEST_FIRST,
    POPULATION,
    REPORTS,
    RUN_AT,
    district_from_address_sql,
    count_if_sql,
    normalize_status_sql,
    nan_to_null_sql,
)


def _build_coordinate_sql(coordinates_expr: str, position: int) -> str:
    token_expr = f"trim(string_split({coordinates_expr}, ',')[{position}], ' ')"
    return rf"CASE WHEN regexp_full_match({token_expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN {token_expr}::DOUBLE END"


def _build_harmonised_sql(
    feed: str, source: str, join_key: str, latitude_expr: str, longitude_expr: str
) -> str:
    return f"""
    SELECT id_pdc_itinerance AS point_id, id_station_itinerance AS station_id, nom_station AS station_name,
           nom_amenageur AS owner, nom_operateur AS operator, {nan_to_null_sql("puissance_nominale")} AS power_kw,
           {latitude_expr} AS latitude, {longitude_expr} AS longitude, (75100 + district)::VARCHAR AS commune_code,
           date_mise_en_service AS commissioned, '{source}' AS source, coalesce(status, 'Inconnu') AS status, district
    FROM (SELECT *, {district_from_address_sql("adresse_station")} AS district FROM {feed}_registry)
    LEFT JOIN ({LATEST_STATUS}) ON feed = '{feed}' AND point_key = {join_key}
    WHERE district IS NOT NULL"""


MUNICIPAL_POINTS = _build_harmonised_sql(
    "municipal",
    "belib",
    "id_pdc_local",
    _build_coordinate_sql("coordonneesxy", 1),
    _build_coordinate_sql("coordonneesxy", 2),
)

_COORDINATES_NO_BRACKETS = "trim(coordonneesxy, '[]')"
NATIONAL_POINTS = _build_harmonised_sql(
    "national",
    "gireve",
    "id_pdc_itinerance",
    _build_coordinate_sql(_COORDINATES_NO_BRACKETS, 2),
    _build_coordinate_sql(_COORDINATES_NO_BRACKETS, 1),
)

INVENTORY = f"""
SELECT * FROM (SELECT * REPLACE ({normalize_status_sql("status")} AS status) FROM ({MUNICIPAL_POINTS} UNION ALL {NATIONAL_POINTS}))
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY
    source, station_id, station_name, owner, operator, power_kw, latitude, longitude, commune_code, commissioned, status
) = 1"""

DISTRICT_EXTENTS = f"""
SELECT district, count(*) AS outlines, sum(vertices)::BIGINT AS vertices,
       min(min_latitude) AS min_latitude, max(max_latitude) AS max_latitude,
       min(min_longitude) AS min_longitude, max(max_longitude) AS max_longitude
FROM ({OUTLINE_EXTENTS}) GROUP BY district"""

REFRESH_TOTALS = f"""
WITH inventory AS ({INVENTORY}),
pressures AS ({build_pressure_sql("inventory")}),
projections AS ({build_projections_sql("FROM pressures")})
SELECT table_name, row_count, districts, coalesce(control_total, 0)::BIGINT AS control_total FROM (
    SELECT 'points' AS table_name, count(*) AS row_count, count(DISTINCT district) AS districts,
           {count_if_sql("status = 'Disponible'")} AS control_total
    FROM inventory
    UNION ALL SELECT 'fleet', count(*), count(DISTINCT district), sum(evs) FROM ({FLEET})
    UNION ALL SELECT 'population', count(*), count(DISTINCT district), sum(residents) FROM ({POPULATION})
    UNION ALL SELECT 'energy', count(*), count(DISTINCT district), sum(sites) FROM ({ENERGY})
    UNION ALL SELECT 'pressure', count(*), count(DISTINCT district), sum(points) FROM pressures
    UNION ALL SELECT 'projections', count(*), count(DISTINCT district), sum(projected_evs) FROM projections
    UNION ALL SELECT 'scenario_totals', count(*), 0, sum(deficit_total) FROM ({build_totals_sql("FROM projections")}))"""

BOOTSTRAP_OUTCOMES = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM ({INVENTORY})) AS fresh, (SELECT count(*) FROM stored_points) AS kept,
           (SELECT count(*) FROM ({POPULATION})) AS population_rows, unnest([1, 2]) AS attempt)
SELECT 'empty' AS start_state, attempt,
       CASE WHEN attempt = 1 OR fresh = 0 THEN 'refresh' WHEN population_rows = 0 THEN 'backfill'
            ELSE 'none' END AS action,
       fresh AS point_rows, population_rows
FROM sizes
UNION ALL
SELECT 'points_only', attempt, IF(attempt = 1 OR population_rows = 0, 'backfill', 'none'), kept, population_rows
FROM sizes"""

_TEXT_COLUMNS = "point_id station_id station_name owner operator commune_code commissioned source status".split()
EXPORTED_POINTS = f"""
SELECT * REPLACE (
    {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)},
    {", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in ("power_kw", "latitude", "longitude"))})
FROM stored_points"""

UPSERTED_POINTS = f"""
WITH incoming AS (SELECT * FROM ({INVENTORY}) WHERE point_id IS NOT NULL)
SELECT known.* REPLACE (incoming.status AS status, {RUN_AT} AS updated_at), 'update' AS action
FROM stored_points AS known JOIN incoming USING (point_id)
UNION ALL SELECT *, {RUN_AT}, 'insert' FROM incoming ANTI JOIN stored_points USING (point_id)
UNION ALL SELECT *, 'keep' FROM stored_points ANTI JOIN incoming USING (point_id)"""

REFRESHED_STATUSES = f"""
WITH newest AS (
    SELECT replace(point_key, '*', '') AS point_id, status, snapshot_at FROM ({REPORTS}) WHERE feed = 'municipal'
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT point_id, known.status AS previous_status, coalesce(newest.status, known.status) AS status,
       snapshot_at AS reported_at
FROM stored_points AS known LEFT JOIN newest USING (point_id)"""

REWRITTEN_POINTS = f"""
SELECT * REPLACE ({normalize_status_sql("status")} AS status) FROM stored_points WHERE district IS NOT NULL
UNION ALL SELECT * FROM stored_points WHERE (SELECT count(district) FROM stored_points) = 0"""

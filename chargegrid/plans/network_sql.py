"""DuckDB SQL for the network dashboard queries."""

from chargegrid.plans.demand_sql import (
    DISTRICT_PRESSURE,
    ENERGY_PER_CAPITA,
    GRID_IMPACT,
)
from chargegrid.plans.tables_sql import (
    AVAILABILITY_PCT,
    LABEL,
    POPULATION,
    count_if_sql,
    safe_divide_sql,
    normalize_status_sql,
    nan_to_null_sql,
)

_POINTS_WITH_DISTRICT = f"""
SELECT * REPLACE ({normalize_status_sql("status")} AS status, {nan_to_null_sql("power_kw")} AS power_kw)
FROM stored_points WHERE district IS NOT NULL"""

_KPI_AGGREGATES = f"""
count(DISTINCT station_id) AS stations, count(*) AS points, {count_if_sql("status = 'Disponible'")} AS available,
avg(power_kw) AS mean_power_kw"""

OPERATOR_FOOTPRINT = f"""
SELECT district, operator, count(*) AS points, count(DISTINCT station_id) AS stations,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY district) AS share_pct,
       {safe_divide_sql("count(*) * 10000", "residents")} AS points_per_10k
FROM ({_POINTS_WITH_DISTRICT}) LEFT JOIN ({POPULATION}) USING (district)
GROUP BY district, operator, residents QUALIFY operator IS NOT NULL"""

STATUS_MAPPING = f"""
SELECT source, raw_status, {normalize_status_sql("raw_status")} AS status, points
FROM (SELECT source, status AS raw_status, count(*) AS points FROM stored_points GROUP BY ALL)"""

SELECTED_POINTS = f"""
SELECT point_id, station_name, latitude, longitude, district, status, power_kw, source FROM ({_POINTS_WITH_DISTRICT})
WHERE district IN (1, 2, 5, 8, 9, 13, 16, 20) AND status IN ('Disponible', 'Occupé (en charge)')
  AND coalesce(power_kw BETWEEN 7 AND 22, true)"""

POWER_BANDS = """
SELECT point_id, district, power_kw, CASE
    WHEN power_kw > 0 AND power_kw <= 7 THEN 'Lente (≤7 kW)'
    WHEN power_kw > 7 AND power_kw <= 22 THEN 'Normale (7-22 kW)'
    WHEN power_kw > 22 AND power_kw <= 999 THEN 'Rapide (>22 kW)' END AS band
FROM stored_points WHERE NOT isnan(power_kw)"""

POWER_MAP = f"""
SELECT point_id, station_id, latitude, longitude, district, status, power_kw, band
FROM ({_POINTS_WITH_DISTRICT}) JOIN ({POWER_BANDS}) USING (point_id, district, power_kw)
WHERE status IS NOT NULL AND power_kw >= 0"""

POWER_MIX = f"""
WITH shown AS ({POWER_MAP}),
cells AS (
    SELECT district, band FROM shown
    UNION SELECT district, unnest(['Lente (≤7 kW)', 'Normale (7-22 kW)', 'Rapide (>22 kW)']) FROM shown)
SELECT cells.district, cells.band, count(point_id) AS points, count(DISTINCT station_id) AS stations,
       {count_if_sql("status = 'Disponible'")} AS available, coalesce(sum(power_kw), 0) AS total_power_kw,
       count(point_id) / sum(count(point_id)) OVER (PARTITION BY cells.district) * 100 AS share_pct,
       {safe_divide_sql("evs", "count(point_id)")} AS evs_per_point
FROM cells LEFT JOIN ({DISTRICT_PRESSURE}) USING (district)
LEFT JOIN shown ON shown.district = cells.district AND shown.band IS NOT DISTINCT FROM cells.band
GROUP BY cells.district, cells.band, evs"""

FILTER_DOMAINS = f"""
WITH placed AS ({_POINTS_WITH_DISTRICT})
SELECT 'district' AS field, row_number() OVER (ORDER BY district)::INT AS sort_no, NULL::VARCHAR AS text_value,
       district::DOUBLE AS number_value
FROM placed GROUP BY district
UNION ALL
SELECT 'status', row_number() OVER (ORDER BY status)::INT, status, NULL
FROM placed WHERE status IS NOT NULL GROUP BY status
UNION ALL SELECT 'max_power_kw', 1, NULL, max(power_kw) FROM placed"""

NETWORK_KPIS = f"SELECT {_KPI_AGGREGATES} FROM ({_POINTS_WITH_DISTRICT})"

AVAILABILITY_BY_DISTRICT = f"""
SELECT district, count(*) AS total, {count_if_sql("status = 'Disponible'")} AS available,
       {count_if_sql("status = 'Occupé (en charge)'")} AS occupied, {AVAILABILITY_PCT} AS availability_pct
FROM ({_POINTS_WITH_DISTRICT}) WHERE status IS NOT NULL AND coalesce(power_kw, 0) >= 0 GROUP BY district"""

POPULATION_RANKING = f"""
SELECT row_number() OVER (ORDER BY residents DESC NULLS LAST, district)::INT AS rank, district, {LABEL} AS label,
       residents, adults, minors, adult_pct
FROM ({POPULATION})"""

DISTRICT_DASHBOARD = f"""
SELECT * FROM (SELECT district, {LABEL} AS label, {_KPI_AGGREGATES} FROM ({_POINTS_WITH_DISTRICT}) GROUP BY district)
LEFT JOIN (SELECT district, availability_pct FROM ({AVAILABILITY_BY_DISTRICT})) USING (district)
LEFT JOIN (SELECT district, evs, pressure FROM ({DISTRICT_PRESSURE})) USING (district)
LEFT JOIN (SELECT district, residents FROM ({POPULATION})) USING (district)
LEFT JOIN (SELECT district, mwh, mwh_per_resident FROM ({ENERGY_PER_CAPITA})) USING (district)
LEFT JOIN (SELECT district, deficit, stress FROM ({GRID_IMPACT})) USING (district)"""

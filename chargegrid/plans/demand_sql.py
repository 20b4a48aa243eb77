"""DuckDB SQL for the vehicle fleet, charging pressure, projected deficit and energy queries."""

from chargegrid.plans.tables_sql import (
    ENERGY,
    FLEET,
    LABEL,
    ORDINAL,
    POPULATION,
    count_if_sql,
    safe_divide_sql,
    round_sql,
)

_STOCK = f"""
SELECT period, district, coalesce(sum(evs), 0)::BIGINT AS evs, coalesce(sum(cars), 0)::BIGINT AS cars
FROM ({FLEET}) WHERE period IS NOT NULL GROUP BY ALL"""


def build_pressure_sql(points_table: str) -> str:
    return f"""
    SELECT district, period, evs, cars,
           (SELECT count(point_id) FROM {points_table} AS listed WHERE listed.district = stock.district) AS points
    FROM ({_STOCK}) AS stock QUALIFY period = max(period) OVER ()"""


def build_projections_sql(pressure_sql: str) -> str:
    return f"""
    SELECT district, scenario, horizon::INT AS horizon, evs, floor(evs * pow(growth, horizon))::BIGINT AS projected_evs,
           points, greatest(projected_evs // 10, points) AS target_points, target_points - points AS deficit,
           coalesce({round_sql(safe_divide_sql("projected_evs", "points"), 1)}, 999) AS projected_pressure,
           deficit * 2.5e0 AS added_mwh
    FROM ({pressure_sql}), range(1, 6) AS years(horizon),
         (VALUES ('bas', 1.2e0), ('central', 1.4e0), ('haut', 1.6e0)) AS scenarios(scenario, growth)"""


def build_totals_sql(projections_sql: str) -> str:
    return f"SELECT scenario, horizon, sum(deficit)::BIGINT AS deficit_total FROM ({projections_sql}) GROUP BY ALL"


FLEET_EVOLUTION = f"SELECT *, {round_sql(safe_divide_sql('evs', 'cars') + ' * 100', 2)} AS ev_pct FROM ({_STOCK})"

DISTRICT_PRESSURE = f"""
SELECT *, {round_sql(safe_divide_sql("evs", "points"), 1)} AS pressure, {round_sql(safe_divide_sql("evs", "cars") + " * 100", 1)} AS ev_pct,
       points = 0 AND evs > 0 AS unserved
FROM ({build_pressure_sql("stored_points")})"""

PRESSURE_RANKING = f"""
SELECT row_number() OVER (ORDER BY unserved DESC, pressure DESC NULLS LAST, district)::INT AS rank,
       row_number() OVER (ORDER BY pressure NULLS LAST, unserved DESC, district)::INT AS ascending_rank,
       district, evs, points, pressure, unserved
FROM ({DISTRICT_PRESSURE})"""

PRESSURE_HISTORY = f"""
WITH dated AS (
    SELECT district, CASE WHEN regexp_matches(commissioned, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_cast(left(commissioned, 10) AS DATE) END AS opened
    FROM stored_points)
SELECT period, stock.district, evs, {count_if_sql("opened <= period")} AS points,
       {count_if_sql("dated.district IS NOT NULL AND opened IS NULL")} AS undated_points,
       {round_sql(safe_divide_sql("evs", "points"), 1)} AS pressure
FROM ({_STOCK}) AS stock LEFT JOIN dated ON dated.district = stock.district GROUP BY period, stock.district, evs"""

FLEET_GROWTH = f"""
WITH stock AS (
    SELECT district, (period - DATE '2020-01-01') / 365.25e0 AS years, CASE WHEN evs > 0 THEN ln(evs) END AS level
    FROM ({_STOCK})),
lines AS (
    SELECT district, count(level) AS periods, CASE WHEN periods > 1 THEN regr_slope(level, years) END AS slope,
           regr_intercept(level, years) AS intercept, max(years) FILTER (level IS NOT NULL) AS latest
    FROM stock GROUP BY district)
SELECT district, periods, exp(slope) AS yearly_factor, exp(intercept + slope * (latest + 3)) AS forecast_evs,
       CASE WHEN yearly_factor < 1.3 THEN 'bas' WHEN yearly_factor < 1.5 THEN 'central'
            WHEN yearly_factor >= 1.5 THEN 'haut' END AS scenario
FROM lines"""

PROJECTIONS = build_projections_sql(build_pressure_sql("stored_points"))

SCENARIO_TOTALS = build_totals_sql(PROJECTIONS)

SCENARIO_PIVOT = f"""
SELECT horizon, max(deficit_total) FILTER (scenario = 'bas') AS bas,
       max(deficit_total) FILTER (scenario = 'central') AS central,
       max(deficit_total) FILTER (scenario = 'haut') AS haut
FROM ({SCENARIO_TOTALS}) GROUP BY horizon"""

STRESS_SUMMARY = f"""
SELECT scenario, horizon, sum(deficit)::BIGINT AS deficit_total, {count_if_sql("projected_pressure < 15")} AS green,
       {count_if_sql("projected_pressure >= 15 AND projected_pressure < 35")} AS amber,
       {count_if_sql("projected_pressure >= 35")} AS red
FROM ({PROJECTIONS}) GROUP BY ALL"""

_PLANNING_SLICE = (
    f"SELECT * FROM ({PROJECTIONS}) WHERE scenario = 'central' AND horizon = 3"
)

TOP_PRIORITY_DISTRICTS = f"""
SELECT row_number() OVER (ORDER BY projected_pressure DESC, district)::INT AS rank, district, {LABEL} AS label,
       projected_pressure, projected_evs, deficit
FROM ({_PLANNING_SLICE}) ORDER BY rank LIMIT 5"""

ENERGY_BY_DISTRICT = f"""
SELECT district, coalesce(sum(mwh), 0) AS mwh, coalesce(sum(sites), 0)::BIGINT AS sites
FROM ({ENERGY}) WHERE district IS NOT NULL GROUP BY district"""

_DISTRICT_METRICS_JOINS = f"LEFT JOIN ({POPULATION}) USING (district) LEFT JOIN ({DISTRICT_PRESSURE}) USING (district)"

ENERGY_CONTEXT = f"""
SELECT district, iris_code, sector, mwh, sites, residents, adults,
       round({safe_divide_sql("mwh", "residents")}, 2) AS mwh_per_resident,
       round({safe_divide_sql("sites * 1000", "residents")}, 1) AS sites_per_1000, points, evs, pressure
FROM ({ENERGY}) {_DISTRICT_METRICS_JOINS}"""

ENERGY_PER_CAPITA = f"""
SELECT district, mwh, sites, residents, points, pressure, {round_sql(safe_divide_sql("mwh", "residents"), 2)} AS mwh_per_resident,
       row_number() OVER (ORDER BY mwh, district)::INT AS total_rank,
       row_number() OVER (ORDER BY mwh_per_resident NULLS LAST, district)::INT AS per_resident_rank
FROM ({ENERGY_BY_DISTRICT}) {_DISTRICT_METRICS_JOINS}"""

GRID_IMPACT = f"""
SELECT district, projected_pressure,
       CASE WHEN projected_pressure < 15 THEN 'VERT' WHEN projected_pressure < 35 THEN 'AMBRE'
            ELSE 'ROUGE' END AS stress,
       deficit, added_mwh, mwh, CASE WHEN mwh > 0 THEN added_mwh / mwh * 100 END AS added_pct
FROM ({_PLANNING_SLICE}) LEFT JOIN ({ENERGY_BY_DISTRICT}) USING (district)"""

TOP_ENERGY_DISTRICTS = f"""
SELECT row_number() OVER (ORDER BY added_mwh DESC, district)::INT AS rank, district, {ORDINAL} AS label,
       added_mwh, added_pct, stress
FROM ({GRID_IMPACT}) ORDER BY rank LIMIT 10"""

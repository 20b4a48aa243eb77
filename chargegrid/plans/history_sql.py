"""DuckDB SQL for the queries on the history of status reports."""

from chargegrid.plans.demand_sql import DISTRICT_PRESSURE, PROJECTIONS
from chargegrid.plans.tables_sql import (
    AVAILABILITY_PCT,
    NEWEST_FIRST,
    NORMALIZED_REPORTS,
    REPORTS,
    count_if_sql,
    safe_divide_sql,
    normalize_status_sql,
    round_sql,
)

LATEST_STATUS = f"""
SELECT feed, point_key, status, snapshot_at FROM ({REPORTS}) WHERE point_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, point_key ORDER BY {NEWEST_FIRST}) = 1"""

STATUS_SLICES = f"""
WITH reports AS ({REPORTS}),
hours AS (
    SELECT DISTINCT floor(epoch(snapshot_at) / 3600)::BIGINT + later AS hour_no FROM reports, range(6) AS steps(later)),
runs AS (
    SELECT (hour_no % 24 + 24) % 24 AS hour_of_day, to_timestamp(hour_no * 3600) AS as_of,
           to_timestamp(3600 * (hour_no - IF(hour_of_day <= 2, hour_of_day + 1, 2))) AS slice_end
    FROM hours)
SELECT as_of, feed, point_key, status, snapshot_at
FROM reports JOIN runs
  ON snapshot_at <= slice_end AND snapshot_at + to_minutes(IF(feed = 'municipal', 2, 5)) >= slice_end"""

AVAILABILITY_HISTORY = f"""
WITH reports AS ({NORMALIZED_REPORTS}),
runs AS (
    SELECT DISTINCT to_timestamp(floor(epoch(polled_at) / 86400) * 86400 + hour_of_day * 3600) AS run_at
    FROM reports, (VALUES (5), (14)) AS hours(hour_of_day)),
seen AS (
    SELECT run_at, point_key, status FROM runs JOIN reports ON polled_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, point_key ORDER BY {NEWEST_FIRST}) = 1)
SELECT runs.run_at, district, count(*) AS points, count(point_key) AS reporting,
       {count_if_sql("seen.status = 'Disponible'")} AS available,
       {count_if_sql("seen.status = 'Occupé (en charge)'")} AS occupied, {AVAILABILITY_PCT} AS availability_pct
FROM runs JOIN stored_points ON district IS NOT NULL
LEFT JOIN seen ON seen.run_at = runs.run_at AND point_key = point_id
GROUP BY runs.run_at, district"""

REPLAYED_RUNS = f"""
WITH runs AS (
    SELECT DISTINCT to_timestamp(floor(epoch(polled_at) / 86400) * 86400 + hour_of_day * 3600) AS run_at
    FROM ({REPORTS}), (VALUES (5), (14)) AS hours(hour_of_day)),
sliced AS MATERIALIZED (
    SELECT run_at, replace(point_key, '*', '') AS point_id, {normalize_status_sql("status")} AS status, snapshot_at
    FROM ({STATUS_SLICES}) JOIN runs ON as_of = run_at),
newest AS (FROM sliced QUALIFY row_number() OVER (PARTITION BY run_at, point_id ORDER BY {NEWEST_FIRST}) = 1),
states AS (
    SELECT *, lag(after, 1, stored) OVER (PARTITION BY point_id ORDER BY run_at) AS before FROM (
        SELECT run_at, point_id, newest.run_at IS NOT NULL AS is_matched, stored,
               coalesce(last_value(status IGNORE NULLS) OVER (PARTITION BY point_id ORDER BY run_at), stored) AS after
        FROM (SELECT run_at, point_id, {normalize_status_sql("status")} AS stored FROM runs, stored_points)
        LEFT JOIN newest USING (run_at, point_id)))
SELECT runs.run_at, (SELECT count(*) FROM sliced WHERE sliced.run_at = runs.run_at) AS reports,
       {count_if_sql("is_matched")} AS matched,
       (SELECT count(DISTINCT point_id) FROM sliced ANTI JOIN stored_points USING (point_id)
        WHERE sliced.run_at = runs.run_at) AS unlisted,
       {count_if_sql("after IS DISTINCT FROM before")} AS changed, {count_if_sql("after = 'Disponible'")} AS available
FROM runs LEFT JOIN states USING (run_at) GROUP BY runs.run_at"""

_DEDUPLICATED_REPORTS = f"""
SELECT point_key, epoch_us(snapshot_at) AS micros, max(status) AS status FROM ({NORMALIZED_REPORTS})
WHERE point_key IS NOT NULL AND snapshot_at IS NOT NULL AND status IS NOT NULL GROUP BY ALL"""

STATION_SATURATION = f"""
WITH kept AS MATERIALIZED (
    SELECT station_id, reports.* FROM ({_DEDUPLICATED_REPORTS}) AS reports JOIN stored_points ON point_key = point_id),
moments AS (
    SELECT grid.station_id, grid.micros, count(*) AS points, count(kept.status) AS reporting,
           {count_if_sql("kept.status = 'Occupé (en charge)'")} > 0
           AND {count_if_sql("kept.status = 'Disponible'")} = 0 AS is_full
    FROM (SELECT DISTINCT station_id, micros, point_id FROM kept JOIN stored_points USING (station_id)) AS grid
    ASOF LEFT JOIN kept ON point_id = point_key AND grid.micros >= kept.micros GROUP BY grid.station_id, grid.micros),
spans AS (
    SELECT station_id, points, max(reporting) AS reporting, sum(lasted) AS observed, sum(lasted * is_full::INT) AS busy
    FROM (
        SELECT *, coalesce(lead(micros) OVER in_time - micros, 0) AS lasted, count_if(NOT is_full) OVER in_time AS span
        FROM moments WINDOW in_time AS (PARTITION BY station_id ORDER BY micros))
    GROUP BY station_id, points, span)
SELECT station_id, points, max(reporting) AS reporting, sum(observed) / 1e6 AS observed_s, sum(busy) / 1e6 AS full_s,
       {count_if_sql("busy > 0")} AS episodes, max(busy) / 1e6 AS longest_s
FROM spans GROUP BY station_id, points"""

EXPANSION_PLAN = f"""
WITH deficits AS (SELECT district, deficit FROM ({PROJECTIONS}) WHERE scenario = 'central' AND horizon = 3),
homes AS (
    SELECT station_id, district, sum(count(*)) OVER (PARTITION BY station_id)::BIGINT AS points
    FROM stored_points WHERE station_id IS NOT NULL GROUP BY station_id, district
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY district IS NULL, count(*) DESC, district) = 1),
stations AS MATERIALIZED (
    SELECT *, sum(micros) OVER (PARTITION BY district) AS all_micros FROM (
        SELECT district, station_id, homes.points, deficit, round(coalesce(full_s, 0) * 1e6)::HUGEINT AS micros
        FROM homes JOIN deficits USING (district) LEFT JOIN ({STATION_SATURATION}) USING (station_id))),
quotas AS (
    SELECT *, IF(micros > 0, deficit * micros // all_micros, 0) AS quota, deficit * micros - quota * all_micros AS rest
    FROM stations)
SELECT *, points + added_points AS planned_points FROM (
    SELECT district, station_id, points, micros / 1e6 AS full_s, deficit, (quota + (
        micros > 0 AND row_number() OVER (PARTITION BY district ORDER BY rest DESC, station_id)
                       <= deficit - sum(quota) OVER (PARTITION BY district))::INT)::BIGINT AS added_points
    FROM quotas
    UNION ALL SELECT district, NULL, 0, 0, deficit, deficit
    FROM deficits ANTI JOIN (FROM stations WHERE micros > 0) USING (district) WHERE deficit > 0)"""

STATUS_INTERVALS = f"""
SELECT point_key AS point_id, status, micros AS since,
       lead(micros) OVER (PARTITION BY point_key ORDER BY micros) AS until
FROM ({_DEDUPLICATED_REPORTS}) QUALIFY until IS NOT NULL"""

PEAK_LOADS = f"""
WITH rated AS (
    SELECT point_id, district, round_even(power_kw * 1000, 0)::BIGINT AS watts FROM stored_points
    WHERE district IS NOT NULL AND power_kw > 0 AND power_kw <= 999),
days AS (
    SELECT district, midnight, midnight + 86400000000 AS next_midnight
    FROM (SELECT DISTINCT district FROM rated),
         (SELECT DISTINCT floor(epoch(polled_at) / 86400)::BIGINT * 86400000000 AS midnight FROM ({REPORTS}))),
pieces AS MATERIALIZED (
    SELECT district, midnight, watts, greatest(since, midnight) AS since, least(until, next_midnight) AS until
    FROM ({STATUS_INTERVALS}) JOIN rated USING (point_id) JOIN days USING (district)
    WHERE status = 'Occupé (en charge)' AND since < next_midnight AND until > midnight),
loads AS (
    SELECT moments.*, coalesce(sum(watts), 0)::BIGINT AS peak_w, count(watts) AS peak_points
    FROM (SELECT district, midnight, midnight AS moment FROM days
          UNION SELECT district, midnight, since FROM pieces) AS moments
    LEFT JOIN pieces
      ON pieces.district = moments.district AND pieces.midnight = moments.midnight
     AND since <= moment AND moment < until
    GROUP BY ALL)
SELECT district, make_timestamp(midnight)::DATE AS day, peak_w, make_timestamptz(moment) AS peak_at, peak_points,
       coalesce(energy, 0) / 3.6e15 AS rated_mwh
FROM loads LEFT JOIN (
    SELECT district, midnight, sum(watts * (until - since)) AS energy FROM pieces GROUP BY ALL
) USING (district, midnight)
QUALIFY row_number() OVER (PARTITION BY district, midnight ORDER BY peak_w DESC, moment) = 1"""

STATUS_DURATIONS = f"""
WITH kept AS ({_DEDUPLICATED_REPORTS}),
spells AS (
    SELECT *, lead(micros) OVER in_time - micros AS lasted, status <> lag(status) OVER in_time AS changed
    FROM kept WINDOW in_time AS (PARTITION BY point_key ORDER BY micros))
SELECT point_key, count(*) AS reports, {count_if_sql("changed")} AS changes,
       coalesce(sum(lasted) FILTER (status = 'Disponible'), 0) / 1e6 AS available_s,
       coalesce(sum(lasted) FILTER (status = 'Occupé (en charge)'), 0) / 1e6 AS occupied_s,
       coalesce(sum(lasted) FILTER (status NOT IN ('Disponible', 'Occupé (en charge)')), 0) / 1e6 AS other_s
FROM spells GROUP BY point_key"""

DISTRICT_UTILISATION = f"""
SELECT district, count(*) AS reporting_points, sum(available_s) / 3600 AS available_hours,
       sum(occupied_s) / 3600 AS occupied_hours,
       {round_sql(safe_divide_sql("occupied_hours", "available_hours + occupied_hours") + " * 100", 1)} AS utilisation_pct,
       pressure
FROM ({STATUS_DURATIONS}) JOIN stored_points ON point_key = point_id LEFT JOIN ({DISTRICT_PRESSURE}) USING (district)
WHERE district IS NOT NULL GROUP BY district, pressure"""

# Exact distinct counts, used as the reference for the sketch-based estimates.
EXACT_REPORTING_POINTS = f"""
WITH dated AS (
    SELECT feed, point_key, timezone('UTC', snapshot_at)::DATE AS report_date FROM ({REPORTS})
    WHERE point_key IS NOT NULL AND snapshot_at IS NOT NULL),
days AS (
    SELECT feed, report_date, count(*) AS reports, count(DISTINCT point_key) AS points_that_day FROM dated GROUP BY ALL)
SELECT *, (
    SELECT count(DISTINCT point_key) FROM dated WHERE dated.feed = days.feed AND dated.report_date <= days.report_date
) AS points_to_date
FROM days"""

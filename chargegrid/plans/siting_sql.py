"""Brute-force DuckDB SQL equivalents of the coverage and site selection queries."""

from chargegrid.plans.clustering_sql import CHAMPION_HISTORY, build_dbscan_sql
from chargegrid.plans.demand_sql import DISTRICT_PRESSURE
from chargegrid.plans.history_sql import STATUS_INTERVALS
from chargegrid.plans.tables_sql import (
    HAS_VALID_COORDINATES,
    LABEL,
    OUTLINES,
    count_if_sql,
    safe_divide_sql,
    haversine_sql,
    round_sql,
    nan_to_null_sql,
)

_EDGES = f"""
SELECT feature_no, district, polygon_no, ring_no, ring[vertex][1] AS x1, ring[vertex][2] AS y1,
       ring[vertex + 1][1] AS x2, ring[vertex + 1][2] AS y2
FROM (SELECT *, unnest(range(1, len(ring))) AS vertex FROM (
    SELECT feature_no, district, polygon_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM (
        SELECT feature_no, district, unnest(shape) AS rings, generate_subscripts(shape, 1) AS polygon_no
        FROM ({OUTLINES}))))"""

_BOUNDING_BOXES = f"""
SELECT feature_no, polygon_no, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
FROM ({_EDGES}) GROUP BY ALL"""


def _point_in_polygon_sql(locations_sql: str) -> str:
    """Build a query for the rows of ``locations_sql`` that lie inside an outline, using winding numbers."""
    return f"""
    WITH sides AS (
        SELECT places, feature_no, district, polygon_no, ring_no,
               (x2 - x1) * (latitude - y1) - (longitude - x1) * (y2 - y1) AS side,
               side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                        AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2) AS on_edge,
               (y1 <= latitude AND y2 > latitude AND side > 0)::INT
               - (y1 > latitude AND y2 <= latitude AND side < 0)::INT AS turns
        FROM ({locations_sql}) AS places
        JOIN ({_BOUNDING_BOXES}) ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
        JOIN ({_EDGES}) USING (feature_no, polygon_no)),
    rings AS (
        SELECT places, feature_no, district, polygon_no,
               NOT bool_or(on_edge) AND (sum(turns) % 2 <> 0) = (ring_no = 1) AS fits
        FROM sides GROUP BY places, feature_no, district, polygon_no, ring_no),
    hits AS (
        SELECT places, feature_no, district FROM rings
        GROUP BY places, feature_no, district, polygon_no HAVING bool_and(fits))
    SELECT places.*, district, feature_no FROM hits
    QUALIFY row_number() OVER (PARTITION BY places ORDER BY feature_no) = 1"""


LATTICE_NODES = _point_in_polygon_sql(f"""
SELECT DISTINCT row_no::INT AS row_no, col_no::INT AS col_no,
       48.815e0 + 0.003e0 * row_no AS latitude, 2.22e0 + 0.003e0 * col_no AS longitude
FROM ({_BOUNDING_BOXES}),
     generate_series(floor((south - 48.815) / 0.003)::BIGINT, ceil((north - 48.815) / 0.003)::BIGINT) AS r(row_no),
     generate_series(floor((west - 2.22) / 0.003)::BIGINT, ceil((east - 2.22) / 0.003)::BIGINT) AS c(col_no)
WHERE {HAS_VALID_COORDINATES}""")

LOCATED_POINTS = f"""
SELECT point_id, known.district, feature_no, found.district AS outline_district, CASE
    WHEN {HAS_VALID_COORDINATES} IS NOT TRUE THEN 'unlocated' WHEN feature_no IS NULL THEN 'outside'
    WHEN known.district = found.district THEN 'agrees' ELSE 'differs' END AS verdict
FROM stored_points AS known
LEFT JOIN ({_point_in_polygon_sql(f"SELECT DISTINCT latitude, longitude FROM stored_points WHERE {HAS_VALID_COORDINATES}")}) AS found
USING (latitude, longitude)"""

_POINTS_WITH_LOCATION = f"SELECT * FROM stored_points WHERE district IS NOT NULL AND {HAS_VALID_COORDINATES}"

NEAREST_DISTANCES = f"""
SELECT row_no, col_no, latitude, longitude, district,
       round_even((SELECT min({haversine_sql("nodes", "spots")}) FROM ({_POINTS_WITH_LOCATION}) AS spots), 0) AS distance_m
FROM ({LATTICE_NODES}) AS nodes"""

COVERAGE_GAPS = (
    f"SELECT * FROM ({NEAREST_DISTANCES}) WHERE distance_m > 300 AND distance_m < 500"
)

COVERAGE_BY_DISTRICT = f"""
SELECT district, count(*) AS nodes, {count_if_sql("distance_m <= 300")} AS covered,
       {count_if_sql("distance_m > 300 AND distance_m < 500")} AS gaps,
       {count_if_sql("distance_m IS NULL OR distance_m >= 500")} AS remote, covered / nodes * 100 AS covered_pct
FROM ({NEAREST_DISTANCES}) GROUP BY district"""


def _priority_sql(weight: str) -> str:
    return round_sql(f"(1 - {weight}) * coverage_score + {weight} * pressure_score", 3)


_ORDER_BY_PRIORITY = "ORDER BY priority DESC NULLS LAST, row_no, col_no"

SCORED_SITES = f"""
SELECT *, {_priority_sql("0.9e0")} AS priority FROM (
    SELECT gaps.*, pressure, evs, points, {round_sql("distance_m / max(distance_m) OVER ()", 3)} AS coverage_score,
           IF(unserved, 1, {round_sql(safe_divide_sql("pressure", "max(pressure) OVER ()"), 3)}) AS pressure_score
    FROM ({COVERAGE_GAPS}) AS gaps LEFT JOIN ({DISTRICT_PRESSURE}) USING (district))"""

RECOMMENDED_SITES = f"""
SELECT row_number() OVER ({_ORDER_BY_PRIORITY})::INT AS rank, {LABEL} AS label, *
FROM ({SCORED_SITES}) ORDER BY rank LIMIT 100"""

CANDIDATES_BY_DISTRICT = f"""
SELECT row_number() OVER (ORDER BY count(priority), district)::INT AS rank, district, {LABEL} AS label,
       count(priority) AS zones, avg(priority) AS mean_priority, max(distance_m) AS max_distance_m
FROM ({SCORED_SITES}) GROUP BY district"""

WEIGHT_SWEEP = f"""
SELECT weight_pct::INT AS weight_pct, row_number() OVER (PARTITION BY weight_pct {_ORDER_BY_PRIORITY})::INT AS rank,
       row_no, col_no, district, distance_m, priority
FROM (
    SELECT * REPLACE ({_priority_sql("(weight_pct / 100)")} AS priority)
    FROM ({SCORED_SITES}), range(0, 101, 5) AS weights(weight_pct))
QUALIFY rank <= 10"""

SITING_OVERVIEW = f"""
WITH production AS (
    SELECT max(version) AS model_version, coalesce(max(eps_m), 300) AS eps, round_even(eps, 0) AS radius_m FROM (
        SELECT * FROM model_runs WHERE model = 'coverage_main'
        ORDER BY {nan_to_null_sql("silhouette")} DESC NULLS LAST, version LIMIT 1)
    WHERE eps_m > 0 AND isfinite(eps_m)),
gaps AS (
    SELECT district, count(*) AS found FROM ({NEAREST_DISTANCES})
    WHERE distance_m > (SELECT radius_m FROM production) AND distance_m < 500 GROUP BY district)
SELECT model_version, radius_m, clusters, noise_points,
       (SELECT coalesce(sum(found), 0)::BIGINT FROM gaps) AS candidates,
       (SELECT district FROM gaps ORDER BY found DESC, district LIMIT 1) AS top_district
FROM production, (
    SELECT count(DISTINCT nullif(cluster_no, -1)) AS clusters, {count_if_sql("cluster_no = -1")} AS noise_points
    FROM ({build_dbscan_sql(f"({_POINTS_WITH_LOCATION})", "(SELECT eps FROM production)", 2)}))"""

RANKS_BY_PROMOTION = f"""
WITH promoted AS (
    SELECT version, IF(eps_m > 0 AND isfinite(eps_m), round_even(eps_m, 0), 300) AS radius_m
    FROM model_runs SEMI JOIN (FROM ({CHAMPION_HISTORY}) WHERE promoted) USING (model, version)
    WHERE model = 'coverage_main'),
turns AS (
    SELECT version AS model_version, radius_m, row_number() OVER (ORDER BY version) AS turn,
           turn = count(*) OVER () AS in_production
    FROM (FROM promoted UNION ALL SELECT NULL, 300 WHERE NOT EXISTS (FROM promoted))),
nodes AS MATERIALIZED ({NEAREST_DISTANCES}),
ranked AS (
    SELECT turn, row_no, col_no, priority, row_number() OVER (PARTITION BY turn {_ORDER_BY_PRIORITY}) AS rank FROM (
        SELECT *, {_priority_sql("0.9e0")} AS priority FROM (
            SELECT turn, row_no, col_no, {round_sql("distance_m / max(distance_m) OVER run", 3)} AS coverage_score,
                   IF(unserved, 1, {round_sql(safe_divide_sql("pressure", "max(pressure) OVER run"), 3)}) AS pressure_score
            FROM turns JOIN nodes ON distance_m > radius_m AND distance_m < 500
            LEFT JOIN ({DISTRICT_PRESSURE}) USING (district) WINDOW run AS (PARTITION BY turn))))
SELECT model_version, in_production, radius_m, row_no, col_no, district, distance_m, priority, rank, previous_rank
FROM ranked FULL JOIN (SELECT turn + 1 AS turn, row_no, col_no, rank AS previous_rank FROM ranked)
USING (turn, row_no, col_no) JOIN turns USING (turn) JOIN nodes USING (row_no, col_no)"""

CLOSURE_IMPACT = f"""
WITH spots AS MATERIALIZED ({_POINTS_WITH_LOCATION}),
nodes AS MATERIALIZED ({LATTICE_NODES}),
covers AS (
    SELECT DISTINCT station_id, nodes.* FROM nodes JOIN spots ON round_even({haversine_sql("nodes", "spots")}, 0) <= 300),
left_with AS (
    SELECT station_id, round_even((
        SELECT min({haversine_sql("covers", "spots")}) FROM spots WHERE spots.station_id IS DISTINCT FROM covers.station_id
    ), 0) AS distance_m FROM covers)
SELECT station_id, points, count(left_with.station_id) AS covered_nodes,
       count(left_with.station_id) FILTER (coalesce(distance_m > 300, true)) AS lost_nodes,
       max(distance_m) FILTER (distance_m > 300) AS worst_distance_m
FROM (SELECT station_id, count(*) AS points FROM spots WHERE station_id IS NOT NULL GROUP BY station_id)
LEFT JOIN left_with USING (station_id) GROUP BY station_id, points"""

FREE_POINT_TIMES = f"""
WITH reach AS MATERIALIZED (
    SELECT row_no, col_no, nodes.district, point_id
    FROM ({LATTICE_NODES}) AS nodes JOIN (FROM stored_points WHERE district IS NOT NULL AND {HAS_VALID_COORDINATES}) AS spots
      ON spots.latitude BETWEEN nodes.latitude - 0.003 AND nodes.latitude + 0.003
    WHERE round_even({haversine_sql("nodes", "spots")}, 0) <= 300),
held AS MATERIALIZED (FROM reach JOIN ({STATUS_INTERVALS}) USING (point_id)),
pieces AS (
    SELECT row_no, col_no, moment, lead(moment) OVER in_time - moment AS lasted,
           max(max(until)) OVER in_time > moment AS is_observed,
           coalesce(max(max(until) FILTER (status = 'Disponible')) OVER in_time > moment, false) AS is_free
    FROM (SELECT *, unnest([since, until]) AS moment FROM held) GROUP BY row_no, col_no, moment
    WINDOW in_time AS (PARTITION BY row_no, col_no ORDER BY moment)),
spans AS (
    SELECT row_no, col_no, sum(lasted) FILTER (is_observed) AS observed, sum(lasted) FILTER (is_free) AS free,
           sum(lasted) FILTER (is_observed AND NOT is_free) AS waited
    FROM (SELECT *, count_if(is_free OR NOT is_observed) OVER (PARTITION BY row_no, col_no ORDER BY moment) AS span
          FROM pieces)
    GROUP BY row_no, col_no, span)
SELECT row_no, col_no, district, points, coalesce(sum(observed), 0) / 1e6 AS observed_s,
       coalesce(sum(free), 0) / 1e6 AS free_s, coalesce(max(waited), 0) / 1e6 AS longest_wait_s,
       {safe_divide_sql("free_s", "observed_s")} * 100 AS free_pct
FROM (SELECT row_no, col_no, district, count(*) AS points FROM reach GROUP BY ALL)
LEFT JOIN spans USING (row_no, col_no) GROUP BY row_no, col_no, district, points"""

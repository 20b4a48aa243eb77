"""DuckDB reference SQL for the clustering queries, using the textbook definitions with brute-force pairwise distances."""

from chargegrid.plans.ingest_sql import INVENTORY
from chargegrid.plans.tables_sql import (
    HAS_VALID_COORDINATES,
    count_if_sql,
    haversine_sql,
    nan_to_null_sql,
)


def build_dbscan_sql(points_table: str, eps_m: float | str, min_samples: int) -> str:
    """Build a query that returns the rows with valid coordinates, labelled with DBSCAN ``cluster_no`` and ``role``."""
    return f"""
    WITH RECURSIVE used AS (
        SELECT *, row_number() OVER (ORDER BY point_id NULLS LAST) AS turn FROM {points_table} WHERE {HAS_VALID_COORDINATES}),
    spots AS (SELECT latitude, longitude, min(turn) AS spot, count(*) AS held FROM used GROUP BY ALL),
    near AS MATERIALIZED (
        SELECT one.spot, two.spot AS other, two.held
        FROM spots AS one JOIN spots AS two ON {haversine_sql("one", "two")} <= {eps_m}),
    cores AS (SELECT spot FROM near GROUP BY spot HAVING sum(held) >= {min_samples}),
    reached(spot, seed) AS (
        SELECT spot, spot FROM cores
        UNION SELECT other, seed FROM reached JOIN cores USING (spot) JOIN near USING (spot)),
    numbered AS (SELECT spot, dense_rank() OVER (ORDER BY min(seed)) - 1 AS cluster_no FROM reached GROUP BY spot)
    SELECT used.*, coalesce(cluster_no, -1) AS cluster_no,
           CASE WHEN spot IN (FROM cores) THEN 'core' WHEN cluster_no IS NULL THEN 'noise' ELSE 'border' END AS role
    FROM used JOIN spots USING (latitude, longitude) LEFT JOIN numbered USING (spot)"""


# Silhouette score of each non-noise point. Expects a table or CTE named "labelled".
_POINT_SCORES = f"""
SELECT point_id, cluster_no, CASE WHEN a IS NULL AND b IS NOT NULL THEN 0 ELSE (b - a) / greatest(a, b) END AS score
FROM (
    SELECT point_id, cluster_no, min(mean) FILTER (towards = cluster_no) AS a,
           min(mean) FILTER (towards <> cluster_no) AS b
    FROM (
        SELECT one.point_id, one.cluster_no, two.cluster_no AS towards,
               avg({haversine_sql("one", "two")}) FILTER (one.turn <> two.turn) AS mean
        FROM labelled AS one JOIN labelled AS two ON one.cluster_no >= 0 AND two.cluster_no >= 0 GROUP BY ALL)
    GROUP BY ALL)"""


def build_evaluation_sql(points_table: str, eps_m: float, min_samples: int) -> str:
    """Build a single-row subquery with the counts and silhouette score of a model fitted on ``points_table``."""
    return f"""(
    WITH labelled AS MATERIALIZED ({build_dbscan_sql(points_table, eps_m, min_samples)})
    SELECT {eps_m}::DOUBLE AS eps_m, {min_samples} AS min_samples, count(*) AS points,
           count(DISTINCT nullif(cluster_no, -1)) AS clusters, {count_if_sql("cluster_no = -1")} AS noise_points,
           (SELECT avg(score) FROM ({_POINT_SCORES}) HAVING count(DISTINCT cluster_no) < count(*)) AS silhouette
    FROM labelled)"""


_MAIN_CLUSTERING = build_dbscan_sql("stored_points", 300, 2)

MAIN_LABELS = f"SELECT point_id, cluster_no FROM ({_MAIN_CLUSTERING})"

COARSE_LABELS = f"SELECT point_id, cluster_no, role FROM ({build_dbscan_sql('stored_points', 955.65, 5)})"

ROLE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT {min_samples} AS min_samples, count(*) AS points, count(DISTINCT nullif(cluster_no, -1)) AS clusters,
           {count_if_sql("role = 'core'")} AS core_points, {count_if_sql("role = 'border'")} AS border_points,
           {count_if_sql("role = 'noise'")} AS noise_points
    FROM ({build_dbscan_sql("(FROM stored_points WHERE district IS NOT NULL)", 300, min_samples)})"""
    for min_samples in (2, 3, 4, 5)
)

CLUSTER_SILHOUETTES = f"""
WITH labelled AS MATERIALIZED ({_MAIN_CLUSTERING})
SELECT min(point_id) AS first_point_id, count(*) AS points, avg(score) AS silhouette,
       sum(sum(score)) OVER () / sum(count(*)) OVER () AS overall_silhouette
FROM ({_POINT_SCORES}) GROUP BY cluster_no"""

CLUSTER_PROFILES = f"""
SELECT min(point_id) AS first_point_id, count(*) AS points, count(DISTINCT station_id) AS stations,
       {count_if_sql("status IN ('Disponible', 'libre')")} AS available,
       coalesce(sum({nan_to_null_sql("power_kw")}), 0) AS total_power_kw,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       first(district ORDER BY votes DESC, district) AS main_district
FROM (SELECT *, count(district) OVER (PARTITION BY cluster_no, district) AS votes FROM ({_MAIN_CLUSTERING}))
WHERE cluster_no >= 0 GROUP BY cluster_no"""

ASSIGNED_POINTS = f"""
WITH fresh AS MATERIALIZED (
    SELECT * FROM ({INVENTORY}) ANTI JOIN stored_points USING (point_id) WHERE point_id IS NOT NULL AND {HAS_VALID_COORDINATES})
SELECT fresh.point_id, coalesce(min(cluster_no), -1) AS cluster_no, count(cluster_no) AS neighbours,
       count(DISTINCT cluster_no) AS clusters_touched
FROM fresh LEFT JOIN ({_MAIN_CLUSTERING}) AS known ON cluster_no >= 0 AND {haversine_sql("fresh", "known")} <= 300
GROUP BY fresh.point_id"""

_ZONES_TEMPLATE = "SELECT *, min(point_id) OVER (PARTITION BY cluster_no) AS zone FROM ({}) WHERE cluster_no >= 0"

ZONE_CHANGES = f"""
WITH RECURSIVE one AS MATERIALIZED ({_ZONES_TEMPLATE.format(_MAIN_CLUSTERING)}),
two AS MATERIALIZED ({_ZONES_TEMPLATE.format(build_dbscan_sql(f"(FROM ({INVENTORY}) WHERE point_id IS NOT NULL)", 300, 2))}),
pairs AS (
    SELECT 'b' || one.zone AS a, 'a' || two.zone AS b, count(*) AS shared
    FROM one JOIN two USING (point_id) WHERE {haversine_sql("one", "two")} <= 300 GROUP BY ALL),
links AS MATERIALIZED (SELECT a AS node, b AS partner, shared FROM pairs UNION ALL SELECT b, a, shared FROM pairs),
zones AS MATERIALIZED (
    SELECT side, zone, side[1] || zone AS node, count(*) AS points
    FROM (SELECT 'before' AS side, zone FROM one UNION ALL SELECT 'after', zone FROM two) GROUP BY ALL),
reach(node, other) AS (
    SELECT node, node FROM zones UNION SELECT reach.node, partner FROM reach JOIN links ON other = links.node),
sizes AS (SELECT node, count_if(other[1] = 'b') AS old, count_if(other[1] = 'a') AS new FROM reach GROUP BY node)
SELECT side, zone AS first_point_id, points, coalesce(sum(shared), 0)::BIGINT AS shared_points,
       count(partner) AS partners, first(partner[2:] ORDER BY shared DESC, partner) AS main_partner,
       CASE WHEN new = 0 THEN 'vanished' WHEN old = 0 THEN 'appeared' WHEN old + new = 2 THEN 'kept'
            WHEN new = 1 THEN 'merged' WHEN old = 1 THEN 'split' ELSE 'regrouped' END AS change
FROM zones JOIN sizes USING (node) LEFT JOIN links USING (node) GROUP BY side, zone, points, old, new"""

_TRIALS = " UNION ALL ".join(
    build_evaluation_sql("stored_points", eps_m, min_samples)
    for eps_m in (300, 955.65)
    for min_samples in (2, 3, 4, 5)
)

TUNING_RESULTS = f"""
WITH trials AS MATERIALIZED ({_TRIALS}),
winner AS (
    SELECT eps_m, min_samples, true AS best FROM trials WHERE silhouette >= (SELECT max(silhouette) - 1e-9 FROM trials)
    ORDER BY eps_m, min_samples LIMIT 1)
SELECT eps_m, min_samples, clusters, noise_points, silhouette, coalesce(best, false) AS best
FROM trials LEFT JOIN winner USING (eps_m, min_samples)"""

CHAMPION_HISTORY = f"""
SELECT *, CASE
    WHEN version = max(version) FILTER (promoted) OVER (PARTITION BY model) THEN 'production'
    WHEN version = max(version) OVER (PARTITION BY model) THEN 'challenger' END AS stage
FROM (
    SELECT *, max(silhouette) OVER earlier AS best_before,
           count(*) OVER earlier = 0
           OR (silhouette IS NOT NULL AND (best_before IS NULL OR best_before < silhouette)) AS promoted
    FROM (SELECT model, version, {nan_to_null_sql("silhouette")} AS silhouette FROM model_runs)
    WINDOW earlier AS (PARTITION BY model ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def _build_training_sql(points_table: str) -> str:
    return f"""
    WITH fitted AS MATERIALIZED (FROM {points_table}),
    fresh AS (
        SELECT 'coverage_main' AS model, * FROM {build_evaluation_sql("fitted", 300, 2)}
        UNION ALL SELECT 'coverage_coarse', * FROM {build_evaluation_sql("fitted", 955.65, 5)}),
    past AS (
        SELECT model, max(version) AS latest, max(silhouette) AS record,
               max(version) FILTER (stage = 'production') AS reigning
        FROM ({CHAMPION_HISTORY}) GROUP BY model)
    SELECT model, coalesce(latest, 0) + 1 AS version, eps_m, min_samples, points, clusters, noise_points, silhouette,
           latest IS NULL OR (silhouette IS NOT NULL AND (record IS NULL OR silhouette > record)) AS promoted,
           IF(promoted, version, reigning) AS production_version
    FROM fresh LEFT JOIN past USING (model)"""


TRAINING_ON_STORED_POINTS = _build_training_sql("stored_points")

TRAINING_ON_FRESH_POINTS = _build_training_sql(f"({INVENTORY})")

"""DuckDB reference SQL for the raw delivery queries. The CSV readers are tested against Python's CSV parser instead."""

from chargegrid.plans.tables_sql import OUTLINES

ENERGY_FILE_RECORDS = """
SELECT file_id, item ->> 'code_iris' AS iris_code, item ->> 'code_commune' AS commune_code,
       item ->> 'nom_commune' AS commune_name, item ->> 'code_grand_secteur' AS sector,
       try_cast(item ->> 'conso_totale_mwh' AS DOUBLE) AS mwh, try_cast(item ->> 'nb_sites' AS BIGINT) AS sites
FROM (
    SELECT file_id, unnest(json_extract(try_cast(body AS JSON), '$.results[*]')) AS item
    FROM landed_files WHERE feed = 'energy')
WHERE json_type(item) = 'OBJECT'"""

OUTLINE_EXTENTS = f"""
SELECT feature_no, district, polygons, holes, count(*)::INT AS vertices,
       min(vertex[2]) AS min_latitude, max(vertex[2]) AS max_latitude,
       min(vertex[1]) AS min_longitude, max(vertex[1]) AS max_longitude
FROM (
    SELECT feature_no, district, len(shape)::INT AS polygons, (len(flatten(shape)) - len(shape))::INT AS holes,
           unnest(flatten(flatten(shape))) AS vertex
    FROM ({OUTLINES}))
GROUP BY ALL"""

SELECTED_DELIVERY_FILES = """
SELECT wanted.feed, wanted.delivery_id, forced, file_id, origin, fetched_at
FROM (SELECT DISTINCT feed, delivery_id, unnest([false, true]) AS forced FROM landed_files) AS wanted
LEFT JOIN landed_files AS copies
  ON copies.feed = wanted.feed AND copies.delivery_id = wanted.delivery_id
 AND body IS NOT NULL AND (origin = 'web' OR (origin = 'cache' AND NOT forced))
QUALIFY row_number() OVER (
    PARTITION BY wanted.feed, wanted.delivery_id, forced ORDER BY origin, fetched_at DESC, file_id DESC) = 1"""

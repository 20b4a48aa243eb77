"""DuckDB reference SQL for the registry and feed data quality checks."""

from chargegrid.plans.demand_sql import DISTRICT_PRESSURE
from chargegrid.plans.ingest_sql import INVENTORY, MUNICIPAL_POINTS, NATIONAL_POINTS
from chargegrid.plans.tables_sql import (
    HAS_VALID_COORDINATES,
    REPORTS,
    district_from_address_sql,
    district_from_code_sql,
    count_if_sql,
    safe_divide_sql,
    haversine_sql,
    normalize_status_sql,
    round_sql,
)

TERRITORY_ROWS = f"""
SELECT id_pdc_itinerance AS point_id, adresse_station AS address, code_insee_commune AS commune_code,
       {district_from_address_sql("adresse_station")} IS NOT NULL AS by_address,
       coalesce(regexp_full_match(code_insee_commune, '75[0-9]{{3}}'), false) AS by_code
FROM national_registry WHERE by_address OR by_code"""

ADDRESS_CODE_AGREEMENT = f"""
SELECT *, CASE
    WHEN address_district IS NULL THEN IF(code_district IS NULL, 'neither', 'code_only')
    WHEN code_district IS NULL THEN 'address_only'
    ELSE IF(address_district = code_district, 'agree', 'differ') END AS verdict
FROM (
    SELECT id_pdc_itinerance AS point_id, {district_from_address_sql("adresse_station")} AS address_district,
           {district_from_code_sql("split_part(code_insee_commune, '.', 1)")} AS code_district
    FROM national_registry)"""


def _build_row_reconciliation_sql(
    source: str, registry_table: str, points_sql: str
) -> str:
    return f"""
    SELECT '{source}' AS source, raw_rows, raw_rows - placed AS no_district, placed - ids AS duplicates,
           ids - kept AS overridden, kept, unknown_status, no_coordinates
    FROM (SELECT count(*) AS raw_rows FROM {registry_table}),
         (SELECT count(*) AS placed, count(DISTINCT [point_id]) AS ids FROM ({points_sql})),
         (SELECT count(*) AS kept, {count_if_sql("status = 'Inconnu'")} AS unknown_status,
                 {count_if_sql("latitude IS NULL OR longitude IS NULL")} AS no_coordinates
          FROM inventory WHERE source = '{source}')"""


ROW_RECONCILIATION = f"""
WITH inventory AS ({INVENTORY})
{_build_row_reconciliation_sql("belib", "municipal_registry", MUNICIPAL_POINTS)}
UNION ALL {_build_row_reconciliation_sql("gireve", "national_registry", NATIONAL_POINTS)}"""

SOURCE_CONFLICTS = f"""
WITH kept AS (SELECT *, {HAS_VALID_COORDINATES} AS located FROM ({INVENTORY}) WHERE source = 'belib'),
lost AS (SELECT * REPLACE ({normalize_status_sql("status")} AS status), {HAS_VALID_COORDINATES} AS located FROM ({NATIONAL_POINTS}))
SELECT point_id, count(*) AS national_rows,
       coalesce(bool_or(kept.district <> lost.district), false) AS district_differs,
       coalesce(bool_or(kept.power_kw <> lost.power_kw), false) AS power_differs,
       coalesce(bool_or(nullif(kept.status, 'Inconnu') <> nullif(lost.status, 'Inconnu')), false) AS status_differs,
       round(max(CASE WHEN kept.located AND lost.located THEN {haversine_sql("kept", "lost")} END)) AS max_offset_m
FROM kept JOIN lost USING (point_id) GROUP BY point_id"""

INVENTORY_CHANGES = f"""
WITH fresh AS (SELECT * FROM ({INVENTORY}) WHERE point_id IS NOT NULL),
fates AS (
    SELECT known.district AS was, fresh.district AS becomes,
           known.point_id IS NULL AS is_new, fresh.point_id IS NULL AS is_gone
    FROM stored_points AS known FULL JOIN fresh ON known.point_id = fresh.point_id),
changes AS (
    SELECT district, {count_if_sql("was = district")} AS points_before, {count_if_sql("becomes = district")} AS points_after,
           {count_if_sql("is_new")} AS added, {count_if_sql("is_gone")} AS removed,
           {count_if_sql("NOT is_new AND was IS DISTINCT FROM district")} AS moved_in,
           {count_if_sql("NOT is_gone AND becomes IS DISTINCT FROM district")} AS moved_out
    FROM (SELECT was AS district FROM fates UNION SELECT becomes FROM fates)
    JOIN fates ON district = was OR district = becomes GROUP BY district)
SELECT changes.*, {round_sql(safe_divide_sql("evs", "points_before"), 1)} AS pressure_before,
       {round_sql(safe_divide_sql("evs", "points_after"), 1)} AS pressure_after
FROM changes LEFT JOIN ({DISTRICT_PRESSURE}) USING (district)"""

FEED_COVERAGE = f"""
WITH listed AS (
    SELECT 'municipal' AS feed, id_pdc_local AS point_key, count(*) AS registry_rows
    FROM municipal_registry GROUP BY ALL
    UNION ALL SELECT 'national', id_pdc_itinerance, count(*) FROM national_registry GROUP BY ALL),
heard AS (
    SELECT feed, point_key, count(*) AS reports, max(snapshot_at) AS last_report_at,
           max(max(polled_at)) OVER (PARTITION BY feed) AS last_poll
    FROM ({REPORTS}) GROUP BY feed, point_key)
SELECT feed, point_key, coalesce(registry_rows, 0) AS registry_rows, coalesce(reports, 0) AS reports, last_report_at,
       CASE WHEN listed.registry_rows IS NULL THEN 'unlisted' WHEN heard.reports IS NULL THEN 'silent'
            WHEN last_report_at IS NULL OR last_report_at < last_poll - INTERVAL 24 HOURS THEN 'stale'
            ELSE 'live' END AS verdict
FROM listed FULL JOIN heard USING (feed, point_key) WHERE point_key IS NOT NULL"""

FEED_LATENCY = f"""
SELECT feed, timezone('UTC', polled_at)::DATE AS poll_date, count(*) AS reports, {count_if_sql("delay IS NULL")} AS untimed,
       {count_if_sql("delay < 0")} AS ahead, {count_if_sql("delay BETWEEN 0 AND 900")} AS prompt,
       {count_if_sql("delay > 900")} AS late, {count_if_sql("delay > 86400")} AS over_a_day, max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(polled_at) - epoch_us(snapshot_at)) / 1e6 AS delay FROM ({REPORTS}))
GROUP BY feed, poll_date"""

PAGE_COMPLETENESS = """
WITH fetched AS (
    SELECT code_departement, annee, total, page_no, coalesce(len(results), 0) AS held, count(*) AS copies,
           count(*) FILTER (held > 0) OVER (PARTITION BY code_departement, annee, total, page_no) AS rivals
    FROM energy_pages GROUP BY code_departement, annee, total, page_no, results),
judged AS (
    SELECT code_departement, annee, count(*) AS pages, greatest(max(rivals), 1) AS requests,
           requests * total AS announced, sum(held) AS records, sum((copies - 1) * held) AS repeated,
           max(page_no) FILTER (held > 0) AS last_page,
           total IS NOT NULL AND (records < announced OR count(*) FILTER (held > 0) < requests * last_page) AS is_short,
           IF(total IS NULL, records > 0, requests > 1 AND last_page > 1) AS is_unclear
    FROM fetched GROUP BY code_departement, annee, total)
SELECT code_departement AS department, annee AS year, sum(pages)::BIGINT AS pages,
       coalesce(sum(announced), 0)::BIGINT AS announced, sum(records)::BIGINT AS records,
       sum(repeated)::BIGINT AS repeated_records,
       CASE WHEN bool_or(is_short) THEN 'short' WHEN bool_or(records > announced) THEN 'surplus'
            WHEN bool_or(is_unclear) OR count(announced) = 0 THEN 'unclear' ELSE 'complete' END AS verdict
FROM judged GROUP BY code_departement, annee"""

REQUEST_COMPLETENESS = f"""
WITH requests AS (
    SELECT request_id, count(*) AS fetches, {count_if_sql("results IS NULL")} AS failed_fetches, max(total) AS announced,
           count(DISTINCT total) > 1 AS total_changed
    FROM energy_request_pages GROUP BY request_id),
items AS (
    SELECT request_id, min(page_no) AS page_no, count(*) - 1 AS repeats
    FROM (SELECT request_id, page_no, unnest(results) AS item FROM energy_request_pages)
    WHERE item IS NOT NULL GROUP BY request_id, item),
lacking AS (
    SELECT request_id, count(*) AS pages, min(page_no) AS first_page
    FROM (SELECT request_id, announced, unnest(range(1, (announced + 992) // 993 + 1)) AS page_no FROM requests)
    LEFT JOIN (SELECT request_id, page_no, count(*) AS held FROM items GROUP BY ALL) USING (request_id, page_no)
    WHERE coalesce(held, 0) < least(993, announced - 993 * (page_no - 1)) GROUP BY request_id)
SELECT requests.*, coalesce(held, 0) AS records, coalesce(repeats, 0)::BIGINT AS repeated_records,
       coalesce(pages, 0) AS lacking_pages, IF(records >= announced, NULL, coalesce(first_page, 1)) AS resume_at_page,
       coalesce(['short', 'complete', 'surplus'][2 + sign(records - announced)], 'unclear') AS verdict
FROM requests LEFT JOIN lacking USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS held, sum(repeats) AS repeats FROM items GROUP BY ALL) USING (request_id)"""

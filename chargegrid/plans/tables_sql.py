"""DuckDB SQL for the cleaned tables and for expressions shared across queries."""

HAS_VALID_COORDINATES = (
    "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
)
NEWEST_FIRST = "snapshot_at DESC NULLS LAST, status DESC NULLS LAST"
ORDINAL = "(district || CASE district WHEN 1 THEN 'er' ELSE 'e' END)"
LABEL = f"({ORDINAL} || ' arr.')"
RUN_AT = "TIMESTAMPTZ '2026-03-09 05:00:00+00'"


def round_sql(value: str, digits: int) -> str:
    return f"(round_even(({value}) * 1e{digits}, 0) / 1e{digits})"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def nan_to_null_sql(value: str) -> str:
    return f"IF(isnan({value}), NULL, {value})"


def count_if_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def normalize_status_sql(status: str) -> str:
    return f"""CASE {status}
        WHEN 'libre' THEN 'Disponible' WHEN 'occupe' THEN 'Occupé (en charge)' WHEN 'inconnu' THEN 'Inconnu'
        ELSE {status} END"""


def district_from_code_sql(code: str) -> str:
    return f"""CASE WHEN regexp_full_match({code}, '[0-9]{{5}}') AND {code} BETWEEN '75101' AND '75120'
        THEN right({code}, 2)::INT END"""


def district_from_address_sql(address: str) -> str:
    tokens = rf"regexp_extract_all({address}, '[\pL\pN_]+')"
    district = f"right(list_filter({tokens}, lambda word: regexp_full_match(word, '75[0-9]{{3}}'))[1], 2)::INT"
    return f"CASE WHEN {district} BETWEEN 1 AND 20 THEN {district} END"


def haversine_sql(left_alias: str, right_alias: str) -> str:
    """Build an expression for the haversine distance in metres between the rows of two table aliases."""
    return f"""(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({left_alias}.latitude - {right_alias}.latitude) / 2), 2)
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
        * pow(sin(radians({left_alias}.longitude - {right_alias}.longitude) / 2), 2)))))"""


AVAILABILITY_PCT = round_sql(
    f"{safe_divide_sql('available', 'available + occupied')} * 100", 1
)

FLEET = f"""
SELECT codgeo AS commune_code, code_zone AS zone_code, date_arrete AS period, nb_vp_rechargeables_el AS evs,
       nb_vp AS cars, {district_from_code_sql("codgeo")} AS district
FROM vehicle_fleet WHERE district IS NOT NULL"""

POPULATION = f"""
SELECT {district_from_code_sql("codgeo")} AS district, codgeo AS commune_code, pop_total AS residents,
       pop_majeurs_18plus AS adults, pop_mineurs_0_17 AS minors,
       {round_sql(safe_divide_sql("adults", "residents") + " * 100", 1)} AS adult_pct
FROM district_population WHERE district IS NOT NULL"""

ENERGY = f"""
SELECT item.code_iris AS iris_code, item.code_commune AS commune_code, item.nom_commune AS commune_name,
       item.code_grand_secteur AS sector, {nan_to_null_sql("item.conso_totale_mwh")} AS mwh, item.nb_sites AS sites,
       {district_from_code_sql("left(item.code_iris, 5)")} AS district
FROM (SELECT unnest(results) AS item FROM energy_pages WHERE code_departement = '75' AND annee = 2022)
WHERE item IS NOT NULL"""

REPORTS = """
SELECT 'municipal' AS feed, id_pdc AS point_key, statut_pdc AS status, last_updated AS snapshot_at, polled_at
FROM municipal_status
UNION ALL
SELECT 'national', id_pdc_itinerance, occupation_pdc, horodatage, polled_at FROM national_status"""

NORMALIZED_REPORTS = f"""
SELECT replace(point_key, '*', '') AS point_key, {normalize_status_sql("status")} AS status, snapshot_at, polled_at
FROM ({REPORTS})"""

OUTLINES = """
SELECT feature_no, c_ar AS district, shape
FROM (
    SELECT *, CASE geometry ->> 'type'
        WHEN 'Polygon' THEN [try_cast(geometry -> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(geometry -> 'coordinates' AS DOUBLE[][][][]) END AS shape
    FROM (SELECT *, try_cast(geojson AS JSON) AS geometry FROM district_boundaries))
WHERE len(flatten(flatten(shape))) > 0"""

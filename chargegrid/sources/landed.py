"""Parse landed deliveries stored as raw text, one file per row.

Each file has its own header, which Spark's CSV reader cannot handle, so records and fields are split with built-in
regex functions and columns are resolved by header position. Files are parsed independently, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    nullifzero,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from chargegrid.functions.columns import with_pushdown_barrier
from chargegrid.functions.parsing import parse_json_document
from chargegrid.schemas import (
    DATE,
    DOUBLE,
    ENERGY_RESULT,
    LONG,
    STRING,
    TIMESTAMP,
    make_schema,
)
from chargegrid.sources.coercion import coerce_table


@dataclass(frozen=True)
class CsvDialect:
    """A feed's CSV format. ``headers`` maps each output column to its source header names, in order of preference."""

    delimiter: str
    headers: Mapping[str, Sequence[str]]
    needed: Sequence[str]


_REGISTRY_HEADERS = {
    "point_id": ["id_pdc_itinerance"],
    "local_id": ["id_pdc_local"],
    "station_id": ["id_station_itinerance"],
    "station_name": ["nom_station"],
    "owner": ["nom_amenageur"],
    "operator": ["nom_operateur"],
    "address": ["adresse_station"],
    "commune_code": ["code_insee_commune"],
    "commissioned": ["date_mise_en_service"],
    "power_kw": ["puissance_nominale"],
}

DIALECTS = {
    "municipal_registry": CsvDialect(
        ";",
        {**_REGISTRY_HEADERS, "coordinates": ["coordonneesxy"]},
        needed=["id_station_itinerance", "adresse_station", "coordonneesxy"],
    ),
    "national_registry": CsvDialect(
        ",",
        {**_REGISTRY_HEADERS, "coordinates": ["coordonneesXY"]},
        needed=["id_station_itinerance", "adresse_station", "coordonneesXY"],
    ),
    "municipal_status": CsvDialect(
        ";",
        {
            "point_key": ["id_pdc"],
            "status": ["statut_pdc"],
            "snapshot_at": ["last_updated"],
        },
        needed=["id_pdc", "statut_pdc", "last_updated"],
    ),
    "national_status": CsvDialect(
        ",",
        {
            "point_key": ["id_pdc_itinerance"],
            "status": ["occupation_pdc", "statut_actuel"],
            "snapshot_at": ["horodatage"],
        },
        needed=["id_pdc_itinerance"],
    ),
    "fleet": CsvDialect(
        ";",
        {
            "commune_code": ["codgeo"],
            "period": ["date_arrete"],
            "evs": ["nb_vp_rechargeables_el"],
            "cars": ["nb_vp"],
        },
        needed=["codgeo", "date_arrete", "nb_vp_rechargeables_el", "nb_vp"],
    ),
}

STATUS_RECORD = make_schema(point_key=STRING, status=STRING, snapshot_at=TIMESTAMP)
FLEET_RECORD = make_schema(commune_code=STRING, period=DATE, evs=LONG, cars=LONG)
REGISTRY_RECORD = make_schema(
    point_id=STRING,
    local_id=STRING,
    station_id=STRING,
    station_name=STRING,
    owner=STRING,
    operator=STRING,
    address=STRING,
    commune_code=STRING,
    commissioned=STRING,
    coordinates=STRING,
    power_kw=DOUBLE,
)

# Maps electricity API field names to output column names.
ENERGY_COLUMN_MAPPING = {
    "code_iris": "iris_code",
    "code_commune": "commune_code",
    "nom_commune": "commune_name",
    "code_grand_secteur": "sector",
    "conso_totale_mwh": "mwh",
    "nb_sites": "sites",
}

# Matches a record up to the first unquoted LF or CRLF, skipping a leading byte-order mark. Possessive quantifiers
# keep matching linear and avoid stack overflows on long records.
_RECORD_PATTERN = r'(?!\A\x{FEFF})(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++'


def _fields(text: Column, delimiter: str) -> Column:
    """Split a record into fields without removing their quotes."""
    field_pattern = lit(f'((?:[^"{delimiter}]++|"[^"]*+"|")*+){delimiter}')
    quoted_fields = regexp_extract_all(concat(text, lit(delimiter)), field_pattern, 1)
    return when(text.contains('"'), quoted_fields).otherwise(split(text, delimiter))


def _unquote_sql(field: str) -> str:
    """Return a SQL expression that unquotes a field and converts empty values to null."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN {field} LIKE '"%"' THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field} END"""


def _case_by_feed(values: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col("feed") == feed, value) for feed, value in values.items())
    )


def _split_fields(text: Column, feeds: Sequence[str]) -> Column:
    """Split a record into fields using the delimiter of the row's feed."""
    cases = []
    for delimiter in sorted({DIALECTS[feed].delimiter for feed in feeds}):
        matching_feeds = [
            feed for feed in feeds if DIALECTS[feed].delimiter == delimiter
        ]
        cases.append(when(col("feed").isin(matching_feeds), _fields(text, delimiter)))
    return coalesce(*cases)


def _split_files(files: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return ``file_id, feed, header, records`` for each file of the given feeds; ``records`` is null if ``body`` is."""
    lines = files.filter(col("feed").isin(list(feeds))).select(
        "file_id",
        "feed",
        regexp_extract_all("body", lit(_RECORD_PATTERN), 0).alias("lines"),
    )
    return lines.withColumn("names", _split_fields(get("lines", 0), feeds)).selectExpr(
        "file_id",
        "feed",
        f"coalesce(transform(names, name -> {_unquote_sql('name')}), array()) AS header",
        "slice(lines, 2, greatest(size(lines), 1)) AS records",
    )


def read_csv_files(
    files: DataFrame,
    feeds: Sequence[str],
    schema: StructType,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return ``file_id, feed`` and the schema's columns for each record whose field count matches its file's header.

    Columns not mapped by the dialect are looked up by their own name. Missing columns, empty fields and values that
    cannot be cast become null, and records with a null in a ``required`` column are dropped.
    """

    def find_column_position(feed: str, name: str) -> Column:
        headers = DIALECTS[feed].headers.get(name, [name])
        return coalesce(
            *(nullifzero(array_position("header", header)) for header in headers)
        ).cast("int")

    positions = _case_by_feed(
        {
            feed: array([find_column_position(feed, name) for name in schema.names])
            for feed in feeds
        }
    )
    files_with_positions = _split_files(files, feeds).select(
        "file_id",
        "feed",
        "records",
        size("header").alias("width"),
        positions.alias("positions"),
    )
    # With an inner explode, the optimiser adds a non-empty filter that would split each file multiple times.
    records = files_with_positions.select(
        "file_id",
        "feed",
        "width",
        "positions",
        explode_outer("records").alias("record"),
    )
    split_records = records.withColumn(
        "fields", with_pushdown_barrier(_split_fields(col("record"), feeds))
    )
    raw_df = split_records.filter("size(fields) = width").selectExpr(
        "file_id",
        "feed",
        *(
            f"{_unquote_sql(f'get(fields, positions[{i}] - 1)')} AS `{name}`"
            for i, name in enumerate(schema.names)
        ),
    )
    return coerce_table(
        raw_df, StructType([*make_schema(file_id=LONG, feed=STRING), *schema]), required
    )


def inspect_csv_files(files: DataFrame) -> DataFrame:
    """Validate each CSV file and return its record counts, ``verdict`` and malformed records (``rejects``).

    The verdict is ``absent`` if the body is null, ``missing_column`` if a required column is missing, ``empty`` if
    there are no valid records, and ``ok`` otherwise.
    """
    feeds = list(DIALECTS)
    numbered = transform(
        "records",
        lambda text, i: struct((i + 1).alias("record_no"), text.alias("record")),
    )
    rejects = F.filter(
        numbered,
        lambda item: size(_split_fields(item["record"], feeds)) != size("header"),
    )
    required_headers = _case_by_feed(
        {feed: lit(list(dialect.needed)) for feed, dialect in DIALECTS.items()}
    )
    invalid_count = zeroifnull(array_size("rejects"))
    valid_count = zeroifnull(array_size("records")) - invalid_count
    verdict = (
        when(col("records").isNull(), "absent")
        .when(size(array_except(required_headers, "header")) > 0, "missing_column")
        .when(valid_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        _split_files(files, feeds)
        .withColumn("rejects", rejects)
        .select(
            "file_id",
            "feed",
            valid_count.cast("bigint").alias("good_records"),
            invalid_count.cast("bigint").alias("bad_records"),
            verdict.alias("verdict"),
            "rejects",
        )
    )


def read_energy_files(files: DataFrame) -> DataFrame:
    """Return one typed row per record in each readable electricity API page."""
    # Parse fields as strings so that a type mismatch nulls only that value, not the whole page.
    string_schema = make_schema(**dict.fromkeys(ENERGY_RESULT.names, STRING))
    page = parse_json_document(
        "body", make_schema(results=ArrayType(string_schema)).simpleString()
    )
    results = files.filter(col("feed") == "energy").select(
        "file_id", inline(array_compact(page["results"]))
    )
    return coerce_table(
        results, StructType([*make_schema(file_id=LONG), *ENERGY_RESULT])
    ).withColumnsRenamed(ENERGY_COLUMN_MAPPING)


def inspect_energy_files(files: DataFrame) -> DataFrame:
    """Return ``file_id, verdict`` per electricity API page: ``ok`` if it has a results array, else ``unreadable``."""
    page = parse_json_document("body", "struct<results: array<string>>")
    verdict = when(page["results"].isNull(), "unreadable").otherwise("ok")
    return files.filter(col("feed") == "energy").select(
        "file_id", verdict.alias("verdict")
    )


def select_delivery_copies(
    files: DataFrame, modes: Sequence[bool] = (False, True)
) -> DataFrame:
    """Select which copy of each delivery to load, for each ``forced`` value in ``modes``.

    Only copies with a non-null body are considered. Use the latest cached copy, or the latest download if there is
    no cached copy or a refresh is forced.
    """

    def get_latest_copy(origin: str) -> Column:
        is_usable = col("body").isNotNull() & (col("origin") == origin)
        return F.max(when(is_usable, struct("fetched_at", "file_id", "origin"))).alias(
            origin
        )

    latest_copies = files.groupBy("feed", "delivery_id").agg(
        get_latest_copy("cache"), get_latest_copy("web")
    )
    return (
        latest_copies.withColumn("forced", explode(lit(list(modes))))
        .withColumn("copy", expr("IF(forced, web, coalesce(cache, web))"))
        .select(
            "feed",
            "delivery_id",
            "forced",
            "copy.file_id",
            "copy.origin",
            "copy.fetched_at",
        )
    )

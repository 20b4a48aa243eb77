"""Read input feeds by name from a folder, as Parquet or in the publisher's original format."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, transform, when, xxhash64
from pyspark.sql.types import ArrayType, StructField, StructType

from chargegrid import schemas
from chargegrid.config import ENERGY_YEAR, Territory
from chargegrid.functions.parsing import parse_as
from chargegrid.sources.coercion import coerce_table, empty_table
from chargegrid.sources.collection import read_features
from chargegrid.sources.delimited import (
    CsvLayout,
    find_layouts,
    read_single_line_csv,
    read_multiline_csv,
)
from chargegrid.sources.files import Folder, escape_glob

# The delimiter of each feed that is published as CSV.
CSV_DELIMITERS = {
    "municipal_registry": ";",
    "municipal_status": ";",
    "vehicle_fleet": ";",
    "national_registry": ",",
    "national_status": ",",
    "district_population": ",",
}

# The file extension to try for each feed when there is no Parquet copy.
_FALLBACK_EXTENSIONS = {
    **dict.fromkeys(CSV_DELIMITERS, "csv"),
    "energy_pages": "json",
    "district_boundaries": "geojson",
    "landed_files": "raw",
}


class MissingInput(LookupError):
    """Raised when a required feed or table is missing or empty."""


class FeedReader(Protocol):
    """Interface for reading feeds by name with their declared schemas."""

    def read(self, name: str, optional: bool = False) -> DataFrame: ...


class FeedLocation(NamedTuple):
    """The file or folder that holds a feed."""

    folder: Folder
    name: str

    @property
    def path(self) -> str:
        return self.folder.path(self.name)

    @property
    def fingerprint(self) -> str:
        return self.folder.fingerprint(self.name)


class Feeds:
    """Reader for the feeds in a folder, each named ``<feed>.parquet``, ``.csv``, ``.json``, ``.geojson`` or ``.raw``.

    If a ``cache`` folder is given, a feed's cached copy is used unless it is missing or ``force`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cache: str | None = None,
        force: bool = False,
    ):
        self.spark = spark
        self._folders = [
            Folder(spark, path)
            for path in ([root] if force or not cache else [cache, root])
        ]

    def locate(self, name: str) -> FeedLocation:
        """Return the location of the feed's preferred copy."""
        for folder in self._folders:
            for extension in filter(None, ["parquet", _FALLBACK_EXTENSIONS.get(name)]):
                if folder.exists(f"{name}.{extension}"):
                    return FeedLocation(folder, f"{name}.{extension}")
        raise MissingInput(
            f"feed {name} is not in {' or '.join(folder.root for folder in self._folders)}"
        )

    def read(self, name: str, optional: bool = False) -> DataFrame:
        """Read a feed with its declared schema. If it is missing, raise, or return no rows when ``optional`` is set."""
        schema = schemas.FEEDS[name]
        try:
            path = escape_glob(self.locate(name).path)
        except MissingInput:
            if optional:
                return empty_table(self.spark, schema)
            raise
        if path.endswith(".csv"):
            return read_csv_feed(self.spark, path, name)
        if path.endswith(".json"):
            return read_json_pages(self.spark, path)
        if path.endswith(".geojson"):
            return read_feature_collection(self.spark, path)
        if path.endswith(".raw"):
            return read_raw_deliveries(self.spark, path)
        return self.spark.read.schema(schema).parquet(path)


def read_csv_feed(
    spark: SparkSession,
    path: str | list[str],
    name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder or list of files whose headers may differ, resolving columns by name.

    Each file is read once and split across tasks by size. Only registry feeds may contain quoted line breaks.
    Published status files have no poll timestamp, so the file modification time is used instead.
    """
    schema = schema or schemas.FEEDS[name]

    def read_as_strings(layout: CsvLayout) -> DataFrame:
        if name.endswith("_registry"):
            return read_multiline_csv(spark, layout, schema.names)
        raw_df = read_single_line_csv(spark, layout)
        if "polled_at" not in raw_df.columns:
            raw_df = raw_df.withColumn(
                "polled_at", col("_metadata.file_modification_time")
            )
        return (
            raw_df
            if "occupation_pdc" in raw_df.columns
            else raw_df.withColumnRenamed("statut_actuel", "occupation_pdc")
        )

    dfs = [
        coerce_table(read_as_strings(layout), schema)
        for layout in find_layouts(spark, path, CSV_DELIMITERS[name])
    ]
    return reduce(DataFrame.union, dfs) if dfs else empty_table(spark, schema)


def read_json_pages(
    spark: SparkSession,
    path: str,
    year: int = ENERGY_YEAR,
    territory: Territory = Territory(),
) -> DataFrame:
    """Read paginated electricity API responses, stored as one page per file.

    Responses do not echo the request parameters, so ``annee`` and ``code_departement`` default to ``year`` and the
    territory's department unless present as fields or partition columns. Values are read as strings and then cast, so
    a type mismatch only nulls that value. Truncated files are dropped.
    """
    schema = schemas.FEEDS["energy_pages"]
    result_schema = schemas.ENERGY_RESULT
    scalar_fields = [field for field in schema if field.name != "results"]
    string_schema = _to_string_schema(scalar_fields).add(
        "results", ArrayType(schemas.STRING)
    )

    def cast_record(record: Column) -> Column:
        fields = (
            parse_as(record[field.name], field.dataType).alias(field.name)
            for field in result_schema
        )
        return when(record.isNotNull(), struct(*fields))

    records = transform(
        "results",
        lambda text: when(
            text.startswith("{"), from_json(text, _to_string_schema(result_schema))
        ),
    )
    pages = spark.read.schema(string_schema).json(
        path, multiLine=True, mode="DROPMALFORMED"
    )
    return pages.select(
        *(
            parse_as(field.name, field.dataType).alias(field.name)
            for field in scalar_fields
        ),
        transform(records, cast_record).alias("results"),
    ).fillna({"annee": year, "code_departement": territory.department})


def _to_string_schema(fields: Iterable[StructField]) -> StructType:
    return schemas.make_schema(**{field.name: schemas.STRING for field in fields})


def read_feature_collection(
    spark: SparkSession, path: str, district_property: str = "c_ar"
) -> DataFrame:
    """Read a GeoJSON FeatureCollection file or folder as one row per feature, numbered by file name and position."""
    feature = from_json(
        "text", f"properties struct<`{district_property}`: string>, geometry string"
    )
    features = read_features(spark, path).select("feature_no", feature.alias("feature"))
    boundaries = features.select(
        "feature_no",
        col("feature.properties")[district_property].alias("c_ar"),
        col("feature.geometry").alias("geojson"),
    )
    return coerce_table(
        boundaries, schemas.FEEDS["district_boundaries"], required=["c_ar"]
    )


def read_raw_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per small file at ``feed=<feed>/origin=<cache or web>/<name>``. Copies share a file name."""
    files = spark.read.schema("value string, feed string, origin string").text(
        path, wholetext=True
    )
    return files.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        xxhash64("_metadata.file_name").alias("delivery_id"),
        "feed",
        "origin",
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )

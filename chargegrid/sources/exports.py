"""CSV exports with stable paths that any CSV reader can load without this library."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from chargegrid.functions.numeric import nan_to_null
from chargegrid.sources.feeds import MissingInput
from chargegrid.sources.files import Folder, escape_glob

# RFC 4180 CSV that preserves whitespace, line breaks and microsecond precision.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Multiline CSV files are not splittable, so keep each one small enough for a single task.
_ROWS_PER_FILE = 1_000_000
# Contains the part file count, and is empty while parts are being replaced. Readers skip underscore-prefixed files.
_PUBLISH_MARKER = "_PUBLISHED"


def write_export(df: DataFrame, path: str, schema: StructType) -> None:
    """Overwrite the export at ``path`` with the given DataFrame.

    New part files are written to a staging folder first, so a failure to compute them leaves the previous export
    intact. They are then renamed to ``part-00000.csv`` onwards, and leftover parts are truncated to their header.
    Published paths are never deleted, and unrelated files are left untouched.
    """
    columns = [
        (
            nan_to_null(field.name).alias(field.name)
            if isinstance(field.dataType, DoubleType)
            else field.name
        )
        for field in schema
    ]
    folder = Folder(df.sparkSession, path)
    staging_dir = f"_new-{uuid.uuid4().hex}"
    staging_claim = folder.claim(staging_dir)
    try:
        df.select(columns).write.options(
            maxRecordsPerFile=_ROWS_PER_FILE, **CSV_OPTIONS
        ).csv(folder.path(staging_dir))
        parts = folder.matching(staging_dir, "*.csv")
        folder.write(_PUBLISH_MARKER, "")
        for index, part in enumerate(parts):
            folder.put_in_place(f"{staging_dir}/{part}", _part_file_name(index))
        stale_index = len(parts)
        while folder.exists(_part_file_name(stale_index)):
            folder.write(_part_file_name(stale_index), ",".join(schema.names) + "\n")
            stale_index += 1
        folder.write(_PUBLISH_MARKER, f"{len(parts)}\n")
    finally:
        staging_claim.discard()


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the export at ``path`` with the given schema. Empty strings are read as null."""
    folder = Folder(spark, path)
    if not folder.exists(_PUBLISH_MARKER):
        raise MissingInput(f"nothing is published at {folder.root}")
    if not folder.size(_PUBLISH_MARKER):
        raise MissingInput(f"the last publication at {folder.root} did not finish")
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **CSV_OPTIONS
    )
    return reader.csv(escape_glob(folder.root), pathGlobFilter="part-*.csv")


def _part_file_name(index: int) -> str:
    return f"part-{index:05d}.csv"

"""Single-file snapshots at fixed paths, for readers that must never see a partial write.

Only a single file can be replaced atomically. Part files are written in parallel to a hidden staging folder,
concatenated, and renamed to the target path. On HDFS and POSIX file systems the rename is atomic, and no single process
handles all the bytes; see ``Folder.join``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chargegrid.session import run_concurrently
from chargegrid.sources.delimited import find_layouts, read_multiline_csv
from chargegrid.sources.exports import CSV_OPTIONS
from chargegrid.sources.feeds import MissingInput
from chargegrid.sources.files import Folder, escape_glob


class StagedFile:
    """A new version of the file ``name``, staged next to it. Exiting the ``with`` block deletes the staging folder."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name
        self._aside = f"_draft-{uuid.uuid4().hex}"
        self._claim = folder.claim(self._aside)

    def __enter__(self) -> StagedFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._claim.discard()

    @property
    def path(self) -> str:
        """The path of the staged file, which can be inspected before publishing."""
        return self._folder.path(f"{self._aside}/whole")

    def write_csv(self, df: DataFrame) -> None:
        """Stage the DataFrame as RFC 4180 CSV with a single header row."""
        df.write.options(**CSV_OPTIONS | {"header": False}).csv(
            self._folder.path(self._aside)
        )
        self._join(",".join(df.columns) + "\n", "")

    def write_lines(self, lines: DataFrame, header: str = "", footer: str = "") -> None:
        """Stage a single text column in partition order, between ``header`` and ``footer``."""
        lines.write.text(self._folder.path(self._aside))
        self._join(header, footer)

    def publish(self) -> None:
        self._folder.swap_in(f"{self._aside}/whole", self._name)

    def _join(self, header: str, footer: str) -> None:
        parts = sorted(
            self._folder.matching(self._aside, "part-*"),
            key=lambda part: int(part.split("-")[1]),
        )
        self._folder.write(f"{self._aside}/opening", header)
        self._folder.write(f"{self._aside}/closing", footer)
        self._folder.join(
            [f"{self._aside}/{part}" for part in ("opening", *parts, "closing")],
            f"{self._aside}/whole",
        )


def publish_snapshots(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    validate: Callable[[dict[str, str]], None] | None = None,
) -> dict[str, str]:
    """Publish each table as ``<output_dir>/<name>.csv`` and return the paths. Empty tables produce header-only files.

    All files are staged before any is published. ``validate`` then receives the staged paths by table name and may
    raise to abort. After an interruption, each path holds a complete old or new file, and a rerun finishes publishing.
    """
    folder = Folder(spark, output_dir)
    with ExitStack() as stack:
        staged_files = {
            name: stack.enter_context(StagedFile(folder, f"{name}.csv"))
            for name in tables
        }
        run_concurrently(
            spark,
            *(partial(staged_files[name].write_csv, df) for name, df in tables.items()),
        )
        if validate:
            validate(
                {name: staged_file.path for name, staged_file in staged_files.items()}
            )
        for staged_file in staged_files.values():
            staged_file.publish()
    return {name: folder.path(f"{name}.csv") for name in tables}


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot and cast it to ``schema``. Parallelism scales with file size, and empty strings become null."""
    if not Folder(spark, path).exists(""):
        raise MissingInput(f"nothing is published at {path}")
    (layout,) = find_layouts(spark, escape_glob(path), ",")
    raw_df = read_multiline_csv(spark, layout, schema.names)
    return raw_df.select([col(field.name).cast(field.dataType) for field in schema])

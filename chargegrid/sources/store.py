"""Versioned Parquet tables and their CSV exports under one root.

Every table write goes to a new numbered folder, which becomes visible only once it contains a commit marker::

    <root>/tables/points/00000007.full.1f3a9c2e.<tag>/_COMMITTED

Writes are therefore atomic, a table can be overwritten with rows read from itself, and no folder is ever renamed, which
suits object stores. Each table supports one writer at a time and is exported to ``<root>/exports/<table>``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, substring_index

from chargegrid.schemas import TABLES
from chargegrid.session import make_scratch_path
from chargegrid.sources.coercion import empty_table
from chargegrid.sources.exports import read_export, write_export
from chargegrid.sources.feeds import MissingInput
from chargegrid.sources.files import FolderOwnership, Folder, escape_glob
from chargegrid.sources.merging import MERGE_RULES

_COMMIT_MARKER = "_COMMITTED"

# A merge compacts the table once it has more than this many active commits.
COMPACT_AFTER = 32


class _Commit(NamedTuple):
    """A parsed commit folder name. A ``full`` commit overwrites the table and an ``add`` commit appends to it."""

    number: str
    kind: str
    attempt: str
    tag: str

    @property
    def folder(self) -> str:
        return ".".join(self)


class Store:
    """Storage for the tables in ``schemas.TABLES``, under ``root`` or, by default, a new shared scratch folder.

    A write may carry a ``tag``, such as a batch ID, so a restarted job can check with :meth:`holds` if it committed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or make_scratch_path(spark, "store"))
        self._claims: dict[str, FolderOwnership] = {}

    def has(self, name: str) -> bool:
        return bool(self._commits(f"tables/{name}"))

    def holds(self, name: str, tag: str) -> bool:
        """Return whether the table has a commit with this tag on disk. The latest tagged commit is always retained."""
        return any(commit.tag == tag for commit in self._commits(f"tables/{name}"))

    def load(
        self, name: str, optional: bool = False, tag: str | None = None
    ) -> DataFrame:
        """Load a table, or only the rows written with ``tag``. If ``optional``, a missing table loads as empty."""
        table_dir = f"tables/{name}"
        commits = self._commits(table_dir)
        selected_commits = (
            _get_active_commits(commits)
            if tag is None
            else [commit for commit in commits if commit.tag == tag]
        )
        if selected_commits:
            paths = [
                escape_glob(self.folder.path(f"{table_dir}/{commit.folder}"))
                for commit in selected_commits
            ]
            df = self.spark.read.schema(TABLES[name]).parquet(*paths)
            if len(paths) == 1 or name not in MERGE_RULES:
                return df
            # Folder names start with the commit number, so they sort in write order.
            write_order = substring_index("_metadata.file_path", "/", -2)
            return MERGE_RULES[name](df.withColumn("written", write_order)).select(
                df.columns
            )
        if optional:
            return empty_table(self.spark, TABLES[name])
        raise MissingInput(f"table {name} is not in {self.folder.root}")

    def replace(
        self, name: str, df: DataFrame, tag: str = "", allow_empty: bool = False
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        Empty input usually means a failed delivery, so it leaves the table unchanged unless ``allow_empty`` is set.
        """
        return self._write_table(name, df, "full", tag, allow_empty)

    def append(self, name: str, df: DataFrame, tag: str = "") -> int:
        """Append ``df`` to the table and return the number of rows written."""
        return self._write_table(name, df, "add", tag, allow_empty=False)

    def merge(self, name: str, df: DataFrame, tag: str) -> None:
        """Append rows, at most one per key, to be merged on read using the table's rule in ``MERGE_RULES``.

        Cost scales with the input rather than the table, apart from occasional compaction. Idempotent for each tag.
        """
        if not self.holds(name, tag):
            self.append(name, df, tag)
        if len(_get_active_commits(self._commits(f"tables/{name}"))) > COMPACT_AFTER:
            self.replace(name, self.load(name))

    def export(self, name: str, df: DataFrame) -> str:
        """Overwrite the table's CSV export with ``df`` and return the export folder."""
        write_export(df, self.export_path(name), TABLES[name])
        return self.export_path(name)

    def export_path(self, name: str) -> str:
        """Return the fixed path of the table's CSV export."""
        return self.folder.path(f"exports/{name}")

    def load_export(self, name: str) -> DataFrame:
        return read_export(self.spark, self.export_path(name), TABLES[name])

    def superseded(self, name: str) -> list[str]:
        """List superseded version folders for a retention policy, since a store instance deletes only its own writes."""
        table_dir = f"tables/{name}"
        return [
            self.folder.path(f"{table_dir}/{commit.folder}")
            for commit in _get_deletable_commits(self._commits(table_dir))
        ]

    def mark(self, step: str) -> None:
        """Mark a job step as complete."""
        self.folder.touch(f"steps/{step}")

    def marked(self, step: str) -> bool:
        return self.folder.exists(f"steps/{step}")

    def _commits(self, table_dir: str) -> list[_Commit]:
        markers = self.folder.matching(table_dir, f"*/{_COMMIT_MARKER}")
        return [
            _Commit(*marker.removesuffix(f"/{_COMMIT_MARKER}").split("."))
            for marker in markers
        ]

    def _write_table(
        self, name: str, df: DataFrame, kind: str, tag: str, allow_empty: bool
    ) -> int:
        casts = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in TABLES[name]
        ]
        typed_df = df.selectExpr(*casts)
        # Count rows during the write to detect empty input without evaluating the DataFrame twice.
        observation = Observation()

        def write(path: str) -> bool:
            typed_df.observe(observation, count("*").alias("rows")).write.parquet(path)
            return allow_empty or observation.get["rows"] > 0

        self._commit(f"tables/{name}", kind, tag, write)
        return observation.get["rows"]

    def _commit(
        self, table_dir: str, kind: str, tag: str, write: Callable[[str], bool]
    ) -> None:
        """Write a new version folder and commit it if ``write`` returns True."""
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        previous_commits = self._commits(table_dir)
        version = int(previous_commits[-1].number) + 1 if previous_commits else 1
        commit_dir = f"{table_dir}/{_Commit(f'{version:08d}', kind, uuid.uuid4().hex[:8], tag).folder}"
        ownership = self.folder.claim(commit_dir)
        try:
            should_commit = write(self.folder.path(commit_dir))
        except Exception:
            ownership.discard()
            raise
        if not should_commit:
            ownership.discard()
            return
        self.folder.touch(f"{commit_dir}/{_COMMIT_MARKER}")
        self._claims[commit_dir] = ownership
        if kind == "full":
            # Retain the version just replaced for in-flight readers.
            for commit in _get_deletable_commits(previous_commits):
                if stale := self._claims.pop(f"{table_dir}/{commit.folder}", None):
                    stale.discard()


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest full commit and all appends after it."""
    return commits[len(_get_superseded_commits(commits)) :]


def _get_superseded_commits(commits: list[_Commit]) -> list[_Commit]:
    return commits[
        : max(
            (index for index, commit in enumerate(commits) if commit.kind == "full"),
            default=0,
        )
    ]


def _get_deletable_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return superseded commits, except the latest tagged commit, which stops a restarted job repeating its write."""
    last_tagged = next((commit for commit in reversed(commits) if commit.tag), None)
    return [
        commit for commit in _get_superseded_commits(commits) if commit != last_tagged
    ]

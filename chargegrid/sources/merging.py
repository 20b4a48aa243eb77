"""Merge rules that combine rows appended by streaming jobs with a table's existing rows.

Each rule takes all rows, with a ``written`` column that sorts in write order, and returns one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

from chargegrid.schemas import STORED_POINT

_MUTABLE_COLUMNS = ["status", "updated_at"]


def _merge_points(rows: DataFrame) -> DataFrame:
    """Keep each point's first written values, except for ``status`` and ``updated_at``, which take the latest."""
    immutable_columns = [
        name
        for name in STORED_POINT.names
        if name not in ("point_id", *_MUTABLE_COLUMNS)
    ]
    merged = rows.groupBy("point_id").agg(
        min_by(struct(immutable_columns), "written").alias("first"),
        max_by(struct(_MUTABLE_COLUMNS), "written").alias("last"),
    )
    return merged.select("point_id", "first.*", "last.*")


def _merge_reports(rows: DataFrame) -> DataFrame:
    """Keep each point's latest report by ``snapshot_at``, regardless of write order."""
    latest = rows.groupBy("point_key").agg(
        F.max(struct("snapshot_at", "status")).alias("report")
    )
    return latest.select("point_key", "report.*")


def _merge_hourly_counts(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("reports", "available", "occupied"))
    return rows.groupBy("hour_start", "district").agg(*sums)


MERGE_RULES = {
    "points": _merge_points,
    "municipal_reports": _merge_reports,
    "hourly_counts": _merge_hourly_counts,
}

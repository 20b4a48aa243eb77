"""Normalize both status feeds to a common schema and select the latest report for each point.

The *latest* report is the one with the greatest ``snapshot_at``, with null timestamps treated as oldest. Ties are
broken by the greatest status, so the result never depends on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from chargegrid.config import MUNICIPAL, NATIONAL, UNKNOWN, Provider
from chargegrid.functions.status import common_status, to_roaming_id
from chargegrid.operators.scaling import lookup_join


def as_reports(feed: DataFrame, provider: Provider) -> DataFrame:
    """Map a status feed to the ``feed, point_key, status, snapshot_at, polled_at`` schema without changing values."""
    return feed.select(
        lit(provider.feed).alias("feed"),
        col(provider.report_key).alias("point_key"),
        col(provider.status_column).alias("status"),
        col(provider.time_column).alias("snapshot_at"),
        "polled_at",
    )


def union_status_feeds(
    municipal_status: DataFrame, national_status: DataFrame
) -> DataFrame:
    """Union the reports from both feeds. Supports batch and streaming DataFrames."""
    return as_reports(municipal_status, MUNICIPAL).unionByName(
        as_reports(national_status, NATIONAL)
    )


def with_roaming_ids(reports: DataFrame) -> DataFrame:
    """Convert ``point_key`` to the roaming ID used by the inventory."""
    return reports.withColumn("point_key", to_roaming_id("point_key"))


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Convert reports to roaming IDs and common status values so they are comparable across feeds."""
    return with_roaming_ids(reports).withColumn("status", common_status())


def get_latest_reports(reports: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``status, snapshot_at`` for each non-null ``point_key`` and combination of ``per`` columns."""
    keys = [*per, "point_key"]
    # Pre-aggregate to the latest timestamp per status, which uses a hash aggregate. This reduces high-volume points
    # before the shuffle and leaves few rows for the struct comparison, which needs a sort aggregate.
    latest_per_status = (
        reports.filter(col("point_key").isNotNull())
        .groupBy(*keys, "status")
        .agg(F.max("snapshot_at").alias("snapshot_at"))
    )
    latest = latest_per_status.groupBy(*keys).agg(
        F.max(struct("snapshot_at", "status")).alias("report")
    )
    return latest.select(*keys, "report.status", "report.snapshot_at")


def join_latest_status(
    registry: DataFrame, reports: DataFrame, raw_keys: DataFrame | None = None
) -> DataFrame:
    """Join the latest status to each registry row on ``point_key``, defaulting to ``UNKNOWN``."""
    latest = get_latest_reports(reports).select("point_key", "status")
    return lookup_join(registry, latest, ["point_key"], raw_keys=raw_keys).fillna(
        {"status": UNKNOWN}
    )


def refresh_statuses(points: DataFrame, reports: DataFrame) -> DataFrame:
    """Update each point's status from its latest report and add ``previous_status, reported_status, reported_at``.

    A point keeps its existing status if it has no report or its latest report has a null status.
    """
    latest = get_latest_reports(with_roaming_ids(reports)).selectExpr(
        "point_key AS point_id",
        "status AS reported_status",
        "snapshot_at AS reported_at",
    )
    return (
        points.withColumnRenamed("status", "previous_status")
        .join(latest, "point_id", "left")
        .withColumn("status", coalesce("reported_status", "previous_status"))
    )

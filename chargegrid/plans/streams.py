"""Queries that run a streaming job until all available input is processed, then return its output table.

Rerunning a query with the same ``store_dir`` resumes from its checkpoint. If ``every`` is set to a trigger interval,
such as ``"5 minutes"``, the job instead monitors the feed's directory of Parquet files or CSV downloads until it is
stopped. Each micro-batch reads at most ``batch_bytes`` from each feed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import MUNICIPAL, NATIONAL, PROVIDERS
from chargegrid.plans.tables import DEFAULT_RUN_AT, Tables
from chargegrid.streaming.archive import ReportArchive, archive_reports
from chargegrid.streaming.availability import count_hourly, track_availability
from chargegrid.streaming.batches import BATCH_BYTES
from chargegrid.streaming.intake import FeedStreams
from chargegrid.streaming.inventory import merge_registry_rows
from chargegrid.streaming.status import with_current_statuses, track_statuses


def stream_current_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update the status of each stored point as municipal reports arrive."""
    tables = Tables(spark, data_dir, store_dir)
    store = tables.open_store()
    with FeedStreams(tables.feeds, store, "statuses", every, batch_bytes) as streams:
        streams.wait_for(track_statuses(streams.reports(MUNICIPAL), store, every))
    return with_current_statuses(tables.points(), store).select(
        "point_id", "status", "reported_at"
    )


def stream_district_availability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track live availability per district from both status feeds."""
    tables = Tables(spark, data_dir, store_dir)
    store = tables.open_store()
    with FeedStreams(
        tables.feeds, store, "live_districts", every, batch_bytes
    ) as streams:
        streams.wait_for(
            track_availability(
                streams.reports(*PROVIDERS), tables.points(), store, every
            )
        )
    return store.load("district_availability")


def stream_status_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Archive the polled status snapshots, deduplicating reports that are fetched more than once."""
    tables = Tables(spark, data_dir, store_dir)
    store = tables.open_store()
    with FeedStreams(tables.feeds, store, "archive", every, batch_bytes) as streams:
        streams.wait_for(archive_reports(streams.reports(*PROVIDERS), store, every))
    return ReportArchive(store).read()


def stream_hourly_availability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain hourly counts of available and occupied reports per district from the national feed."""
    tables = Tables(spark, data_dir, store_dir)
    store = tables.open_store()
    with FeedStreams(
        tables.feeds, store, "hourly_districts", every, batch_bytes
    ) as streams:
        streams.wait_for(
            count_hourly(streams.reports(NATIONAL), tables.points(), store, every)
        )
    return store.load("hourly_counts")


def stream_upsert_points(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Upsert national registry rows into the stored inventory as they arrive, and return the merged table.

    ``inserted`` flags the points added since the job was first started. A backfill timestamps rows with ``run_at``;
    a job running on a trigger interval uses the time of each micro-batch.
    """
    tables = Tables(spark, data_dir, store_dir)
    store = tables.open_store("points")
    if not store.has("initial_ids"):
        store.replace("initial_ids", store.load("points"), allow_empty=True)
    status_feed = tables.feeds.read(NATIONAL.status_table, optional=True)
    with FeedStreams(tables.feeds, store, "inventory", every, batch_bytes) as streams:
        registry = streams.stream(NATIONAL.registry_table)
        streams.wait_for(
            merge_registry_rows(
                registry, status_feed, store, None if every else run_at, every=every
            )
        )
    initial_ids = store.load("initial_ids").selectExpr("point_id", "false AS inserted")
    merged = (
        store.load("points")
        .join(initial_ids, "point_id", "left")
        .fillna({"inserted": True})
    )
    return merged.select(
        "point_id",
        "inserted",
        "source",
        "status",
        "updated_at",
        "station_id",
        "power_kw",
        "district",
    )

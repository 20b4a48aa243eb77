"""Apply incremental updates to the points table between full refreshes, and validate landed files."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, inline, max_by

from chargegrid.operators import history
from chargegrid.operators.inventory import (
    INSERT,
    UPDATE,
    normalize_status,
    upsert_points,
)
from chargegrid.operators.scaling import materialize
from chargegrid.operators.status import refresh_statuses
from chargegrid.sources.landed import inspect_csv_files
from chargegrid.sources.store import Store

log = logging.getLogger(__name__)


class UpsertResult(NamedTuple):
    """The points table after an upsert, with each row's ``action``, and the insert and update counts."""

    rows: DataFrame
    inserts: int
    updates: int


def upsert_inventory(
    store: Store, incoming: DataFrame, run_at: datetime
) -> UpsertResult:
    """Upsert an inventory into the stored points table. The operation is atomic and idempotent."""
    merged = materialize(
        upsert_points(store.load("points", optional=True), incoming, run_at),
        inserts=count_if(col("action") == INSERT),
        updates=count_if(col("action") == UPDATE),
    )
    store.replace("points", merged.rows)
    log.info("%(inserts)d points inserted, %(updates)d updated", merged.facts)
    return UpsertResult(merged.rows, **merged.facts)


def update_statuses(store: Store, reports: DataFrame) -> DataFrame:
    """Update the stored statuses, and return the points with ``previous_status`` and ``reported_at``.

    The table is not rewritten if no status changes.
    """
    refreshed = materialize(
        refresh_statuses(store.load("points"), reports),
        changed=expr("count_if(status IS DISTINCT FROM previous_status)"),
    )
    if refreshed.facts["changed"]:
        store.replace("points", refreshed.rows)
    log.info("%(changed)d statuses changed", refreshed.facts)
    return refreshed.rows


def backfill_statuses(store: Store, reports: DataFrame) -> DataFrame:
    """Replay each scheduled run's reports against the stored points in order, and return a per-run change summary.

    All runs are computed together, so the table is written only once.
    """
    points = store.load("points")
    runs = materialize(history.get_scheduled_runs(reports)).rows
    replay_steps = materialize(history.replay_runs(points, reports, runs)).rows
    summary = materialize(history.summarise_replay(points, replay_steps, runs)).rows
    latest_statuses = replay_steps.groupBy(col("point_key").alias("point_id")).agg(
        max_by("after", "run_at").alias("after")
    )
    updated = normalize_status(points).join(latest_statuses, "point_id", "left")
    store.replace("points", updated.withColumn("status", coalesce("after", "status")))
    return summary


def validate_landed_files(store: Store, files: DataFrame) -> DataFrame:
    """Return a validation result for each landed CSV file, and write malformed records to the ``quarantine`` table."""
    inspected = materialize(inspect_csv_files(files)).rows
    rejected_count = store.replace(
        "quarantine",
        inspected.select("file_id", "feed", inline("rejects")),
        allow_empty=True,
    )
    log.info("%d malformed records set aside", rejected_count)
    return inspected.drop("rejects")

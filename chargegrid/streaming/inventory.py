"""Upsert newly published points into the stored inventory as registry rows arrive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargegrid.config import NATIONAL, Territory
from chargegrid.functions.clock import timestamp_literal
from chargegrid.operators.inventory import merge_with_national, extract_registry_points
from chargegrid.operators.scaling import materialize, with_join_hint
from chargegrid.operators.status import as_reports, get_latest_reports
from chargegrid.sources.store import Store
from chargegrid.streaming.batches import start_foreach_batch_query


def merge_registry_rows(
    registry: DataFrame,
    status_feed: DataFrame,
    store: Store,
    run_at: datetime | None = None,
    territory: Territory = Territory(),
    every: str | None = None,
) -> StreamingQuery:
    """Atomically upsert each micro-batch of the national registry into the ``points`` table, without rewriting it.

    Statuses come from ``status_feed``, which is read once in full. ``updated_at`` is set to ``run_at`` if given,
    otherwise to the batch's processing time.
    """
    latest_statuses = materialize(
        get_latest_reports(as_reports(status_feed, NATIONAL)).select(
            "point_key", "status"
        )
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        incoming = merge_with_national(
            batch, with_join_hint(latest_statuses.rows, latest_statuses.size)
        ).filter("point_id IS NOT NULL")
        store.merge(
            "points",
            incoming.withColumn(
                "updated_at", timestamp_literal(run_at or datetime.now(UTC))
            ),
            tag,
        )

    return start_foreach_batch_query(
        extract_registry_points(registry, NATIONAL, territory),
        store,
        "registry",
        process_batch,
        every,
    )

"""Live status tracking for the stored points.

A stored table holds the latest report for every id, whether or not it matches a known point, and is joined to the
points only at read time. A point registered after its report therefore still gets that report. A batch can only replace
a report with a newer one, so batch order, duplicates and replays do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargegrid.operators.status import (
    get_latest_reports,
    refresh_statuses,
    with_roaming_ids,
)
from chargegrid.sources.store import Store
from chargegrid.streaming.batches import start_foreach_batch_query


def track_statuses(
    reports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest report for each id into ``municipal_reports``. A batch neither reads nor rewrites the table."""

    def upsert_batch(batch: DataFrame, batch_tag: str) -> None:
        store.merge("municipal_reports", get_latest_reports(batch), batch_tag)

    return start_foreach_batch_query(
        with_roaming_ids(reports), store, "statuses", upsert_batch, every
    )


def with_current_statuses(points: DataFrame, store: Store) -> DataFrame:
    """Return the points with the status of their latest tracked report, and its timestamp as ``reported_at``."""
    return refresh_statuses(points, store.load("municipal_reports", optional=True))

"""Live and hourly district availability, computed from the per-point state maintained by ``keyed``.

The stateful operator converts each batch into count deltas, which are added to a stored table under the batch's tag. A
replayed batch starts from the same state and is not applied twice.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from chargegrid.config import AVAILABLE, NATIONAL_AVAILABLE, NATIONAL_OCCUPIED, OCCUPIED
from chargegrid.functions.clock import MICROS_PER_HOUR, period_index, period_start
from chargegrid.functions.status import availability_pct, common_status
from chargegrid.operators.scaling import materialize
from chargegrid.operators.status import normalize_reports
from chargegrid.schemas import INT, LONG, make_schema
from chargegrid.sources.merging import MERGE_RULES
from chargegrid.sources.store import Store
from chargegrid.streaming.batches import (
    truncate_unless_resuming,
    start_foreach_batch_query,
    state_on_disk,
)
from chargegrid.streaming.keyed import (
    pre_aggregate,
    log_point_changes,
    apply_with_sharded_state,
    max_row_per_point,
    lookup_by_point,
    aggregate_by_keys,
)

# Pickle the per-shard functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTRICT_DELTA_SCHEMA = make_schema(
    district=INT, points=LONG, available=LONG, occupied=LONG
)
_HOURLY_DELTA_SCHEMA = make_schema(
    hour=LONG, district=INT, reports=LONG, available=LONG, occupied=LONG
)

# Reports with a null timestamp sort before all others.
_NULL_TIMESTAMP_SENTINEL = -(2**63)


def track_availability(
    reports: DataFrame, points: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the ``district_availability`` table from the reports of any number of feeds.

    The state keeps the latest report for every key, even those not in ``points``. A point that is added, moved or
    retired between runs is therefore counted correctly after the restart, taking earlier reports into account.
    """
    job_name = "live_districts"
    table_name = "district_availability"

    def sum_by_district(df: DataFrame) -> DataFrame:
        return df.groupBy("district").agg(
            *(F.sum(name).alias(name) for name in _DISTRICT_DELTA_SCHEMA.names[1:])
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        # Evaluate the batch even if it is already committed, or its state would not be saved.
        deltas = materialize(sum_by_district(batch)).rows
        if not store.holds(table_name, tag):
            totals = sum_by_district(
                store.load(table_name).select(deltas.columns).union(deltas)
            ).filter("points > 0")
            store.replace(
                table_name,
                totals.withColumn("availability_pct", availability_pct()),
                tag,
                allow_empty=True,
            )

    truncate_unless_resuming(store, job_name, table_name)
    point_changes = log_point_changes(
        _select_point_attributes(
            points, struct("district", common_status().alias("status"))
        ),
        store,
        job_name,
    )
    event_time = coalesce(unix_micros("snapshot_at"), lit(_NULL_TIMESTAMP_SENTINEL))
    normalized = normalize_reports(reports).select(
        "point_key", make_valid_utf8("status").alias("status"), event_time.alias("at")
    )
    events = pre_aggregate(
        normalized.filter("point_key IS NOT NULL"), ["point_key", "status"], "max"
    )
    return start_foreach_batch_query(
        apply_with_sharded_state(
            events, point_changes, _update_district_counts, _DISTRICT_DELTA_SCHEMA
        ),
        store,
        job_name,
        process_batch,
        every,
    )


def count_hourly(
    reports: DataFrame, points: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``hourly_counts``: distinct national reports per district and hour, by status.

    A late report updates its event-time hour. To deduplicate arbitrarily late reports, the state keeps the key of every
    distinct report on disk. Counts for a key with no district are buffered until a later run finds it in ``points``.
    """
    job_name = "hourly_districts"
    table_name = "hourly_counts"

    def process_batch(batch: DataFrame, tag: str) -> None:
        counts = MERGE_RULES[table_name](
            batch.withColumn("hour_start", period_start(col("hour"), MICROS_PER_HOUR))
        )
        store.merge(table_name, materialize(counts).rows, tag)

    truncate_unless_resuming(store, job_name, table_name)
    point_changes = log_point_changes(
        _select_point_attributes(points, col("district")), store, job_name
    )
    valid_reports = reports.select("point_key", "snapshot_at", "status").dropna(
        subset=["point_key", "snapshot_at"]
    )
    deduplicated = pre_aggregate(valid_reports, valid_reports.columns).dropDuplicates()
    counts = deduplicated.select(
        "point_key",
        period_index("snapshot_at", MICROS_PER_HOUR).alias("hour"),
        lit(1).cast("bigint").alias("reports"),
        col("status").eqNullSafe(NATIONAL_AVAILABLE).cast("bigint").alias("available"),
        col("status").eqNullSafe(NATIONAL_OCCUPIED).cast("bigint").alias("occupied"),
    )
    events = pre_aggregate(counts, ["point_key", "hour"], "sum")
    with state_on_disk(store.spark):
        return start_foreach_batch_query(
            apply_with_sharded_state(
                events, point_changes, _assign_counts_to_districts, _HOURLY_DELTA_SCHEMA
            ),
            store,
            job_name,
            process_batch,
            every,
        )


def _select_point_attributes(points: DataFrame, attributes: Column) -> DataFrame:
    valid_points = points.filter("point_id IS NOT NULL AND district IS NOT NULL")
    return valid_points.select(
        col("point_id").alias("point_key"), attributes.alias("facts")
    )


def _update_district_counts(
    before: pa.Table, after: pa.Table, known: pa.Table, reports: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return a shard's new state (the latest report per key) and its district deltas (new counts minus old counts)."""

    def compute_signed_counts(
        points: pa.Table, latest_reports: pa.Table, sign: int
    ) -> pa.Table:
        district, stored_status = (
            pc.struct_field(points["facts"], name) for name in ("district", "status")
        )
        status = pc.coalesce(
            lookup_by_point(points, latest_reports, "status"), stored_status, ""
        )
        counts = (
            pc.if_else(pc.equal(status, status_value), sign, 0)
            for status_value in (AVAILABLE, OCCUPIED)
        )
        return pa.table(
            [district, np.full(len(points), sign), *counts],
            _DISTRICT_DELTA_SCHEMA.names,
        )

    latest_reports = max_row_per_point(
        pa.concat_tables([known, reports]), "at", "status"
    )
    deltas = aggregate_by_keys(
        pa.concat_tables(
            [
                compute_signed_counts(before, known, -1),
                compute_signed_counts(after, latest_reports, 1),
            ]
        ),
        ["district"],
        "sum",
    )
    return latest_reports, deltas.filter(
        np.any([counts.to_numpy() for counts in deltas.columns[1:]], axis=0)
    )


def _assign_counts_to_districts(
    _: pa.Table, points: pa.Table, waiting: pa.Table, arrived: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Assign each point's counts to its district, buffering them in state by hour while it has no district."""
    counts = pa.concat_tables([waiting, arrived])
    district = lookup_by_point(counts, points, "facts")
    unmatched = aggregate_by_keys(
        counts.filter(district.is_null()), ["point_key", "hour"], "sum"
    )
    return unmatched, counts.append_column("district", district).filter(
        district.is_valid()
    )

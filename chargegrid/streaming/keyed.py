"""Per-point state in Spark's state store, sharded so that batch cost does not depend on the total number of points.

One Python call costs as much as processing hundreds of points, so each state entry holds a *shard* of about a thousand
points as Arrow tables. A batch loads only the shards of the points that it references.

The point attributes that a job needs reach its state through a second stream, the *changelog*. The point table is
diffed against the changelog once per start and is never read by a batch. There is no watermark, so late reports are
never dropped.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod, struct, to_json, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chargegrid.operators.scaling import materialize
from chargegrid.schemas import LONG, STRING, make_schema
from chargegrid.sources.coercion import empty_table
from chargegrid.sources.files import escape_glob
from chargegrid.sources.store import Store
from chargegrid.streaming.batches import watch_files

# Pickle the per-shard functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target shard size and minimum shard count, used to choose the number of shards when a job first starts.
POINTS_PER_SHARD, FEWEST_SHARDS = 1024, 256

# Takes a shard's registered ``point_key, facts`` before and after the batch, the events retained in its state, and its
# events in the batch. Returns the events to retain and the rows to emit.
StateUpdateFn = Callable[
    [pa.Table, pa.Table, pa.Table, pa.Table], tuple[pa.Table, pa.Table]
]


class PointChangelog(NamedTuple):
    """A job's changelog stream and the number of shards that its points are hashed into."""

    log: DataFrame
    shards: int


def log_point_changes(points: DataFrame, store: Store, job: str) -> PointChangelog:
    """Append new and changed ``point_key, facts`` rows to the job's changelog, and return the changelog as a stream.

    A deleted point is logged with null facts. Calling this again while the job is running also updates the running job.
    """
    relative_path = f"enrolments/{job}"
    path = store.folder.path(relative_path)
    is_new = not store.folder.exists(relative_path)
    schema = make_schema(
        point_key=STRING, version=LONG, facts=points.schema["facts"].dataType
    )
    log = (
        empty_table(store.spark, schema)
        if is_new
        else store.spark.read.schema(schema).parquet(escape_glob(path))
    )
    latest = log.groupBy("point_key").agg(
        F.max("version").alias("version"), max_by("facts", "version").alias("told")
    )
    changes = points.join(latest, "point_key", "full").where(
        "facts IS DISTINCT FROM told"
    )
    entries = materialize(
        changes.selectExpr("point_key", "coalesce(version, 0) + 1 AS version", "facts")
    )
    if entries.size or is_new:
        entries.rows.write.parquet(path, mode="append")
    return PointChangelog(
        watch_files(store.spark, path, schema),
        _get_or_create_shard_count(store, job, entries.size),
    )


def _get_or_create_shard_count(store: Store, job: str, num_points: int) -> int:
    """Return the job's shard count, persisting it on first use so that points map to the same shards after a restart."""
    prefix = f"shards-{job}-"
    if markers := store.folder.matching("steps", f"{prefix}*"):
        return int(markers[0].removeprefix(prefix))
    num_shards = max(FEWEST_SHARDS, num_points // POINTS_PER_SHARD)
    store.mark(f"{prefix}{num_shards}")
    return num_shards


def pre_aggregate(
    stream: DataFrame, keys: Sequence[str], agg_func: str = "max"
) -> DataFrame:
    """Aggregate the non-key columns with ``agg_func`` within each Arrow batch, without state or a shuffle.

    Stateful operators do no partial aggregation of their own, so this keeps a hot key from overloading its task.
    """
    keys = list(keys)
    value_columns = [name for name in stream.columns if name not in keys]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from aggregate_by_keys(pa.table(batch), keys, agg_func).to_batches()

    return stream.mapInArrow(
        aggregate_batches, stream.select(*keys, *value_columns).schema
    )


def aggregate_by_keys(table: pa.Table, keys: list[str], agg_func: str) -> pa.Table:
    """Group by ``keys`` and aggregate the other columns with ``agg_func``. Key columns come first in the result."""
    value_columns = [name for name in table.column_names if name not in keys]
    groups = table.group_by(keys, use_threads=False)
    return groups.aggregate(
        [(name, agg_func) for name in value_columns]
    ).rename_columns(keys + value_columns)


def max_row_per_point(table: pa.Table, *order_by: str) -> pa.Table:
    """Return each point's row with the greatest values in the ``order_by`` columns. Nulls rank lowest."""
    sorted_indices = pc.sort_indices(table, [(name, "descending") for name in order_by])
    ranks = pa.table(
        {
            "point_key": table["point_key"].take(sorted_indices),
            "rank": np.arange(len(table)),
        }
    )
    return table.take(
        sorted_indices.take(aggregate_by_keys(ranks, ["point_key"], "min")["rank"])
    )


def lookup_by_point(
    rows: pa.Table, lookup_table: pa.Table, column: str
) -> pa.ChunkedArray:
    """Look up ``column`` for each row by ``point_key``, which must be unique in ``lookup_table``. Misses are null."""
    return lookup_table[column].take(
        pc.index_in(rows["point_key"], lookup_table["point_key"].combine_chunks())
    )


def apply_with_sharded_state(
    events: DataFrame,
    changelog: PointChangelog,
    update_fn: StateUpdateFn,
    output_schema: StructType,
) -> DataFrame:
    """Apply ``update_fn`` to each shard that has an event or a changelog entry in a batch, and return the emitted rows.

    Numeric columns of ``events`` must not contain nulls, because pandas would convert such a column to floats.
    """
    schemas = [
        to_arrow_schema(df.schema.toNullable()) for df in (changelog.log, events)
    ]
    (entry_schema, event_schema), output_columns = schemas, output_schema.names
    entries = changelog.log.select("point_key", to_json(struct("*")).alias("entry"))
    messages = events.unionByName(entries, allowMissingColumns=True).fillna(0)

    def update_shard(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_points, retained_events = (
            map(_deserialize_table, state.get)
            if state.exists
            else (schema.empty_table() for schema in schemas)
        )
        new_entries, new_events = [], []
        for frame in frames:
            is_entry = frame["entry"].notna().to_numpy()
            new_entries += map(json.loads, frame["entry"][is_entry])
            columns = [
                pa.array(frame[field.name], field.type) for field in event_schema
            ]
            new_events.append(pa.table(columns, schema=event_schema).filter(~is_entry))
        new_points = max_row_per_point(
            pa.concat_tables(
                [old_points, pa.Table.from_pylist(new_entries, entry_schema)]
            ),
            "version",
        )
        active_points = (
            points.filter(points["facts"].is_valid())
            for points in (old_points, new_points)
        )
        retained_events, output = update_fn(
            *active_points, retained_events, pa.concat_tables(new_events)
        )
        state.update((_serialize_table(new_points), _serialize_table(retained_events)))
        if len(output):
            yield pd.DataFrame(
                {name: output[name].to_numpy() for name in output_columns}
            )

    by_shard = messages.withColumn(
        "shard", pmod(xxhash64("point_key"), lit(changelog.shards))
    ).groupBy("shard")
    state_schema = "points binary, memory binary"
    no_timeout = GroupStateTimeout.NoTimeout
    return by_shard.applyInPandasWithState(
        update_shard, output_schema, state_schema, "append", no_timeout
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        bytes(packed), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()

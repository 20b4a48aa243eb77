"""Helpers for reading a feed as a stream and processing its micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chargegrid.schemas import FEEDS, TABLES
from chargegrid.session import SESSION_SETTINGS
from chargegrid.sources.coercion import empty_table
from chargegrid.sources.feeds import Feeds
from chargegrid.sources.files import Folder, escape_glob
from chargegrid.sources.store import Store

# Maximum bytes per micro-batch from one feed, unless a single file is larger.
BATCH_BYTES = 2**32
# By default, Spark ignores files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


def watch_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in a folder. Files beyond ``batch_bytes`` are deferred to later batches."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(escape_glob(path))


def watch_folder(
    spark: SparkSession, path: str, feed: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a feed with :func:`watch_files`, using its declared schema."""
    return watch_files(spark, path, FEEDS[feed], batch_bytes)


def replay_folder(
    spark: SparkSession, path: str, feed: str, batch_bytes: int, batches: int = 3
) -> DataFrame:
    """Backfill with :func:`watch_folder` in about ``batches`` micro-batches, or more to stay within ``batch_bytes``."""
    return watch_folder(
        spark, path, feed, min(batch_bytes, Folder(spark, path).size() // batches + 1)
    )


def replay_feed(
    feeds: Feeds,
    store: Store,
    feed: str,
    batch_bytes: int = BATCH_BYTES,
    batches: int = 3,
) -> DataFrame:
    """Stream a feed's history with :func:`replay_folder`.

    A Parquet folder with enough files is read in place. Any other input is first split into files inside the store, and
    again whenever the feed changes. This may deliver duplicate rows, which all jobs tolerate.
    """
    history = feeds.read(feed)
    source = feeds.locate(feed)
    path, landing_dir = source.path, f"landing/{feed}"
    if (
        not path.endswith(".parquet")
        or store.folder.exists(landing_dir)
        or len(history.inputFiles()) < batches
    ):
        path = store.folder.path(landing_dir)
        step = f"landed-{feed}-{source.fingerprint}"
        if not store.marked(step):
            rows_per_file = math.ceil(history.count() / batches)
            history.write.option("maxRecordsPerFile", rows_per_file).parquet(
                path, mode="append"
            )
            store.mark(step)
    return replay_folder(feeds.spark, path, feed, batch_bytes, batches)


def truncate_unless_resuming(store: Store, job_name: str, table_name: str) -> None:
    """Truncate a table of running counts if its job has no checkpoint and will therefore recount all input."""
    if not store.folder.exists(f"streams/{job_name}"):
        store.replace(
            table_name, empty_table(store.spark, TABLES[table_name]), allow_empty=True
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries first started inside the block, unless the session sets a provider.

    Spark's default provider keeps all state on the executor heap. The session config is restored on exit.
    """
    provider_key = f"{_STATE_STORE_CONF_PREFIX}.providerClass"
    track_rows_key = f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows"
    # Tracking the row count would cost an extra lookup per insert.
    defaults = {provider_key: SESSION_SETTINGS[provider_key], track_rows_key: "false"}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch_query(
    stream: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its unique tag, checkpointing to the store so restarts resume.

    ``every`` is the trigger interval, such as ``"5 minutes"``; without it, the query stops once it has caught up.
    """

    def process_tagged_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a job with a new checkpoint cannot collide with old tags.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch, f"{job_name}-{query_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_tagged_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", store.folder.path(f"streams/{job_name}")
    ).start()

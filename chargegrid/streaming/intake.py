"""Feed ingestion for streaming jobs, in any delivery format.

Publishers deliver one CSV download per poll. Spark's streaming CSV source maps columns by position and cannot split
files with quoted line breaks, so a first stream only lists the download folder. Each batch of new files is read like
any CSV feed, by column name and in parallel, and written as Parquet to a landing folder in the store, which the job
streams from. The cost of a new download is therefore independent of the folder's history.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargegrid.config import Provider
from chargegrid.operators.status import as_reports
from chargegrid.session import run_concurrently
from chargegrid.sources.feeds import Feeds, MissingInput, read_csv_feed
from chargegrid.sources.files import escape_glob
from chargegrid.sources.store import Store
from chargegrid.streaming.batches import (
    MAX_FILE_AGE,
    BATCH_BYTES,
    replay_feed,
    replay_folder,
    start_foreach_batch_query,
    watch_folder,
)

# Maximum downloads per micro-batch, which bounds the number of paths collected to the driver.
DOWNLOADS_PER_BATCH = 1_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def land_downloads(
    path: str, feed: str, store: Store, name: str, every: str | None = None
) -> StreamingQuery:
    """Convert each new CSV file under ``path`` to Parquet in the store's ``landing/<name>`` folder.

    Downloads are tracked by path, so they must appear atomically: write to a dot-prefixed name, then rename. An
    interruption may cause a batch to be written twice, which all jobs tolerate.
    """
    reader = store.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        maxFileAge=MAX_FILE_AGE,
        maxFilesPerTrigger=DOWNLOADS_PER_BATCH,
        recursiveFileLookup=True,
    )

    def convert_to_parquet(batch: DataFrame, _: str) -> None:
        if csv_paths := [escape_glob(row.path) for row in batch.collect()]:
            df = read_csv_feed(store.spark, csv_paths, feed)
            df.write.parquet(store.folder.path(f"landing/{name}"), mode="append")

    store.folder.make(f"landing/{name}")
    return start_foreach_batch_query(
        reader.load(escape_glob(path)).select("path"),
        store,
        f"landing/{name}",
        convert_to_parquet,
        every,
    )


class FeedStreams:
    """Streaming sources for one job's feeds, polled at the interval ``every`` or, without one, replayed as a backfill.

    Each job has its own landing folders, so jobs can share a store. Exiting the ``with`` block stops its queries.
    """

    def __init__(
        self,
        feeds: Feeds,
        store: Store,
        job_name: str,
        every: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ):
        self._feeds = feeds
        self._store = store
        self._job = job_name
        self._every = every
        self._batch_bytes = batch_bytes
        self._running: list[StreamingQuery] = []

    def __enter__(self) -> FeedStreams:
        return self

    def __exit__(self, *_: object) -> None:
        for query in self._running:
            query.stop()

    def stream(self, feed: str) -> DataFrame:
        """Return a feed as a stream with its declared schema. Only folders can be watched for new files."""
        spark = self._feeds.spark
        source = self._feeds.locate(feed)
        is_folder = source.folder.is_folder(source.name)
        if is_folder and source.name.endswith(".csv"):
            return self._landed(source.path, feed)
        if not self._every:
            return replay_feed(self._feeds, self._store, feed, self._batch_bytes)
        if not is_folder:
            raise MissingInput(
                f"{source.path} must be a folder, with a new file for each delivery, to be watched"
            )
        return watch_folder(spark, source.path, feed, self._batch_bytes)

    def reports(self, *providers: Provider) -> DataFrame:
        """Union the providers' status reports into one stream."""
        stream_factories = [
            partial(self.stream, provider.status_table) for provider in providers
        ]
        return reduce(
            DataFrame.union,
            map(
                as_reports,
                run_concurrently(self._feeds.spark, *stream_factories),
                providers,
            ),
        )

    def wait_for(self, job_query: StreamingQuery) -> None:
        """Block until the job's query or a landing query that feeds it terminates, and raise any failure."""
        self._running.append(job_query)
        while all(query.isActive for query in self._running):
            job_query.awaitTermination(1)
        for query in self._running:
            if not query.isActive:
                query.awaitTermination()

    def _landed(self, path: str, feed: str) -> DataFrame:
        name = f"{self._job}-{feed}"
        landing_query = land_downloads(path, feed, self._store, name, self._every)
        self._running.append(landing_query)
        if not self._every:
            landing_query.awaitTermination()
            self._running.remove(landing_query)
        open_stream = watch_folder if self._every else replay_folder
        return open_stream(
            self._feeds.spark,
            self._store.folder.path(f"landing/{name}"),
            feed,
            self._batch_bytes,
        )

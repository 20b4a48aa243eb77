"""A persistent archive of status reports, deduplicated across polls."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    concat,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from chargegrid.functions.clock import (
    MICROS_PER_HOUR,
    period_index,
    period_start,
    utc_date,
    utc_hour,
)
from chargegrid.operators.scaling import FEWEST_ROWS_PER_TASK, materialize
from chargegrid.schemas import ARCHIVED_REPORT
from chargegrid.sources.coercion import empty_table
from chargegrid.sources.files import escape_glob
from chargegrid.sources.store import Store
from chargegrid.streaming.batches import start_foreach_batch_query

# Target number of reports for each task to deduplicate and write.
REPORTS_PER_TASK = 500_000
# Number of 64-bit words per lane in the broadcast Bloom filter that selects archived reports for deduplication.
FILTER_WORDS = 250_000

# Each report sets one bit per lane. At this many reports per word, the filter has about this false positive rate.
_LANES = 4
_REPORTS_PER_WORD = 32
_FALSE_MATCHES = 0.03
_PARTITION_COLUMNS = ["report_date", "report_hour"]
_REPORT_COLUMNS = [
    name for name in ARCHIVED_REPORT.names if name not in _PARTITION_COLUMNS
]


class ReportArchive:
    """Distinct reports stored as plain Parquet under ``<store>/history/<name>``, partitioned by UTC date and hour."""

    def __init__(self, store: Store, name: str = "reports"):
        self._spark = store.spark
        self._folder = store.folder
        self._child = f"history/{name}"

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the reports in an inclusive date range. Partitions outside the range are pruned."""
        reports = self._read_dates(self._dates()).drop("report_hour")
        if start_date:
            reports = reports.filter(col("report_date") >= start_date)
        return reports.filter(col("report_date") <= end_date) if end_date else reports

    def unseen(self, reports: DataFrame) -> DataFrame:
        """Return the distinct reports that have a key and a timestamp and are not yet archived.

        The batch is compared only with the hourly partitions it overlaps, regardless of archive size. It is scanned up
        to three times but shuffled once, which co-locates duplicates and leaves each task few partitions to write. The
        archived reports for those hours are scanned once.
        """
        incoming = reports.filter(
            "point_key IS NOT NULL AND snapshot_at IS NOT NULL"
        ).select(_REPORT_COLUMNS)
        incoming = incoming.withColumn(
            "hour_no", period_index("snapshot_at", MICROS_PER_HOUR)
        )
        date_dir_col = concat(
            lit("report_date="), utc_date(period_start(col("hour_no"), MICROS_PER_HOUR))
        )
        hour_stats = (
            incoming.groupBy("hour_no")
            .count()
            .withColumn("day", date_dir_col)
            .collect()
        )
        row_counts = Counter({hour_no: count for hour_no, count, _ in hour_stats})
        date_dirs = self._dates().intersection(row.day for row in hour_stats)
        hour_dirs = {
            name: self._folder.matching(f"{self._child}/{name}", "report_hour=*")
            for name in date_dirs
        }
        overlapping_hours = [
            hour_no
            for hour_no, _, name in hour_stats
            if f"report_hour={hour_no % 24}" in hour_dirs.get(name, ())
        ]

        combined = incoming.withColumn("archived", lit(False))
        if overlapping_hours:
            archived = self._read_dates(date_dirs).selectExpr(
                *_REPORT_COLUMNS,
                "24L * unix_date(report_date) + report_hour AS hour_no",
            )
            candidates, candidate_counts = _find_dedup_candidates(
                archived.filter(col("hour_no").isin(overlapping_hours)),
                incoming,
                row_counts,
            )
            row_counts.update(candidate_counts)
            combined = combined.union(candidates.withColumn("archived", lit(True)))
        deduplicated = (
            _repartition_by_hour(combined, row_counts)
            .groupBy("task", *_REPORT_COLUMNS)
            .agg(bool_or("archived").alias("archived"))
        )
        with_partition_columns = deduplicated.withColumns(
            {
                "report_date": utc_date("snapshot_at"),
                "report_hour": utc_hour("snapshot_at"),
            }
        )
        return with_partition_columns.filter("NOT archived").select(
            ARCHIVED_REPORT.names
        )

    def add(self, new_reports: DataFrame) -> None:
        """Append the result of :meth:`unseen`. After an interruption, rerunning both steps adds only missing rows."""
        new_reports.write.partitionBy(_PARTITION_COLUMNS).parquet(
            self._folder.path(self._child), mode="append"
        )

    def _dates(self) -> set[str]:
        return set(self._folder.matching(self._child, "report_date=*"))

    def _read_dates(self, date_dirs: Iterable[str]) -> DataFrame:
        root = self._folder.path(self._child)
        paths = [escape_glob(f"{root}/{name}") for name in sorted(date_dirs)]
        if not paths:
            return empty_table(self._spark, ARCHIVED_REPORT)
        return (
            self._spark.read.schema(ARCHIVED_REPORT)
            .option("basePath", root)
            .parquet(*paths)
        )


def _find_dedup_candidates(
    archived: DataFrame, incoming: DataFrame, incoming_counts: dict[int, int]
) -> tuple[DataFrame, dict[int, int]]:
    """Return archived reports that may duplicate incoming ones, and an upper estimate of their count per ``hour_no``.

    A saturated Bloom filter matches everything, so hours are added only up to its capacity, starting with the lowest
    ratio of incoming to archived reports. The remaining hours are compared in full. Otherwise a few late reports in a
    large batch would cause all of their hourly partitions to be reshuffled.
    """
    # Counting by partition reads only the Parquet footers.
    counts = dict(archived.groupBy("hour_no").count().collect())
    capacity = FILTER_WORDS * _REPORTS_PER_WORD
    bloom_hours = []
    for hour in sorted(counts, key=lambda hour: incoming_counts[hour] / counts[hour]):
        if incoming_counts[hour] <= min(capacity, counts[hour]):
            capacity -= incoming_counts[hour]
            bloom_hours.append(hour)
            counts[hour] = min(
                counts[hour], incoming_counts[hour] + int(_FALSE_MATCHES * counts[hour])
            )
    if not bloom_hours:
        return archived, counts
    is_bloom_hour = col("hour_no").isin(bloom_hours)
    possible_duplicates = _filter_possible_duplicates(
        archived.filter(is_bloom_hour), incoming.filter(is_bloom_hour)
    )
    return possible_duplicates.union(archived.filter(~is_bloom_hour)), counts


def _filter_possible_duplicates(archived: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return archived reports matching a Bloom filter of the incoming ones: all duplicates and a few false positives."""

    def add_hash_columns(reports: DataFrame) -> DataFrame:
        hashed = reports.withColumn("digest", xxhash64(*_REPORT_COLUMNS))
        return hashed.withColumn(
            "word", expr(f"pmod(digest >> {6 * _LANES}, {FILTER_WORDS})")
        )

    bit_masks = {
        f"lane_{lane}": expr(f"shiftleft(1L, int((digest >> {6 * lane}) & 63))")
        for lane in range(_LANES)
    }
    bloom_filter = materialize(
        add_hash_columns(incoming)
        .groupBy("word")
        .agg(*(bit_or(mask).alias(lane) for lane, mask in bit_masks.items()))
    ).rows
    might_contain = reduce(
        and_, (col(lane).bitwiseAND(mask) != 0 for lane, mask in bit_masks.items())
    )
    return (
        add_hash_columns(archived)
        .join(broadcast(bloom_filter), "word")
        .filter(might_contain)
        .select(archived.columns)
    )


def _repartition_by_hour(reports: DataFrame, row_counts: dict[int, int]) -> DataFrame:
    """Repartition reports by a ``task`` column that co-locates duplicates, given the row count per ``hour_no``.

    The sorted hours are divided into equal row ranges, so a skewed hour is split and small hours share a task.
    """
    spark = reports.sparkSession
    hours = sorted(row_counts)
    *start_offsets, total_rows = accumulate(
        (row_counts[hour] for hour in hours), initial=0
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(parallelism, total_rows // FEWEST_ROWS_PER_TASK),
        math.ceil(total_rows / REPORTS_PER_TASK),
    )
    columns = {
        "hour_no": hours,
        "first_place": start_offsets,
        "places": [row_counts[hour] for hour in hours],
    }
    hour_ranges = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )
    task_id = expr(
        f"int((first_place + pmod(hash(point_key, snapshot_at), places)) DIV {total_rows // num_tasks + 1})"
    )
    return (
        reports.join(broadcast(hour_ranges), "hour_no")
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )


def archive_reports(
    reports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends new reports to the store's :class:`ReportArchive`, however late they arrive."""
    archive = ReportArchive(store)
    return start_foreach_batch_query(
        reports,
        store,
        "archive",
        lambda batch, _: archive.add(archive.unseen(batch)),
        every,
    )

"""Utilities for large or skewed inputs: checkpointing, salted joins, and distributed row numbering."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from chargegrid.session import ensure_checkpoint_dir

# A join side is broadcast only when it is known to have at most this many narrow rows.
BROADCAST_ROWS = 250_000
# A key with more rows than this is treated as hot and salted.
ROWS_PER_KEY = 100_000
# Maximum number of keys to salt. Any other key holds under 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Approximate maximum and minimum rows per task when the partition count is derived from the row count.
ROWS_PER_TASK = 100_000
FEWEST_ROWS_PER_TASK = 2_000

# Expected number of sampled rows for a key at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 100


class Materialized(NamedTuple):
    """A checkpointed DataFrame, its row count, and any metrics observed while computing it."""

    rows: DataFrame
    size: int
    facts: dict[str, Any]


def materialize(rows: DataFrame, **facts: Column) -> Materialized:
    """Checkpoint the rows to shared storage, so they survive executor loss, and collect ``facts`` as observed metrics."""
    ensure_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in facts.items()]
    checkpointed = rows.observe(
        observation, F.count("*").alias("size"), *metric_cols
    ).checkpoint()
    metrics = observation.get
    return Materialized(checkpointed, metrics.pop("size"), metrics)


def is_broadcastable(size: int | None) -> bool:
    """Return whether a table with at most ``size`` rows is small enough to broadcast."""
    return size is not None and size <= BROADCAST_ROWS


def with_join_hint(table: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if the ``size`` bound is small, else a sort-merge join regardless of optimiser estimates."""
    return broadcast(table) if is_broadcastable(size) else table.hint("merge")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and their salt bucket counts (``lanes``) with a broadcast hint, or ``None`` if there are none.

    Row counts are estimated from a sample to avoid shuffling every key just to count it. The estimate only affects how
    work is distributed across tasks, never the results.
    """
    sample_fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / ROWS_PER_KEY)
    num_buckets = ceil(F.count("*") / (sample_fraction * ROWS_PER_KEY)).cast("int")
    buckets_per_key = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(num_buckets.alias("lanes"))
    )
    hot_keys = materialize(
        buckets_per_key.filter("lanes > 1").orderBy(desc("lanes")).limit(MAX_HOT_KEYS)
    )
    return broadcast(hot_keys.rows) if hot_keys.size else None


def apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[DataFrame, bool], DataFrame],
    raw_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply ``step(rows, False)`` to regular keys and ``step(rows, True)`` to any hot keys, and union the results.

    Only hot keys incur the cost of a plan that spreads a key across tasks. The input takes one extra scan to detect
    them, unless the upstream ``raw_keys`` are given, and another to select their rows.
    """
    hot_keys = find_hot_keys(rows if raw_keys is None else raw_keys, keys)
    if hot_keys is None:
        return step(rows, False)
    regular_rows, hot_rows = (
        rows.join(hot_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return step(regular_rows, False).unionByName(step(hot_rows, True))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    table_size: int | None = None,
    raw_keys: DataFrame | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per join key.

    The table is broadcast if ``table_size`` is known to be small. Otherwise each hot key is salted, and only the lookup
    rows for that key are replicated to every salt bucket. Adaptive query execution (AQE) cannot be relied on here: it
    does not split a skewed join whose other side is an aggregate on the same key.

    Detecting hot keys takes an extra scan of the rows. If they are expensive to compute, pass the upstream ``raw_keys``.
    Detection is skipped when ``may_be_hot`` is false.
    """
    on = list(on)
    if table_size is not None:
        table = with_join_hint(table, table_size)
    hot_keys = (
        None
        if is_broadcastable(table_size) or not may_be_hot
        else find_hot_keys(rows if raw_keys is None else raw_keys, on)
    )
    if hot_keys is None:
        return rows.join(table, on, how)
    # Salt by input partition ID, which separates even identical rows and is stable across task retries.
    # Null keys never match, so they can take any salt value.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salt = expr(
        f"IF({has_null_key}, spark_partition_id(), spark_partition_id() % coalesce(lanes, 1))"
    )
    salted_rows = rows.join(hot_keys, on, "left").withColumn("lane", salt).drop("lanes")
    all_salts = expr("explode(sequence(0, coalesce(lanes, 1) - 1))")
    replicated_table = (
        table.join(hot_keys, on, "left").withColumn("lane", all_salts).drop("lanes")
    )
    return salted_rows.join(replicated_table.hint("merge"), [*on, "lane"], how).drop(
        "lane"
    )


def repartition_by_size(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Hash-partition about ``size`` rows for a step that is compute-heavy relative to its input size in bytes.

    AQE sizes partitions by bytes, so it would give such a step too few tasks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(min(cores, size // FEWEST_ROWS_PER_TASK), _get_partition_count(size)), *keys
    )


def coalesce_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Coalesce to one partition if ``size`` rows fit in a single task, so that a subsequent aggregation needs no shuffle."""
    return rows.coalesce(1) if size <= ROWS_PER_TASK else rows


def _get_partition_count(size: int) -> int:
    return max(1, math.ceil(size / ROWS_PER_TASK))


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores if it is too small to use them all. A large scan is not shuffled.

    Intended for compressed documents, which are far more expensive to parse than their size on disk suggests.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, key) if scan.rdd.getNumPartitions() <= cores else scan
    )


def range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str], size: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows, adding a ``slot`` ID that is consecutive within each partition.

    If ``size`` bounds the row count, the partition count is derived from it instead of from the session config.
    """
    partition_args = [] if size is None else [_get_partition_count(size)]
    sorted_rows = rows.repartitionByRange(*partition_args, *order).sortWithinPartitions(
        *order
    )
    return sorted_rows.withColumn("slot", monotonically_increasing_id())


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str, size: int | None = None
) -> DataFrame:
    """Add a zero-based global row number without moving all rows to a single partition."""
    partitioned = materialize(
        range_partition_and_sort(rows, order, size).withColumn(
            "part", spark_partition_id()
        ),
        last=F.max("part"),
    )
    if not partitioned.facts["last"]:
        return partitioned.rows.withColumnRenamed("slot", name).drop("part")
    # One row per partition, so both the unpartitioned window and the broadcast are safe.
    partition_stats = partitioned.rows.groupBy("part").agg(
        F.count("*").alias("held"), F.min("slot").alias("first_slot")
    )
    preceding_count = F.sum("held").over(Window.orderBy("part")) - col("held")
    offsets = partition_stats.select(
        "part", (preceding_count - col("first_slot")).alias("shift")
    )
    return (
        partitioned.rows.join(broadcast(offsets), "part")
        .withColumn(name, col("slot") + col("shift"))
        .drop("part", "slot", "shift")
    )


def with_prefix_sum(
    rows: DataFrame, per: Sequence[str], order: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each ``per`` group, for groups of any size.

    Rows are range-partitioned and summed within each partition; the window over a whole key sees only one subtotal per
    partition. Null is treated as a regular key. Range partitioning takes an extra scan, so pass materialized rows.
    """
    partitioned = materialize(
        rows.repartitionByRange(*per, *order).withColumn(
            "stretch", struct(spark_partition_id(), *per)
        )
    )
    subtotals = partitioned.rows.groupBy("stretch", *per).agg(
        F.sum(amount).alias("subtotal")
    )

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    partition_offset = sum_preceding(
        col("subtotal"), Window.partitionBy(*per).orderBy("stretch")
    )
    local_sum = sum_preceding(amount, Window.partitionBy("stretch").orderBy(*order))
    joined = partitioned.rows.join(
        subtotals.select("stretch", partition_offset.alias("before")).hint("merge"),
        "stretch",
    )
    return joined.withColumn("before", col("before") + local_sum).drop("stretch")


def rank_top_n(rows: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with a one-based ``rank``. Only those rows are moved to a single partition."""
    top_rows = rows.orderBy(*order).limit(count)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def rank_districts(*order: Column | str) -> Column:
    """Return a one-based rank for a table with one row per district, breaking ties by ascending district."""
    return row_number().over(Window.orderBy(*order, "district"))

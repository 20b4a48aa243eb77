"""Skew-tolerant window operations per key, ordered by ``at`` (microseconds).

With ``may_be_hot``, rows are first windowed within short time buckets (the ``stretch`` column), so a hot key's history
need not fit in one task. Only values that cross bucket boundaries are then windowed over the whole key, and the time
range bounds their number. This shuffles every row several times, so keys that ``scaling.apply_with_skew_split`` finds
not to be skewed use a single window partition each, which lets any chain of these steps share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

from chargegrid.functions.clock import MICROS_PER_MINUTE
from chargegrid.operators.scaling import materialize

_TIME_BUCKET_EXPR = f"at DIV {MICROS_PER_MINUTE}"


def with_next_value(
    df: DataFrame, keys: Sequence[str], value: str, may_be_hot: bool = True
) -> DataFrame:
    """Deduplicate by key and timestamp, keeping the greatest value, and add ``next_at`` and ``next_<value>``."""
    partition_cols = [*keys, "stretch"] if may_be_hot else keys
    local_window = Window.partitionBy(*partition_cols).orderBy("at", value)
    deduplicated = (
        df.withColumn("stretch", expr(_TIME_BUCKET_EXPR))
        .withColumn("next_at", lead("at").over(local_window))
        .filter("next_at IS DISTINCT FROM at")
        .withColumns(
            {
                f"next_{value}": lead(value).over(local_window),
                "previous_at": lag("at").over(local_window),
            }
        )
    )
    if not may_be_hot:
        return deduplicated.drop("stretch", "previous_at")
    # Put the first and last rows of all of a key's buckets in one partition, so each last row can find its successor.
    is_interior = col("previous_at").isNotNull() & col("next_at").isNotNull()
    boundary_window = Window.partitionBy(*partition_cols).orderBy("at")
    source_cols = {f"next_{name}": name for name in ("at", value)}
    next_values = {
        next_col: when(
            col("next_at").isNull(), lead(source_col).over(boundary_window)
        ).otherwise(col(next_col))
        for next_col, source_col in source_cols.items()
    }
    regrouped = deduplicated.withColumn(
        "stretch", when(is_interior, col("stretch"))
    ).drop("previous_at")
    return regrouped.withColumns(next_values).drop("stretch")


def sum_by_timestamp(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], may_be_hot: bool = True
) -> DataFrame:
    """Sum the columns to one row per key and timestamp, as required by :func:`with_running_sums`."""
    if may_be_hot:
        return materialize(
            df.groupBy(*keys, "at").agg(*(F.sum(name).alias(name) for name in columns))
        ).rows
    # A groupBy would shuffle by key and timestamp, forcing downstream windows to shuffle again.
    key_window = Window.partitionBy(*keys).orderBy("at")
    sums = (
        F.sum(name).over(key_window.rangeBetween(0, 0)).alias(name) for name in columns
    )
    summed = df.select(*keys, "at", *sums, lead("at").over(key_window).alias("next_at"))
    return summed.filter("next_at IS DISTINCT FROM at").drop("next_at")


def with_running_sums(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], may_be_hot: bool = True
) -> DataFrame:
    """Add running sums as ``<column>_so_far``.

    The input must be unique by key and timestamp. It is read twice if ``may_be_hot`` is set.
    """
    if not may_be_hot:
        key_window = Window.partitionBy(*keys).orderBy("at")
        return df.withColumns(
            {f"{name}_so_far": F.sum(name).over(key_window) for name in columns}
        )
    bucket_keys = [*keys, "stretch"]
    bucketed = df.withColumn("stretch", expr(_TIME_BUCKET_EXPR))
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    cross_bucket_window = Window.partitionBy(*keys).orderBy("stretch")
    local_window = Window.partitionBy(*bucket_keys).orderBy("at")
    offsets = (
        (F.sum(name).over(cross_bucket_window) - col(name)).alias(f"{name}_so_far")
        for name in columns
    )
    running_sums = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(local_window)
        for name in columns
    }
    return (
        bucketed.join(bucket_totals.select(*bucket_keys, *offsets), bucket_keys)
        .withColumns(running_sums)
        .drop("stretch")
    )

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import operator
import pickle
import uuid
from collections.abc import Callable, Iterator
from functools import partial, wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    java_method,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from chargegrid.llm.arrays import byte_lengths, slice_by_size
from chargegrid.session import SESSION_SETTINGS

# Bytes or list items processed per slice in Python. Bounds the size of intermediate arrays regardless of batch size.
SLICE_SIZE = 2**21

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], list[pa.Array]]


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def column_named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().int % 10**12}"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_small_batches(step: Callable) -> Callable:
    """Limit the Arrow batch size for jobs run by the decorated DataFrame function, unless the session sets a limit.

    By default a text batch is tens of megabytes, and both the JVM and Python keep several off-heap copies of it.
    The session config is restored when the function returns.
    """

    @wraps(step)
    def wrapper(*args: object, **kwargs: object) -> object:
        conf = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ).sparkSession.conf
        if conf.get(_MAX_BATCH_BYTES_KEY, None) is not None:
            return step(*args, **kwargs)
        conf.set(_MAX_BATCH_BYTES_KEY, SESSION_SETTINGS[_MAX_BATCH_BYTES_KEY])
        try:
            return step(*args, **kwargs)
        finally:
            conf.unset(_MAX_BATCH_BYTES_KEY)

    return wrapper


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and Arrow and malloc would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def release_executor_heaps(spark: SparkSession) -> None:
    """Return unused executor heap to the OS by running one short garbage collection task per core.

    A JVM retains its peak heap size until a full GC, and the Python workers have to fit in the remaining
    memory.
    """
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(num_cores, numPartitions=num_cores).select(
        java_method(lit("java.lang.System"), lit("gc"))
    ).collect()


def _init_kernel(make_kernel: Callable[[], Kernel]) -> Kernel:
    """Free worker memory left over from earlier stages, then create the kernel."""
    gc.collect()
    release_memory()
    return make_kernel()


class _DeferredCall:
    """A function call that is evaluated when the object is unpickled."""

    def __init__(self, func: Callable, *args: object):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call


def with_kernel_columns(
    rows: DataFrame, source: Column, make_kernel: Callable[[], Kernel], **fields: str
) -> DataFrame:
    """Add or replace the columns in ``fields`` (name to type), computed by a kernel from a text or list column.

    Each Python worker creates its kernel once and calls it on size-limited slices. Only ``source`` is sent to Python.
    """
    field_names, slice_size = list(fields), SLICE_SIZE
    # A worker only retains the broadcasts of its latest task, so it never caches more kernels than one stage uses.
    kernel_factory = _DeferredCall(
        pickle.loads, cloudpickle.dumps(partial(_init_kernel, make_kernel))
    )
    broadcast_kernel = rows.sparkSession.sparkContext.broadcast(
        _DeferredCall(operator.call, kernel_factory)
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            is_list = pa.types.is_list(batch.type)
            sizes = (
                pc.list_value_length(batch).fill_null(0).to_numpy()
                if is_list
                else byte_lengths(batch)
            )
            for row_slice in slice_by_size(sizes, slice_size):
                yield pa.StructArray.from_arrays(
                    broadcast_kernel.value(batch[row_slice]), field_names
                )
        release_memory()

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    # The UDF is deterministic, but marking it otherwise stops the optimiser from re-evaluating it for a later filter.
    kernel_udf = arrow_udf(apply, schema).asNondeterministic()
    result_col = spare_name("fields")
    result_df = rows.withColumn(result_col, kernel_udf(source))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in field_names}
    ).drop(result_col)


def apply_per_group(
    groups: GroupedData, step: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Wrap ``applyInArrow`` to support bound methods, whose ``self`` Spark would mistake for a key parameter."""
    return groups.applyInArrow(
        lambda table: _run_and_release_memory(step, table), schema
    )


def apply_per_cogroup(
    left_groups: GroupedData,
    right_groups: GroupedData,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`apply_per_group`, but for two DataFrames cogrouped by key."""
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda left, right: _run_and_release_memory(step, left, right), schema
    )


def _run_and_release_memory(
    step: Callable[..., pa.Table], *tables: pa.Table
) -> pa.Table:
    result = step(*tables)
    release_memory()
    return result

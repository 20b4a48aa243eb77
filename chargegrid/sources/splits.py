"""Read text files of any size by input *split*, the byte ranges that Spark distributes among tasks.

This uses Spark's built-in text reader, so it supports every file system and codec available to the session.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

# Pickle the per-task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_text_chunks(spark: SparkSession, paths: list[str], line_sep: str) -> DataFrame:
    """Read files as ordered ``text`` chunks ending in ``line_sep``, each with its ``file`` and split ``start`` offset.

    A file's last chunk also gets the separator. A byte-order mark is dropped, and malformed bytes become U+FFFD.
    """
    return spark.read.text(paths, lineSep=line_sep).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        concat(make_valid_utf8("value"), lit(line_sep)).alias("text"),
    )


def group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Iterator[pa.Array]]]:
    """Yield the file, start offset and batched chunks of each split in one task of :func:`read_text_chunks`."""

    def iter_split_slices() -> Iterator[tuple[str, int, pa.Array]]:
        for batch in filter(len, batches):
            files, starts, texts = batch.columns
            is_boundary = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(starts[1:], starts[:-1]),
            )
            for begin, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                yield files[begin].as_py(), starts[begin].as_py(), texts[
                    begin:end
                ].cast(pa.string())

    for (file, start), slices in groupby(
        iter_split_slices(), key=lambda split_slice: split_slice[:2]
    ):
        yield file, start, (texts for *_, texts in slices)


def concat_chunks(chunks: pa.Array, end_offsets: Sequence[int]) -> pa.Array:
    """Concatenate consecutive chunks into one string per group, given each group's exclusive end offset."""
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), chunks), ""
    )


def concat_ordered(text_column: str, *order_by: str) -> Column:
    """Return an aggregate expression that reassembles text spanning multiple splits, sorted by ``order_by``."""
    return array_join(
        sort_array(collect_list(struct(*order_by, text_column)))[text_column], ""
    )


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

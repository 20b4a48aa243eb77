"""Parallel reader for GeoJSON FeatureCollections of any size. Each task holds at most one block of a file in memory.

1. Split the text after closing braces, regardless of line breaks, and group the chunks into *blocks*. For each block,
   count the quotes and compute the net nesting depth change for both start states: outside and inside a string.
2. Use cumulative sums of these values to determine each block's actual start state and nesting depth.
3. Split each block at the commas that separate the elements of ``features``, and count the elements.
4. Number the features using cumulative counts. Only segments at block boundaries are shuffled for reassembly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from chargegrid.operators.scaling import materialize, with_join_hint
from chargegrid.sources.splits import (
    group_by_split,
    concat_chunks,
    preceding_rows_window,
    read_text_chunks,
    concat_ordered,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target block size. A block may exceed it by at most one feature.
BLOCK_BYTES = 2**22

# Nesting depth change per byte value. The collection's members are at depth 1, and their elements at depth 2.
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_CHAR = np.array([byte in b'[]{},"' for byte in range(256)])
_ELEMENT_DEPTH = 2
_FEATURES_START_PATTERN = re.compile(rb'[{,]\s*"features"\s*:\s*\[\Z')

_BLOCK_ID_TYPE = pa.struct(
    {"file": pa.string(), "start": pa.int64(), "number": pa.int64()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "place": _BLOCK_ID_TYPE,
        "text": pa.binary(),
        **dict.fromkeys(("quotes", "rise_if_outside", "rise_if_inside"), pa.int64()),
    }
)
# A segment is the text between two separators. ``in_features`` is null until a member opens or closes in the block.
# ``begun_before`` is the running count of elements started before that point; ``begun_after``, of features after it.
_SEGMENT_SCHEMA = pa.schema(
    {
        "place": _BLOCK_ID_TYPE,
        "text": pa.string(),
        **dict.fromkeys(("in_features", "is_first", "is_last"), pa.bool_()),
        **dict.fromkeys(("begun_before", "begun_after"), pa.int64()),
    }
)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Return ``feature_no, text`` for each element of ``features`` in a file, or in a folder's files ordered by name.

    Numbering starts at 0. Whitespace and member order do not matter. A truncated file yields no features, so that
    a partial collection is never mistaken for a complete one.
    """
    blocks = materialize(
        read_text_chunks(spark, [path], "}").mapInArrow(
            _build_blocks, from_arrow_schema(_BLOCK_SCHEMA)
        )
    )
    blocks_with_state = blocks.rows.join(
        with_join_hint(_compute_block_start_states(blocks.rows), blocks.size), "place"
    )
    raw_segments = blocks_with_state.select(
        "place", "text", "in_string", "depth"
    ).mapInArrow(_split_blocks, from_arrow_schema(_SEGMENT_SCHEMA))
    segments = materialize(raw_segments).rows

    # This unpartitioned window only processes one narrow row per block.
    preceding_window = preceding_rows_window(Window.orderBy("place"))
    features_started = expr("IF(starts_in_features, begun_before, 0) + begun_after")
    block_offsets = (
        segments.where("is_last")
        .withColumn(
            "starts_in_features",
            last("in_features", ignorenulls=True).over(preceding_window),
        )
        .select(
            "place",
            "starts_in_features",
            zeroifnull(F.sum(features_started).over(preceding_window)).alias(
                "first_no"
            ),
        )
    )
    numbered = (
        segments.join(with_join_hint(block_offsets, blocks.size), "place")
        .where("coalesce(in_features, starts_in_features)")
        .withColumn("feature_no", col("first_no") + features_started - 1)
    )
    is_boundary = col("is_first") | col("is_last")
    reassembled = (
        numbered.where(is_boundary)
        .groupBy("feature_no")
        .agg(concat_ordered("text", "place"))
    )
    return numbered.where(~is_boundary).select("feature_no", "text").union(reassembled)


def _compute_block_start_states(blocks: DataFrame) -> DataFrame:
    """Return ``place, in_string, depth`` at the start of each block, excluding files with unclosed brackets."""
    file_window = Window.partitionBy("place.file")
    preceding_window = preceding_rows_window(file_window.orderBy("place"))
    depth_change = expr("sum(IF(in_string, rise_if_inside, rise_if_outside))")
    return (
        blocks.withColumn(
            "in_string", zeroifnull(F.sum("quotes").over(preceding_window)) % 2 == 1
        )
        .withColumns(
            {
                "depth": zeroifnull(depth_change.over(preceding_window)),
                "left_open": depth_change.over(file_window),
            }
        )
        .where("left_open <= 0")
        .select("place", "in_string", "depth")
    )


def _find_structural_chars(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, byte values and running quote parity of all brackets, commas and unescaped quotes."""
    data = np.frombuffer(re.sub(rb"\\.", b"__", text), np.uint8)
    positions = np.flatnonzero(_IS_STRUCTURAL_CHAR[data])
    return (
        positions,
        data[positions],
        np.logical_xor.accumulate(data[positions] == ord('"')),
    )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, start, chunk_batches in group_by_split(batches):
        for block_no, text in enumerate(
            text for pieces in chunk_batches for text in _concat_into_blocks(pieces)
        ):
            _, chars, quote_parity = _find_structural_chars(text)
            counts = (
                (chars == ord('"')).sum(),
                _DEPTH_DELTAS[chars[~quote_parity]].sum(),
                _DEPTH_DELTAS[chars[quote_parity]].sum(),
            )
            yield pa.record_batch(
                [[value] for value in ((file, start, block_no), text, *counts)],
                _BLOCK_SCHEMA,
            )


def _concat_into_blocks(pieces: pa.Array) -> list[bytes]:
    block_ids = np.cumsum(pc.binary_length(pieces).to_numpy()) // BLOCK_BYTES
    return (
        concat_chunks(pieces, np.flatnonzero(np.diff(block_ids, append=-1)) + 1)
        .cast(pa.binary())
        .to_pylist()
    )


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            yield pa.record_batch(
                list(zip(*_extract_segments(**block))), _SEGMENT_SCHEMA
            )


def _extract_segments(
    place: dict, text: bytes, in_string: bool, depth: int
) -> Iterator[tuple]:
    """Yield the segments of a block that may belong to a feature. The last segment is always included."""
    positions, chars, quote_parity = _find_structural_chars(text)
    is_syntax = (quote_parity == in_string) & (chars != ord('"'))
    depth_deltas = _DEPTH_DELTAS[chars[is_syntax]]
    depths = depth + np.cumsum(depth_deltas)
    separator_positions = positions[is_syntax][
        np.maximum(depths, depths - depth_deltas) == _ELEMENT_DEPTH
    ].tolist()

    in_features = None
    begun_before = 0
    begun_after = 0
    last_bracket_pos = 0
    for sep_pos, end in pairwise([-1, *separator_positions, len(text)]):
        content = text[sep_pos + 1 : end]
        is_first = sep_pos < 0
        is_last = end == len(text)
        if not is_first:
            if text[sep_pos] != ord(","):
                in_features = bool(
                    _FEATURES_START_PATTERN.search(text, last_bracket_pos, sep_pos + 1)
                )
                last_bracket_pos = sep_pos
            if not (content.strip() or is_last):
                continue
            begun_before += in_features is None
            begun_after += in_features is True
        if in_features is not False or is_last:
            yield place, content, in_features, is_first, is_last, begun_before, begun_after

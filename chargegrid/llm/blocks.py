"""Document blocks, for operators that look up texts in a sharded table and need the texts again afterwards.

A document's block is derived from its id, so a retried task sees the same block. Texts are compressed with Zstandard
before the shuffle; its entropy coding uses about a third less disk and network than the shuffle's own codec.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from chargegrid.llm.frames import Kernel, sanitise_text, with_kernel_columns


def with_compressed_text(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its compressed UTF-8 bytes. Nulls are compressed as empty strings."""
    return with_kernel_columns(
        docs, sanitise_text(), _make_compress_kernel, text="binary"
    )


def _make_compress_kernel() -> Kernel:
    compress = zstandard.ZstdCompressor(level=3).compress
    return lambda texts: [
        pa.array(map(compress, _to_numpy(texts.cast(pa.binary()))), pa.binary())
    ]


def decompress(compressed: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, _to_numpy(compressed)),
        pa.large_binary(),
    )


def get_uncompressed_sizes(compressed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.fromiter(
        map(zstandard.frame_content_size, _to_numpy(compressed)), np.int64
    )


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)

"""Remove repeated passages, using a count-min sketch (Cormode and Muthukrishnan, 2005) as a prefilter.

A sketch that can distinguish duplicate windows from unique ones needs a few counters per window, so it grows with the
corpus and is never broadcast. Documents are partitioned into *blocks*, which run two queries over a ``relay`` network:

1. *Find duplicate candidates (suspects).* Each block sends a sparse sketch, at two or three bytes per window. The
   sketches of neighbouring blocks are merged, then merged again into dense counters, one set per hash shard. The sketch
   never underestimates, so there are no false negatives.
2. *Check each candidate for an earlier occurrence.* Candidates are grouped exactly, first within their block and then
   at every hop, and only the earliest of each group is forwarded.

A node forwards any window at most twice, so even a passage in a third of all documents does not become a hot key. Each
node handles about one block's worth of windows, and the texts are shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from chargegrid.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from chargegrid.llm.blocks import decompress, with_compressed_text
from chargegrid.llm.frames import (
    column_named,
    apply_per_cogroup,
    apply_per_group,
    get_shuffle_partitions,
)
from chargegrid.llm.relay import (
    MESSAGE_SCHEMA,
    MergeResult,
    RelayNetwork,
    RelayQuery,
    read_answers,
    squeeze,
    decompress_payload,
)
from chargegrid.llm.words import (
    TokenizedTexts,
    generate_hash_multipliers,
    compute_ngram_hashes,
    split_words,
)

# Number of rows in the sketch, and the minimum number of counters per window in each row.
_SKETCH_DEPTH, _COUNTERS_PER_WINDOW = 3, 3
# Extra bits in a sketch key, beyond those needed to index every byte of the corpus.
_SPARE_KEY_BITS = 3
# Minimum amount of text that justifies a separate task.
_MIN_BYTES = 2**16
_MAX_ID = np.iinfo(np.int64).max

_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, counts: bool = True, block_bytes: int = 2**22
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs earlier in the corpus.

    An occurrence is earlier if it has a lower ``doc_id`` or starts sooner in the same text. Windows are evaluated on
    the original input. Each word is removed with its trailing whitespace, and the rest of the text is unchanged. If
    ``counts`` is true, ``n_words`` and ``n_removed`` columns are added.

    Null texts stay null and have zero words, and long texts are not truncated. Null ids sort last, and rows that share
    an id are ordered by a hash of their text, so only one of two duplicate rows keeps its passages. Other columns pass
    through unless their name collides with an output column. Empty input gives an empty result.

    Each task holds about ``block_bytes`` of text at a time, regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    num_tasks = min(get_shuffle_partitions(docs), total_bytes // _MIN_BYTES + 1)
    network = RelayNetwork.of_at_least(
        max(num_tasks, math.ceil(total_bytes / block_bytes)), num_tasks
    )
    kernels = _BlockKernels(
        network, window, key_bits=min(total_bytes.bit_length() + _SPARE_KEY_BITS, 64)
    )

    passthrough_columns = [name for name in docs.columns if name != "text"]
    passthrough_struct = struct(
        *(
            column_named(name).alias(f"column_{i}")
            for i, name in enumerate(passthrough_columns)
        )
    )
    keyed_docs = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc_id"),
        pmod(xxhash64("doc_id", "text"), lit(2**32)).alias("lot"),
        isnotnull("text").alias("has_text"),
        passthrough_struct.alias("carried"),
        "text",
    )
    # Range-partition on the ``lot`` hash, so the order of rows that share an id does not depend on the block count.
    assigned_docs = keyed_docs.withColumn(
        "node", shiftright(col("lot") * network.nodes, 32).cast("int")
    )
    # All three steps read the same columns, so Spark runs this exchange once and reuses it.
    by_block = network.by_node(with_compressed_text(assigned_docs))

    estimates = network.ask(
        apply_per_group(by_block, kernels.send_sketch, MESSAGE_SCHEMA),
        DUPLICATE_CANDIDATE_QUERY,
    )
    duplicates = network.ask(
        apply_per_cogroup(by_block, estimates, kernels.send_suspects, MESSAGE_SCHEMA),
        EARLIER_OCCURRENCE_QUERY,
    )
    output_schema = StructType(
        [keyed_docs.schema["carried"], *StructType.fromDDL(_CLEANED_SCHEMA)]
    )
    cleaned = apply_per_cogroup(
        by_block, duplicates, kernels.remove_words, output_schema
    )

    restored_columns = {
        name: col("carried")[f"column_{i}"]
        for i, name in enumerate(passthrough_columns)
    } | {"text": col("text")}
    count_columns = ("n_words", "n_removed") if counts else ()
    return cleaned.select(
        *(
            restored_columns[name].alias(name)
            for name in docs.columns
            if name.lower() not in count_columns
        ),
        *count_columns,
    )


def _merge_sketches(keys: np.ndarray) -> MergeResult:
    """Merge keys into a sparse sketch: a sorted list in which a key appears twice if its count is two or more."""
    order = np.argsort(keys[0])
    is_retained = _first_two_per_run(keys[0, order])
    merged_indices = np.empty_like(order)
    merged_indices[order] = np.cumsum(is_retained) - 1
    return MergeResult(order[is_retained], merged_indices, np.zeros(len(order), bool))


def _exceeds_one(keys: np.ndarray) -> np.ndarray:
    """Build a dense count-min sketch and return a mask of the keys whose estimated count exceeds one."""
    width_bits = (_COUNTERS_PER_WINDOW * keys.shape[1]).bit_length()
    is_candidate = True
    for multiplier in generate_hash_multipliers(_SKETCH_DEPTH, "sketch"):
        buckets = (keys[0] * multiplier >> np.uint64(64 - width_bits)).view(np.int64)
        counters = np.zeros(2**width_bits, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        is_candidate &= counters[buckets] > 1
    return is_candidate


def _group_candidates(suspects: np.ndarray) -> MergeResult:
    """Deduplicate candidates by 96-bit fingerprint, keeping the first occurrence with the lowest document id."""
    order = np.argsort(suspects[2].view(np.int64), kind="stable")
    fingerprints = pack_binary(
        suspects[:2].T[order].ravel(), 2 * np.arange(len(order) + 1)
    )
    # Group ids are assigned in order of first appearance.
    group_ids = fingerprints.dictionary_encode().indices.to_numpy()
    first_indices = order[run_start_mask(np.maximum.accumulate(group_ids))]
    merged_indices = np.empty_like(order)
    is_duplicate = np.ones(len(order), bool)
    merged_indices[order], is_duplicate[first_indices] = group_ids, False
    return MergeResult(first_indices, merged_indices, is_duplicate)


DUPLICATE_CANDIDATE_QUERY = RelayQuery(_merge_sketches, _exceeds_one)
EARLIER_OCCURRENCE_QUERY = RelayQuery(
    _group_candidates, lambda suspects: _group_candidates(suspects).settled
)


@dataclass(frozen=True)
class _BlockKernels:
    """Per-block kernels that run before, between and after the two relay queries."""

    network: RelayNetwork
    window: int
    key_bits: int

    def send_sketch(self, docs: pa.Table) -> pa.Table:
        words = split_words(decompress(docs["text"]))
        keys = np.sort(
            self._keys(
                self._window_hashes(words.hashes()[0], "route")[self._places(words)]
            )
        )
        return self.network.send(
            docs["node"][0].as_py(), keys[:, _first_two_per_run(keys[0])]
        )

    def send_suspects(self, docs: pa.Table, estimates: pa.Table) -> pa.Table:
        """Send the block's first occurrence of each candidate, recording all positions and routes in ``note``."""
        docs = _sort_block(docs)
        words = split_words(decompress(docs["text"]))
        positions, (word_route_hashes, word_check_hashes) = (
            self._places(words),
            words.hashes(),
        )
        route_hashes = self._window_hashes(word_route_hashes, "route")[positions]
        keys = self._keys(route_hashes)
        sketch = _merge_sketches(keys)
        is_candidate = read_answers(
            estimates, self.network.digits(keys[:, sketch.passed])
        )[sketch.proxies]

        positions = positions[is_candidate]
        check_hashes = self._window_hashes(word_check_hashes, "check")[positions] >> 32
        doc_ids = docs["doc_id"].to_numpy()[
            np.searchsorted(words.bounds, positions, side="right") - 1
        ]
        candidates = np.stack(
            [route_hashes[is_candidate], check_hashes, doc_ids.view(np.uint64)]
        )
        is_first = ~_group_candidates(candidates).settled
        metadata = np.stack(
            [positions, is_first, self.network.digits(candidates) * is_first]
        ).astype(np.uint64)
        first_occurrences = candidates.compress(is_first, axis=1)
        return self.network.send(
            docs["node"][0].as_py(),
            first_occurrences,
            note=squeeze(metadata) if len(positions) else None,
        )

    def remove_words(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        docs = _sort_block(docs)
        texts = decompress(docs["text"])
        words, (data, text_offsets) = split_words(texts), unpack_binary(texts)
        positions = _get_duplicate_positions(duplicates)
        is_removed = _interval_coverage_mask(
            positions, positions + self.window, len(words.starts)
        )

        text_ends = np.repeat(text_offsets[1:], np.diff(words.bounds))
        word_ends = np.minimum(np.append(words.starts, len(data))[1:], text_ends)
        cleaned_data = data[
            ~_interval_coverage_mask(
                words.starts[is_removed], word_ends[is_removed], len(data), np.int8
            )
        ]
        cleaned_offsets = (
            text_offsets
            - lengths_to_offsets((word_ends - words.starts) * is_removed)[words.bounds]
        )
        return pa.table(
            {
                "carried": docs["carried"],
                "text": pc.if_else(
                    docs["has_text"],
                    pack_binary(cleaned_data, cleaned_offsets).cast(pa.string()),
                    None,
                ),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
            }
        )

    def _places(self, words: TokenizedTexts) -> np.ndarray:
        """Return the index, within the block, of each window's first word."""
        return concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - self.window + 1, 0)
        )

    def _window_hashes(self, word_hashes: np.ndarray, purpose: str) -> np.ndarray:
        return compute_ngram_hashes(
            word_hashes, generate_hash_multipliers(self.window, purpose)
        )

    def _keys(self, route_hashes: np.ndarray) -> np.ndarray:
        return route_hashes[None] & np.uint64(2**64 - 2 ** (64 - self.key_bits))


def _sort_block(docs: pa.Table) -> pa.Table:
    """Sort the block deterministically, regardless of the order in which its rows arrived."""
    return docs.sort_by([(name, "ascending") for name in ("doc_id", "lot", "text")])


def _first_two_per_run(sorted_values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(sorted_values), bool)
    mask[2:] = sorted_values[2:] != sorted_values[:-2]
    return mask


def _get_duplicate_positions(responses: pa.Table) -> np.ndarray:
    if not len(responses):
        return np.empty(0, np.int64)
    positions, is_first, digits = decompress_payload(
        responses["note"].drop_null()[0].as_py()
    )
    is_duplicate = is_first == 0
    is_duplicate[~is_duplicate] = read_answers(
        responses, digits[~is_duplicate].astype(np.uint16)
    )
    return positions[is_duplicate].astype(np.int64)


def _interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int, dtype: np.dtype = np.int32
) -> np.ndarray:
    """Return a mask of which of ``size`` positions fall in any interval. Starts must be unique, and so must ends."""
    deltas = np.zeros(size + 1, dtype)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=dtype) > 0

"""Per-task kernels for near-duplicate grouping.

A *tile* is either one block of shingle sets compared pairwise, or two blocks where each set is compared with every set
in the other. The kernels expect rows sorted by ``tile`` and ``side``, and process many small tiles per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chargegrid.llm.arrays import (
    run_start_mask,
    concat_ranges,
    slice_by_size,
    unpack_binary,
    rebatch_by_group,
)
from chargegrid.llm.blocks import decompress, get_uncompressed_sizes
from chargegrid.llm.frames import SLICE_SIZE
from chargegrid.llm.minhash import CandidateFilter, MinHashConfig

# Values of the ``side`` column: a tile's only block, or the first or second of its two blocks.
ALONE, FIRST, SECOND = range(3)

_PAIR_BATCH_SIZE = 2**14

Batches = Iterator[pa.RecordBatch]
Step = Callable[[MinHashConfig, Batches], Batches]


def with_candidates(settings: MinHashConfig, batches: Batches) -> Batches:
    """Yield the rows that pass the signature filter with at least one other row in their tile."""
    for rows, offsets in rebatch_by_group(batches, ["tile"]):
        candidate_filter = _build_candidate_filter(settings, rows)
        has_candidate = np.zeros(len(rows), bool)
        for left, right in _iter_candidate_pairs(rows, offsets):
            needs_check = ~(has_candidate[left] & has_candidate[right])
            has_candidate[
                np.concatenate(
                    candidate_filter.survivors(left[needs_check], right[needs_check])
                )
            ] = True
        yield from rows.filter(has_candidate).to_batches()


def meetings(settings: MinHashConfig, batches: Batches) -> Batches:
    """From LSH bucket tiles, yield each ``set_no`` with the block (``met``) of each candidate passing the filter."""
    for rows, offsets in rebatch_by_group(batches, ["tile"]):
        candidate_filter = _build_candidate_filter(
            settings, rows, rows["bucket"].to_numpy() % settings.bands
        )
        set_ids, sizes, blocks, old_blocks = (
            rows[name].to_numpy()
            for name in ("set_no", "n_shingles", "block", "old_block")
        )
        common_counts = rows["common"].fill_null(-1).to_numpy()
        for left, right in _iter_candidate_pairs(rows, offsets):
            # Common-shingle counts give an upper bound on the overlap only if both sets were included in the count.
            max_overlap = np.minimum(common_counts[left], common_counts[right])
            needs_check = (old_blocks[left] != old_blocks[right]) & (
                (max_overlap < 0)
                | settings.is_similar(max_overlap, sizes[left], sizes[right])
            )
            left, right = candidate_filter.survivors(
                left[needs_check], right[needs_check]
            )
            matches = pa.table(
                {
                    "set_no": set_ids[np.append(left, right)],
                    "met": blocks[np.append(right, left)],
                }
            )
            yield from matches.group_by(
                matches.column_names, use_threads=False
            ).aggregate([]).to_batches()


def sightings(settings: MinHashConfig, batches: Batches) -> Batches:
    """Yield each distinct ``shingle`` per slice of texts, with its ``set_no``, or null if several texts contain it."""
    for batch in batches:
        for chunk in slice_by_size(get_uncompressed_sizes(batch["text"]), SLICE_SIZE):
            shingle_sets = list(
                settings.shingle_hashes(_decompress_texts(batch[chunk]))
            )
            set_ids = np.repeat(
                batch["set_no"][chunk].to_numpy(), list(map(len, shingle_sets))
            )
            shingles, first_indices, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            exclusive_set_ids = pa.array(set_ids[first_indices], mask=counts > 1)
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "set_no": exclusive_set_ids}
            )


def spanning_links(settings: MinHashConfig, batches: Batches) -> Batches:
    """Yield ``node, root`` edges that connect all similar pairs in each tile, verified on the full shingle sets."""
    for tiles, tile_offsets in rebatch_by_group(batches, ["tile"]):
        for chunk in slice_by_size(
            np.add.reduceat(get_uncompressed_sizes(tiles["text"]), tile_offsets[:-1]),
            SLICE_SIZE,
        ):
            offsets = tile_offsets[chunk.start : chunk.stop + 1]
            yield _link_tiles(
                settings, tiles[offsets[0] : offsets[-1]], offsets - offsets[0]
            )


def _decompress_texts(rows: pa.Table | pa.RecordBatch) -> pa.Array:
    return decompress(rows["text"]).view(pa.large_string())


def _build_candidate_filter(
    settings: MinHashConfig, rows: pa.Table, bands: np.ndarray | None = None
) -> CandidateFilter:
    bands = np.zeros(len(rows), int) if bands is None else bands
    return CandidateFilter(
        settings,
        unpack_binary(rows["signature"])[0],
        rows["n_shingles"].to_numpy(),
        bands,
    )


def _iter_candidate_pairs(
    rows: pa.Table, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row index pairs in order and in bounded batches, skipping pairs with the same ``node``."""
    row_indices = np.arange(len(rows))
    tile_sizes = np.diff(offsets)
    sides = rows["side"].to_numpy()
    nodes = rows["node"].to_numpy()
    tile_ends = np.repeat(offsets[1:], tile_sizes)
    # Each row pairs with a suffix of its tile: all later rows in a one-block tile, otherwise the whole second block.
    second_block_sizes = np.repeat(
        np.add.reduceat(sides == SECOND, offsets[:-1], dtype=np.int64), tile_sizes
    )
    pair_counts = np.select(
        [sides == ALONE, sides == FIRST],
        [tile_ends - row_indices - 1, second_block_sizes],
    )
    for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(tile_ends[chunk] - pair_counts[chunk], pair_counts[chunk])
        nodes_differ = nodes[left] != nodes[right]
        yield left[nodes_differ], right[nodes_differ]


def _link_tiles(
    settings: MinHashConfig, rows: pa.Table, offsets: np.ndarray
) -> pa.RecordBatch:
    """Verify unconnected candidate pairs on their full sets, and link each node to the lowest id in its component."""
    shingle_sets, sizes = (
        settings.shingle_sets(_decompress_texts(rows)),
        rows["n_shingles"].to_numpy(),
    )
    # Only shingles that occur at least twice in these rows can be in an intersection.
    is_common = np.bincount(np.concatenate(shingle_sets)) > 1
    shingle_sets = [shingles[is_common[shingles]] for shingles in shingle_sets]
    common_counts = np.array(list(map(len, shingle_sets)))
    in_probe_set = np.zeros(len(is_common), bool)
    node_ids, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    candidate_filter = _build_candidate_filter(settings, rows)
    roots = np.arange(len(node_ids))
    for left, right in _iter_candidate_pairs(rows, offsets):
        may_be_similar = settings.is_similar(
            np.minimum(common_counts[left], common_counts[right]),
            sizes[left],
            sizes[right],
        )
        needs_check = may_be_similar & (
            roots[node_indices[left]] != roots[node_indices[right]]
        )
        left, right = candidate_filter.survivors(left[needs_check], right[needs_check])
        for start, end in pairwise([*np.flatnonzero(run_start_mask(left)), len(left)]):
            probe, candidates = left[start], right[start:end]
            candidates = candidates[
                roots[node_indices[candidates]] != roots[node_indices[probe]]
            ]
            if not len(candidates):
                continue
            in_probe_set[shingle_sets[probe]] = True
            overlaps = np.array(
                [
                    np.count_nonzero(in_probe_set[shingle_sets[candidate]])
                    for candidate in candidates
                ]
            )
            in_probe_set[shingle_sets[probe]] = False
            roots_to_merge = roots[
                node_indices[
                    [
                        probe,
                        *candidates[
                            settings.is_similar(
                                overlaps, sizes[probe], sizes[candidates]
                            )
                        ],
                    ]
                ]
            ]
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_linked = roots != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_linked], "root": node_ids[roots[is_linked]]}
    )

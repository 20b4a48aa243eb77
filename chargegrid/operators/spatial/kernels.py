"""Arrow UDFs for the few steps that run in Python, each on a bounded group or batch prepared by Spark."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Blocks with up to this many locations are too numerous and too small to justify a matrix product each.
_SMALL_BLOCK_SIZE = 32
# Compute distances in batches of this size so the working arrays fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 65_536


def merge_linked_nodes(links: pa.Table) -> pa.Table:
    """Run union-find on one tile's ``node, other_node`` edges, setting ``root`` to each component's minimum node.

    The remaining columns are constant within a tile and are passed through.
    """
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["other_node"].to_numpy()], return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]
    tile = links.drop_columns(["node", "other_node"]).take(
        np.zeros(len(nodes), dtype=np.int64)
    )
    return tile.append_column("node", pa.array(nodes)).append_column(
        "root", pa.array(nodes[root])
    )


def choose_in_turn(conflicts: pa.Table) -> pa.Table:
    """Greedily assign one tile's gaps, in ``turn`` order, to the first chosen ``rival`` in range, or else to themselves.

    A gap is omitted if its assignment depends on a rival that is unresolved in this tile.
    """
    sorted_conflicts = conflicts.sort_by(
        [(name, "ascending") for name in ("turn", "gap", "rival_turn", "rival")]
    )
    covered_by: dict[int, int] = {}
    deferred_gap = None
    for gap, rival, is_chosen in zip(
        *(
            sorted_conflicts[name].to_numpy().tolist()
            for name in ("gap", "rival", "is_chosen")
        )
    ):
        if gap in covered_by or gap == deferred_gap:
            continue
        if is_chosen or rival == gap or covered_by.get(rival) == rival:
            covered_by[gap] = rival
        elif rival not in covered_by:
            deferred_gap = gap
    return pa.table(
        {
            "gap": pa.array(covered_by.keys(), pa.int64()),
            "covered_by": pa.array(covered_by.values(), pa.int64()),
        }
    )


def sum_block_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the weighted sum of angular distances from each of a row's ``sites`` to the locations in its ``block``.

    Yields one row per site: the pass-through columns, then ``site``, ``weight`` and the sum as ``angle``.
    """
    for batch in batches:
        sites, locations = batch["sites"].flatten(), batch["block"].flatten()
        site_counts, block_sizes = (
            batch[name].value_lengths().to_numpy() for name in ("sites", "block")
        )
        site_offsets, block_offsets = (
            np.cumsum(counts) - counts for counts in (site_counts, block_sizes)
        )
        origins, targets = (
            np.column_stack([structs.field(axis) for axis in "xyz"])
            for structs in (sites, locations)
        )
        shares = locations.field("share").to_numpy()
        site_to_row = np.repeat(np.arange(batch.num_rows), site_counts)

        angles = np.zeros(len(sites))
        # Vectorize across all small blocks, one position at a time.
        active_sites = np.flatnonzero(block_sizes[site_to_row] <= _SMALL_BLOCK_SIZE)
        for position in range(_SMALL_BLOCK_SIZE):
            active_sites = active_sites[
                block_sizes[site_to_row[active_sites]] > position
            ]
            target_idx = block_offsets[site_to_row[active_sites]] + position
            chords = np.linalg.norm(origins[active_sites] - targets[target_idx], axis=1)
            angles[active_sites] += (
                2 * np.arcsin(np.minimum(chords / 2, 1)) * shares[target_idx]
            )
        for row in np.flatnonzero(block_sizes > _SMALL_BLOCK_SIZE):
            site_slice = slice(site_offsets[row], site_offsets[row] + site_counts[row])
            block_slice = slice(
                block_offsets[row], block_offsets[row] + block_sizes[row]
            )
            angles[site_slice] = _sum_weighted_angles(
                origins[site_slice], targets[block_slice], shares[block_slice]
            )

        passthrough = batch.drop_columns(["sites", "block"]).take(site_to_row)
        yield pa.RecordBatch.from_arrays(
            [
                *passthrough.columns,
                sites.field("site"),
                sites.field("weight"),
                pa.array(angles),
            ],
            names=[*passthrough.schema.names, "site", "weight", "angle"],
        )


def _sum_weighted_angles(
    origins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each origin's weighted sum of angular distances to all targets.

    Evaluates |a - b|^2 = |a|^2 + |b|^2 - 2 a.b as a matrix product. Centring on the targets' centroid limits
    cancellation error, and slightly shrinking the squared norms makes a location's distance to itself exactly 0.
    """
    centroid = np.average(targets, axis=0, weights=weights)
    a = (origins - centroid) / 2
    b = (targets - centroid) / 2
    a_squared, b_squared = (
        (vectors * vectors).sum(axis=1) * (1 - 1e-15) for vectors in (a, b)
    )
    left = np.column_stack([a, a_squared, np.ones(len(a))])
    right = np.vstack([-2 * b.T, np.ones(len(b)), b_squared])
    sums = np.empty(len(a))
    chunk_size = max(1, _DISTANCE_BATCH_SIZE // len(b))
    for start in range(0, len(a), chunk_size):
        buffer = left[start : start + chunk_size] @ right
        np.arcsin(np.sqrt(np.clip(buffer, 0, 1, out=buffer), out=buffer), out=buffer)
        sums[start : start + chunk_size] = 2 * (buffer @ weights)
    return sums


# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

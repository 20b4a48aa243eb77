"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (after Cao and Wang, 2004).

The candidates are clustered into the cells of a ``vector_index``. Each cell is processed by its own task and represents
one score list per query, which is pruned as far as possible:

1. Each query fetches the top hits from its most promising cells. The k-th best score is a safe cutoff.
2. The same cutoff is sent to every other cell that could reach it. A bounding ball per leaf gives an upper bound on its
   scores, so a query is never sent to most cells and skips most leaves in the rest. In the remaining leaves, the
   leading dimensions give a partial score, and an entry is kept if the norm of the tail dimensions could raise that
   score to the cutoff.
3. Only those entries are fully scored, by adding the tail dimensions. The task emits the ones that reach the cutoff.

No score list is read in two phases, and no product is computed twice.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, sequence

from chargegrid.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from chargegrid.llm.vector_index import (
    Cell,
    TreeConfig,
    VectorIndex,
    build_index,
    route,
    cogroup_by_node,
)
from chargegrid.llm.vectors import (
    to_matrix,
    select_top_k_hits,
    rank_top_k_hits,
    select_valid_vectors,
)
from chargegrid.operators.scaling import materialize

# Approximate number of cells per page of the bounding-ball directory that queries are checked against.
PAGE_CELLS = 128
# One in this many dimensions is deferred to phase 3: those with the smallest norm across a cell's vectors.
_TAIL_SHARE = 8
_QUERY_BATCH_SIZE = 256

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 256,
    shape: TreeConfig = TreeConfig(),
    products: Accumulator | None = None,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs have ``vec_id, embedding``; other columns are ignored. Each component x is quantised to
    floor(scale * x), and the score is the integer inner product, saturating at the int64 limits. Ties are broken by the
    smaller id, and a query never matches its own id. Shorter vectors are zero-padded. See :func:`select_valid_vectors`
    for null, non-finite and duplicate rows. The result is empty if either input is empty.

    ``shape`` only affects how much is pruned, not the result. To measure pruning, pass an accumulator as ``products``
    to count the scalar multiplications performed during scoring.
    """
    if k < 1:
        raise ValueError("k must be positive")
    kernels = _SearchKernels(k, scale, products)
    index = build_index(select_valid_vectors(candidates), shape)
    valid_queries = materialize(select_valid_vectors(queries)).rows
    initial_routes = materialize(route(index, valid_queries, k, width=1)).rows
    initial_hits = materialize(
        rank_top_k_hits(
            cogroup_by_node(
                index.cells_for(k), initial_routes, kernels.list_heads, _HITS_SCHEMA
            ),
            k,
        )
    ).rows

    cutoffs = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS cutoff"
    )
    searched_cells = initial_routes.groupBy("id").agg(
        collect_list("node").alias("gathered")
    )
    remaining_routes = _find_candidate_cells(
        index,
        valid_queries.join(searched_cells, "id").join(cutoffs, "id", "left"),
        kernels,
    )
    return rank_top_k_hits(
        initial_hits.drop("rank").union(
            cogroup_by_node(
                index.cells_for(k),
                remaining_routes,
                kernels.collect_and_resolve,
                _HITS_SCHEMA,
            )
        ),
        k,
    )


def _find_candidate_cells(
    index: VectorIndex, queries: DataFrame, kernels: _SearchKernels
) -> DataFrame:
    """Return ``id, vector, cutoff, node`` for each unsearched cell with a leaf whose upper bound reaches the cutoff."""
    num_pages = index.cells.size // PAGE_CELLS + 1
    bounding_balls = index.cells_for(kernels.k).mapInArrow(
        kernels.enclose_leaves, "cell string, balls binary"
    )
    directory = bounding_balls.withColumn("node", pmod(F.hash("cell"), lit(num_pages)))
    replicated_queries = queries.withColumn(
        "node", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    schema = "id bigint, vector array<double>, cutoff bigint, gathered array<string>, reached array<string>"
    reachable_cells = cogroup_by_node(
        directory, replicated_queries, kernels.look_up, schema
    )
    return reachable_cells.selectExpr(
        "id", "vector", "cutoff", "explode(array_except(reached, gathered)) AS node"
    )


@dataclass(frozen=True)
class _SearchKernels:
    """Executor-side Arrow kernels for the search phases."""

    k: int
    scale: int
    products: Accumulator | None

    def list_heads(self, queries: pa.Table, cell_table: pa.Table) -> pa.Table:
        hits = []
        for cell, query_matrix, cell_matrix in self._operands(queries, cell_table):
            # Fetch k + 1 hits, since one of them may be the query itself.
            limit = min(self.k + 1, len(cell_matrix))
            for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
                scores = _clip_to_int64(
                    query_matrix[start : start + _QUERY_BATCH_SIZE] @ cell_matrix.T
                )
                query_idx, vector_idx = np.nonzero(
                    scores >= np.partition(scores, -limit)[:, [-limit]]
                )
                hits.append(
                    self._best(
                        queries["id"].to_numpy()[start + query_idx],
                        cell.ids[vector_idx],
                        scores[query_idx, vector_idx],
                    )
                )
            self._count(len(query_matrix) * cell_matrix.size)
        return _concat_hits(hits)

    def enclose_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (Cell.unpacked(payload, self.k) for payload in batch["payload"])
            bounding_balls = [
                pickle.dumps(
                    _compute_bounding_balls(self._quantised(cell.vectors), cell)
                )
                for cell in cells
            ]
            yield pa.record_batch(
                {"cell": batch["node"], "balls": pa.array(bounding_balls, pa.binary())}
            )

    def look_up(self, queries: pa.Table, page: pa.Table) -> pa.Table:
        bounding_balls = [
            pickle.loads(payload) for payload in page["balls"].to_pylist()
        ]
        num_dims = max((centres.shape[1] for centres, _ in bounding_balls), default=1)
        query_matrix = self._quantised(to_matrix(queries["vector"], num_dims))
        cutoffs = _get_float_cutoffs(queries)
        is_reachable = np.zeros((len(queries), len(page)), bool)
        for cell_idx, (centres, radii) in enumerate(bounding_balls):
            is_reachable[:, cell_idx] = _may_reach_cutoff(
                query_matrix[:, : centres.shape[1]], cutoffs, centres, radii
            ).any(axis=1)
        cell_names = page["cell"].take(np.nonzero(is_reachable)[1]).combine_chunks()
        reachable_cells = to_list_array(
            cell_names, lengths_to_offsets(is_reachable.sum(axis=1))
        )
        passthrough_columns = {
            name: queries[name] for name in ("id", "vector", "cutoff")
        }
        return pa.table(
            {
                **passthrough_columns,
                "gathered": queries["gathered"].cast(reachable_cells.type),
                "reached": reachable_cells,
            }
        )

    def collect_and_resolve(self, queries: pa.Table, cell_table: pa.Table) -> pa.Table:
        hits = []
        query_ids = queries["id"].to_numpy()
        cutoffs = _get_float_cutoffs(queries)
        for cell, query_matrix, cell_matrix in self._operands(queries, cell_table):
            is_reachable = _may_reach_cutoff(
                query_matrix.astype(float),
                cutoffs,
                *_compute_bounding_balls(cell_matrix.astype(float), cell),
            )
            (query_lead, query_tail), (cell_lead, cell_tail) = _split_dimensions(
                query_matrix, cell_matrix
            )
            for leaf_queries, (start, stop) in zip(
                map(np.flatnonzero, is_reachable.T), pairwise(_leaf_offsets(cell))
            ):
                upper_bounds = query_lead[leaf_queries] @ cell_lead[start:stop].T
                row_idx, col_idx = np.nonzero(
                    upper_bounds >= cutoffs[leaf_queries, None]
                )
                query_idx = leaf_queries[row_idx]
                vector_idx = start + col_idx
                partial_scores = (
                    upper_bounds[row_idx, col_idx]
                    - query_lead[query_idx, -1] * cell_lead[vector_idx, -1]
                )
                scores = partial_scores + (
                    query_tail[query_idx] * cell_tail[vector_idx]
                ).sum(axis=1)
                if (is_hit := scores >= cutoffs[query_idx]).any():
                    hits.append(
                        self._best(
                            query_ids[query_idx[is_hit]],
                            cell.ids[vector_idx[is_hit]],
                            _clip_to_int64(scores[is_hit]),
                        )
                    )
                self._count(
                    upper_bounds.size * (query_lead.shape[1] - 1)
                    + len(query_idx) * query_tail.shape[1]
                )
        return _concat_hits(hits)

    def _operands(
        self, queries: pa.Table, cell_table: pa.Table
    ) -> Iterator[tuple[Cell, np.ndarray, np.ndarray]]:
        """Yield the probed cell, if any, and both quantised matrices: as doubles if sums stay exact, else as Python ints."""
        if len(queries) and len(cell_table):
            cell = Cell.unpacked(cell_table["payload"][0], self.k)
            query_matrix, cell_matrix = map(
                self._quantised,
                (to_matrix(queries["vector"], cell.tree.width), cell.vectors),
            )
            if (
                int(np.abs(query_matrix).max() + 1)
                * int(np.abs(cell_matrix).max() + 1)
                * query_matrix.shape[1]
                >= 2**48
            ):
                query_matrix, cell_matrix = map(
                    np.frompyfunc(int, 1, 1), (query_matrix, cell_matrix)
                )
            yield cell, query_matrix, cell_matrix

    def _quantised(self, matrix: np.ndarray) -> np.ndarray:
        limit = np.finfo(float).max / self.scale
        return np.floor(self.scale * matrix.clip(-limit, limit))

    def _best(
        self, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        is_not_self = query_ids != vec_ids
        return select_top_k_hits(
            query_ids[is_not_self], vec_ids[is_not_self], scores[is_not_self], self.k
        )

    def _count(self, products: int) -> None:
        if self.products is not None:
            self.products.add(products)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _leaf_offsets(cell: Cell) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(cell.leaves)), len(cell.leaves))


def _compute_bounding_balls(
    vectors: np.ndarray, cell: Cell
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and radius of each leaf's bounding ball, padded to cover rounding error in the upper bounds."""
    leaves = np.split(vectors, _leaf_offsets(cell)[1:-1])
    centres = np.array([leaf.mean(axis=0) for leaf in leaves])
    radii = np.array(
        [_row_norms(leaf - centre).max() for leaf, centre in zip(leaves, centres)]
    )
    return centres, radii + 1e-9 * (radii + _row_norms(centres))


def _may_reach_cutoff(
    queries: np.ndarray, cutoffs: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a query-by-ball mask of the balls whose upper bound reaches the cutoff. An overflowed bound never prunes."""
    upper_bounds = queries @ centres.T + np.outer(_row_norms(queries), radii)
    return (upper_bounds >= cutoffs[:, None]) | ~np.isfinite(upper_bounds)


def _get_float_cutoffs(queries: pa.Table) -> np.ndarray:
    """Return the cutoffs as doubles just below their exact values. A null or int64-minimum cutoff disables pruning."""
    int_cutoffs = queries["cutoff"].fill_null(_LOWEST).to_numpy()
    return np.where(
        int_cutoffs == _LOWEST,
        -np.inf,
        np.nextafter(int_cutoffs.astype(float), -np.inf),
    )


def _split_dimensions(*sides: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split each matrix into lead and tail dimensions, appending the tail's rounded-up norm to the lead.

    The inner product of two leads is the partial score plus an upper bound on the tail's contribution. Matrices of
    Python ints are rare, so they keep all their dimensions in the lead.
    """
    if sides[0].dtype == object:
        return [
            (np.column_stack([matrix, np.zeros(len(matrix), object)]), matrix[:, :0])
            for matrix in sides
        ]
    tail_dims, lead_dims = np.split(
        np.argsort(_row_norms(sides[-1].T)), [sides[-1].shape[1] // _TAIL_SHARE]
    )
    return [
        (
            np.column_stack(
                [matrix[:, lead_dims], np.ceil(_row_norms(matrix[:, tail_dims]))]
            ),
            matrix[:, tail_dims],
        )
        for matrix in sides
    ]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LOWEST, _HIGHEST) if scores.dtype == object else scores
    ).astype(np.int64)


def _concat_hits(hits: list[pa.Table]) -> pa.Table:
    empty = np.empty(0, np.int64)
    return (
        pa.concat_tables(hits).combine_chunks()
        if hits
        else select_top_k_hits(empty, empty, empty, 0)
    )

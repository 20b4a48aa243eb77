"""Approximate nearest neighbour search over a k-means tree, with the search width calibrated to a target recall.

All candidates are stored in a ``vector_index``. Each query traverses the subtrees in best-bin-first order, is routed
only to the cells within the search width, and is scored only against the leaves that it probes in those cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, xxhash64

from chargegrid.llm.vector_index import (
    Cell,
    TreeConfig,
    VectorIndex,
    build_index,
    leaves_within,
    route,
    cogroup_by_node,
)
from chargegrid.llm.vectors import (
    to_matrix,
    select_top_k_hits,
    inner_products,
    rank_top_k_hits,
    select_valid_vectors,
)
from chargegrid.operators.scaling import materialize

_QUERY_BATCH_SIZE = 256
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, effort double"


@dataclass(frozen=True)
class TreeSearchConfig(TreeConfig):
    """Tree and calibration settings. The search width is increased until the recall measured on at most
    ``calibration_sample`` queries, minus two standard errors, reaches ``recall``.
    """

    recall: float = 0.95
    calibration_sample: int = 256


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` candidates by inner product.

    If there are fewer than ``k`` candidates, all are returned. Both inputs have ``vec_id, embedding``; other columns
    are ignored. Scores are exact doubles, ties are broken by the smaller id, and a query never matches its own id.
    Shorter vectors are zero-padded. Zero and empty vectors are excluded; see :func:`select_valid_vectors` for null,
    non-finite and duplicate rows. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    is_nonzero = exists("vector", lambda component: component != 0)
    index = build_index(select_valid_vectors(candidates, is_nonzero), settings)
    valid_queries = materialize(select_valid_vectors(queries, is_nonzero)).rows
    return search(
        index,
        valid_queries,
        k,
        calibrate_search_width(index, valid_queries, k, settings),
    ).drop("effort")


def calibrate_search_width(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    settings: TreeSearchConfig = TreeSearchConfig(),
) -> float:
    """Return the smallest search width that meets the target recall on a sample of the queries."""
    sample = queries.orderBy(xxhash64("id"), "id").limit(settings.calibration_sample)
    ground_truth = (
        search(index, sample, k, math.inf).select("query_id", "effort").toArrow()
    )
    efforts, (_, query_idx) = ground_truth["effort"].to_numpy(), np.unique(
        ground_truth["query_id"].to_numpy(), return_inverse=True
    )
    for width in np.unique(efforts).tolist():
        recalls = np.bincount(query_idx, efforts <= width) / np.bincount(query_idx)
        if (
            recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
            >= settings.recall
        ):
            return width
    return math.inf


def search(index: VectorIndex, queries: DataFrame, k: int, width: float) -> DataFrame:
    """Return the top ``k`` hits per ``id, vector`` query from the leaves within ``width``, each with its ``effort``."""
    routed_queries = route(index, queries, k, width)
    return rank_top_k_hits(
        cogroup_by_node(
            index.cells_for(k),
            routed_queries,
            partial(_search_cell, k, width),
            _HITS_SCHEMA,
        ),
        k,
    )


def _search_cell(k: int, width: float, queries: pa.Table, held: pa.Table) -> pa.Table:
    """Return each query's top ``k`` hits from the leaves that it probes in this cell."""
    hits = [
        select_top_k_hits(
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            k,
            effort=np.empty(0),
        )
    ]
    for payload in held["payload"]:
        cell = Cell.unpacked(payload, k)
        batch_starts = range(0, len(queries), _QUERY_BATCH_SIZE)
        hits += [
            _search_leaves(k, width, queries[start : start + _QUERY_BATCH_SIZE], cell)
            for start in batch_starts
        ]
    return pa.concat_tables(hits)


def _search_leaves(k: int, width: float, queries: pa.Table, cell: Cell) -> pa.Table:
    query_matrix = to_matrix(queries["vector"], cell.tree.width)
    cell_matrix = cell.vectors
    query_ids = queries["id"].to_numpy()
    efforts = queries["effort"].to_numpy()
    probe_ranks = np.zeros((len(query_matrix), len(cell.tree.sizes)), np.int32)
    for row, leaves in zip(
        probe_ranks, leaves_within(k, width, cell.tree, query_matrix, efforts)
    ):
        row[leaves] = np.arange(1, len(leaves) + 1)

    scores = np.full((len(query_matrix), len(cell_matrix)), -np.inf)
    for leaf in np.flatnonzero(probe_ranks.any(axis=0)):
        leaf_queries = np.flatnonzero(probe_ranks[:, leaf])
        leaf_slice = slice(*np.searchsorted(cell.leaves, [leaf, leaf + 1]))
        scores[leaf_queries, leaf_slice] = (
            query_matrix[leaf_queries] @ cell_matrix[leaf_slice].T
        )
    scores[query_ids[:, None] == cell.ids] = -np.inf

    # Matrix multiplication rounds inconsistently, so rescore every hit above or within tolerance of the k-th score.
    tolerance = (
        4
        * cell.tree.width
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(cell_matrix).max()
    )
    kth_scores = np.partition(scores, -min(k, len(cell_matrix)))[
        :, -min(k, len(cell_matrix))
    ]
    query_idx, vector_idx = np.nonzero(
        ~(scores < (kth_scores - tolerance)[:, None]) & (scores != -np.inf)
    )
    exact_scores = inner_products(query_matrix, cell_matrix, query_idx, vector_idx)
    effort = efforts[query_idx] * probe_ranks[query_idx, cell.leaves[vector_idx]]
    return select_top_k_hits(
        query_ids[query_idx], cell.ids[vector_idx], exact_scores, k, effort=effort
    )

"""Helpers shared by the two vector searches: input validation, matrix conversion and top-k ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from chargegrid.llm.arrays import run_start_mask, concat_ranges, to_contiguous_array


def select_valid_vectors(
    embeddings: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Convert ``vec_id, embedding`` to double-precision ``id, vector``, optionally filtering on ``vector``.

    Rows are dropped if the id or vector is null, or if any component is null or not finite. Duplicate ids are resolved
    by keeping the lexicographically smallest vector.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    vectors = vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return (
        (vectors if condition is None else vectors.filter(condition))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def get_max_dimension(*columns: pa.Array | pa.ChunkedArray) -> int:
    return max(
        1, *(pc.max(pc.list_value_length(column)).as_py() or 0 for column in columns)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width``."""
    vectors = to_contiguous_array(vectors)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, get_max_dimension(vectors))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of the given row pairs, summing in dimension order so that equal vectors tie exactly."""
    total = np.zeros(len(left_rows), left.dtype)
    for left_column, right_column in zip(left.T, right.T):
        total += left_column[left_rows] * right_column[right_rows]
    return total


def select_top_k_hits(
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    **extra_columns: np.ndarray,
) -> pa.Table:
    """Return the top ``k`` hits per query within a single task."""
    hits = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores, **extra_columns}
    )
    hits = hits.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    counts = np.diff(
        np.flatnonzero(run_start_mask(hits["query_id"].to_numpy())), append=len(hits)
    )
    return hits.filter(concat_ranges(np.zeros_like(counts), counts) < k)


def rank_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query with their ``rank``. Spark applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), *hits.columns[1:]).filter(
        col("rank") <= k
    )

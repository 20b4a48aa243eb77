"""Test exact and approximate vector search against brute-force scoring of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from chargegrid.llm import vector_index
from chargegrid.llm.approximate_search import (
    TreeSearchConfig,
    calibrate_search_width,
    nearest_neighbours,
    search,
)
from chargegrid.llm.exact_search import exact_top_k
from chargegrid.llm.kmeans_tree import KMeansTree
from chargegrid.llm.vector_index import Cell, TreeConfig, build_index, route
from chargegrid.llm.vectors import select_valid_vectors
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import vectors, with_conflicting_columns

INVALID_VECTOR_ROWS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [-math.inf]),
    (None, [9.0, 9.0]),
]


def product(one, other):
    total = 0
    for left, right in zip(one, other):
        total += left * right
    return total


def quantised_product(one, other):
    unclamped = product(
        *(
            [math.floor(256 * component) for component in vector]
            for vector in (one, other)
        )
    )
    return min(max(unclamped, -(2**63)), 2**63 - 1)


def brute_force_top_k(queries, rows, k, score_fn):
    results = []
    for query_id, query in sorted(queries):
        top_k = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def make_vector_dfs(spark, *row_sets):
    return [
        with_conflicting_columns(
            vectors(spark, [*rows, *INVALID_VECTOR_ROWS]),
            "id",
            "vector",
            "score",
            "leaf",
        )
        for rows in row_sets
    ]


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(20, 16))[rng.integers(20, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )


@pytest.mark.parametrize("width", [5, 17])
def test_exact_search_handles_ties_duplicates_and_negative_scores(
    spark, width, any_corpus_size
):
    coarse_vectors = (
        np.random.default_rng(0).integers(-3, 3, (100, width)) / 200
    ).tolist()
    rows = list(
        enumerate([[0.0] * 5, [], [0.5], *coarse_vectors, *[coarse_vectors[0]] * 50])
    )
    queries = rows[:4] + rows[5::9]
    actual_df = exact_top_k(
        *make_vector_dfs(spark, queries, rows), 5, shape=TreeConfig(leaf_vectors=4)
    )
    assert collect_sorted_tuples(actual_df) == brute_force_top_k(
        queries, rows, 5, quantised_product
    )


@pytest.mark.parametrize("shape, share", [("clustered", 0.15), ("uniform", 0.95)])
def test_pruning_skips_most_products_on_clustered_data_and_avoids_recomputation(
    spark, shape, share
):
    points = (
        make_clustered_vectors(3000)
        if shape == "clustered"
        else np.random.default_rng(2).normal(size=(3000, 16))
    )
    rows = list(enumerate(points.tolist()))
    product_counter = spark.sparkContext.accumulator(0)
    actual_df = exact_top_k(
        *make_vector_dfs(spark, rows[::60], rows),
        5,
        shape=TreeConfig(leaf_vectors=30),
        products=product_counter,
    )
    assert collect_sorted_tuples(actual_df) == brute_force_top_k(
        rows[::60], rows, 5, quantised_product
    )
    assert 0 < product_counter.value < share * len(rows[::60]) * points.size


@pytest.mark.parametrize("cell_vectors", [2, 100])
def test_exact_search_stays_exact_beyond_double_precision_and_saturates_on_overflow(
    spark, monkeypatch, cell_vectors
):
    monkeypatch.setattr(vector_index, "CELL_VECTORS", cell_vectors)
    monkeypatch.setattr(vector_index, "_SAMPLED_PER_LEAF", 1)
    rows = list(
        enumerate(
            [
                [1e7, 0.004],
                [1e7, 0.008],
                [1e7, 0.012],
                [-1e7, 0.0],
                [3e38, 0.0],
                [-3e38, 1.0],
            ]
        )
    )
    assert collect_sorted_tuples(
        exact_top_k(*make_vector_dfs(spark, rows, rows), 3)
    ) == brute_force_top_k(rows, rows, 3, quantised_product)


@pytest.mark.parametrize("shape", ["clustered", "uniform", "uneven lengths"])
def test_approximate_search_meets_target_recall_with_exact_scores(
    spark, shape, any_corpus_size
):
    rng = np.random.default_rng(1)
    points = (
        make_clustered_vectors(1500)
        if shape == "clustered"
        else rng.normal(size=(1500, 16))
    )
    rows = list(
        enumerate(
            (
                points
                * (rng.lognormal(size=(1500, 1)) if shape == "uneven lengths" else 1)
            ).tolist()
        )
    )
    config = TreeSearchConfig(
        leaf_vectors=30, branching=6, fit_sample=1000, calibration_sample=40
    )
    actual = collect_sorted_tuples(
        nearest_neighbours(*make_vector_dfs(spark, rows[::15], rows), 10, config)
    )
    expected = brute_force_top_k(rows[::15], rows, 10, product)
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert all(
        score == product(rows[query_id][1], rows[vec_id][1])
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


def test_approximate_search_breaks_ties_by_id_and_ignores_zero_vectors(
    spark, any_corpus_size
):
    rows = list(
        enumerate(
            [*(make_clustered_vectors(400) / 10).tolist(), *[[0.7, 1.1] * 8] * 200]
        )
    )
    zero_rows = [(900, [0.0] * 16), (901, [])]
    actual_df = nearest_neighbours(
        *make_vector_dfs(spark, rows[400::50] + zero_rows, rows + zero_rows), 5
    )
    assert collect_sorted_tuples(actual_df) == brute_force_top_k(
        rows[400::50], rows, 5, product
    )


def test_search_width_is_small_on_clustered_data_and_grows_with_recall(spark):
    vectors_df = select_valid_vectors(
        vectors(spark, enumerate(make_clustered_vectors(3000).tolist()))
    )
    index = build_index(vectors_df, TreeSearchConfig(leaf_vectors=30, branching=6))
    low_recall_width, high_recall_width = (
        calibrate_search_width(index, vectors_df, 10, TreeSearchConfig(recall=recall))
        for recall in (0.5, 0.95)
    )
    assert low_recall_width < high_recall_width < len(get_leaf_sizes(index)) / 4


def get_leaf_sizes(index):
    cells = [
        Cell.unpacked(payload, k=10**6)
        for payload in index.cells.rows.toArrow()["payload"]
    ]
    return [size for cell in cells for size in Counter(cell.leaves).values()]


def test_leaf_sizes_stay_bounded_when_table_is_much_larger_than_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_index, "CELL_VECTORS", 256)
    points = make_clustered_vectors(20_000)
    config = TreeSearchConfig(leaf_vectors=32, fit_sample=200)
    vectors_df = select_valid_vectors(vectors(spark, enumerate(points.tolist())))
    index = build_index(vectors_df, config)
    queries_df = vectors_df.filter("id % 40 = 0")
    leaf_sizes = get_leaf_sizes(index)
    assert (
        len(index.levels) > 1
        and sum(leaf_sizes) == len(points)
        and max(leaf_sizes) <= 32
        and np.mean(leaf_sizes) > 12
    )

    actual = collect_sorted_tuples(
        search(
            index, queries_df, 10, calibrate_search_width(index, queries_df, 10, config)
        ),
        "query_id",
        "vec_id",
    )
    scores = points[::40] @ points.T
    scores[np.arange(500), np.arange(500) * 40] = -np.inf
    expected = {
        (40 * query_index, vec_id)
        for query_index, neighbour_ids in enumerate(np.argsort(-scores)[:, :10])
        for vec_id in neighbour_ids
    }
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_duplicate_vectors_are_all_indexed_but_only_first_cells_are_probed(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_index, "CELL_VECTORS", 50)
    vectors_df = select_valid_vectors(vectors(spark, enumerate([[1.0, 2.0]] * 1000)))
    index = build_index(vectors_df)
    assert get_leaf_sizes(index) == [50] * 20
    assert [
        route(index, vectors_df.limit(1), k, math.inf).count() for k in (49, 50)
    ] == [1, 2]
    assert collect_sorted_tuples(
        search(index, vectors_df.filter("id = 7"), 50, 1), "vec_id"
    ) == [(vec_id,) for vec_id in range(51) if vec_id != 7]


def test_traversal_visits_every_leaf_once():
    tree = KMeansTree.fit(make_clustered_vectors(500), leaf_size=10, branching=4)
    assert sorted(tree.best_bins(np.ones(16))) == sorted(
        set(tree.assign(make_clustered_vectors(500)))
    )


@pytest.mark.parametrize(
    "find, measure", [(exact_top_k, quantised_product), (nearest_neighbours, product)]
)
def test_handles_fewer_than_k_vectors_duplicate_ids_and_empty_input(
    spark, find, measure
):
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.5, 4.0]), (3, [-0.5])]
    assert collect_sorted_tuples(
        find(*make_vector_dfs(spark, rows * 2, [*rows * 2, (3, [7.0])]), 5)
    ) == brute_force_top_k(rows, rows, 5, measure)
    assert (
        collect_sorted_tuples(find(vectors(spark, rows), vectors(spark, []), 5)) == []
    )
    assert (
        collect_sorted_tuples(find(vectors(spark, []), vectors(spark, rows), 5)) == []
    )

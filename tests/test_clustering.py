"""Test DBSCAN and silhouette scores against brute-force reference implementations on edge-case point layouts."""

import math
import random
from contextlib import nullcontext

import numpy as np
import pytest

from chargegrid.config import COARSE_MODEL, MAIN_MODEL, DbscanConfig
from chargegrid.operators import clusters, scaling, silhouette
from chargegrid.operators.dbscan import fit_clusters
from chargegrid.operators.spatial.boxtree import BoxTree
from chargegrid.plans import clustering as clustering_queries
from tests import brute_force
from tests.brute_force import moved
from tests.helpers import (
    as_if_huge,
    assert_same_rows,
    point_id,
    make_points_df,
    collect_sorted_tuples,
    work_done,
)

MODELS = [
    MAIN_MODEL,
    DbscanConfig("strict", 300, 4),
    COARSE_MODEL,
    DbscanConfig("lenient", 300, 1),
]
CITY_CENTRE = (48.85, 2.35)


def make_random_locations(rng, origin, count, span_m):
    return [
        moved(origin, rng.uniform(0, span_m), rng.uniform(0, span_m))
        for _ in range(count)
    ]


def make_arc_locations(centre, radius_m, degrees):
    angles = map(math.radians, degrees)
    return [
        moved(centre, radius_m * math.sin(angle), radius_m * math.cos(angle))
        for angle in angles
    ]


def make_edge_case_locations():
    rng = random.Random(3)
    chain = [moved((45.0, 5.0), east_m=250 * step) for step in range(260)]
    dense_groups = [
        location
        for east in (0, 330, 700)
        for location in make_random_locations(rng, moved(CITY_CENTRE, 0, east), 90, 40)
    ]
    clusters_sharing_border_point = [
        moved((40.0, 9.0), east_m=east)
        for east in (-420, -400, -380, -280, 0, 280, 380, 400, 420)
    ]
    antimeridian_and_poles = [
        (10.0, 179.9995),
        (10.0, -179.9995),
        (89.9995, 0.0),
        (89.9995, 180.0),
        (-90.0, 7.0),
        (-90.0, -100.0),
    ]
    # Two pairs of dense arcs: the bounding boxes are within eps in both pairs, but the arcs themselves in only one.
    arcs = []
    for centre, gap_m in (((-33.0, 151.0), 300.5), ((35.0, -100.0), 299.9)):
        arcs += make_arc_locations(centre, 5, range(0, 90)) + make_arc_locations(
            centre, 5 + gap_m, np.arange(30, 60, 0.2)
        )
    locations = (
        make_random_locations(rng, CITY_CENTRE, 250, 5000)
        + chain
        + dense_groups
        + clusters_sharing_border_point
        + antimeridian_and_poles
        + arcs
    )
    locations += [(0.0, 0.0)] * 600
    rng.shuffle(locations)
    return locations


LOCATIONS = make_edge_case_locations()


def expected_labels(locations, model):
    labels, is_core = brute_force.dbscan(locations, model.eps_m, model.min_samples)
    roles = np.where(is_core, "core", np.where(labels >= 0, "border", "noise"))
    return [(point_id(i), int(labels[i]), str(roles[i])) for i in range(len(locations))]


@pytest.fixture(scope="module")
def points(spark):
    return make_points_df(
        spark, [*LOCATIONS, (None, 2.0), (math.nan, 2.0), (48.0, 181.0)]
    )


@pytest.fixture(
    scope="class", params=[nullcontext, as_if_huge], ids=["as it is", "as if huge"]
)
def clustering(request, points):
    with request.param():
        yield fit_clusters(points, MODELS)


class TestSeveralModelsAtOnce:
    @pytest.mark.parametrize(
        "model", range(len(MODELS)), ids=[model.name for model in MODELS]
    )
    def test_labels(self, points, clustering, model):
        assert collect_sorted_tuples(
            clusters.label_points(points, clustering, model)
        ) == expected_labels(LOCATIONS, MODELS[model])

    def test_scores(self, clustering):
        expected = []
        for model in MODELS:
            labels, _ = brute_force.dbscan(LOCATIONS, model.eps_m, model.min_samples)
            counts = int(labels.max()) + 1, int((labels < 0).sum())
            expected.append(
                (model.name, *counts, brute_force.silhouette(LOCATIONS, labels))
            )
        scores_df = silhouette.evaluate_models(clustering)
        assert_same_rows(
            collect_sorted_tuples(
                scores_df, "name", "clusters", "noise_points", "silhouette"
            ),
            expected,
        )

    def test_assigns_new_points_without_refitting(self, spark, clustering):
        new_locations = [
            *make_random_locations(
                random.Random(5), moved(CITY_CENTRE, -400, -400), 80, 2000
            ),
            (0.001, 0.0),
            (10.0, 180.0),
            (1.0, 1.0),
        ]
        labels, _ = brute_force.dbscan(
            LOCATIONS, MAIN_MODEL.eps_m, MAIN_MODEL.min_samples
        )
        neighbour_mask = (
            brute_force.haversine_matrix(new_locations, LOCATIONS) <= MAIN_MODEL.eps_m
        ) & (labels >= 0)
        neighbour_labels = [labels[row].tolist() for row in neighbour_mask]
        expected = [
            (
                point_id(i),
                min(cluster_ids, default=-1),
                len(cluster_ids),
                len(set(cluster_ids)),
            )
            for i, cluster_ids in enumerate(neighbour_labels)
        ]
        assert (
            collect_sorted_tuples(
                clusters.assign_points(make_points_df(spark, new_locations), clustering)
            )
            == expected
        )


def test_main_model_alone_matches_reference(points, any_size):
    labels_df = clusters.label_points(points, fit_clusters(points, [MAIN_MODEL]))
    assert collect_sorted_tuples(labels_df) == expected_labels(LOCATIONS, MAIN_MODEL)


def test_handles_extreme_eps_values(spark):
    points_df = make_points_df(
        spark, [CITY_CENTRE, CITY_CENTRE, moved(CITY_CENTRE, 0.01), (-48.85, -177.65)]
    )
    clustering = fit_clusters(
        points_df, [DbscanConfig("hair", 1e-9, 2), DbscanConfig("globe", 1e9, 2)]
    )
    scores = collect_sorted_tuples(
        silhouette.evaluate_models(clustering),
        "name",
        "clusters",
        "noise_points",
        "silhouette",
    )
    assert scores == [("globe", 1, 0, None), ("hair", 1, 2, None)]


def test_silhouette_estimate_is_accurate_when_large_cluster_is_downsampled(spark):
    rng = random.Random(11)
    dense_region = make_random_locations(rng, CITY_CENTRE, 2200, 150)
    chain = [moved(CITY_CENTRE, east_m=40 * step) for step in range(500)]
    small_clusters = [
        location
        for east in range(0, 20_000, 2500)
        for location in make_random_locations(rng, moved(CITY_CENTRE, 700, east), 9, 90)
    ]
    locations = dense_region + chain + small_clusters
    exact = brute_force.silhouette(locations, brute_force.dbscan(locations, 300, 2)[0])
    clustering = fit_clusters(make_points_df(spark, locations), [MAIN_MODEL])
    estimate = silhouette.evaluate_models(clustering, exact=False).first().silhouette
    assert 1e-9 < abs(estimate - exact) < 0.005


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_silhouette_estimate_is_accurate_when_small_clusters_are_downsampled(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    exact = (
        clustering_queries.cluster_silhouette(spark, data_dir)
        .first()
        .overall_silhouette
    )
    assert (
        1e-12
        < abs(
            clustering_queries.silhouette_estimate(spark, data_dir).first().silhouette
            - exact
        )
        < 0.005
    )


def test_silhouette_is_exact_for_cluster_of_over_fifty_blocks(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(silhouette, "BLOCK_SITES", 20)
    rng = random.Random(13)
    chain = [moved(CITY_CENTRE, 1500, 40 * step) for step in range(300)]
    small_clusters = [
        location
        for east in (-900, 2000)
        for location in make_random_locations(rng, moved(CITY_CENTRE, 0, east), 9, 90)
    ]
    locations = (
        make_random_locations(rng, CITY_CENTRE, 900, 700)
        + make_random_locations(rng, CITY_CENTRE, 200, 2)
        + [CITY_CENTRE] * 300
        + chain
        + small_clusters
    )
    exact = brute_force.silhouette(locations, brute_force.dbscan(locations, 300, 2)[0])
    scores_df = silhouette.evaluate_models(
        fit_clusters(make_points_df(spark, locations), [MAIN_MODEL])
    )
    assert scores_df.first().silhouette == pytest.approx(exact, abs=1e-11)


def test_models_reuse_distance_sums_for_shared_clusters(spark, any_size, monkeypatch):
    monkeypatch.setattr(silhouette, "BLOCK_SITES", 8)
    rng = random.Random(17)
    # Every model finds both large clusters. Only the first finds the three-point cluster, which is the nearest
    # neighbouring cluster for part of one large cluster.
    large_clusters = [
        moved(CITY_CENTRE, east_m=east + 50 * step)
        for east in (0, 3000)
        for step in range(30)
    ]
    locations = large_clusters + make_random_locations(
        rng, moved(CITY_CENTRE, east_m=-2200), 3, 50
    )
    models = [
        DbscanConfig(f"at least {min_samples}", 300, min_samples)
        for min_samples in (2, 4, 5)
    ]
    clustering = fit_clusters(make_points_df(spark, locations), models)

    labels_by_model = {
        model.name: brute_force.dbscan(locations, model.eps_m, model.min_samples)[0]
        for model in models
    }
    expected = [
        (name, brute_force.silhouette(locations, labels))
        for name, labels in labels_by_model.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(
            silhouette.evaluate_models(clustering), "name", "silhouette"
        ),
        expected,
    )
    assert (
        silhouette._build_point_clouds(clustering.members).facts["site_pairs"]
        == 2 * 30**2 + 3**2
    )


def test_batched_search_returns_nearest_cluster_candidates_per_site(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scaling, "BROADCAST_ROWS", 0)
    rng, variance = np.random.default_rng(19), 1e-7
    centroids = rng.uniform(0, 0.01, (300, 3))
    cluster_ids = np.arange(2000) % 4
    sites = centroids[cluster_ids] + rng.uniform(-0.001, 0.001, (2000, 3))
    squared_distances = ((sites[:, None] - centroids) ** 2).sum(axis=2)
    squared_distances[np.arange(2000), cluster_ids] = np.inf
    expected = list(
        map(
            tuple,
            np.argwhere(
                squared_distances
                <= squared_distances.min(axis=1, keepdims=True) + variance
            ).tolist(),
        )
    )

    def make_indexed_df(coordinates, id_column):
        rows = [(i, *xyz) for i, xyz in enumerate(coordinates.tolist())]
        return spark.createDataFrame(
            rows, f"{id_column} long, x double, y double, z double"
        )

    tree = BoxTree(
        make_indexed_df(centroids, "target").selectExpr(
            "*", "1L AS weight", f"{variance}D AS variance"
        ),
        len(centroids),
    )
    probes_df = make_indexed_df(sites, "site").selectExpr("*", "site % 4 AS own")
    with work_done(spark, tmp_path) as metrics:
        assert (
            collect_sorted_tuples(
                tree.contenders(probes_df, ["own"], excluding="own"), "site", "target"
            )
            == expected
        )
    assert metrics.rows_shuffled < 1.5 * len(sites)

"""Test point-in-polygon lookups, nearest-neighbor distances and site selection against brute-force references."""

import math
import random
from itertools import product

import numpy as np
import pytest

from chargegrid.config import CoverageConfig, CandidateGrid
from chargegrid.operators import siting
from chargegrid.operators.spatial import outlines
from chargegrid.operators.spatial.nearest import compute_nearest_distances
from chargegrid.plans import demand_sql, siting_sql
from chargegrid.plans import siting as siting_queries
from chargegrid.schemas import DOUBLE, FEEDS, INT, make_schema
from chargegrid.sources.boundaries import parse_outlines
from tests import brute_force
from tests.brute_force import is_inside, moved
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_points_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.odd_feeds import make_polygon_geojson, make_square_ring

NODE_SCHEMA = make_schema(
    row_no=INT,
    col_no=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    district=INT,
    priority=DOUBLE,
)


def make_lattice_nodes(lattice, rows, columns):
    return [
        {
            "row_no": row,
            "col_no": column,
            "latitude": lattice.latitude + lattice.step * row,
            "longitude": lattice.longitude + lattice.step * column,
        }
        for row, column in product(rows, columns)
    ]


def get_node_coordinates(nodes):
    return [(node["latitude"], node["longitude"]) for node in nodes]


def make_star_ring(rng, num_vertices):
    """Return a closed, star-shaped polygon ring with random radii around (0, 0)."""
    polar_coords = [
        (2 * math.pi * i / num_vertices, rng.uniform(1, 5)) for i in range(num_vertices)
    ]
    ring = [
        [radius * math.cos(angle), radius * math.sin(angle)]
        for angle, radius in polar_coords
    ]
    return [*ring, ring[0]]


def test_coordinates_and_nodes_match_first_strictly_containing_polygon(spark):
    diamond = [[0, -3], [3, 0], [0, 3], [-3, 0], [0, -3]]
    staircase = [
        [-6, -6],
        [-2, -6],
        [-2, -5],
        [-4, -5],
        [-4, -2],
        [-4, -2],
        [-6, -2],
        [-6, -6],
    ]
    polygons = [
        [diamond, make_square_ring(-1, -1, 1, 1)],
        [staircase[::-1]],
        [make_star_ring(random.Random(2), 200)],
        [make_square_ring(4, 4, 6, 6)],
    ] * 2
    features = [
        {"feature_no": i, "c_ar": 9 - i, "geojson": make_polygon_geojson(*rings)}
        for i, rings in enumerate(polygons)
    ]
    outlines_df = parse_outlines(make_df(spark, FEEDS["district_boundaries"], features))
    lattice = CandidateGrid(latitude=0, longitude=0, step=0.5)
    coords = get_node_coordinates(
        make_lattice_nodes(lattice, range(-14, 15), range(-14, 15))
    )
    matches_by_coord = {
        coord: [i for i, rings in enumerate(polygons) if is_inside(coord, rings)]
        for coord in coords
    }
    expected = [
        (*coord, 9 - matches[0], matches[0])
        for coord, matches in matches_by_coord.items()
        if matches
    ]
    assert (
        collect_sorted_tuples(
            outlines.generate_lattice_nodes(outlines_df, lattice).drop(
                "row_no", "col_no"
            )
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            outlines.locate_coordinates(make_points_df(spark, coords), outlines_df)
        )
        == expected
    )


@pytest.mark.parametrize(
    "corner",
    [(48.8, 2.2), (-17.0, 179.94), (89.94, 10.0)],
    ids=["city", "date line", "pole"],
)
def test_nearest_distances_match_brute_force_at_any_range(spark, any_size, corner):
    rng = random.Random(4)
    lattice = CandidateGrid(*corner)
    nodes = make_lattice_nodes(lattice, range(20), range(20))
    near_coords = [
        (corner[0] + rng.uniform(0.03, 0.054), corner[1] + rng.uniform(0.05, 0.09))
        for _ in range(60)
    ]
    far_coords = [(rng.uniform(-85, 85), rng.uniform(-180, 180)) for _ in range(150)]
    point_coords = [
        (latitude, (longitude + 180) % 360 - 180)
        for latitude, longitude in near_coords + far_coords
    ]
    distances_df = compute_nearest_distances(
        make_df(spark, NODE_SCHEMA, nodes),
        make_points_df(spark, point_coords),
        lattice=lattice,
    )
    expected = np.rint(
        brute_force.haversine_matrix(get_node_coordinates(nodes), point_coords).min(
            axis=1
        )
    ).tolist()
    assert [
        distance
        for _, _, distance in collect_sorted_tuples(
            distances_df, "row_no", "col_no", "distance_m"
        )
    ] == expected


@pytest.mark.parametrize(
    "coverage, gaps",
    [
        (CoverageConfig(), [301, 499]),
        (CoverageConfig(cutoff_m=None), [301, 499, 500, 4000]),
        (CoverageConfig(100, 301), [300]),
    ],
)
def test_coverage_gaps_use_rounded_distance(spark, coverage, gaps):
    nodes = make_lattice_nodes(CandidateGrid(), [0], range(0, 500, 100))
    point_coords = map(
        moved, get_node_coordinates(nodes), [300.4, 300.6, 499.4, 499.6, 4000]
    )
    gaps_df = siting.find_coverage_gaps(
        make_df(spark, NODE_SCHEMA, nodes),
        make_points_df(spark, point_coords),
        coverage,
    )
    assert collect_sorted_tuples(gaps_df, "distance_m") == [
        (distance,) for distance in gaps
    ]


def reference_greedy_plan(sites, spacing_m):
    def sort_key(site):
        return (
            math.inf if site["priority"] is None else -site["priority"],
            site["row_no"],
            site["col_no"],
        )

    sites = sorted(sites, key=sort_key)
    selected = brute_force.build_spaced_plan(get_node_coordinates(sites), spacing_m)
    return sorted(
        (sites[i]["row_no"], sites[i]["col_no"], gaps_covered)
        for i, gaps_covered in selected.items()
    )


@pytest.mark.parametrize("spacing_m", [300, 700])
def test_select_spaced_sites_matches_sequential_greedy(spark, any_size, spacing_m):
    rng = random.Random(6)
    sites = [
        {
            **node,
            "priority": (
                0.5 if node["row_no"] == 0 else rng.choice([None, 0.0, 0.2, 0.5, 0.9])
            ),
        }
        for node in make_lattice_nodes(CandidateGrid(), range(-5, 6), range(-20, 21))
    ]
    plan_df = siting.select_spaced_sites(make_df(spark, NODE_SCHEMA, sites), spacing_m)
    assert collect_sorted_tuples(
        plan_df, "row_no", "col_no", "gaps_covered"
    ) == reference_greedy_plan(sites, spacing_m)


@pytest.mark.parametrize("folder", ["medium_data", "odd_data"])
def test_spaced_site_plan_query_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = reference_greedy_plan(
        run_sql(siting_sql.SCORED_SITES, data_dir).to_pylist(), 300
    )
    assert (
        collect_sorted_tuples(
            siting_queries.spaced_site_plan(spark, data_dir),
            "row_no",
            "col_no",
            "gaps_covered",
        )
        == expected
    )


@pytest.mark.parametrize("folder", ["medium_data", "odd_data"])
def test_site_plan_by_district_includes_all_sites_and_deficits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sites = run_sql(siting_sql.SCORED_SITES, data_dir).to_pylist()
    district_by_site = {
        (site["row_no"], site["col_no"]): site["district"] for site in sites
    }
    deficits = {
        impact["district"]: impact["deficit"]
        for impact in run_sql(demand_sql.GRID_IMPACT, data_dir).to_pylist()
    }
    plan = reference_greedy_plan(sites, 300)
    expected = []
    for district in sorted(
        {*deficits, *(district_by_site[row, column] for row, column, _ in plan)}
    ):
        gaps_covered = [
            count
            for row, column, count in plan
            if district_by_site[row, column] == district
        ]
        deficit_per_site = (
            math.ceil(deficits[district] / len(gaps_covered))
            if gaps_covered and district in deficits
            else None
        )
        expected.append(
            (
                district,
                deficits.get(district),
                len(gaps_covered),
                sum(gaps_covered),
                deficit_per_site,
            )
        )
    assert (
        collect_sorted_tuples(siting_queries.site_plan_by_district(spark, data_dir))
        == expected
    )
    assert sum(row[2] for row in expected) == len(plan)


@pytest.mark.parametrize("folder", ["medium_data", "odd_data", "empty_data"])
def test_plan_coverage_gain_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    nodes = run_sql(siting_sql.NEAREST_DISTANCES, data_dir).to_pylist()
    planned_keys = (
        {
            site[:2]
            for site in reference_greedy_plan(
                run_sql(siting_sql.SCORED_SITES, data_dir).to_pylist(), 300
            )
        }
        if nodes
        else ()
    )
    sites = [node for node in nodes if (node["row_no"], node["col_no"]) in planned_keys]
    expected = []
    for district in {node["district"] for node in nodes}:
        district_nodes = [node for node in nodes if node["district"] == district]
        distances = np.array([node["distance_m"] for node in district_nodes])
        site_distances = np.rint(
            brute_force.haversine_matrix(
                get_node_coordinates(district_nodes), get_node_coordinates(sites)
            )
        ).min(axis=1)
        newly_covered_distances = distances[(distances > 300) & (site_distances <= 300)]
        covered_before, newly_covered, gaps_closed = (
            int(sum(distances <= 300)),
            len(newly_covered_distances),
            int(sum(newly_covered_distances < 500)),
        )
        counts = (
            len(district_nodes),
            sum(site["district"] == district for site in sites),
            covered_before,
            covered_before + newly_covered,
        )
        percentages = (
            count / len(district_nodes) * 100
            for count in (covered_before, covered_before + newly_covered, newly_covered)
        )
        expected.append(
            (district, *counts, gaps_closed, newly_covered - gaps_closed, *percentages)
        )
        assert gaps_closed == sum((distances > 300) & (distances < 500))
    assert_same_rows(
        collect_sorted_tuples(siting_queries.plan_coverage_gain(spark, data_dir)),
        expected,
    )


@pytest.mark.parametrize("folder", ["medium_data", "odd_data"])
def test_distance_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    nodes = run_sql(siting_sql.NEAREST_DISTANCES, data_dir).to_pylist()
    actual = collect_dicts(siting_queries.distance_quantiles(spark, data_dir))
    assert sorted(row["district"] for row in actual) == sorted(
        {node["district"] for node in nodes}
    )
    for row in actual:
        distances = sorted(
            node["distance_m"] for node in nodes if node["district"] == row["district"]
        )
        assert row["nodes"] == len(distances)
        for percentile in (50, 90, 99):
            target_rank, tolerance = (
                percentile / 100 * len(distances),
                0.005 * len(distances) + 1,
            )
            allowed_distances = [
                distance
                for rank, distance in enumerate(distances, start=1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert row[f"p{percentile}_m"] in allowed_distances

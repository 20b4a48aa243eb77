"""Properties of the steps that run in Python inside tasks."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargegrid.config import EARTH_RADIUS_M
from chargegrid.operators.spatial import kernels
from tests import brute_force

deterministic_settings = settings(derandomize=True, deadline=None, database=None)

nodes = st.integers(-20, 40)
# Offsets in whole metres, so that places often coincide or line up.
offsets = st.lists(
    st.tuples(st.integers(-500, 500), st.integers(-500, 500)), min_size=1, max_size=70
)


def locations_from_offsets(metres):
    return [brute_force.moved((48.85, 2.35), north, east) for north, east in metres]


def vectors(places):
    latitude, longitude = np.radians(places).T
    axes = (
        np.cos(latitude) * np.cos(longitude),
        np.cos(latitude) * np.sin(longitude),
        np.sin(latitude),
    )
    return [dict(zip("xyz", vector)) for vector in zip(*axes)]


def make_record_batch(pairs):
    """One row for each pair of sites and places. The slice gives the arrays an offset, as Arrow batches may have."""
    rows = [
        {
            "sites": [{"site": 0, "weight": 1, **vector} for vector in vectors(sites)],
            "block": [
                {**vector, "share": 1 / len(places)} for vector in vectors(places)
            ],
        }
        for sites, places in pairs
    ]
    return pa.RecordBatch.from_pylist(rows[:1] + rows).slice(1)


def get_mean_distances_m(batches):
    [angles] = kernels.sum_block_distances(batches)
    return angles["angle"].to_numpy() * EARTH_RADIUS_M


@deterministic_settings
@given(st.lists(st.tuples(nodes, nodes), min_size=1, max_size=60))
def test_every_node_gets_the_least_node_of_its_component(links):
    component = {node: {node} for link in links for node in link}
    for one, other in links:
        merged = component[one] | component[other]
        component.update(dict.fromkeys(merged, merged))
    found = kernels.merge_linked_nodes(
        pa.Table.from_pylist([dict(tile=7, node=a, other_node=b) for a, b in links])
    )
    assert found.to_pylist() == [
        dict(tile=7, node=node, root=min(component[node])) for node in sorted(component)
    ]


@deterministic_settings
@given(
    st.lists(
        st.tuples(offsets, offsets, st.sampled_from([1, 40])), min_size=1, max_size=3
    )
)
def test_short_and_long_blocks_give_mean_distances(layouts):
    pairs = [
        (locations_from_offsets(sites), locations_from_offsets(places) * copies)
        for sites, places, copies in layouts
    ]
    expected = np.concatenate(
        [
            brute_force.haversine_matrix(sites, places).mean(axis=1)
            for sites, places in pairs
        ]
    )
    assert get_mean_distances_m([make_record_batch(pairs)]) == pytest.approx(
        expected, rel=1e-10, abs=1e-8
    )

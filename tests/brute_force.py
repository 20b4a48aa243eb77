"""Single-machine reference implementations of the spatial algorithms, used to verify the distributed ones."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np

METRES_PER_DEGREE = math.radians(6_371_000)


def moved(place, north_m=0.0, east_m=0.0):
    latitude, longitude = place
    return (
        latitude + north_m / METRES_PER_DEGREE,
        longitude + east_m / METRES_PER_DEGREE / math.cos(math.radians(latitude)),
    )


def haversine_matrix(coords, other_coords):
    """Return the pairwise haversine distances in metres between two sets of coordinates."""
    (latitude, longitude), (other_latitude, other_longitude) = (
        np.radians(coords).T[:, :, None],
        np.radians(other_coords).T,
    )
    sin_half_dlat = np.sin((latitude - other_latitude) / 2)
    sin_half_dlon = np.sin((longitude - other_longitude) / 2)
    haversine = (
        sin_half_dlat**2 + np.cos(latitude) * np.cos(other_latitude) * sin_half_dlon**2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def dbscan(coords, eps_m, min_samples):
    """Return each point's cluster label (-1 for noise) and core flag, expanding clusters in input order."""
    is_neighbour = haversine_matrix(coords, coords) <= eps_m
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(coords), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            labels[seed], stack = labels.max() + 1, [seed]
            while stack:
                reached = np.flatnonzero(is_neighbour[stack.pop()] & (labels < 0))
                labels[reached] = labels[seed]
                stack.extend(reached[is_core[reached]])
    return labels, is_core


def silhouette(coords, labels):
    """Return the mean silhouette score of the non-noise points, or ``None`` if it is undefined."""
    coords = np.asarray(coords)[labels >= 0]
    labels = labels[labels >= 0]
    if not 2 <= len(set(labels)) < len(labels):
        return None
    sizes, scores = np.bincount(labels), []
    for distances, label in zip(haversine_matrix(coords, coords), labels):
        sums = np.bincount(labels, distances)
        a = sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(sums / sizes, label).min()
        scores.append((b - a) / max(a, b) if sizes[label] > 1 else 0.0)
    return float(np.mean(scores))


def build_spaced_plan(coords, spacing_m):
    """Greedily select from points in priority order, and map each selected index to the number of points it covers."""
    covered_counts = {}
    for index, distances in enumerate(haversine_matrix(coords, coords)):
        covering_index = next(
            (
                selected
                for selected in covered_counts
                if distances[selected] <= spacing_m
            ),
            index,
        )
        covered_counts[covering_index] = covered_counts.get(covering_index, 0) + 1
    return covered_counts


def is_inside(place, rings):
    """Return whether a point is strictly inside a polygon's shell and strictly outside its holes, in exact arithmetic."""
    y, x = map(Fraction, place)
    inside_ring = []
    for ring in rings:
        crossings = 0
        for (x1, y1), (x2, y2) in pairwise(ring):
            if min(y1, y2) <= place[0] <= max(y1, y2):
                x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
                side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
                if side == 0 and min(x1, x2) <= x <= max(x1, x2):
                    return False
                crossings += (y1 > y) != (y2 > y) and (side > 0) == (y2 > y1)
        inside_ring.append(crossings % 2 == 1)
    return inside_ring[0] and not any(inside_ring[1:])

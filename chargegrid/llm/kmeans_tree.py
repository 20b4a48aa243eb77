"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009), for inner-product search."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 8
# A node's best vector is estimated to score this many standard deviations above its centroid.
_OPTIMISM = 1.5


class KMeansTree(NamedTuple):
    """A task-local k-means tree. Arrays are indexed by node id, assigned breadth-first with the root at 0."""

    centres: np.ndarray
    spreads: (
        np.ndarray
    )  # RMS per-dimension standard deviation of the training points in the subtree
    sizes: np.ndarray  # number of training points in the subtree
    child_bounds: (
        np.ndarray
    )  # node i's children are [child_bounds[i], child_bounds[i + 1]); empty for a leaf

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: float, branching: int) -> KMeansTree:
        """Split nodes until each leaf has at most ``leaf_size`` points or its points cannot be separated."""
        rng, clusters, child_bounds = (
            np.random.default_rng(0),
            [np.arange(len(points))],
            [1],
        )
        centroids = [points.mean(axis=0)]
        for indices in clusters:
            if len(indices) > leaf_size:
                child_centroids = _fit_kmeans(
                    points[indices],
                    min(branching, math.ceil(len(indices) / leaf_size)),
                    rng,
                )
                labels = _assign_to_centroids(points[indices], child_centroids)
                if len(unique_labels := np.unique(labels)) > 1:
                    clusters += [indices[labels == label] for label in unique_labels]
                    centroids += list(child_centroids[unique_labels])
            child_bounds.append(len(clusters))
        std_devs = np.sqrt([points[indices].var(axis=0).mean() for indices in clusters])
        return cls(
            np.array(centroids),
            std_devs,
            np.array(list(map(len, clusters))),
            np.array(child_bounds),
        )

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            start, end = self.child_bounds[node : node + 2]
            if start == end:
                leaves[indices] = node
            else:
                nearest = start + _assign_to_centroids(
                    vectors[indices], self.centres[start:end]
                )
                stack += [
                    (child, indices[nearest == child]) for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, expanding nodes lazily from a priority queue."""
        spread_weight = _OPTIMISM * math.sqrt(query @ query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.child_bounds.item(node)
            end = self.child_bounds.item(node + 1)
            if start == end:
                yield node
                continue
            scores = (
                self.centres[start:end] @ query
                + spread_weight * self.spreads[start:end]
            )
            for entry in zip((-scores).tolist(), range(start, end)):
                heapq.heappush(queue, entry)

    def first_bins(
        self, query: np.ndarray, num_probes: float, min_points: int
    ) -> np.ndarray:
        """Return the first ``num_probes`` leaves of :meth:`best_bins`, or more if needed to cover ``min_points``."""
        leaves = []
        for leaf in self.best_bins(query):
            leaves.append(leaf)
            min_points -= self.sizes.item(leaf)
            if len(leaves) + 1 > num_probes and min_points <= 0:
                break
        return np.array(leaves, np.int32)


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _assign_to_centroids(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids

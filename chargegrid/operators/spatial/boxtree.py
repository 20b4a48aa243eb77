"""Spatial index for queries a fixed grid cannot bound: unbounded nearest-neighbour search and range counts in dense areas.

The indexed *targets* are sorted along a Z-order curve and packed into blocks, whose bounding boxes are packed
recursively until few remain: a packed R-tree (Kamel and Faloutsos, 1993) with one DataFrame per level. Blocks hold equal
numbers of targets, so dense areas produce small boxes rather than large groups.

A search joins its query points (*probes*) to each level in turn. Each probe carries a ``bound``, the maximum squared
chord distance that can affect its result, and boxes beyond that bound are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, first, inline_outer, lit, struct

from chargegrid.functions.numeric import total
from chargegrid.functions.sphere import AXES, squared_norm_sql, z_order
from chargegrid.operators.scaling import (
    coalesce_if_small,
    is_broadcastable,
    lookup_join,
    materialize,
    range_partition_and_sort,
    repartition_by_size,
)

# Entries per block (the fan-out), and the maximum number of entries at the root.
BLOCK_ENTRIES = 32
ROOT_ENTRIES = 192

# An entry represents one target or the block ``child``. It stores a bounding box, a total weight and one sample target.
# ``mixed`` is true unless all targets under the entry have the sample's ID.
_SAMPLE_COLS = ("target", "variance", *(f"sample_{axis}" for axis in AXES))
_BBOX_COLS = tuple(f"{side}_{axis}" for side in ("min", "max") for axis in AXES)
_ENTRY_COLS = ("child", "target_weight", "mixed", *_SAMPLE_COLS, *_BBOX_COLS)

# Squared chord distances from a probe to the nearest and farthest points of an entry's bounding box, and to its sample.
_MIN_SQUARED_DIST_EXPR = squared_norm_sql(
    "IF({a} < min_{a}, min_{a} - {a}, IF({a} > max_{a}, {a} - max_{a}, 0D))"
)
_MAX_SQUARED_DIST_EXPR = squared_norm_sql("greatest({a} - min_{a}, max_{a} - {a})")
_SAMPLE_SQUARED_DIST_EXPR = squared_norm_sql("{a} - sample_{a}")

# Exceeds the rounding error of a chord length; equivalent to a few micrometres.
_CHORD_MARGIN = 1e-12


class _Level(NamedTuple):
    """One tree level: blocks of ``entries``, their join ``keys``, and an upper bound on the total entry count."""

    blocks: DataFrame
    keys: Sequence[str]
    size: int


class BoxTree:
    """A packed R-tree over ``size`` targets with the columns ``target`` (an ID), ``x, y, z``, ``weight`` and ``variance``.

    A target is a single point with variance 0, or a point cloud represented by its centroid. A separate tree is built
    for each value of the ``scope`` columns; ``widest`` is an optional upper bound on the number of targets per scope.

    Probes also need ``x, y, z``. If they are already partitioned by their key, a tree small enough to broadcast is
    searched without any further shuffle.
    """

    def __init__(
        self,
        targets: DataFrame,
        size: int,
        scope: Sequence[str] = (),
        widest: int | None = None,
    ):
        self._scope = list(scope)
        if widest is None:
            widest = (
                targets.groupBy(*scope).count().agg(F.max("count")).first()[0]
                if scope and size
                else size
            )
        entries = targets.withColumn("curve", z_order()).selectExpr(
            *scope,
            "target",
            "target AS child",
            "weight AS target_weight",
            "false AS mixed",
            "variance",
            "curve",
            *(
                f"{axis} AS {prefix}_{axis}"
                for prefix in ("sample", "min", "max")
                for axis in AXES
            ),
        )
        levels = []
        while widest > ROOT_ENTRIES:
            blocks = materialize(self._pack(entries, size))
            levels.append(
                _Level(
                    blocks.rows.selectExpr("child AS block", "entries"), ["block"], size
                )
            )
            entries = blocks.rows
            size = blocks.size
            widest = math.ceil(widest / BLOCK_ENTRIES)
        roots = (
            coalesce_if_small(entries, size)
            .groupBy(*scope)
            .agg(collect_list(struct(*_ENTRY_COLS)).alias("entries"))
        )
        self._levels = [_Level(roots, scope, size), *reversed(levels)]

    def nearest(
        self, probes: DataFrame, key: Sequence[str], excluding: str | None = None
    ) -> DataFrame:
        """Return each probe, identified by ``key``, with the ``squared_chord`` to the nearest point in its scope, if any.

        Points may share a ``target`` ID; those whose ID equals the probe's ``excluding`` column are skipped.
        """
        eligible_expr = f"target != {excluding}" if excluding else "true"
        passthrough_aggs = [
            first(name).alias(name) for name in probes.columns if name not in key
        ]
        candidates = _expand_frontier(
            self._descend(probes, key, eligible_expr), self._levels[-1]
        ).filter(eligible_expr)
        return candidates.groupBy(*key).agg(
            *passthrough_aggs, F.min("near").alias("squared_chord")
        )

    def contenders(
        self, probes: DataFrame, key: Sequence[str], excluding: str
    ) -> DataFrame:
        """Return each probe with every candidate ``target`` (and ``target_weight``) for the smallest mean distance.

        The target whose ID equals the probe's ``excluding`` column is skipped. Probes that share a ``key`` should be close
        together: the tree is searched once for their bounding sphere, and each probe then filters the shared candidates.
        The probes are scanned more than once, so pass a materialized DataFrame.
        """
        eligible_expr = f"target != {excluding}"
        leaf_level = self._levels[-1]
        key = list(dict.fromkeys([*self._scope, excluding, *key]))
        centre_exprs = (f"(min({axis}) + max({axis})) / 2 AS {axis}" for axis in AXES)
        radius_expr = f"sqrt({squared_norm_sql('max({a}) - min({a})')}) / 2 + {_CHORD_MARGIN}D AS ball_radius"
        bounding_spheres = materialize(
            probes.groupBy(*key).agg(*map(expr, [radius_expr, *centre_exprs]))
        )
        frontier = _tighten_bounds(
            self._descend(
                repartition_by_size(bounding_spheres.rows, key, bounding_spheres.size),
                key,
                eligible_expr,
            ),
            leaf_level,
            key,
            eligible_expr,
        )
        candidates_by_key = (
            _expand_frontier(frontier, leaf_level).filter(eligible_expr).groupBy(*key)
        )
        candidate_agg = collect_list(struct("target_weight", *_SAMPLE_COLS)).alias(
            "shortlist"
        )
        candidate_lists = materialize(
            candidates_by_key.agg(candidate_agg), entries=total(F.size("shortlist"))
        )

        squared_dist_expr = squared_norm_sql("{a} - one.sample_{a}")
        candidate_distances = expr(
            f"transform(shortlist, one -> named_struct('found', one, 'near', {squared_dist_expr}))"
        )
        upper_bound = expr(
            f"array_min(transform(shortlist, one -> {_build_upper_bound_expr('one.near', 'one.found.variance')}))"
        )
        return (
            lookup_join(
                probes,
                candidate_lists.rows,
                key,
                "inner",
                candidate_lists.facts["entries"],
            )
            .withColumn("shortlist", candidate_distances)
            .withColumn("bound", upper_bound)
            .select(*probes.columns, "bound", inline_outer("shortlist"))
            .filter("near <= bound")
            .select(*probes.columns, "found.target", "found.target_weight")
        )

    def weights_within(self, probes: DataFrame, chord: float) -> DataFrame:
        """Return rows of probe, scope and ``target_weight`` that sum to the total weight within ``chord`` of each probe.

        A box entirely within range is counted whole; only boxes that cross the range boundary are expanded. A probe
        searches every scope that matches the scope columns it has.
        """
        passthrough_cols = [
            *probes.columns,
            *(name for name in self._scope if name not in probes.columns),
        ]
        frontier = probes.withColumn("bound", lit(chord * chord))
        matches = []
        for level in self._levels:
            entries = _expand_frontier(frontier, level)
            matches.append(
                entries.filter(f"{_MAX_SQUARED_DIST_EXPR} <= bound").select(
                    *passthrough_cols, "target_weight"
                )
            )
            frontier = entries.filter(f"{_MAX_SQUARED_DIST_EXPR} > bound").selectExpr(
                *passthrough_cols, "bound", "child AS block"
            )
        return reduce(DataFrame.union, matches)

    def _pack(self, entries: DataFrame, size: int) -> DataFrame:
        """Group consecutive entries in Z-order into blocks, each summarised as an entry of the parent level."""
        sort_cols = [*self._scope, "curve", "sample_x", "child"]
        sorted_entries = range_partition_and_sort(
            entries.select(*self._scope, *_ENTRY_COLS, "curve"), sort_cols, size
        )
        agg_exprs = [
            "min(slot) AS child",
            "min(curve) AS curve",
            "sum(target_weight) AS target_weight",
            "bool_or(mixed) OR min(target) < max(target) AS mixed",
            *(f"min_by({name}, slot) AS {name}" for name in _SAMPLE_COLS),
            *(
                f"{side}({side}_{axis}) AS {side}_{axis}"
                for side in ("min", "max")
                for axis in AXES
            ),
            f"collect_list(struct({', '.join(_ENTRY_COLS)})) AS entries",
        ]
        block_index = expr(f"slot DIV {BLOCK_ENTRIES}").alias("run")
        return (
            sorted_entries.groupBy(*self._scope, block_index)
            .agg(*map(expr, agg_exprs))
            .drop("run")
        )

    def _descend(
        self, probes: DataFrame, key: Sequence[str], eligible_expr: str
    ) -> DataFrame:
        """Traverse the tree and return each probe with the leaf blocks that may contain its result."""
        frontier = probes.withColumn("bound", lit(math.inf))
        for level in self._levels[:-1]:
            entries = _expand_frontier(
                _tighten_bounds(frontier, level, key, eligible_expr), level
            ).filter(f"{eligible_expr} OR mixed")
            frontier = entries.selectExpr(*probes.columns, "bound", "child AS block")
        return frontier


def _build_upper_bound_expr(centroid_squared_dist: str, variance: str) -> str:
    """Build SQL for an upper bound, as a squared chord, on the mean great-circle distance to a point cloud.

    That mean is at least the distance to the centroid. By Jensen's inequality it is at most the root-mean-square
    distance, up to about 45 degrees; beyond that the bound uses the triangle inequality.
    """
    return f"""CASE
        WHEN {centroid_squared_dist} + {variance} <= 0.5 OR {variance} = 0 THEN {centroid_squared_dist} + {variance}
        ELSE pow(sqrt({centroid_squared_dist}) + 4 * sqrt({variance}), 2) END"""


def _expand_frontier(frontier: DataFrame, level: _Level) -> DataFrame:
    """Join each probe to its block's entries within ``bound``, adding their minimum squared distance as ``near``."""
    join_keys = [name for name in level.keys if name in frontier.columns]
    if not join_keys:
        joined = frontier.withColumn("entries", level.blocks.scalar())
    else:
        # Hot-key detection scans the frontier a second time, so materialize it to avoid recomputing the search.
        probes = (
            frontier if is_broadcastable(level.size) else materialize(frontier).rows
        )
        joined = lookup_join(probes, level.blocks, join_keys, "inner", level.size)
    entries = joined.select("*", inline_outer("entries")).drop("entries")
    return entries.withColumn("near", expr(_MIN_SQUARED_DIST_EXPR)).filter(
        "near <= bound AND child IS NOT NULL"
    )


def _tighten_bounds(
    frontier: DataFrame, level: _Level, key: Sequence[str], eligible_expr: str
) -> DataFrame:
    """Tighten each probe's bound using its best eligible sample on this level, and prune blocks beyond the new bound."""
    has_blocks = "block" in level.keys
    group_cols = [*key, "block"] if has_blocks else list(key)
    passthrough_aggs = [
        f"first({name}) AS {name}"
        for name in frontier.columns
        if name not in (*group_cols, "bound")
    ]

    def pad_by_radius(squared_chord: str) -> str:
        return (
            f"pow(sqrt({squared_chord}) + ball_radius, 2)"
            if "ball_radius" in frontier.columns
            else squared_chord
        )

    # Pad twice: relative to the centre, a point in a bounding sphere can be one radius farther from the sample and
    # one radius closer to any other target.
    upper_bound_expr = pad_by_radius(_build_upper_bound_expr("to_sample", "variance"))
    distance_aggs = [
        f"min(least(bound, IF({eligible_expr}, {upper_bound_expr}, NULL))) AS bound",
        "min(near) AS near",
    ]
    entries = _expand_frontier(frontier, level).withColumn(
        "to_sample", expr(pad_by_radius(_SAMPLE_SQUARED_DIST_EXPR))
    )
    blocks = entries.groupBy(*group_cols).agg(
        *map(expr, passthrough_aggs + distance_aggs)
    )
    if has_blocks:
        blocks = blocks.withColumn(
            "bound", F.min("bound").over(Window.partitionBy(*key))
        ).filter("near <= bound")
    return blocks.drop("near")

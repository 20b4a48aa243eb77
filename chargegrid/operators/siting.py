"""Site selection: find grid nodes with no nearby charge point and score them by distance and district demand."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    row_number,
    shiftleft,
    shiftright,
    try_divide,
    when,
)

from chargegrid.config import DEMAND_WEIGHT, CoverageConfig, CandidateGrid
from chargegrid.functions.districts import district_label
from chargegrid.functions.numeric import safe_divide, round_half_even, total
from chargegrid.functions.sphere import AXES, metres_to_chord, unit_vector
from chargegrid.operators.scaling import (
    rank_districts,
    lookup_join,
    with_row_number,
    materialize,
    with_join_hint,
    rank_top_n,
)
from chargegrid.operators.spatial.grid import prefix_as_other, join_within_radius
from chargegrid.operators.spatial.kernels import choose_in_turn
from chargegrid.operators.spatial.nearest import compute_nearest_distances

# Spaced site selection partitions the grid into tiles of 2 ** 8 rows by 2 ** 10 columns of nodes.
TILE_ROW_BITS, TILE_COLUMN_BITS = 8, 10


def _is_gap(coverage: CoverageConfig) -> Column:
    is_uncovered = col("distance_m") > coverage.radius_m
    return (
        is_uncovered
        if coverage.cutoff_m is None
        else is_uncovered & (col("distance_m") < coverage.cutoff_m)
    )


def _get_max_search_distance(coverage: CoverageConfig) -> float | None:
    return (
        None if coverage.cutoff_m is None else max(coverage.cutoff_m, coverage.radius_m)
    )


def _build_priority_order() -> list[Column | str]:
    return [desc_nulls_last("priority"), "row_no", "col_no"]


def _compute_priority(weight: Column) -> Column:
    return round_half_even(
        (1 - weight) * col("coverage_score") + weight * col("pressure_score"), 3
    )


def find_coverage_gaps(
    nodes: DataFrame,
    points: DataFrame,
    coverage: CoverageConfig = CoverageConfig(),
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Return the nodes whose rounded distance to the nearest point is above the coverage radius and below the cut-off."""
    gaps = compute_nearest_distances(nodes, points, coverage.cutoff_m, lattice).filter(
        _is_gap(coverage)
    )
    return gaps.select(
        "row_no", "col_no", "latitude", "longitude", "district", "distance_m"
    )


def compute_coverage_by_district(
    nodes: DataFrame,
    points: DataFrame,
    coverage: CoverageConfig = CoverageConfig(),
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Count the covered, gap and remote nodes per district, and compute the percentage covered."""
    return (
        compute_nearest_distances(
            nodes, points, _get_max_search_distance(coverage), lattice
        )
        .groupBy("district")
        .agg(
            F.count("*").alias("nodes"),
            count_if(col("distance_m") <= coverage.radius_m).alias("covered"),
            count_if(_is_gap(coverage)).alias("gaps"),
        )
        .selectExpr(
            "*",
            "nodes - covered - gaps AS remote",
            "covered / nodes * 100 AS covered_pct",
        )
    )


def compute_distance_quantiles(
    node_distances: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate ``distance_m`` percentiles per district with a mergeable sketch, to a rank error of ``1 / accuracy``."""
    quantiles = percentile_approx(
        "distance_m", [percentile / 100 for percentile in percentiles], accuracy
    )
    district_stats = node_distances.groupBy("district").agg(
        F.count("*").alias("nodes"), quantiles.alias("found")
    )
    percentile_cols = [
        get("found", i).alias(f"p{percentile}_m")
        for i, percentile in enumerate(percentiles)
    ]
    return district_stats.select("district", "nodes", *percentile_cols)


def score_sites(
    gaps: DataFrame, pressure: DataFrame, weight: float = DEMAND_WEIGHT
) -> DataFrame:
    """Add a ``priority`` to each gap, weighting demand by ``weight`` and distance by ``1 - weight``.

    Both are normalised by their maximum over all gaps. An unserved district gets the full demand score, and a
    district with no pressure value gets a null priority.
    """
    joined = materialize(
        _with_demand(gaps, pressure),
        distance=F.max("distance_m"),
        pressure=F.max("pressure"),
    )
    max_distance, max_pressure = (
        lit(joined.facts[name]).cast("double") for name in ("distance", "pressure")
    )
    return _with_priority(joined.rows, max_distance, max_pressure, weight)


def _with_demand(gaps: DataFrame, pressure: DataFrame) -> DataFrame:
    demand_cols = ["pressure", "evs", "points", "unserved"]
    demand = broadcast(pressure.select("district", *demand_cols))
    return gaps.join(demand, "district", "left").select(*gaps.columns, *demand_cols)


def _with_priority(
    gaps: DataFrame, max_distance: Column, max_pressure: Column, weight: float
) -> DataFrame:
    if not 0 <= weight <= 1:
        raise ValueError("the demand weight lies between 0 and 1")
    scores = {
        "coverage_score": safe_divide("distance_m", max_distance, 3),
        "pressure_score": when(col("unserved"), 1.0).otherwise(
            safe_divide("pressure", max_pressure, 3)
        ),
    }
    return (
        gaps.withColumns(scores)
        .withColumn("priority", _compute_priority(lit(float(weight))))
        .drop("unserved")
    )


def compare_gaps_by_promotion(
    node_distances: DataFrame,
    pressure: DataFrame,
    promotions: DataFrame,
    weight: float = DEMAND_WEIGHT,
    cutoff_m: float = CoverageConfig().cutoff_m,
) -> DataFrame:
    """Return the gaps for each promotion's ``radius_m`` or ``previous_radius_m``, with their rank under each radius.

    ``node_distances`` holds nodes with their ``distance_m``. Radii are whole metres, so the cut-off bounds the number of
    radii that have gaps. Each distinct radius is ranked once, however many promotions share it.
    """
    cached_promotions = materialize(
        promotions, radii=collect_set(when(col("radius_m") < cutoff_m, col("radius_m")))
    )
    node_cols = ["row_no", "col_no", "district", "distance_m"]
    gaps = materialize(
        _with_demand(
            node_distances.filter(col("distance_m") < cutoff_m).select(node_cols),
            pressure,
        )
        .withColumn(
            "radius",
            explode(lit(cached_promotions.facts["radii"]).cast("array<double>")),
        )
        .filter("distance_m > radius")
    )
    radius_stats = gaps.rows.groupBy("radius").agg(
        F.max("distance_m").alias("longest"),
        F.max("pressure").alias("highest"),
        (F.sum(F.count("*")).over(Window.orderBy("radius")) - F.count("*")).alias(
            "ahead"
        ),
    )
    gaps_with_stats = gaps.rows.join(broadcast(radius_stats), "radius")
    scored = _with_priority(gaps_with_stats, col("longest"), col("highest"), weight)
    ranked = with_row_number(
        scored, ["radius", *_build_priority_order()], "position", gaps.size
    )

    promotion_radii = cached_promotions.rows.selectExpr(
        "*", "stack(2, radius_m, true, previous_radius_m, false) AS (radius, is_own)"
    )
    return (
        lookup_join(
            ranked, promotion_radii, ["radius"], "inner", 2 * cached_promotions.size
        )
        .groupBy("model_version", "in_production", "radius_m", *node_cols)
        .agg(
            expr("max(IF(is_own, priority, NULL)) AS priority"),
            expr("max(IF(is_own, position - ahead + 1, NULL)) AS rank"),
            expr("max(IF(is_own, NULL, position - ahead + 1)) AS previous_rank"),
        )
    )


def get_top_sites(sites: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` scored gaps with the highest priority, ranked."""
    return rank_top_n(sites, _build_priority_order(), count).select(
        "rank", district_label().alias("label"), *sites.columns
    )


def sweep_demand_weights(
    sites: DataFrame, weights_pct: Sequence[int] = range(0, 101, 5), count: int = 10
) -> DataFrame:
    """Return the top sites for each demand weight, to show how sensitive the ranking is to that weight."""
    # Gaps with equal scores tie under every weight, so only the first `count` per score pair can reach the top.
    tie_window = Window.partitionBy("coverage_score", "pressure_score").orderBy(
        "row_no", "col_no"
    )
    return (
        sites.withColumn("place", row_number().over(tie_window))
        .filter(col("place") <= count)
        .withColumn("weight_pct", explode(lit(list(weights_pct))))
        .withColumn("priority", _compute_priority(col("weight_pct") / 100))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("weight_pct").orderBy(*_build_priority_order())
            ),
        )
        .filter(col("rank") <= count)
        .select(
            "weight_pct",
            "rank",
            "row_no",
            "col_no",
            "district",
            "distance_m",
            "priority",
        )
    )


def summarise_candidates_by_district(sites: DataFrame) -> DataFrame:
    """Return each district's scored gap count, mean priority and maximum distance, ranked by ascending gap count."""
    district_stats = sites.groupBy("district").agg(
        F.count("priority").alias("zones"),
        avg("priority").alias("mean_priority"),
        F.max("distance_m").alias("max_distance_m"),
    )
    metric_cols = district_stats.columns[1:]
    return district_stats.select(
        rank_districts("zones").alias("rank"),
        "district",
        district_label().alias("label"),
        *metric_cols,
    )


def compute_siting_kpis(gaps: DataFrame) -> DataFrame:
    """Return one row with the total gap count and the district with the most gaps. Ties go to the lowest district."""
    return (
        gaps.groupBy("district")
        .count()
        .agg(
            total("count").alias("candidates"),
            expr("min_by(district, struct(-count, district)) AS top_district"),
        )
    )


def select_spaced_sites(
    sites: DataFrame, spacing_m: float = CoverageConfig().radius_m
) -> DataFrame:
    """Greedily select gaps in priority order, skipping any within ``spacing_m`` of an already selected site.

    ``gaps_covered`` counts the gaps for which a site is the top-ranked selected site in range. Tiles are processed in
    parallel; a gap that depends on another tile is resolved in a later pass, so the result matches a sequential run.
    """
    # Gaps are processed in ascending order of `turn`, with ties broken by gap ID.
    key_cols = {
        "gap": _encode_grid_id(col("row_no"), col("col_no")),
        "turn": expr("coalesce(-priority, double('inf'))"),
        "tile": _encode_grid_id(
            shiftright("row_no", TILE_ROW_BITS), shiftright("col_no", TILE_COLUMN_BITS)
        ),
    }
    output_cols = ["row_no", "col_no", "latitude", "longitude", "district", "priority"]
    gaps = materialize(
        sites.select(output_cols).withColumns(
            {**key_cols, **unit_vector(), "chord": lit(metres_to_chord(spacing_m))}
        )
    )
    conflicts = (
        join_within_radius(
            gaps.rows.select(*key_cols, *AXES, "chord"),
            prefix_as_other(gaps.rows, "gap", "turn"),
            gaps.size,
        )
        .filter("other_turn < turn OR (other_turn = turn AND other_gap <= gap)")
        .selectExpr(
            "tile",
            "gap",
            "turn",
            "other_gap AS rival",
            "other_turn AS rival_turn",
            "false AS is_chosen",
        )
    )

    resolved_batches, unresolved_count = [], gaps.size
    while True:
        resolved = materialize(
            conflicts.groupBy("tile").applyInArrow(
                choose_in_turn, "gap bigint, covered_by bigint"
            )
        )
        resolved_batches.append(resolved.rows)
        unresolved_count -= resolved.size
        if not unresolved_count:
            break
        conflicts = materialize(
            _filter_unresolved_conflicts(conflicts, resolved.rows, resolved.size)
        ).rows

    selected = (
        reduce(DataFrame.union, resolved_batches)
        .groupBy(col("covered_by").alias("gap"))
        .count()
    )
    return gaps.rows.join(with_join_hint(selected, gaps.size), "gap").select(
        *output_cols, col("count").alias("gaps_covered")
    )


def _encode_grid_id(row_no: Column, col_no: Column) -> Column:
    """Pack a row and column number into a single ID that sorts in row-major order."""
    return shiftleft(row_no.cast("bigint"), 32) + col_no


def _filter_unresolved_conflicts(
    conflicts: DataFrame, resolved: DataFrame, size: int
) -> DataFrame:
    """Return the conflicts of unresolved gaps, dropping rejected neighbours (``rival``) and flagging selected ones."""
    pending = conflicts.join(with_join_hint(resolved, size), "gap", "left_anti")
    resolved_neighbours = resolved.withColumnRenamed("gap", "rival")
    unresolved_conflicts = pending.join(
        with_join_hint(resolved_neighbours, size), "rival", "left_anti"
    )
    selected_conflicts = pending.join(
        with_join_hint(resolved_neighbours.filter("rival = covered_by"), size),
        "rival",
        "left_semi",
    )
    return unresolved_conflicts.unionByName(
        selected_conflicts.withColumn("is_chosen", lit(True))
    )


def summarise_plan_by_district(plan: DataFrame, projection: DataFrame) -> DataFrame:
    """Return each district's planned site count and the charge points per site needed to close its deficit.

    ``points_per_site`` is null for a district with no planned sites, whose deficit can only be met at existing
    stations. A district without a projection keeps its sites, with a null deficit.
    """
    site_counts = plan.groupBy("district").agg(
        F.count("*").alias("sites"), F.sum("gaps_covered").alias("gaps_covered")
    )
    deficits = (
        projection.select("district", "deficit")
        .join(site_counts, "district", "full")
        .fillna(0, site_counts.columns[1:])
    )
    return deficits.withColumn("points_per_site", ceil(try_divide("deficit", "sites")))


def compute_plan_coverage_gain(
    nodes: DataFrame,
    points: DataFrame,
    pressure: DataFrame,
    weight: float = DEMAND_WEIGHT,
    coverage: CoverageConfig = CoverageConfig(),
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Compare each district's coverage before and after adding the planned sites, which can also cover other districts."""
    node_distances = materialize(
        compute_nearest_distances(
            nodes, points, _get_max_search_distance(coverage), lattice
        )
    ).rows
    plan = materialize(
        select_spaced_sites(
            score_sites(node_distances.filter(_is_gap(coverage)), pressure, weight),
            coverage.radius_m,
        )
    ).rows
    is_covered = coalesce(col("distance_m") <= coverage.radius_m, lit(False))
    baseline = node_distances.withColumns(
        {"was_covered": is_covered, "was_gap": _is_gap(coverage)}
    ).drop("distance_m")
    district_stats = (
        compute_nearest_distances(baseline, plan, coverage.radius_m, lattice)
        .groupBy("district")
        .agg(
            F.count("*").alias("nodes"),
            count_if("was_covered").alias("covered_before"),
            count_if(col("was_covered") | is_covered).alias("covered_after"),
            count_if(col("was_gap") & is_covered).alias("gaps_closed"),
        )
    )
    return district_stats.join(
        plan.groupBy("district").count(), "district", "left"
    ).selectExpr(
        "district",
        "nodes",
        "coalesce(count, 0) AS sites",
        "covered_before",
        "covered_after",
        "gaps_closed",
        "covered_after - covered_before - gaps_closed AS remote_reached",
        "covered_before / nodes * 100 AS covered_pct_before",
        "covered_after / nodes * 100 AS covered_pct_after",
        "(covered_after - covered_before) / nodes * 100 AS gain_pct",
    )

"""Site recommendation job and its KPIs."""

from __future__ import annotations

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chargegrid.config import (
    DEMAND_WEIGHT,
    MAIN_MODEL,
    DbscanConfig,
    CoverageConfig,
    CandidateGrid,
)
from chargegrid.functions.numeric import nan_to_null
from chargegrid.operators import siting
from chargegrid.operators.clusters import summarise_models
from chargegrid.operators.dbscan import fit_clusters
from chargegrid.operators.runs import get_promotions
from chargegrid.operators.scaling import materialize
from chargegrid.operators.spatial.nearest import compute_nearest_distances
from chargegrid.operators.spatial.outlines import generate_lattice_nodes
from chargegrid.operators.territory import filter_districts
from chargegrid.session import run_concurrently

log = logging.getLogger(__name__)


def recommend_sites(
    points: DataFrame,
    pressure: DataFrame,
    outlines: DataFrame,
    weight: float = DEMAND_WEIGHT,
    coverage: CoverageConfig = CoverageConfig(),
    count: int = 100,
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Return the top-ranked sites for new charge points, logging a warning that lists any empty inputs."""
    materialized_pressure, points_empty, outlines_empty = run_concurrently(
        points.sparkSession,
        lambda: materialize(pressure),
        points.isEmpty,
        outlines.isEmpty,
    )
    is_empty = {
        "points": points_empty,
        "pressure": not materialized_pressure.size,
        "outlines": outlines_empty,
    }
    if empty_inputs := [name for name, empty in is_empty.items() if empty]:
        log.warning(
            "siting has no %s to work from; refresh the store first",
            " and no ".join(empty_inputs),
        )
    gaps = siting.find_coverage_gaps(
        generate_lattice_nodes(outlines, lattice), points, coverage, lattice
    )
    return siting.get_top_sites(
        siting.score_sites(gaps, materialized_pressure.rows, weight), count
    )


def get_production_model(
    runs: DataFrame, default: DbscanConfig = MAIN_MODEL
) -> tuple[int | None, DbscanConfig]:
    """Return the production run's version and the config with its radius, or ``(None, default)`` if it is unusable."""
    best_run = (
        runs.filter(col("model") == default.name)
        .orderBy(nan_to_null("silhouette").desc_nulls_last(), "version")
        .select("version", "eps_m")
        .first()
    )
    if best_run is None or best_run.eps_m is None or not 0 < best_run.eps_m < math.inf:
        log.warning(
            "no usable production run of %s; falling back to %g m",
            default.name,
            default.eps_m,
        )
        return None, default
    return best_run.version, replace(default, eps_m=best_run.eps_m)


def get_production_coverage(
    runs: DataFrame, coverage: CoverageConfig = CoverageConfig()
) -> CoverageConfig:
    """Return the coverage config with the production model's radius, rounded to whole metres."""
    return replace(coverage, radius_m=float(round(get_production_model(runs)[1].eps_m)))


def review_promotions(
    points: DataFrame,
    pressure: DataFrame,
    outlines: DataFrame,
    runs: DataFrame,
    weight: float = DEMAND_WEIGHT,
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Return the candidate sites that were added, dropped or re-ranked by each promotion of the main model."""
    coverage = get_production_coverage(runs)
    log.info("the production model covers %g m", coverage.radius_m)
    distances = compute_nearest_distances(
        generate_lattice_nodes(outlines, lattice), points, coverage.cutoff_m, lattice
    )
    return siting.compare_gaps_by_promotion(
        distances, pressure, get_promotions(runs, MAIN_MODEL), weight, coverage.cutoff_m
    )


def summarise_siting(
    points: DataFrame,
    outlines: DataFrame,
    runs: DataFrame,
    min_samples: int = MAIN_MODEL.min_samples,
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Return one row of cluster, noise point and gap counts and the district with most gaps, at the production radius."""
    version, model = get_production_model(
        runs, replace(MAIN_MODEL, min_samples=min_samples)
    )
    coverage = CoverageConfig(radius_m=float(round(model.eps_m)))
    gaps = siting.find_coverage_gaps(
        generate_lattice_nodes(outlines, lattice), points, coverage, lattice
    )
    clustering, kpis = run_concurrently(
        points.sparkSession,
        lambda: fit_clusters(filter_districts(points, None), [model]),
        lambda: siting.compute_siting_kpis(gaps).first(),
    )
    return summarise_models(clustering).select(
        lit(version).cast("bigint").alias("model_version"),
        lit(coverage.radius_m).alias("radius_m"),
        "clusters",
        "noise_points",
        lit(kpis.candidates).cast("bigint").alias("candidates"),
        lit(kpis.top_district).cast("int").alias("top_district"),
    )

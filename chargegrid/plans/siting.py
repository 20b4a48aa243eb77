"""Queries for coverage analysis and site selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import (
    DEMAND_WEIGHT,
    MAIN_MODEL,
    PLANNING_HORIZON,
    PLANNING_SCENARIO,
    CoverageConfig,
    CandidateGrid,
)
from chargegrid.jobs import siting as siting_job
from chargegrid.operators import siting, stations, usage
from chargegrid.operators.spatial import outlines
from chargegrid.operators.spatial.nearest import compute_nearest_distances
from chargegrid.operators.status import normalize_reports
from chargegrid.plans.tables import Tables
from chargegrid.sources.feeds import MissingInput


def district_lattice(
    spark: SparkSession, data_dir: str, lattice: CandidateGrid = CandidateGrid()
) -> DataFrame:
    """Generate the lattice of candidate sites over all outlines, with the district of each node."""
    return outlines.generate_lattice_nodes(Tables(spark, data_dir).outlines(), lattice)


def locate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outline containing each stored point, flagging points whose coordinates do not match their district."""
    tables = Tables(spark, data_dir)
    return outlines.locate_points(tables.points(), tables.outlines())


def nearest_point(
    spark: SparkSession, data_dir: str, lattice: CandidateGrid = CandidateGrid()
) -> DataFrame:
    """Compute the distance from each lattice node to its nearest charge point, with no search radius limit."""
    nodes = district_lattice(spark, data_dir, lattice).drop("feature_no")
    return compute_nearest_distances(
        nodes, Tables(spark, data_dir).points(), lattice=lattice
    )


def distance_quantiles(
    spark: SparkSession, data_dir: str, lattice: CandidateGrid = CandidateGrid()
) -> DataFrame:
    """Compute the approximate median and upper quantiles of the distance to the nearest charge point, per district."""
    return siting.compute_distance_quantiles(nearest_point(spark, data_dir, lattice))


def coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    coverage: CoverageConfig = CoverageConfig(),
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Find the lattice nodes with no charge point within the coverage radius, excluding remote outliers."""
    nodes = district_lattice(spark, data_dir, lattice)
    return siting.find_coverage_gaps(
        nodes, Tables(spark, data_dir).points(), coverage, lattice
    )


def coverage_by_district(
    spark: SparkSession,
    data_dir: str,
    coverage: CoverageConfig = CoverageConfig(),
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Compute the percentage of each district that is within the coverage radius of a charge point."""
    nodes = district_lattice(spark, data_dir, lattice)
    return siting.compute_coverage_by_district(
        nodes, Tables(spark, data_dir).points(), coverage, lattice
    )


def score_sites(
    spark: SparkSession,
    data_dir: str,
    weight: float = DEMAND_WEIGHT,
    coverage: CoverageConfig = CoverageConfig(),
) -> DataFrame:
    """Score each coverage gap by its distance to the nearest charge point and its district's demand."""
    return siting.score_sites(
        coverage_gaps(spark, data_dir, coverage),
        Tables(spark, data_dir).pressure(),
        weight,
    )


def candidates_by_district(
    spark: SparkSession, data_dir: str, weight: float = DEMAND_WEIGHT
) -> DataFrame:
    """Count the candidate sites per district, with their mean priority and maximum distance."""
    return siting.summarise_candidates_by_district(score_sites(spark, data_dir, weight))


def siting_weight_sweep(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top-ranked sites for each value in a sweep of the demand-versus-distance weight."""
    return siting.sweep_demand_weights(score_sites(spark, data_dir), count=count)


def spaced_site_plan(
    spark: SparkSession,
    data_dir: str,
    weight: float = DEMAND_WEIGHT,
    coverage: CoverageConfig = CoverageConfig(),
) -> DataFrame:
    """Build a site plan in which no new site is within the coverage radius of another."""
    return siting.select_spaced_sites(
        score_sites(spark, data_dir, weight, coverage), coverage.radius_m
    )


def site_plan_by_district(
    spark: SparkSession,
    data_dir: str,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
) -> DataFrame:
    """Compare the site plan with each district's projected deficit to get the required size of its new sites."""
    projection = Tables(spark, data_dir).projection(scenario, horizon)
    return siting.summarise_plan_by_district(
        spaced_site_plan(spark, data_dir), projection
    )


def plan_coverage_gain(
    spark: SparkSession,
    data_dir: str,
    weight: float = DEMAND_WEIGHT,
    coverage: CoverageConfig = CoverageConfig(),
) -> DataFrame:
    """Compute each district's coverage before and after the spaced site plan is built."""
    tables = Tables(spark, data_dir)
    nodes = district_lattice(spark, data_dir)
    return siting.compute_plan_coverage_gain(
        nodes, tables.points(), tables.pressure(), weight, coverage
    )


def station_closure_impact(
    spark: SparkSession, data_dir: str, radius_m: float = CoverageConfig().radius_m
) -> DataFrame:
    """Compute the coverage lost if each station closed, and the worst-case distance to a remaining charge point."""
    return stations.compute_closure_impact(
        Tables(spark, data_dir).points(), district_lattice(spark, data_dir), radius_m
    )


def free_point_access(
    spark: SparkSession, data_dir: str, radius_m: float = CoverageConfig().radius_m
) -> DataFrame:
    """Compute the share of time each covered node had an available point in range, and the longest wait for one."""
    tables = Tables(spark, data_dir)
    nodes = district_lattice(spark, data_dir)
    return usage.compute_free_point_access(
        tables.points(), normalize_reports(tables.reports()), nodes, radius_m
    )


def promotion_site_changes(
    spark: SparkSession, data_dir: str, weight: float = DEMAND_WEIGHT
) -> DataFrame:
    """Rank candidate sites at each promoted model's radius, alongside their rank under the previous model."""
    tables = Tables(spark, data_dir)
    inputs = tables.points(), tables.pressure(), tables.outlines(), tables.model_runs()
    return siting_job.review_promotions(*inputs, weight)


def recommend_sites(
    spark: SparkSession,
    data_dir: str,
    weight: float = DEMAND_WEIGHT,
    coverage: CoverageConfig = CoverageConfig(),
    count: int = 100,
    production_radius: bool = False,
) -> DataFrame:
    """Recommend the top-ranked sites for new charge points, based on the outlines, points and fleet tables.

    If ``production_radius`` is set, use the coverage radius of the production model in the model registry.
    """
    tables = Tables(spark, data_dir)
    if production_radius:
        coverage = siting_job.get_production_coverage(tables.model_runs(), coverage)
    inputs, errors = {}, []
    for name in ("points", "pressure", "outlines"):
        try:
            inputs[name] = getattr(tables, name)()
        except MissingInput as exc:
            errors.append(f"{name} ({exc})")
    if errors:
        raise MissingInput("siting lacks " + "; ".join(errors))
    return siting_job.recommend_sites(
        **inputs, weight=weight, coverage=coverage, count=count
    )


def siting_overview(
    spark: SparkSession, data_dir: str, min_samples: int = MAIN_MODEL.min_samples
) -> DataFrame:
    """Summarise clusters, noise points and candidate sites at the production model's coverage radius."""
    tables = Tables(spark, data_dir)
    return siting_job.summarise_siting(
        tables.points(), tables.outlines(), tables.model_runs(), min_samples
    )

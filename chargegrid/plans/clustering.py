"""Queries that cluster charge points into coverage zones with DBSCAN, and evaluate and promote the models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import (
    COARSE_MODEL,
    MAIN_MODEL,
    MIN_SAMPLES_CHOICES,
    DbscanConfig,
)
from chargegrid.jobs import training
from chargegrid.jobs.refresh import fresh_inventory
from chargegrid.jobs.training import get_last_scheduled_time
from chargegrid.operators import clusters, runs, silhouette
from chargegrid.operators.dbscan import fit_clusters
from chargegrid.operators.scaling import materialize
from chargegrid.operators.territory import filter_districts
from chargegrid.plans.tables import Tables
from chargegrid.session import run_concurrently


def dbscan_labels(
    spark: SparkSession,
    data_dir: str,
    eps_m: float = MAIN_MODEL.eps_m,
    min_samples: int = MAIN_MODEL.min_samples,
) -> DataFrame:
    """Label each point with valid coordinates by DBSCAN cluster (-1 for noise). ``eps_m`` defaults to walking distance."""
    return dbscan_coarse_labels(spark, data_dir, eps_m, min_samples).drop("role")


def dbscan_coarse_labels(
    spark: SparkSession,
    data_dir: str,
    eps_m: float = COARSE_MODEL.eps_m,
    min_samples: int = COARSE_MODEL.min_samples,
) -> DataFrame:
    """Label each point with valid coordinates by DBSCAN cluster and role, using the coarse preset by default."""
    points = Tables(spark, data_dir).points()
    return clusters.label_points(
        points, fit_clusters(points, [DbscanConfig("labels", eps_m, min_samples)])
    )


def cluster_summary_sweep(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = MIN_SAMPLES_CHOICES
) -> DataFrame:
    """Count clusters and core, border and noise points for each ``min_samples`` value in ``sizes``."""
    points = filter_districts(Tables(spark, data_dir).points(), None)
    summary = clusters.summarise_models(
        fit_clusters(
            points,
            [replace(MAIN_MODEL, min_samples=min_samples) for min_samples in sizes],
        )
    )
    return summary.select(
        "min_samples",
        "points",
        "clusters",
        "core_points",
        "border_points",
        "noise_points",
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each cluster's size, stations, total power, available points, bounding box and main district."""
    points = Tables(spark, data_dir).points()
    return clusters.profile_clusters(points, fit_clusters(points, [MAIN_MODEL]))


def assign_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign newly registered points to the existing clusters without refitting, to show which extend coverage."""
    tables = Tables(spark, data_dir)
    points = tables.points()
    new_points = (
        fresh_inventory(tables.feeds)
        .filter("point_id IS NOT NULL")
        .join(points, "point_id", "left_anti")
    )
    return clusters.assign_points(new_points, fit_clusters(points, [MAIN_MODEL]))


def cluster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coverage zones that appear, merge, split or disappear between the stored and the fresh inventory."""
    tables = Tables(spark, data_dir)
    fresh_points = (
        fresh_inventory(tables.feeds)
        .filter("point_id IS NOT NULL")
        .select("point_id", "latitude", "longitude")
    )

    def compute_zones(points: DataFrame) -> DataFrame:
        return materialize(
            clusters.assign_zones(points, fit_clusters(points, [MAIN_MODEL]))
        ).rows

    before, after = run_concurrently(
        spark,
        lambda: compute_zones(tables.points()),
        lambda: compute_zones(materialize(fresh_points).rows),
    )
    return clusters.compare_zones(before, after, MAIN_MODEL.eps_m)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's exact silhouette score, per cluster and overall."""
    return silhouette.compute_silhouette_by_cluster(
        fit_clusters(Tables(spark, data_dir).points(), [MAIN_MODEL])
    ).drop("model")


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main model's silhouette score to within 0.02. Much cheaper than the exact score for large clusters."""
    metrics = silhouette.evaluate_models(
        fit_clusters(Tables(spark, data_dir).points(), [MAIN_MODEL]), exact=False
    )
    return metrics.selectExpr(
        "clusters", "points - noise_points AS clustered_points", "silhouette"
    )


def tune_clustering(
    spark: SparkSession,
    data_dir: str,
    radii_m: Sequence[float] = (MAIN_MODEL.eps_m, COARSE_MODEL.eps_m),
    sizes: Sequence[int] = MIN_SAMPLES_CHOICES,
    exact: bool = True,
) -> DataFrame:
    """Run a grid search over ``eps_m`` and ``min_samples``, and flag the model with the best silhouette score."""
    param_grid = [
        DbscanConfig("trial", eps_m, min_samples)
        for eps_m in radii_m
        for min_samples in sizes
    ]
    fitted_models = fit_clusters(Tables(spark, data_dir).points(), param_grid)
    metrics = silhouette.flag_best_model(
        silhouette.evaluate_models(fitted_models, exact)
    )
    return metrics.select(
        "eps_m", "min_samples", "clusters", "noise_points", "silhouette", "best"
    )


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion rule over the run history to identify each model's production and challenger runs."""
    return runs.compute_champion_history(Tables(spark, data_dir).model_runs())


def evaluate_clustering(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: datetime | None = None,
    require_score: bool = False,
    exact: bool = True,
) -> DataFrame:
    """Cluster the stored points with both presets, score them, record the runs and promote better models.

    ``run_at`` is the idempotency key and defaults to the latest scheduled collection time: retries with the same value
    are recorded once. If ``require_score`` is set, the job fails when the coarse model has no score. If ``exact`` is
    false, scores are approximated as in :func:`silhouette_estimate`.
    """
    tables = Tables(spark, data_dir, store_dir)
    store = tables.open_store("model_runs")
    must_score = [COARSE_MODEL.name] if require_score else []
    return training.train(
        tables.points(),
        store,
        run_at or get_last_scheduled_time(),
        must_score=must_score,
        exact=exact,
    )


def train_on_export(
    spark: SparkSession,
    data_dir: str,
    export_dir: str,
    store_dir: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """Train the coarse model on the points exported as CSV to ``export_dir``, and return the recorded attempt.

    On failure, the attempt and its failure reason are recorded before the error is raised.
    """
    store = Tables(spark, data_dir, store_dir).open_store("model_runs")
    return training.train_on_export(
        export_dir, store, run_at or get_last_scheduled_time()
    )


def collect_and_train(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: datetime | None = None,
    require_score: bool = False,
    exact: bool = True,
) -> DataFrame:
    """Run the scheduled job: refresh all tables, then train on the fresh inventory as in :func:`evaluate_clustering`."""
    tables = Tables(spark, data_dir, store_dir)
    store = tables.open_store("model_runs")
    must_score = [COARSE_MODEL.name] if require_score else []
    return training.refresh_and_train(
        tables.feeds, store, run_at or get_last_scheduled_time(), must_score, exact
    )

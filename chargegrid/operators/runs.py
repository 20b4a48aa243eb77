"""Model registry for clustering runs, with champion/challenger promotion.

A model's first run is promoted to production. A later run replaces it only if its score is strictly higher than all
previous scores; otherwise the latest run becomes the challenger.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    greatest,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    zeroifnull,
)

from chargegrid.config import DbscanConfig
from chargegrid.functions.clock import timestamp_literal
from chargegrid.functions.numeric import nan_to_null
from chargegrid.schemas import MODEL_RUN

PRODUCTION = "production"
CHALLENGER = "challenger"

# Versions are unique per model, so this caps the number of runs in each window partition below.
_VERSIONS_PER_BUCKET = 65_536


def get_model_stages(runs: DataFrame) -> DataFrame:
    """Return each model's ``production_version`` and ``challenger_version`` (null if the latest run was promoted)."""
    # Applying the promotion rule in order always selects the best score, with ties going to the earliest version.
    ranking_key = struct(nan_to_null("silhouette"), bitwise_not("version"))
    stages = runs.groupBy("model").agg(
        max_by("version", ranking_key).alias("best"), F.max("version").alias("newest")
    )
    return stages.selectExpr(
        "model",
        "best AS production_version",
        "nullif(newest, best) AS challenger_version",
    )


def compute_champion_history(runs: DataFrame) -> DataFrame:
    """Return each run with the best previous score, whether it was ``promoted``, and its current ``stage``.

    The running maximum is computed within version buckets and then across the bucket aggregates, so a model with many
    runs is not sorted in a single task.
    """
    scores = runs.select(
        "model",
        "version",
        nan_to_null("silhouette").alias("silhouette"),
        expr(f"version DIV {_VERSIONS_PER_BUCKET}").alias("span"),
    )
    model_window = Window.partitionBy("model")
    bucket_stats = (
        scores.groupBy("model", "span")
        .agg(
            F.max("silhouette").alias("best"),
            F.min("version").alias("low"),
            F.max("version").alias("high"),
        )
        .select(
            "model",
            "span",
            F.max("best")
            .over(
                model_window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
            )
            .alias("best_carried"),
            F.max("best").over(model_window).alias("best_ever"),
            F.min("low").over(model_window).alias("first_version"),
            F.max("high").over(model_window).alias("last_version"),
        )
    )
    preceding_window = (
        Window.partitionBy("model", "span")
        .orderBy("version")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    promoted_expr = "version = first_version OR (silhouette IS NOT NULL AND coalesce(silhouette > best_before, true))"
    stage_expr = f"""CASE
        WHEN promoted AND silhouette <=> best_ever THEN '{PRODUCTION}'
        WHEN NOT promoted AND version = last_version THEN '{CHALLENGER}' END AS stage"""
    return (
        scores.join(bucket_stats, ["model", "span"])
        .withColumn(
            "best_before",
            greatest("best_carried", F.max("silhouette").over(preceding_window)),
        )
        .withColumn("promoted", expr(promoted_expr))
        .selectExpr(
            "model", "version", "silhouette", "best_before", "promoted", stage_expr
        )
    )


def get_promotions(runs: DataFrame, default_config: DbscanConfig) -> DataFrame:
    """Return a model's promoted runs as ``model_version, in_production, radius_m, previous_radius_m``.

    Radii are rounded to whole metres, and a missing or invalid radius falls back to the default. If the model has no
    runs, a single placeholder row with a null version is returned.
    """
    model_runs = runs.filter(col("model") == default_config.name)
    promoted_runs = model_runs.join(
        compute_champion_history(model_runs).filter("promoted"), "version", "left_semi"
    ).select("version", "eps_m")
    placeholder = runs.sparkSession.range(1).selectExpr(
        "bigint(NULL) AS version", "double(NULL) AS eps_m"
    )
    radius = expr(
        f"rint(IF(eps_m > 0 AND eps_m < double('inf'), eps_m, {default_config.eps_m!r}D))"
    )
    # Each promotion must beat all previous scores, so there are few enough rows for an unpartitioned window.
    version_window = Window.orderBy("version")
    return (
        promoted_runs.union(placeholder)
        .withColumn("in_production", lead("version").over(version_window).isNull())
        .filter("version IS NOT NULL OR in_production")
        .select(
            col("version").alias("model_version"),
            "in_production",
            radius.alias("radius_m"),
            lag(radius).over(version_window).alias("previous_radius_m"),
        )
    )


def build_run_records(
    evaluations: DataFrame, runs: DataFrame, started_at: datetime
) -> DataFrame:
    """Build registry records for new evaluations (one per model), assigning the next versions and run ids."""
    latest_versions = runs.groupBy("model").agg(F.max("version").alias("latest"))
    last_run_id = runs.select(zeroifnull(F.max("run_id"))).scalar()
    return (
        evaluations.withColumn("position", row_number().over(Window.orderBy("model")))
        .join(latest_versions, "model", "left")
        .withColumns(
            {
                "run_id": last_run_id + col("position"),
                "version": zeroifnull("latest") + 1,
                "started_at": timestamp_literal(started_at),
            }
        )
        .select(MODEL_RUN.names)
    )

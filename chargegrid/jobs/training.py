"""Train the coverage models, register the runs and promote the best versions."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Collection, Sequence
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from chargegrid.config import (
    COARSE_MODEL,
    COLLECTION_HOURS,
    PRESET_MODELS,
    DbscanConfig,
)
from chargegrid.functions.clock import to_utc, timestamp_literal
from chargegrid.jobs.refresh import refresh_all
from chargegrid.operators.dbscan import fit_clusters
from chargegrid.operators.runs import get_model_stages, build_run_records
from chargegrid.operators.scaling import materialize
from chargegrid.operators.silhouette import evaluate_models
from chargegrid.schemas import STORED_POINT, TABLES
from chargegrid.sources.coercion import coerce_table
from chargegrid.sources.exports import read_export
from chargegrid.sources.feeds import Feeds, MissingInput
from chargegrid.sources.store import Store

log = logging.getLogger(__name__)

FINISHED, FAILED = "FINISHED", "FAILED"

# Truncate Spark error messages, whose long stack traces are not worth storing in a table.
_MAX_REASON_LENGTH = 500


class TrainingFailed(ValueError):
    """Raised when a model cannot be trained or scored. The reason is recorded in ``training_attempts``."""


def get_last_scheduled_time(
    now: datetime | None = None, hours: Sequence[int] = COLLECTION_HOURS
) -> datetime:
    """Return the most recent scheduled collection time. It identifies a run, so a plain retry maps to the same run."""
    now = to_utc(now or datetime.now(UTC))
    scheduled_times = [
        now.replace(hour=hour, minute=0, second=0, microsecond=0) for hour in hours
    ]
    return max(
        time if time <= now else time - timedelta(days=1) for time in scheduled_times
    )


def _build_run_tag(
    run_at: datetime, models: Sequence[DbscanConfig] = PRESET_MODELS
) -> str:
    """Build a tag from the run time and model names, so jobs that train different models get different tags."""
    model_names = " ".join(sorted(model.name for model in models))
    return (
        f"run-{to_utc(run_at):%Y%m%dT%H%M%S%f}-{zlib.crc32(model_names.encode()):08x}"
    )


def train(
    points: DataFrame,
    store: Store,
    run_at: datetime,
    models: Sequence[DbscanConfig] = PRESET_MODELS,
    must_score: Collection[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Fit and score the models, append the runs to the model registry and update each model's stages.

    ``run_at`` identifies the run: a retry with the same time reuses the registered rows instead of refitting.
    If a model named in ``must_score`` gets no score, only the failed attempt is recorded and the job fails.
    """
    if len({model.name for model in models}) < len(models):
        raise ValueError("the models of one run need different names")
    tag = _build_run_tag(run_at, models)
    if store.holds("model_runs", tag):
        log.info(
            "the run of %s is already recorded; give another run_at to train again",
            run_at,
        )
    else:
        evaluations = materialize(
            evaluate_models(fit_clusters(points, models), exact).withColumn(
                "model", col("name")
            ),
            unscored=expr("collect_list(IF(silhouette IS NULL, name, NULL))"),
        )
        if failed_models := sorted(
            set(evaluations.facts["unscored"]) & set(must_score)
        ):
            reason = f"no silhouette for {', '.join(failed_models)}: fewer than two usable clusters"
            results = evaluations.rows.filter(col("model").isin(failed_models)).select(
                "model", "points", "clusters"
            )
            _record_failure(
                store,
                results.withColumn("rows_read", lit(points.count())),
                run_at,
                reason,
            )
            raise TrainingFailed(reason)
        store.append(
            "model_runs",
            build_run_records(
                evaluations.rows, store.load("model_runs", optional=True), run_at
            ),
            tag,
        )
    store.replace("model_stages", get_model_stages(store.load("model_runs")))
    return (
        store.load("model_runs", tag=tag)
        .join(store.load("model_stages"), "model")
        .selectExpr(
            "model",
            "version",
            "eps_m",
            "min_samples",
            "points",
            "clusters",
            "noise_points",
            "silhouette",
            "version = production_version AS promoted",
            "production_version",
        )
    )


def train_on_export(
    export_location: str,
    store: Store,
    run_at: datetime,
    model: DbscanConfig = COARSE_MODEL,
) -> DataFrame:
    """Train one model on a published export of points, and record the attempt whether it succeeds or fails."""
    try:
        points = materialize(
            read_export(store.spark, export_location, STORED_POINT).select(
                "point_id", "latitude", "longitude"
            )
        )
    except (MissingInput, PySparkException, Py4JJavaError) as exc:
        reason = f"the export could not be read: {str(exc)[:_MAX_REASON_LENGTH]}"
        empty_result = {
            "model": lit(model.name),
            **dict.fromkeys(("rows_read", "points", "clusters"), lit(0)),
        }
        _record_failure(
            store, store.spark.range(1).withColumns(empty_result), run_at, reason
        )
        raise TrainingFailed(reason) from exc
    run = train(points.rows, store, run_at, [model], must_score=[model.name])
    tag = _build_run_tag(run_at, [model])
    if not store.holds("training_attempts", tag):
        _record_attempt(
            store,
            run.withColumns({"status": lit(FINISHED), "rows_read": lit(points.size)}),
            run_at,
            tag,
        )
    return store.load("training_attempts", tag=tag)


def _record_failure(
    store: Store, results: DataFrame, run_at: datetime, reason: str
) -> None:
    stages = get_model_stages(store.load("model_runs", optional=True))
    failure_columns = {
        "status": lit(FAILED),
        "failure_reason": lit(reason),
        "promoted": lit(False),
    }
    _record_attempt(
        store,
        results.join(stages, "model", "left").withColumns(failure_columns),
        run_at,
    )


def _record_attempt(
    store: Store, results: DataFrame, run_at: datetime, tag: str = ""
) -> None:
    """Append one attempt's results to ``training_attempts``, one row per model. Missing metrics are null."""
    last_attempt = (
        store.load("training_attempts", optional=True)
        .select(zeroifnull(F.max("attempt")))
        .scalar()
    )
    attempt_df = results.withColumns(
        {"attempt": last_attempt + 1, "run_at": timestamp_literal(run_at)}
    )
    store.append(
        "training_attempts", coerce_table(attempt_df, TABLES["training_attempts"]), tag
    )


def refresh_and_train(
    feeds: Feeds,
    store: Store,
    run_at: datetime,
    must_score: Collection[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Run the scheduled job: refresh the store, then train on its points. A restart skips a completed refresh."""
    refresh_marker = f"refresh-{_build_run_tag(run_at)}"
    if not store.marked(refresh_marker):
        refresh_all(feeds, store, run_at=run_at)
        store.mark(refresh_marker)
    return train(
        store.load("points", optional=True),
        store,
        run_at,
        must_score=must_score,
        exact=exact,
    )

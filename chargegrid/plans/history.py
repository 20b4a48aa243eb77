"""Queries on the history of status reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import NATIONAL, PLANNING_HORIZON, PLANNING_SCENARIO, PROVIDERS
from chargegrid.jobs.updates import backfill_statuses
from chargegrid.operators import history, stations, usage
from chargegrid.operators.forecast import forecast_occupancy
from chargegrid.operators.status import (
    as_reports,
    get_latest_reports,
    normalize_reports,
)
from chargegrid.plans.tables import Tables
from chargegrid.sources.feeds import Feeds


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each point key in each feed."""
    return get_latest_reports(Tables(spark, data_dir).reports(), per=["feed"])


def slice_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports in each collection run's time window, backfilled for every possible start hour."""
    return history.assign_reports_to_hourly_runs(Tables(spark, data_dir).reports())


def slice_for_run(spark: SparkSession, data_dir: str, run_at: datetime) -> DataFrame:
    """Return the reports for the collection run started at ``run_at``, reading only its time window from each feed."""
    feeds = Feeds(spark, data_dir)
    municipal_df, national_df = (
        history.filter_reports_for_run(
            as_reports(feeds.read(provider.status_table), provider),
            run_at,
            provider.slice_minutes,
        )
        for provider in PROVIDERS
    )
    return municipal_df.union(national_df).drop("polled_at")


def replay_status_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the twice-daily status runs into the stored points and summarise what each run changed."""
    tables = Tables(spark, data_dir, store_dir)
    return backfill_statuses(tables.open_store("points"), tables.reports())


def availability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district availability as of each twice-daily run."""
    tables = Tables(spark, data_dir)
    return history.compute_availability_history(
        tables.points(), normalize_reports(tables.reports())
    )


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total time each charge point spent available, occupied or in any other status."""
    return history.compute_status_durations(
        normalize_reports(Tables(spark, data_dir).reports())
    )


def district_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's observed utilisation alongside the pressure derived from vehicle registrations."""
    tables = Tables(spark, data_dir)
    return history.compute_district_utilisation(
        tables.points(), status_durations(spark, data_dir), tables.pressure()
    )


def station_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long and how often each station was in use with no available point, to locate capacity shortfalls."""
    tables = Tables(spark, data_dir)
    return stations.compute_station_saturation(
        tables.points(), normalize_reports(tables.reports())
    )


def station_expansion_plan(
    spark: SparkSession,
    data_dir: str,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
) -> DataFrame:
    """Allocate each district's projected point deficit to its stations in proportion to their time saturated."""
    tables = Tables(spark, data_dir)
    return stations.build_expansion_plan(
        tables.points(),
        normalize_reports(tables.reports()),
        tables.projection(scenario, horizon),
    )


def district_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's daily peak charging load and energy from the rated power of occupied points."""
    tables = Tables(spark, data_dir)
    return usage.compute_daily_peak_load(
        tables.points(), normalize_reports(tables.reports())
    )


def reporting_points_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of reporting points, to monitor feed coverage."""
    return history.estimate_reporting_points(Tables(spark, data_dir).reports())


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each point's hourly occupancy probability for the last day, training on the preceding days."""
    return forecast_occupancy(
        as_reports(Feeds(spark, data_dir).read(NATIONAL.status_table), NATIONAL)
    )

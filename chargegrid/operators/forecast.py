"""Lightweight models fitted with aggregations: EV stock growth and hourly occupancy."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    expr,
    lit,
    regr_slope,
    when,
)

from chargegrid.config import (
    NATIONAL_AVAILABLE,
    NATIONAL_OCCUPIED,
    PLANNING_HORIZON,
    ProjectionConfig,
)
from chargegrid.functions.clock import MICROS_PER_DAY, period_index, utc_hour
from chargegrid.operators.demand import aggregate_fleet_stock
from chargegrid.operators.scaling import materialize, repartition_by_size

_DAYS_PER_YEAR = 365.25

# Prior strengths (pseudo-counts) that regularise the hourly profile and each point's level and daily seasonality.
_HOUR_PRIOR = 50
_LEVEL_PRIOR = 5
_RHYTHM_PRIOR = 10

# Forecast rows are narrow: for partition sizing, this many are roughly equivalent to one row of a typical step.
_NARROW_ROWS = 4


def fit_fleet_growth(
    fleet: DataFrame,
    horizon: int = PLANNING_HORIZON,
    config: ProjectionConfig = ProjectionConfig(),
) -> DataFrame:
    """Fit an exponential trend per district, forecast ``horizon`` years past the data and pick the closest scenario."""
    stock = aggregate_fleet_stock(fleet).selectExpr(
        "district",
        f"IF(evs > 0, unix_date(period) / {_DAYS_PER_YEAR}D, NULL) AS years",
        "ln(evs) AS log_evs",
    )
    regressions = stock.groupBy("district").agg(
        count("years").alias("periods"),
        regr_slope("log_evs", "years").alias("slope"),
        avg("log_evs").alias("centre"),
        (F.max("years") - avg("years") + horizon).alias("years_ahead"),
    )
    growth_factor = exp("slope")
    return regressions.select(
        "district",
        "periods",
        growth_factor.alias("yearly_factor"),
        expr("exp(centre + slope * years_ahead)").alias("forecast_evs"),
        _find_closest_scenario(growth_factor, config).alias("scenario"),
    )


def _find_closest_scenario(growth_factor: Column, config: ProjectionConfig) -> Column:
    scenarios = sorted(config.growth_rates, key=lambda scenario: scenario[1])
    closest = when(growth_factor.isNull(), lit(None).cast("string"))
    for (name, rate), (_, next_rate) in pairwise(scenarios):
        closest = closest.when(growth_factor < 1 + (rate + next_rate) / 2, name)
    return closest.otherwise(scenarios[-1][0])


def forecast_occupancy(reports: DataFrame) -> DataFrame:
    """Predict each point's hourly occupancy probability for the last day, training on all earlier days.

    The model is the network-wide hourly profile plus a per-point level and daily sinusoid, all shrunk towards zero
    where samples are sparse. Points with no training data fall back to the profile. The last day is a holdout set: its
    actuals are returned as ``examples`` and ``occupied`` and do not affect the forecast.
    """
    samples = reports.filter(
        "point_key IS NOT NULL AND snapshot_at IS NOT NULL"
    ).filter(col("status").isin(NATIONAL_OCCUPIED, NATIONAL_AVAILABLE))
    last_day, row_count = samples.select(
        period_index(F.max("snapshot_at"), MICROS_PER_DAY), count("*")
    ).first()
    # Few rows are duplicates or share a (point, hour) key, so each aggregation keeps nearly all its input in memory.
    # Size the partitions by row count rather than by the session's partition setting or the compressed file size.
    labelled = samples.select(
        "point_key", "snapshot_at", (col("status") == NATIONAL_OCCUPIED).alias("busy")
    )
    deduplicated = repartition_by_size(
        labelled, ["point_key", "snapshot_at"], row_count // _NARROW_ROWS
    ).distinct()
    is_holdout = (period_index("snapshot_at", MICROS_PER_DAY) == lit(last_day)).alias(
        "held_out"
    )
    hourly_samples = deduplicated.select(
        "point_key", utc_hour("snapshot_at").alias("hour_of_day"), "busy", is_holdout
    )
    group_keys = ["point_key", "hour_of_day"]
    # This leaves at most 24 rows per point, regardless of how often it reports.
    hourly_counts = materialize(
        repartition_by_size(hourly_samples, group_keys, row_count // _NARROW_ROWS)
        .groupBy(group_keys)
        .agg(
            expr("count_if(NOT held_out) AS seen"),
            expr("count_if(NOT held_out AND busy) AS seen_busy"),
            expr("count_if(held_out) AS examples"),
            expr("count_if(held_out AND busy) AS occupied"),
        )
    )

    point_window = Window.partitionBy("point_key")

    def fit_ridge(feature: str, penalty: int) -> Column:
        """Return the fitted values of a per-point ridge regression of the residual ``excess`` on one feature."""
        numerator = F.sum(expr(f"excess * {feature}")).over(point_window)
        return (
            expr(feature)
            * numerator
            / (
                F.sum(expr(f"seen * {feature} * {feature}")).over(point_window)
                + penalty
            )
        )

    angle = "radians(15 * hour_of_day)"
    fitted = (
        repartition_by_size(
            hourly_counts.rows, ["point_key"], hourly_counts.size // _NARROW_ROWS
        )
        .join(broadcast(_compute_hourly_profile(hourly_counts.rows)), "hour_of_day")
        .withColumn("excess", expr("seen_busy - seen * profile"))
        .withColumn("level", fit_ridge("1", _LEVEL_PRIOR))
        .withColumn("excess", expr("excess - seen * level"))
        .withColumn(
            "rhythm",
            fit_ridge(f"cos({angle})", _RHYTHM_PRIOR)
            + fit_ridge(f"sin({angle})", _RHYTHM_PRIOR),
        )
    )
    return fitted.filter("examples > 0").selectExpr(
        "point_key",
        "hour_of_day",
        "examples",
        "occupied",
        "greatest(0D, least(1D, profile + level + rhythm)) AS probability",
    )


def _compute_hourly_profile(hourly_counts: DataFrame) -> DataFrame:
    """Compute network-wide occupancy by hour of day, weighting points equally regardless of how often they report."""
    hourly_totals = hourly_counts.groupBy("hour_of_day").agg(
        expr("count_if(seen > 0) AS votes"),
        expr("coalesce(sum(try_divide(seen_busy, seen)), 0) AS busy"),
    )
    overall_rate = "(sum(busy) OVER () + 1) / (sum(votes) OVER () + 2)"
    return hourly_totals.selectExpr(
        "hour_of_day",
        f"(busy + {_HOUR_PRIOR} * {overall_rate}) / (votes + {_HOUR_PRIOR}) AS profile",
    )

"""Charging demand: current *pressure* (EVs per charge point) and the projected charge point deficit.

The large inputs are aggregated to one row per district first. All later steps process at most
``MAX_DISTRICTS`` rows per scenario and horizon.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    lit,
    rank,
    substring,
    when,
    zeroifnull,
)

from chargegrid.config import (
    AMBER,
    GREEN,
    MAX_DISTRICTS,
    PLANNING_HORIZON,
    PLANNING_SCENARIO,
    RED,
    STRESS_THRESHOLDS,
    ProjectionConfig,
)
from chargegrid.functions.districts import district_label
from chargegrid.functions.numeric import percent, safe_divide, round_half_even, total
from chargegrid.functions.parsing import parse_date
from chargegrid.operators.scaling import rank_districts, rank_top_n


def aggregate_fleet_stock(fleet: DataFrame) -> DataFrame:
    """Sum ``evs`` and ``cars`` by ``period`` and ``district``, dropping rows where either key is null."""
    return (
        fleet.filter("period IS NOT NULL AND district IS NOT NULL")
        .groupBy("period", "district")
        .agg(total("evs").alias("evs"), total("cars").alias("cars"))
    )


def fleet_evolution(fleet: DataFrame) -> DataFrame:
    """Return the vehicle stock and EV percentage per quarter and district."""
    return aggregate_fleet_stock(fleet).withColumn("ev_pct", percent("evs", "cars", 2))


def get_latest_stock(fleet: DataFrame) -> DataFrame:
    """Return the stock for the latest period in the dataset. Districts with no data for that period are omitted."""
    # Ranking the aggregates (one row per period and district) avoids a second scan to find the latest period.
    recency_rank = rank().over(Window.orderBy(desc("period")))
    return (
        aggregate_fleet_stock(fleet)
        .withColumn("recency", recency_rank)
        .filter("recency = 1")
        .drop("recency")
    )


def count_points_by_district(points: DataFrame) -> DataFrame:
    """Count the points with a non-null id in each district, regardless of status."""
    return (
        points.filter(col("district").between(1, MAX_DISTRICTS))
        .groupBy("district")
        .agg(count("point_id").alias("points"))
    )


def compute_district_pressure(points: DataFrame, fleet: DataFrame) -> DataFrame:
    """Compute EVs per charge point in each district for the latest quarter.

    A district with no points has a null pressure and is flagged ``unserved`` if it has EVs.
    """
    stock_with_points = get_latest_stock(fleet).join(
        broadcast(count_points_by_district(points)), "district", "left"
    )
    return stock_with_points.fillna({"points": 0}).select(
        "district",
        "period",
        "evs",
        "cars",
        "points",
        safe_divide("evs", "points", 1).alias("pressure"),
        percent("evs", "cars", 1).alias("ev_pct"),
        expr("points = 0 AND evs > 0").alias("unserved"),
    )


def rank_by_pressure(pressure: DataFrame) -> DataFrame:
    """Rank districts by descending and ascending pressure, treating unserved districts as infinite pressure."""
    sort_key = expr("IF(unserved, double('inf'), pressure)")
    return pressure.select(
        rank_districts(sort_key.desc_nulls_last()).alias("rank"),
        rank_districts(sort_key.asc_nulls_last()).alias("ascending_rank"),
        "district",
        "evs",
        "points",
        "pressure",
        "unserved",
    )


def compute_pressure_history(points: DataFrame, fleet: DataFrame) -> DataFrame:
    """Compute EVs per in-service point by quarter. Points with no valid commissioning date are counted separately."""
    commissioned_counts = points.groupBy(
        "district", parse_date(substring("commissioned", 1, 10)).alias("period")
    ).agg(count("*").alias("opened"))
    # Both sides have one row per district and calendar day, so a running total replaces a range join.
    timeline = aggregate_fleet_stock(fleet).unionByName(
        commissioned_counts, allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("district").orderBy(
        asc_nulls_first("period")
    )
    running_totals = timeline.select(
        "period",
        "district",
        "evs",
        zeroifnull(
            F.sum(expr("IF(period IS NOT NULL, opened, 0)")).over(cumulative_window)
        ).alias("points"),
        F.sum(expr("IF(period IS NULL, opened, 0)"))
        .over(cumulative_window)
        .alias("undated_points"),
    )
    return running_totals.filter(col("evs").isNotNull()).withColumn(
        "pressure", safe_divide("evs", "points", 1)
    )


def project_deficit(
    pressure: DataFrame, config: ProjectionConfig = ProjectionConfig()
) -> DataFrame:
    """Project each district's charge point deficit and the energy those points would use, per scenario and horizon."""
    scenario_grid = [
        (name, years, (1 + rate) ** years)
        for name, rate in config.growth_rates
        for years in config.horizons
    ]
    scenarios, horizons, growth_factors = (
        lit(list(values)) for values in zip(*scenario_grid)
    )
    exploded_grid = inline(
        arrays_zip(scenarios, horizons, growth_factors.cast("array<double>"))
    )
    projected = (
        pressure.fillna({"evs": 0, "points": 0})
        .select(
            "district",
            "evs",
            "points",
            exploded_grid.alias("scenario", "horizon", "growth"),
        )
        .withColumn("projected_evs", expr("floor(evs * growth)"))
        .withColumn(
            "target_points",
            greatest("points", floor(col("projected_evs") / config.target_pressure)),
        )
        .withColumn("deficit", expr("target_points - points"))
    )
    projected_pressure = coalesce(
        safe_divide("projected_evs", "points", 1), lit(config.pressure_without_points)
    )
    return projected.select(
        "district",
        "scenario",
        "horizon",
        "evs",
        "projected_evs",
        "points",
        "target_points",
        "deficit",
        projected_pressure.alias("projected_pressure"),
        round_half_even(col("deficit") * config.mwh_per_point, 1).alias("added_mwh"),
    )


def filter_projection(
    projections: DataFrame,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
) -> DataFrame:
    """Filter projections to a single scenario and horizon."""
    return projections.filter(
        (col("scenario") == scenario) & (col("horizon") == horizon)
    )


def project_scenario(
    pressure: DataFrame,
    scenario: str,
    horizon: int,
    config: ProjectionConfig = ProjectionConfig(),
) -> DataFrame:
    """Project a single scenario at any horizon, including one not listed in ``config``."""
    if scenario not in config.scenarios:
        raise ValueError(
            f"unknown scenario {scenario!r}; choose from {', '.join(config.scenarios)}"
        )
    return filter_projection(
        project_deficit(pressure, replace(config, horizons=(horizon,))),
        scenario,
        horizon,
    )


def classify_stress_level(
    thresholds: tuple[float, float] = STRESS_THRESHOLDS,
) -> Column:
    """Map ``projected_pressure`` to a stress level. A null pressure is treated as critical."""
    warning_threshold, critical_threshold = thresholds
    pressure = col("projected_pressure")
    return (
        when(pressure < warning_threshold, GREEN)
        .when(pressure < critical_threshold, AMBER)
        .otherwise(RED)
    )


def scenario_totals(projections: DataFrame) -> DataFrame:
    """Sum the deficit per scenario and horizon. One district's surplus never offsets another's deficit."""
    return projections.groupBy("scenario", "horizon").agg(
        total("deficit").alias("deficit_total")
    )


def pivot_scenarios(
    totals: DataFrame, scenarios: Sequence[str] = tuple(ProjectionConfig().scenarios)
) -> DataFrame:
    """Pivot total deficits to one row per horizon and one column per scenario."""
    scenario_columns = [
        total(when(col("scenario") == name, col("deficit_total"))).alias(name)
        for name in scenarios
    ]
    return totals.groupBy("horizon").agg(*scenario_columns)


def summarise_stress(
    projections: DataFrame, thresholds: tuple[float, float] = STRESS_THRESHOLDS
) -> DataFrame:
    """Return the total deficit and the number of districts at each stress level, per scenario and horizon."""
    levels = {"green": GREEN, "amber": AMBER, "red": RED}
    level_counts = [
        count_if(col("stress") == level).alias(name) for name, level in levels.items()
    ]
    return (
        projections.withColumn("stress", classify_stress_level(thresholds))
        .groupBy("scenario", "horizon")
        .agg(total("deficit").alias("deficit_total"), *level_counts)
    )


def top_priority_districts(projection: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` districts for one scenario and horizon, ranked by projected pressure rather than deficit."""
    return rank_top_n(projection, [desc("projected_pressure"), "district"], n).select(
        "rank",
        "district",
        district_label().alias("label"),
        "projected_pressure",
        "projected_evs",
        "deficit",
    )

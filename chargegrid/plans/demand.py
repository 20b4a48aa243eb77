"""Queries on the EV fleet, charging pressure, projected deficits and electricity consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import PLANNING_HORIZON, PLANNING_SCENARIO, ProjectionConfig
from chargegrid.jobs import refresh
from chargegrid.operators import demand, energy
from chargegrid.operators.forecast import fit_fleet_growth
from chargegrid.operators.territory import Districts, filter_districts
from chargegrid.plans.tables import Tables


def district_pressure(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute EVs per charge point by district for the latest quarter, and write the result to the pressure table."""
    tables = Tables(spark, data_dir, store_dir)
    return refresh.load_pressure(
        tables.points(), tables.fleet(), tables.open_store(), export=False
    )


def pressure_ranking(
    spark: SparkSession, data_dir: str, districts: Districts = None
) -> DataFrame:
    """Rank districts by charging pressure, in both descending and ascending order."""
    return demand.rank_by_pressure(
        filter_districts(Tables(spark, data_dir).pressure(), districts)
    )


def pressure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EVs per in-service charge point for each quarter, to show whether supply kept up with demand."""
    tables = Tables(spark, data_dir)
    return demand.compute_pressure_history(tables.points(), tables.fleet())


def fleet_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EV share of the car fleet per district and quarter."""
    return demand.fleet_evolution(Tables(spark, data_dir).fleet())


def fleet_growth_fit(
    spark: SparkSession, data_dir: str, horizon: int = PLANNING_HORIZON
) -> DataFrame:
    """Fit each district's annual EV growth rate to its history and find the closest predefined scenario."""
    return fit_fleet_growth(Tables(spark, data_dir).fleet(), horizon)


def project_deficit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    outlook: ProjectionConfig = ProjectionConfig(),
) -> DataFrame:
    """Project each district's point deficit and added energy per scenario and horizon; store and export with totals."""
    tables = Tables(spark, data_dir, store_dir)
    return refresh.load_projections(tables.pressure(), tables.open_store(), outlook)


def scenario_totals(
    spark: SparkSession, data_dir: str, districts: Districts = None
) -> DataFrame:
    """Sum the charge point deficit across the selected districts, per scenario and horizon."""
    return demand.scenario_totals(
        filter_districts(Tables(spark, data_dir).projections(), districts)
    )


def scenario_pivot(
    spark: SparkSession, data_dir: str, districts: Districts = None
) -> DataFrame:
    """Pivot total deficits to one row per horizon and one column per scenario."""
    return demand.pivot_scenarios(scenario_totals(spark, data_dir, districts))


def stress_summary(
    spark: SparkSession, data_dir: str, districts: Districts = None
) -> DataFrame:
    """Count districts at each stress level (sustainable, watch, critical) per scenario and horizon."""
    return demand.summarise_stress(
        filter_districts(Tables(spark, data_dir).projections(), districts)
    )


def top_priority_districts(
    spark: SparkSession,
    data_dir: str,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
    count: int = 5,
    districts: Districts = None,
) -> DataFrame:
    """Return the districts with the highest projected pressure, which have priority for new charge points."""
    projection = filter_districts(
        Tables(spark, data_dir).projection(scenario, horizon), districts
    )
    return demand.top_priority_districts(projection, count)


def energy_by_district(
    spark: SparkSession, data_dir: str, districts: Districts = None
) -> DataFrame:
    """Aggregate annual electricity consumption and metered sites by district."""
    return filter_districts(
        energy.aggregate_energy_by_district(Tables(spark, data_dir).energy()), districts
    )


def energy_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each energy record with its district's population, charge points and pressure, and per-capita consumption."""
    tables = Tables(spark, data_dir)
    return energy.enrich_energy_records(
        tables.energy(), tables.population(), tables.pressure()
    )


def energy_per_capita(
    spark: SparkSession, data_dir: str, districts: Districts = None
) -> DataFrame:
    """Rank districts by total and per-capita electricity consumption, and include their charging pressure."""
    tables = Tables(spark, data_dir)
    energy_records = filter_districts(tables.energy(), districts)
    return energy.compute_energy_per_capita(
        energy_records, tables.population(), tables.pressure()
    )


def grid_impact(
    spark: SparkSession,
    data_dir: str,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
) -> DataFrame:
    """Compute each district's stress level and how much closing its point deficit would add to current consumption."""
    tables = Tables(spark, data_dir)
    return energy.compute_grid_impact(
        tables.projection(scenario, horizon), tables.energy()
    )


def top_energy_districts(
    spark: SparkSession,
    data_dir: str,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
    count: int = 10,
) -> DataFrame:
    """Return the districts where new charge points would add the most electricity consumption."""
    return energy.get_top_energy_districts(
        grid_impact(spark, data_dir, scenario, horizon), count
    )

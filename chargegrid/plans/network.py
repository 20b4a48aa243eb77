"""Queries for the network dashboard."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import (
    ANY_POWER_KW,
    AVAILABLE,
    OCCUPIED,
    PLANNING_HORIZON,
    PLANNING_SCENARIO,
)
from chargegrid.jobs.maps import build_map_layer
from chargegrid.operators import network
from chargegrid.operators.demand import get_latest_stock, project_scenario
from chargegrid.operators.territory import (
    Districts,
    filter_districts,
    rank_by_population,
)
from chargegrid.plans.tables import Tables

OPERATOR_FOOTPRINT = """
WITH footprint AS (
    SELECT district, operator, count(*) AS points, count(DISTINCT station_id) AS stations
    FROM points
    WHERE district IS NOT NULL AND operator IS NOT NULL
    GROUP BY district, operator
),
districts AS (
    SELECT district, count(*) AS all_points FROM points GROUP BY district
)
SELECT district, operator, points, stations,
       points * 100 / all_points AS share_pct,
       try_divide(points * 10000, residents) AS points_per_10k
FROM footprint
JOIN districts USING (district)
LEFT JOIN population USING (district)
"""


def query_stored_tables(
    spark: SparkSession, data_dir: str, statement: str = OPERATOR_FOOTPRINT
) -> DataFrame:
    """Run a SQL query on the stored tables. The default query returns each operator's footprint per district."""
    return Tables(spark, data_dir).select(statement)


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from each source's raw statuses to normalized statuses, with point counts."""
    return network.summarise_status_mapping(Tables(spark, data_dir).points())


def filter_points(
    spark: SparkSession,
    data_dir: str,
    districts: Districts = (1, 2, 5, 8, 9, 13, 16, 20),
    statuses: Collection[str] | None = (AVAILABLE, OCCUPIED),
    power_kw: tuple[float, float] | None = (7, 22),
) -> DataFrame:
    """Filter the map's points by district, status and power. The defaults select in-service, normal-speed points."""
    filtered_df = network.filter_points(
        Tables(spark, data_dir).points(), districts, statuses, power_kw
    )
    return filtered_df.select(
        "point_id",
        "station_name",
        "latitude",
        "longitude",
        "district",
        "status",
        "power_kw",
        "source",
    )


def classify_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point a power band: slow, normal or fast."""
    return network.classify_power(Tables(spark, data_dir).points()).select(
        "point_id", "district", "power_kw", "band"
    )


def power_map(
    spark: SparkSession,
    data_dir: str,
    districts: Districts = None,
    statuses: Collection[str] | None = None,
    power_kw: tuple[float, float] | None = ANY_POWER_KW,
) -> DataFrame:
    """Return the points with a known power rating that match the map filters, with power band and coordinates."""
    filtered_df = network.filter_points(
        Tables(spark, data_dir).points(), districts, statuses, power_kw
    )
    return network.classify_power(filtered_df).select(
        "point_id",
        "station_id",
        "latitude",
        "longitude",
        "district",
        "status",
        "power_kw",
        "band",
    )


def power_mix_by_district(
    spark: SparkSession,
    data_dir: str,
    districts: Districts = None,
    statuses: Collection[str] | None = None,
    power_kw: tuple[float, float] | None = ANY_POWER_KW,
) -> DataFrame:
    """Aggregate the points matching the map filters by district and power band, including EVs per point."""
    classified_df = power_map(spark, data_dir, districts, statuses, power_kw)
    return network.compute_power_mix(
        classified_df, get_latest_stock(Tables(spark, data_dir).fleet())
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's filter options: districts, statuses and maximum power."""
    return network.get_filter_options(Tables(spark, data_dir).points())


def network_kpis(
    spark: SparkSession, data_dir: str, districts: Districts = None
) -> DataFrame:
    """Compute station, point and available point counts and mean power across the selected districts."""
    return network.network_kpis(
        filter_districts(Tables(spark, data_dir).points(), districts)
    )


def availability_by_district(
    spark: SparkSession,
    data_dir: str,
    districts: Districts = None,
    statuses: Collection[str] | None = None,
    power_kw: tuple[float, float] | None = ANY_POWER_KW,
) -> DataFrame:
    """Compute the percentage of each district's in-service points that are available, after applying map filters."""
    filtered_df = network.filter_points(
        Tables(spark, data_dir).points(), districts, statuses, power_kw
    )
    return network.count_availability(filtered_df).withColumnRenamed("points", "total")


def population_ranking(
    spark: SparkSession, data_dir: str, districts: Districts = None
) -> DataFrame:
    """Rank districts by number of residents, including adult and minor counts and adult share."""
    return rank_by_population(
        filter_districts(Tables(spark, data_dir).population(), districts)
    )


def district_dashboard(
    spark: SparkSession,
    data_dir: str,
    districts: Districts = None,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
) -> DataFrame:
    """Join network, availability, demand, population, energy and projection metrics into one row per district.

    Only the point table is required: a missing fleet, population or energy table leaves its columns null.
    """
    tables = Tables(spark, data_dir)
    pressure_df = tables.pressure(optional=True)
    return network.build_district_dashboard(
        filter_districts(tables.points(), districts),
        pressure_df,
        project_scenario(pressure_df, scenario, horizon),
        tables.population(optional=True),
        tables.energy(optional=True),
    )


def district_map_layer(
    spark: SparkSession,
    data_dir: str,
    outlines_path: str,
    census_path: str,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
) -> DataFrame:
    """Return each boundary in a GeoJSON file with its geometry and the metrics for the district choropleth maps."""
    tables = Tables(spark, data_dir)
    return build_map_layer(
        outlines_path,
        census_path,
        tables.points(),
        tables.fleet(),
        tables.energy(),
        scenario,
        horizon,
    )

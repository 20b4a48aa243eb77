"""Build district map data from the published outline and census files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from chargegrid.config import ANY_POWER_KW, PLANNING_HORIZON, PLANNING_SCENARIO
from chargegrid.operators import demand, network
from chargegrid.operators.energy import aggregate_energy_by_district
from chargegrid.operators.territory import clean_population
from chargegrid.sources.boundaries import describe_outlines, parse_outlines
from chargegrid.sources.feeds import read_csv_feed, read_feature_collection
from chargegrid.sources.files import escape_glob


def build_map_layer(
    outlines_path: str,
    census_path: str,
    points: DataFrame,
    fleet: DataFrame,
    energy: DataFrame,
    scenario: str = PLANNING_SCENARIO,
    horizon: int = PLANNING_HORIZON,
) -> DataFrame:
    """Return each valid outline in a FeatureCollection with its extent, ``geometry`` and district metrics.

    ``file_position`` is the 1-based index among all features in the file. A district's metrics are repeated in full on
    each of its outlines, and missing metrics are null.
    """
    spark = points.sparkSession
    pressure = demand.compute_district_pressure(points, fleet)
    outlines = parse_outlines(
        read_feature_collection(spark, escape_glob(outlines_path))
    )
    census = clean_population(
        read_csv_feed(spark, escape_glob(census_path), "district_population")
    )
    filtered_points = network.filter_points(points, None, None, ANY_POWER_KW)
    projection = demand.project_scenario(pressure, scenario, horizon)

    layer = describe_outlines(
        outlines.withColumn("geometry", col("polygons")), "geometry"
    )
    for metrics_df in (
        network.count_availability(filtered_points).select(
            "district", "availability_pct"
        ),
        pressure.select("district", "pressure"),
        aggregate_energy_by_district(energy).select("district", "mwh"),
        census.select("district", "residents", "adult_pct"),
        projection.select(
            "district", "deficit", demand.classify_stress_level().alias("stress")
        ),
    ):
        layer = layer.join(broadcast(metrics_df), "district", "left")
    return layer.selectExpr(
        "feature_no + 1 AS file_position", "* EXCEPT (feature_no, geometry)", "geometry"
    )

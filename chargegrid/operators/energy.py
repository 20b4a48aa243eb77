"""Electricity consumption compared with population, charging pressure and the added load of new charge points.

Population, pressure and district totals have one row per district, so they are always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc, expr, try_divide

from chargegrid.functions.districts import district_label
from chargegrid.functions.numeric import safe_divide, round_half_up, total
from chargegrid.operators.demand import classify_stress_level
from chargegrid.operators.scaling import rank_districts, rank_top_n


def aggregate_energy_by_district(energy: DataFrame) -> DataFrame:
    """Sum annual ``mwh`` and metered ``sites`` by district across all sectors."""
    totals = energy.groupBy("district").agg(
        total("mwh").alias("mwh"), total("sites").alias("sites")
    )
    return totals.filter(col("district").isNotNull())


def _join_district_metrics(
    df: DataFrame, population: DataFrame, pressure: DataFrame
) -> DataFrame:
    population_lookup = broadcast(population.select("district", "residents", "adults"))
    pressure_lookup = broadcast(
        pressure.select("district", "points", "evs", "pressure")
    )
    return df.join(population_lookup, "district", "left").join(
        pressure_lookup, "district", "left"
    )


def enrich_energy_records(
    energy: DataFrame, population: DataFrame, pressure: DataFrame
) -> DataFrame:
    """Enrich each energy record with district metrics and its consumption and sites relative to district population."""
    return _join_district_metrics(energy, population, pressure).select(
        "district",
        "iris_code",
        "sector",
        "mwh",
        "sites",
        "residents",
        "adults",
        round_half_up(try_divide("mwh", "residents"), 2).alias("mwh_per_resident"),
        round_half_up(try_divide(col("sites") * 1000.0, "residents"), 1).alias(
            "sites_per_1000"
        ),
        "points",
        "evs",
        "pressure",
    )


def compute_energy_per_capita(
    energy: DataFrame, population: DataFrame, pressure: DataFrame
) -> DataFrame:
    """Compute total and per-resident electricity consumption by district, and rank both in ascending order."""
    district_metrics = _join_district_metrics(
        aggregate_energy_by_district(energy), population, pressure
    )
    return district_metrics.withColumn(
        "mwh_per_resident", safe_divide("mwh", "residents", 2)
    ).select(
        "district",
        "mwh",
        "sites",
        "residents",
        "points",
        "pressure",
        "mwh_per_resident",
        rank_districts("mwh").alias("total_rank"),
        rank_districts(asc_nulls_last("mwh_per_resident")).alias("per_resident_rank"),
    )


def compute_grid_impact(projection: DataFrame, energy: DataFrame) -> DataFrame:
    """Compute each district's stress level and added energy relative to current use, for one scenario and horizon."""
    return projection.join(
        broadcast(aggregate_energy_by_district(energy)), "district", "left"
    ).select(
        "district",
        "projected_pressure",
        classify_stress_level().alias("stress"),
        "deficit",
        "added_mwh",
        "mwh",
        expr("IF(mwh > 0, added_mwh / mwh * 100, NULL)").alias("added_pct"),
    )


def get_top_energy_districts(impact: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` districts whose new charge points would consume the most energy."""
    return rank_top_n(impact, [desc("added_mwh"), "district"], n).select(
        "rank",
        "district",
        district_label(suffix="").alias("label"),
        "added_mwh",
        "added_pct",
        "stress",
    )

"""Filter and clean the national fleet, census and electricity datasets for a territory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, explode

from chargegrid.config import ENERGY_YEAR, Territory
from chargegrid.functions.districts import (
    district_from_block,
    district_from_code,
    district_from_loose_code,
    district_label,
    is_district_code,
)
from chargegrid.functions.numeric import percent
from chargegrid.operators.scaling import rank_districts
from chargegrid.schemas import ENERGY_RESULT
from chargegrid.sources.coercion import coerce_table
from chargegrid.sources.landed import ENERGY_COLUMN_MAPPING

Districts = Collection[int] | None


def filter_districts(df: DataFrame, districts: Districts | DataFrame) -> DataFrame:
    """Filter to the given districts. ``None`` keeps all non-null districts, and an empty collection keeps none."""
    if districts is None:
        return df.filter(col("district").isNotNull())
    if isinstance(districts, DataFrame):
        return df.join(
            districts.select("district").distinct(), "district", "left_semi"
        ).select(df.columns)
    return df.filter(col("district").isin(list(districts)))


def clean_fleet(feed: DataFrame, territory: Territory = Territory()) -> DataFrame:
    """Return the territory's vehicle counts by zone and quarter. Counts are additive across zones, not quarters."""
    return feed.filter(is_district_code("codgeo", territory)).select(
        col("codgeo").alias("commune_code"),
        col("code_zone").alias("zone_code"),
        col("date_arrete").alias("period"),
        col("nb_vp_rechargeables_el").alias("evs"),
        col("nb_vp").alias("cars"),
        district_from_code("codgeo", territory).alias("district"),
    )


def clean_population(
    census: DataFrame, territory: Territory = Territory()
) -> DataFrame:
    """Return each district's resident, adult and minor counts, and its percentage of adults."""
    return census.filter(is_district_code("codgeo", territory)).select(
        district_from_code("codgeo", territory).alias("district"),
        col("codgeo").alias("commune_code"),
        col("pop_total").alias("residents"),
        col("pop_majeurs_18plus").alias("adults"),
        col("pop_mineurs_0_17").alias("minors"),
        percent("pop_majeurs_18plus", "pop_total", 1).alias("adult_pct"),
    )


def rank_by_population(population: DataFrame) -> DataFrame:
    """Rank districts by resident count in descending order."""
    return population.select(
        rank_districts(desc_nulls_last("residents")).alias("rank"),
        "district",
        district_label().alias("label"),
        "residents",
        "adults",
        "minors",
        "adult_pct",
    )


def extract_energy_records(
    pages: DataFrame, year: int = ENERGY_YEAR, territory: Territory = Territory()
) -> DataFrame:
    """Flatten the department's result pages for the given year into one cleaned row per record."""
    matching_pages = pages.filter(
        (col("code_departement") == territory.department) & (col("annee") == year)
    )
    results = matching_pages.select(explode("results").alias("result")).filter(
        col("result").isNotNull()
    )
    return clean_energy(results.select("result.*"), territory)


def clean_energy(records: DataFrame, territory: Territory = Territory()) -> DataFrame:
    """Return electricity consumption by census block and sector, with a null district for unmatched blocks.

    The district is derived from the commune code only if the extract has no census block column.
    """
    if "code_iris" in records.columns:
        district = district_from_block("iris_code", territory)
    else:
        district = district_from_loose_code("commune_code", territory)
    return (
        coerce_table(records, ENERGY_RESULT)
        .withColumnsRenamed(ENERGY_COLUMN_MAPPING)
        .withColumn("district", district)
    )

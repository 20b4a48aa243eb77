"""Filters and metrics for the current charge point network."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnan,
    lit,
    try_divide,
    when,
)

from chargegrid.config import ANY_POWER_KW, POWER_BANDS
from chargegrid.functions.districts import district_label
from chargegrid.functions.numeric import nan_to_null, percent, safe_divide, total
from chargegrid.functions.status import (
    availability_pct,
    common_status,
    is_available,
    is_occupied,
)
from chargegrid.operators.demand import classify_stress_level
from chargegrid.operators.energy import aggregate_energy_by_district
from chargegrid.operators.inventory import normalize_status
from chargegrid.operators.scaling import rank_districts, with_row_number
from chargegrid.operators.territory import filter_districts


def summarise_status_mapping(points: DataFrame) -> DataFrame:
    """Count points by source and raw status, and show the common status that each raw value maps to."""
    status_counts = points.groupBy("source", col("status").alias("raw_status")).agg(
        count("*").alias("points")
    )
    return status_counts.select(
        "source", "raw_status", common_status("raw_status").alias("status"), "points"
    )


def filter_points(
    points: DataFrame,
    districts: Collection[int] | None = None,
    statuses: Collection[str] | None = None,
    power_kw: tuple[float, float] | None = None,
) -> DataFrame:
    """Filter points by district, common status and inclusive power range. Unknown power passes the range filter.

    Passing ``None`` for ``districts`` or ``statuses`` matches any non-null value.
    """
    normalized = normalize_status(filter_districts(points, districts)).withColumn(
        "power_kw", nan_to_null("power_kw")
    )
    return normalized.filter(_build_filter_condition(statuses, power_kw))


def _build_filter_condition(
    statuses: Collection[str] | None, power_kw: tuple[float, float] | None
) -> Column:
    status = col("status")
    power = nan_to_null("power_kw")
    status_matches = (
        status.isNotNull() if statuses is None else status.isin(list(statuses))
    )
    return (
        status_matches
        if power_kw is None
        else status_matches & (power.isNull() | power.between(*power_kw))
    )


def classify_power(
    points: DataFrame, bands: Sequence[tuple[float, str]] = POWER_BANDS
) -> DataFrame:
    """Drop points with unknown power and add a power ``band``, which is null for out-of-range values."""
    power = col("power_kw")
    band = when(power <= 0, lit(None).cast("string"))
    for upper_bound, label in sorted(bands):
        band = band.when(power <= upper_bound, label)
    return points.filter(power.isNotNull() & ~isnan(power)).withColumn("band", band)


def compute_power_mix(
    banded_points: DataFrame,
    stock: DataFrame,
    bands: Sequence[tuple[float, str]] = POWER_BANDS,
) -> DataFrame:
    """Aggregate supply by district and :func:`classify_power` band, and compare it with the district's ``evs``.

    A district with at least one point gets a row for every band, including empty bands.
    """
    supply = banded_points.groupBy("district", "band").agg(
        count("*").alias("points"),
        count_distinct("station_id").alias("stations"),
        count_if(is_available()).alias("available"),
        F.sum("power_kw").alias("total_power_kw"),
    )
    # Fill in empty bands by exploding this small aggregate across all bands. Each row counts only towards its own band.
    exploded_bands = explode(
        array_union(array("band"), lit([label for _, label in bands]))
    )
    metric_aggs = [
        total(expr(f"IF(band <=> listed, {name}, NULL)")).alias(name)
        for name in supply.columns[2:]
    ]
    return (
        supply.withColumn("listed", exploded_bands)
        .groupBy("district", "listed")
        .agg(*metric_aggs)
        .withColumnRenamed("listed", "band")
        .withColumn(
            "share_pct", expr("points / sum(points) OVER (PARTITION BY district) * 100")
        )
        .join(broadcast(stock.select("district", "evs")), "district", "left")
        .withColumn("evs_per_point", try_divide("evs", "points"))
        .drop("evs")
    )


def get_filter_options(points: DataFrame) -> DataFrame:
    """Return the filter panel options: distinct districts and statuses with their sort order, and the maximum power."""
    normalized = normalize_status(filter_districts(points, None))
    districts = (
        normalized.select("district")
        .distinct()
        .withColumn("sort_no", rank_districts())
        .selectExpr(
            "'district' AS field",
            "sort_no",
            "string(NULL) AS text_value",
            "double(district) AS number_value",
        )
    )
    # Statuses are free text, so their cardinality is unbounded.
    distinct_statuses = (
        normalized.select("status").filter(col("status").isNotNull()).distinct()
    )
    statuses = with_row_number(distinct_statuses, ["status"], "position").selectExpr(
        "'status'", "int(position + 1)", "status", "NULL"
    )
    max_power = normalized.agg(F.max(nan_to_null("power_kw")).alias("kw")).selectExpr(
        "'max_power_kw'", "1", "NULL", "kw"
    )
    return districts.union(statuses).union(max_power)


def _build_kpi_aggregates() -> list[Column]:
    return [
        count_distinct("station_id").alias("stations"),
        count("*").alias("points"),
        count_if(is_available()).alias("available"),
        avg(nan_to_null("power_kw")).alias("mean_power_kw"),
    ]


def network_kpis(points: DataFrame) -> DataFrame:
    """Return a single row with the station, point and available point counts and the mean power."""
    return points.agg(*_build_kpi_aggregates())


def count_availability(points: DataFrame) -> DataFrame:
    """Count total, available and occupied points per district, with availability as a percentage of the latter two."""
    counts = (
        filter_districts(points, None)
        .groupBy("district")
        .agg(
            count("*").alias("points"),
            count_if(is_available()).alias("available"),
            count_if(is_occupied()).alias("occupied"),
        )
    )
    return counts.withColumn("availability_pct", availability_pct())


def build_district_dashboard(
    points: DataFrame,
    pressure: DataFrame,
    projection: DataFrame,
    population: DataFrame,
    energy: DataFrame,
) -> DataFrame:
    """Join network, demand, population and energy metrics with one projection for each district that has points."""
    matches_default_filter = _build_filter_condition(None, ANY_POWER_KW)
    dashboard = points.groupBy("district").agg(
        *_build_kpi_aggregates(),
        count_if(matches_default_filter & is_available()).alias("shown_free"),
        count_if(matches_default_filter & (is_available() | is_occupied())).alias(
            "shown_working"
        ),
    )
    for district_metrics in (
        pressure.select("district", "evs", "pressure"),
        population.select("district", "residents"),
        aggregate_energy_by_district(energy).select("district", "mwh"),
        projection.select(
            "district", "deficit", classify_stress_level().alias("stress")
        ),
    ):
        dashboard = dashboard.join(broadcast(district_metrics), "district", "left")
    return dashboard.select(
        "district",
        district_label().alias("label"),
        "stations",
        "points",
        "available",
        "mean_power_kw",
        percent("shown_free", "shown_working", 1).alias("availability_pct"),
        "evs",
        "pressure",
        "residents",
        "mwh",
        safe_divide("mwh", "residents", 2).alias("mwh_per_resident"),
        "deficit",
        "stress",
    )

"""Harmonise and merge two registries into a single charge point inventory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from chargegrid.config import PROVIDERS, UNKNOWN, Provider, Territory
from chargegrid.functions.clock import timestamp_literal
from chargegrid.functions.columns import with_pushdown_barrier
from chargegrid.functions.districts import commune_code, district_from_address
from chargegrid.functions.numeric import nan_to_null
from chargegrid.functions.parsing import parse_coordinates
from chargegrid.functions.status import common_status
from chargegrid.operators.status import as_reports, join_latest_status
from chargegrid.schemas import HARMONISED_POINT, STORED_POINT

SOURCE_PRIORITY = tuple(provider.source for provider in PROVIDERS)
INSERT, UPDATE, KEEP = "insert", "update", "keep"


def filter_territory(
    registry: DataFrame, territory: Territory = Territory()
) -> DataFrame:
    """Keep national registry rows that match the territory ``by_address`` or ``by_code``, and add both flags."""
    flags = struct(
        district_from_address("adresse_station", territory)
        .isNotNull()
        .alias("by_address"),
        col("code_insee_commune")
        .rlike(rf"\A{territory.department}[0-9]{{3}}\z")
        .eqNullSafe(True)
        .alias("by_code"),
    )
    return registry.select("*", inline(array(flags))).filter("by_address OR by_code")


def extract_registry_points(
    registry: DataFrame, provider: Provider, territory: Territory = Territory()
) -> DataFrame:
    """Map registry rows that have a district to the harmonised schema, with ``point_key`` in place of ``status``.

    The district is derived from the address only. The commune code is rebuilt from the district because published
    codes often refer to the whole city. Supports both batch and streaming DataFrames.
    """
    latitude, longitude = parse_coordinates("coordonneesxy", provider.longitude_first)
    return (
        registry.withColumn(
            "district",
            with_pushdown_barrier(district_from_address("adresse_station", territory)),
        )
        .filter(col("district").isNotNull())
        .select(
            col(provider.registry_key).alias("point_key"),
            col("id_pdc_itinerance").alias("point_id"),
            col("id_station_itinerance").alias("station_id"),
            col("nom_station").alias("station_name"),
            col("nom_amenageur").alias("owner"),
            col("nom_operateur").alias("operator"),
            nan_to_null("puissance_nominale").alias("power_kw"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            commune_code("district", territory).alias("commune_code"),
            col("date_mise_en_service").alias("commissioned"),
            lit(provider.source).alias("source"),
            "district",
        )
    )


def harmonise(
    registry: DataFrame,
    status_feed: DataFrame,
    provider: Provider,
    territory: Territory = Territory(),
) -> DataFrame:
    """Return one provider's points in the territory with their latest raw status. Duplicates are kept."""
    raw_keys = registry.select(col(provider.registry_key).alias("point_key"))
    points = join_latest_status(
        extract_registry_points(registry, provider, territory),
        as_reports(status_feed, provider),
        raw_keys,
    )
    return points.select(HARMONISED_POINT.names)


def normalize_status(points: DataFrame) -> DataFrame:
    """Map provider-specific ``status`` values to the common status values."""
    return points.withColumn("status", common_status())


def _build_dedup_order(priority: Sequence[str]) -> list[Column]:
    """Build the sort order for deduplication: source priority, then the other columns as tie-breakers, nulls last."""
    source_rank = coalesce(
        *(when(col("source") == source, index) for index, source in enumerate(priority))
    )
    tie_breakers = [
        name for name in HARMONISED_POINT.names if name not in ("point_id", "source")
    ]
    return [asc_nulls_last(key) for key in (source_rank, *tie_breakers)]


def merge_sources(
    *sources: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Union the sources, normalize statuses and deduplicate by ``point_id``, keeping the highest-priority source's row.

    Fields are never combined across rows, and all null ids are treated as one key. Spark keeps only the top row per id
    in each partition before the shuffle, so a placeholder id shared by many rows does not cause skew.
    """
    combined = normalize_status(
        reduce(
            DataFrame.union,
            (source.select(HARMONISED_POINT.names) for source in sources),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("point_id").orderBy(*_build_dedup_order(priority))
    )
    return combined.withColumn("place", row_number).filter("place = 1").drop("place")


def merge_with_national(
    national: DataFrame, latest_reports: DataFrame, *preferred_sources: DataFrame
) -> DataFrame:
    """Merge harmonised sources with national :func:`extract_registry_points` rows and join the latest national status.

    National reports are keyed by point id, so all national rows for a point share one status. Joining it after
    :func:`merge_sources` gives the same result, reuses the merge's partitioning and avoids skew from duplicate ids.
    """
    merged = merge_sources(
        *preferred_sources, national.withColumn("status", lit(None).cast("string"))
    )
    reported_statuses = latest_reports.select(
        col("point_key").alias("point_id"), common_status().alias("reported")
    )
    status = coalesce("status", "reported", lit(UNKNOWN))
    return (
        merged.join(reported_statuses, "point_id", "left")
        .withColumn("status", status)
        .drop("reported")
    )


def upsert_points(
    stored: DataFrame, incoming: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert an inventory with one row per id into the stored points, recording the ``action`` taken on each row.

    New points are inserted with all columns, while existing points only have their status updated. In both cases
    ``updated_at`` is set to ``run_at``. Nothing is deleted, and incoming rows with a null id are ignored.
    """
    old = stored.withColumn("is_stored", lit(True)).alias("old")
    new = (
        incoming.filter(col("point_id").isNotNull())
        .withColumn("updated_at", timestamp_literal(run_at))
        .alias("new")
    )
    has_incoming_row = "new.updated_at IS NOT NULL"

    def build_merge_expr(name: str) -> str:
        if name == "point_id":
            return name
        use_new_value = (
            has_incoming_row
            if name in ("status", "updated_at")
            else "is_stored IS NULL"
        )
        return f"IF({use_new_value}, new.{name}, old.{name}) AS {name}"

    action_expr = f"CASE WHEN is_stored IS NULL THEN '{INSERT}' WHEN {has_incoming_row} THEN '{UPDATE}' ELSE '{KEEP}' END AS action"
    return old.join(new, "point_id", "full").selectExpr(
        *map(build_merge_expr, STORED_POINT.names), action_expr
    )

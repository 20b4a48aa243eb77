"""Queries that load feeds into a store and keep its point table up to date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chargegrid.config import (
    ENERGY_YEAR,
    MUNICIPAL,
    NATIONAL,
    ProjectionConfig,
    Territory,
)
from chargegrid.jobs import refresh, updates
from chargegrid.operators.inventory import normalize_status
from chargegrid.operators.status import as_reports
from chargegrid.operators.territory import filter_districts
from chargegrid.plans.tables import DEFAULT_RUN_AT, Tables
from chargegrid.schemas import TABLES
from chargegrid.session import run_concurrently
from chargegrid.sources import snapshots
from chargegrid.sources.boundaries import compute_district_extents
from chargegrid.sources.feeds import Feeds
from chargegrid.sources.store import Store


def ingest_municipal(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Normalize the municipal registry, add district, coordinates and current status, and export it."""
    return refresh.load_provider(
        Feeds(spark, data_dir), Store(spark, store_dir), MUNICIPAL
    )


def ingest_national(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Filter the national registry to the territory, normalize it, add current status, and export it."""
    return refresh.load_provider(
        Feeds(spark, data_dir), Store(spark, store_dir), NATIONAL
    )


def build_inventory(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and export the union of both registries, deduplicated by point with municipal rows taking precedence."""
    return refresh.load_inventory(Feeds(spark, data_dir), Store(spark, store_dir)).drop(
        "updated_at"
    )


def ingest_fleet(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and export the territory's quarterly vehicle stock."""
    return refresh.load_fleet(Feeds(spark, data_dir), Store(spark, store_dir))


def ingest_population(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the districts' census counts and their share of adults."""
    return refresh.load_population(Feeds(spark, data_dir), Store(spark, store_dir))


def ingest_energy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    year: int = ENERGY_YEAR,
) -> DataFrame:
    """Store and export one year's electricity consumption by census block and sector."""
    return refresh.load_energy(
        Feeds(spark, data_dir), Store(spark, store_dir), year=year
    )


def ingest_boundaries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the parsed district boundaries for the siting queries and return each district's extent."""
    return compute_district_extents(
        refresh.load_outlines(Feeds(spark, data_dir), Store(spark, store_dir))
    )


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cache_dir: str | None = None,
    force: bool = False,
    territory: Territory = Territory(),
    outlook: ProjectionConfig = ProjectionConfig(),
    year: int = ENERGY_YEAR,
) -> DataFrame:
    """Rebuild and export all stored tables from the feeds, and return control totals read back from the store.

    Feeds cached in ``cache_dir`` take precedence over those in ``data_dir`` unless ``force`` is set.
    """
    store = Store(spark, store_dir)
    refresh.refresh_all(
        Feeds(spark, data_dir, cache_dir, force), store, territory, outlook, year
    )
    return refresh.summarise_store(store)


def prepare_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Run the startup check: refresh the store only if it has no points, and backfill a missing population table."""
    return _check_store(Feeds(spark, data_dir), Store(spark, store_dir))


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the startup check twice on an empty store and twice on a store seeded with only the point table."""
    tables = Tables(spark, data_dir)

    def simulate_startup(start_state: str, *seed_tables: str) -> DataFrame:
        store = tables.open_store(*seed_tables)
        first_df, second_df = (
            _check_store(tables.feeds, store).selectExpr(f"{attempt} AS attempt", "*")
            for attempt in (1, 2)
        )
        return first_df.union(second_df).select(
            lit(start_state).alias("start_state"), "*"
        )

    return DataFrame.union(
        *run_concurrently(
            spark,
            lambda: simulate_startup("empty"),
            lambda: simulate_startup("points_only", "points"),
        )
    )


def _check_store(feeds: Feeds, store: Store) -> DataFrame:
    action = refresh.ensure_store(feeds, store)
    points_df, population_df = (
        store.load(name, optional=True) for name in ("points", "population")
    )
    flags_df = points_df.selectExpr("true AS is_point").union(
        population_df.selectExpr("false")
    )
    return flags_df.agg(
        lit(action).alias("action"),
        expr("count_if(is_point) AS point_rows"),
        expr("count_if(NOT is_point) AS population_rows"),
    )


def publish_inventory_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the stored inventory to CSV losslessly and return the rows read back from the export."""
    store = Store(spark, store_dir)
    store.export("points", Tables(spark, data_dir, store_dir).points())
    return store.load_export("points")


def publish_snapshots(
    spark: SparkSession, data_dir: str, location: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Publish points, pressure, fleet and energy as CSV files, each atomically, and return their control totals."""
    tables = refresh.build_snapshot_tables(Feeds(spark, data_dir), run_at=run_at)
    snapshot_uris = snapshots.publish_snapshots(spark, tables, location)
    published_tables = {
        name: snapshots.read_snapshot(spark, uri, TABLES[name])
        for name, uri in snapshot_uris.items()
    }
    return refresh.summarise_tables(spark, published_tables)


def upsert_points(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Upsert the current inventory into the store: insert new points and update only the status of existing ones."""
    tables = Tables(spark, data_dir, store_dir)
    return updates.upsert_inventory(
        tables.open_store("points"), refresh.fresh_inventory(tables.feeds), run_at
    ).rows


def refresh_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the stored statuses from the municipal feed, without reloading the registries."""
    tables = Tables(spark, data_dir, store_dir)
    reports_df = as_reports(
        tables.feeds.read(MUNICIPAL.status_table, optional=True), MUNICIPAL
    )
    updated_df = updates.update_statuses(tables.open_store("points"), reports_df)
    return updated_df.select("point_id", "previous_status", "status", "reported_at")


def replace_stored_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the point table with its normalized dashboard view, then show that an empty load is a no-op."""
    store = Tables(spark, data_dir, store_dir).open_store("points")
    for districts in (None, []):
        store.replace(
            "points",
            normalize_status(filter_districts(store.load("points"), districts)),
        )
    return store.load("points")

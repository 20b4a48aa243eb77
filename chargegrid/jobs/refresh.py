"""Load the store from the feeds, either per table or as a full refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode, lit

from chargegrid.config import (
    AVAILABLE,
    ENERGY_YEAR,
    MUNICIPAL,
    NATIONAL,
    ProjectionConfig,
    Provider,
    Territory,
)
from chargegrid.functions.clock import timestamp_literal
from chargegrid.functions.numeric import total
from chargegrid.operators import demand
from chargegrid.operators.inventory import (
    harmonise,
    merge_with_national,
    extract_registry_points,
)
from chargegrid.operators.scaling import materialize, repartition_small_scan
from chargegrid.operators.status import as_reports, get_latest_reports
from chargegrid.operators.territory import (
    clean_fleet,
    clean_population,
    extract_energy_records,
)
from chargegrid.schemas import TABLES
from chargegrid.session import run_concurrently
from chargegrid.sources.boundaries import parse_outlines
from chargegrid.sources.coercion import empty_table
from chargegrid.sources.feeds import FeedReader
from chargegrid.sources.store import Store

log = logging.getLogger(__name__)

# Maps each table in a full refresh to the SQL expression that is summed for its control total.
CONTROL_TOTAL_EXPRS = {
    "points": f"int(status = '{AVAILABLE}')",
    "fleet": "evs",
    "population": "residents",
    "energy": "sites",
    "pressure": "points",
    "projections": "projected_evs",
    "scenario_totals": "deficit_total",
}


def build_provider_points(
    feeds: FeedReader, provider: Provider, territory: Territory = Territory()
) -> DataFrame:
    """Build one provider's harmonised charge points. If its status feed is missing, every status is unknown."""
    status_feed = feeds.read(provider.status_table, optional=True)
    return harmonise(
        feeds.read(provider.registry_table), status_feed, provider, territory
    )


def fresh_inventory(feeds: FeedReader, territory: Territory = Territory()) -> DataFrame:
    """Build the merged charge-point inventory from the current feeds."""
    national_points = extract_registry_points(
        feeds.read(NATIONAL.registry_table), NATIONAL, territory
    )
    latest_reports = get_latest_reports(
        as_reports(feeds.read(NATIONAL.status_table, optional=True), NATIONAL)
    )
    return merge_with_national(
        national_points,
        latest_reports,
        build_provider_points(feeds, MUNICIPAL, territory),
    )


def build_outlines(feeds: FeedReader) -> DataFrame:
    """Parse the valid district outlines into typed geometry."""
    return parse_outlines(
        repartition_small_scan(feeds.read("district_boundaries"), "feature_no")
    )


def publish(
    store: Store,
    name: str,
    df: DataFrame,
    export: bool = True,
    allow_empty: bool = False,
) -> DataFrame:
    """Overwrite a table and, optionally, its CSV export, and return the newly stored rows.

    Empty input leaves both unchanged unless ``allow_empty`` is set.
    """
    row_count = store.replace(name, df, allow_empty=allow_empty)
    if not (row_count or allow_empty):
        log.warning("the load of %s is empty; the stored table is kept", name)
        return empty_table(store.spark, TABLES[name])
    log.info("stored %d rows in %s", row_count, name)
    stored_df = store.load(name)
    if export:
        store.export(name, stored_df)
    return stored_df


def load_provider(
    feeds: FeedReader,
    store: Store,
    provider: Provider,
    territory: Territory = Territory(),
) -> DataFrame:
    """Publish one provider's charge points without merging them with other providers."""
    return publish(
        store,
        f"{provider.feed}_points",
        build_provider_points(feeds, provider, territory),
        allow_empty=True,
    )


def load_inventory(
    feeds: FeedReader,
    store: Store,
    territory: Territory = Territory(),
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the points table with ``updated_at`` set to the run timestamp."""
    inventory = fresh_inventory(feeds, territory).withColumn(
        "updated_at", timestamp_literal(run_at or datetime.now(UTC))
    )
    return publish(store, "points", inventory)


def load_fleet(
    feeds: FeedReader, store: Store, territory: Territory = Territory()
) -> DataFrame:
    """Publish the fleet table."""
    return publish(store, "fleet", clean_fleet(feeds.read("vehicle_fleet"), territory))


def load_population(
    feeds: FeedReader, store: Store, territory: Territory = Territory()
) -> DataFrame:
    """Store the population table. The census feed is optional because it is delivered infrequently."""
    census = feeds.read("district_population", optional=True)
    return publish(
        store, "population", clean_population(census, territory), export=False
    )


def load_energy(
    feeds: FeedReader,
    store: Store,
    territory: Territory = Territory(),
    year: int = ENERGY_YEAR,
) -> DataFrame:
    """Publish the energy table for the given year."""
    return publish(
        store,
        "energy",
        extract_energy_records(feeds.read("energy_pages"), year, territory),
    )


def load_outlines(feeds: FeedReader, store: Store) -> DataFrame:
    """Store the parsed outlines. They rarely change, so they are excluded from the full refresh."""
    return publish(store, "outlines", build_outlines(feeds), export=False)


def load_pressure(
    points: DataFrame, fleet: DataFrame, store: Store, export: bool = True
) -> DataFrame:
    """Publish the pressure table."""
    return publish(
        store, "pressure", demand.compute_district_pressure(points, fleet), export
    )


def load_projections(
    pressure: DataFrame,
    store: Store,
    projection_config: ProjectionConfig = ProjectionConfig(),
) -> DataFrame:
    """Publish the projections and scenario totals, and return the projections."""
    projections = publish(
        store, "projections", demand.project_deficit(pressure, projection_config)
    )
    publish(store, "scenario_totals", demand.scenario_totals(projections))
    return projections


def refresh_all(
    feeds: FeedReader,
    store: Store,
    territory: Territory = Territory(),
    projection_config: ProjectionConfig = ProjectionConfig(),
    year: int = ENERGY_YEAR,
    run_at: datetime | None = None,
) -> None:
    """Rebuild all seven tables. Derived tables are computed from the stored base tables to keep them consistent."""
    run_concurrently(
        store.spark,
        lambda: load_inventory(feeds, store, territory, run_at),
        lambda: load_fleet(feeds, store, territory),
        lambda: load_population(feeds, store, territory),
        lambda: load_energy(feeds, store, territory, year),
    )
    pressure = load_pressure(
        store.load("points", optional=True), store.load("fleet", optional=True), store
    )
    load_projections(pressure, store, projection_config)


def build_snapshot_tables(
    feeds: FeedReader,
    territory: Territory = Territory(),
    year: int = ENERGY_YEAR,
    run_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Build the four snapshot tables as a full refresh would store them."""
    inventory = fresh_inventory(feeds, territory).withColumn(
        "updated_at", timestamp_literal(run_at or datetime.now(UTC))
    )
    points = materialize(inventory).rows
    fleet = clean_fleet(feeds.read("vehicle_fleet"), territory)
    energy = extract_energy_records(feeds.read("energy_pages"), year, territory)
    tables = {
        "points": points,
        "pressure": demand.compute_district_pressure(points, fleet),
        "fleet": fleet,
        "energy": energy,
    }
    return {name: df.select(TABLES[name].names) for name, df in tables.items()}


def summarise_store(store: Store) -> DataFrame:
    """Run :func:`summarise_tables` on every table in the full refresh, reporting zeros for missing tables."""
    return summarise_tables(
        store.spark,
        {name: store.load(name, optional=True) for name in CONTROL_TOTAL_EXPRS},
    )


def summarise_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct district count and control total for each table."""

    def select_control_columns(name: str, df: DataFrame) -> DataFrame:
        district_expr = (
            "district" if "district" in TABLES[name].names else "int(NULL) AS district"
        )
        control_expr = f"bigint({CONTROL_TOTAL_EXPRS[name]}) AS figure"
        return df.selectExpr(
            f"'{name}' AS table_name", "1 AS present", district_expr, control_expr
        )

    table_names_df = spark.range(1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    combined_df = reduce(
        DataFrame.union,
        (select_control_columns(name, df) for name, df in tables.items()),
    )
    return (
        combined_df.unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("present").alias("row_count"),
            count_distinct("district").alias("districts"),
            total("figure").alias("control_total"),
        )
    )


def ensure_store(
    feeds: FeedReader, store: Store, territory: Territory = Territory()
) -> str:
    """Ensure the store is ready for reporting, and return the action taken: ``refresh``, ``backfill`` or ``none``.

    An existing points table is never modified, so this is safe to call before any report.
    """
    if not store.has("points"):
        refresh_all(feeds, store, territory)
        return "refresh"
    if store.load("population", optional=True).isEmpty():
        load_population(feeds, store, territory)
        return "backfill"
    return "none"

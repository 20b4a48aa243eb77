"""Data quality queries that reconcile the registries and feeds with each other and with the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import ENERGY_PAGE_SIZE, NATIONAL, PROVIDERS
from chargegrid.jobs.refresh import fresh_inventory, build_provider_points
from chargegrid.operators import audit, inventory
from chargegrid.plans.tables import Tables
from chargegrid.sources.feeds import Feeds


def filter_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national registry rows that match the territory by address or commune code."""
    return inventory.filter_territory(
        Feeds(spark, data_dir).read(NATIONAL.registry_table)
    ).selectExpr(
        "id_pdc_itinerance AS point_id",
        "adresse_station AS address",
        "code_insee_commune AS commune_code",
        "by_address",
        "by_code",
    )


def address_code_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each national registry row's address and commune code resolve to the same district."""
    return audit.check_address_code_agreement(
        Feeds(spark, data_dir).read(NATIONAL.registry_table)
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile registry row counts by outcome: outside the territory, duplicate, overridden or kept."""
    feeds = Feeds(spark, data_dir)
    registries = {
        provider.source: feeds.read(provider.registry_table) for provider in PROVIDERS
    }
    return audit.reconcile_row_counts(registries, fresh_inventory(feeds))


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For points in both registries, flag conflicts between the retained row and the national rows the merge drops."""
    feeds = Feeds(spark, data_dir)
    municipal, national = (
        build_provider_points(feeds, provider) for provider in PROVIDERS
    )
    raw_ids = (
        feeds.read(NATIONAL.registry_table)
        .select(NATIONAL.registry_key)
        .toDF("point_id")
    )
    return audit.find_source_conflicts(municipal, national, raw_ids)


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full refresh per district: points added, removed and moved, and the pressure before and after."""
    tables = Tables(spark, data_dir)
    return audit.compare_inventories(
        tables.points(), fresh_inventory(tables.feeds), tables.fleet()
    )


def status_feed_coverage(
    spark: SparkSession, data_dir: str, stale_hours: int = 24
) -> DataFrame:
    """Flag points that have no status reports, have only stale reports, or report without a registry entry."""
    feeds = Feeds(spark, data_dir)
    municipal, national = (
        audit.compute_feed_coverage(
            feeds.read(provider.registry_table),
            feeds.read(provider.status_table),
            provider,
            stale_hours,
        )
        for provider in PROVIDERS
    )
    return municipal.unionByName(national)


def status_feed_latency(
    spark: SparkSession, data_dir: str, prompt_minutes: int = 15
) -> DataFrame:
    """Compute report latency per feed and day, as a measure of status freshness."""
    return audit.compute_feed_latency(Tables(spark, data_dir).reports(), prompt_minutes)


def energy_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that paginating the electricity API fetched all expected records, and count duplicates."""
    return audit.check_page_completeness(Feeds(spark, data_dir).read("energy_pages"))


def energy_request_audit(
    spark: SparkSession, data_dir: str, page_size: int = ENERGY_PAGE_SIZE
) -> DataFrame:
    """Check each logged electricity API request for completeness and report the page to resume from."""
    return audit.check_request_completeness(
        Feeds(spark, data_dir).read("energy_request_pages"), page_size
    )

"""Load the store directly from raw file deliveries."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    zeroifnull,
)

from chargegrid.config import (
    AVAILABLE,
    ENERGY_YEAR,
    MUNICIPAL,
    PLANNING_HORIZON,
    PLANNING_SCENARIO,
    Territory,
)
from chargegrid.functions.clock import timestamp_literal
from chargegrid.jobs import refresh
from chargegrid.operators.scaling import materialize, with_join_hint
from chargegrid.schemas import FEEDS
from chargegrid.session import run_concurrently
from chargegrid.sources import landed
from chargegrid.sources.coercion import coerce_table
from chargegrid.sources.store import Store

log = logging.getLogger(__name__)

# Maps each CSV feed to the feed name used by its landed files and to their record schema.
_LANDED_FEED_SPECS = {
    "municipal_registry": ("municipal_registry", landed.REGISTRY_RECORD),
    "national_registry": ("national_registry", landed.REGISTRY_RECORD),
    "municipal_status": ("municipal_status", landed.STATUS_RECORD),
    "national_status": ("national_status", landed.STATUS_RECORD),
    "vehicle_fleet": ("fleet", landed.FLEET_RECORD),
}


class LandedFeeds:
    """Reads landed files as one DataFrame per feed. All energy records are assigned to the planning territory and year."""

    def __init__(self, files: DataFrame, territory: Territory = Territory()):
        self._files = files
        self._territory = territory

    def read(self, name: str, optional: bool = False) -> DataFrame:
        if name == "energy_pages":
            result = struct(
                *(
                    col(internal).alias(source)
                    for source, internal in landed.ENERGY_COLUMN_MAPPING.items()
                )
            )
            request_cols = {
                "code_departement": lit(self._territory.department),
                "annee": lit(ENERGY_YEAR),
            }
            df = landed.read_energy_files(self._files).withColumns(
                {**request_cols, "results": array(result)}
            )
        else:
            feed, record_schema = _LANDED_FEED_SPECS[name]
            column_mapping = {
                internal: headers[0]
                for internal, headers in landed.DIALECTS[feed].headers.items()
            }
            df = landed.read_csv_files(
                self._files, [feed], record_schema
            ).withColumnsRenamed(column_mapping)
        return coerce_table(df, FEEDS[name])


def refresh_from_files(
    files: DataFrame,
    store: Store,
    force: bool = True,
    territory: Territory = Territory(),
) -> None:
    """Select and validate one copy per delivery, then rebuild points, fleet, energy, pressure and projections.

    The ``skipped_deliveries`` table records why a delivery was not loaded. There is no fallback to another copy when
    the selected one is invalid. A table with no new rows to load keeps its existing data.
    """
    feeds = LandedFeeds(_select_valid_files(files, store, force), territory)
    points = refresh.fresh_inventory(feeds, territory).filter("point_id IS NOT NULL")
    run_concurrently(
        store.spark,
        lambda: refresh.publish(
            store,
            "points",
            points.withColumn("updated_at", timestamp_literal(datetime.now(UTC))),
        ),
        lambda: refresh.load_fleet(feeds, store, territory),
        lambda: refresh.load_energy(feeds, store, territory),
    )
    pressure = refresh.load_pressure(
        store.load("points", optional=True), store.load("fleet", optional=True), store
    )
    refresh.load_projections(pressure, store)


def _select_valid_files(files: DataFrame, store: Store, force: bool) -> DataFrame:
    copies = materialize(landed.select_delivery_copies(files, [force]))
    selected = materialize(
        files.join(with_join_hint(copies.rows, copies.size), "file_id", "left_semi")
    ).rows
    validation_results = (
        landed.inspect_csv_files(selected)
        .select("file_id", "verdict")
        .union(landed.inspect_energy_files(selected))
    )
    rejected = materialize(validation_results.filter("verdict != 'ok'"))
    skipped = copies.rows.filter("file_id IS NULL").withColumn(
        "verdict", lit("no_usable_copy")
    )
    skipped = skipped.unionByName(
        copies.rows.join(with_join_hint(rejected.rows, rejected.size), "file_id")
    )
    if skipped_count := store.replace(
        "skipped_deliveries",
        skipped.withColumnRenamed("verdict", "reason"),
        allow_empty=True,
    ):
        log.warning(
            "%d of %d deliveries were not loaded; the table skipped_deliveries says why",
            skipped_count,
            copies.size,
        )
    return selected.join(
        with_join_hint(rejected.rows, rejected.size), "file_id", "left_anti"
    )


def summarise_districts(store: Store, territory: Territory = Territory()) -> DataFrame:
    """Summarise the stored charge points, pressure, deficit and energy for every district in the territory."""
    points, pressure, projections, energy = (
        store.load(name, optional=True)
        for name in ("points", "pressure", "projections", "energy")
    )
    supply = points.groupBy("district").agg(
        count("*").alias("points"),
        count_if(col("source") == MUNICIPAL.source).alias("municipal"),
        expr("count_if(latitude IS NOT NULL AND longitude IS NOT NULL) AS located"),
        count_if(col("status") == AVAILABLE).alias("available"),
        F.sum("power_kw").alias("total_power_kw"),
    )
    planning_projection = projections.filter(
        (col("scenario") == PLANNING_SCENARIO) & (col("horizon") == PLANNING_HORIZON)
    )
    return (
        store.spark.range(1, territory.districts + 1, numPartitions=1)
        .selectExpr("int(id) AS district")
        .join(supply, "district", "left")
        .fillna(0)
        .join(
            pressure.select("district", "period", "evs", "pressure"), "district", "left"
        )
        .join(planning_projection.select("district", "deficit"), "district", "left")
        .join(
            energy.groupBy("district").agg(zeroifnull(F.sum("mwh")).alias("mwh")),
            "district",
            "left",
        )
    )

"""Input tables for the named queries."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import PLANNING_HORIZON, PLANNING_SCENARIO, ProjectionConfig
from chargegrid.jobs.refresh import build_outlines
from chargegrid.operators import demand
from chargegrid.operators.status import union_status_feeds
from chargegrid.operators.territory import (
    clean_fleet,
    clean_population,
    extract_energy_records,
)
from chargegrid.sources.feeds import Feeds, MissingInput
from chargegrid.sources.store import Store

# Default timestamp that queries write to changed rows. It is fixed so that results are reproducible.
DEFAULT_RUN_AT = datetime(2026, 3, 9, 5, tzinfo=UTC)

SQL_TABLES = (
    "points",
    "fleet",
    "population",
    "energy",
    "pressure",
    "projections",
    "scenario_totals",
    "model_runs",
)


class Tables:
    """Provides the cleaned tables that queries read.

    Each table is loaded from the store in ``store_dir``, falling back to a store in ``data_dir`` and then to deriving
    it from the feeds there. Pressure and projections are recomputed so that they reflect the latest points.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self._store_dir = store_dir
        self._stores = [Store(spark, root) for root in (store_dir, data_dir) if root]

    def points(self, optional: bool = False) -> DataFrame:
        return self._stored_or(
            "points", lambda: self.feeds.read("stored_points", optional)
        )

    def fleet(self, optional: bool = False) -> DataFrame:
        return self._stored_or(
            "fleet", lambda: clean_fleet(self.feeds.read("vehicle_fleet", optional))
        )

    def population(self, optional: bool = False) -> DataFrame:
        return self._stored_or(
            "population",
            lambda: clean_population(self.feeds.read("district_population", optional)),
        )

    def energy(self, optional: bool = False) -> DataFrame:
        return self._stored_or(
            "energy",
            lambda: extract_energy_records(self.feeds.read("energy_pages", optional)),
        )

    def outlines(self) -> DataFrame:
        return self._stored_or("outlines", lambda: build_outlines(self.feeds))

    def model_runs(self) -> DataFrame:
        return self._stored_or(
            "model_runs", lambda: self.feeds.read("model_runs", optional=True)
        )

    def pressure(self, optional: bool = False) -> DataFrame:
        return demand.compute_district_pressure(self.points(), self.fleet(optional))

    def projections(self, config: ProjectionConfig = ProjectionConfig()) -> DataFrame:
        return demand.project_deficit(self.pressure(), config)

    def projection(
        self, scenario: str = PLANNING_SCENARIO, horizon: int = PLANNING_HORIZON
    ) -> DataFrame:
        return demand.project_scenario(self.pressure(), scenario, horizon)

    def scenario_totals(
        self, config: ProjectionConfig = ProjectionConfig()
    ) -> DataFrame:
        return demand.scenario_totals(self.projections(config))

    def reports(self) -> DataFrame:
        return union_status_feeds(
            self.feeds.read("municipal_status"), self.feeds.read("national_status")
        )

    def select(self, statement: str) -> DataFrame:
        """Run a Spark SQL query over ``SQL_TABLES``, using the stored version of each table if there is one.

        The tables are bound as common table expressions around the statement, so the session's views are not
        modified and any statement other than a query is a syntax error.
        """
        tables = {}
        for name in sorted(
            set(SQL_TABLES) & set(re.findall(r"\w+", statement.lower()))
        ):
            # The token may just be a column name. If it does refer to a missing table, Spark raises its own error.
            with suppress(MissingInput):
                tables[name] = self._stored_or(name, getattr(self, name))
        query = "(\n" + statement.strip().rstrip(";") + "\n)"
        if not tables:
            return self.spark.sql(query)
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        return self.spark.sql(
            f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"), **tables
        )

    def open_store(self, *seed_tables: str) -> Store:
        """Open the output store, seeding it with a copy of any of ``seed_tables`` that it does not have yet.

        Without a ``store_dir``, every call creates a new store under the session's shared checkpoint directory.
        """
        store = Store(self.spark, self._store_dir)
        for name in seed_tables:
            if not store.has(name):
                store.replace(name, getattr(self, name)(), allow_empty=True)
        return store

    def _stored_or(self, name: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        source_store = next((store for store in self._stores if store.has(name)), None)
        return source_store.load(name) if source_store else fallback()

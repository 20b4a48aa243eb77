"""Shared fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chargegrid.session import SESSION_SETTINGS
from chargegrid.sources.store import Store
from tests.helpers import as_if_huge, write_feeds
from tests.odd_feeds import write_edge_case_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with an unusual UTC offset, to check that no result depends on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def huge_paths():
    with as_if_huge():
        yield


@pytest.fixture(params=["as it is", "as if huge"])
def any_size(request):
    """Run a test on both the small-input and the large-input code paths."""
    if request.param == "as if huge":
        request.getfixturevalue("huge_paths")

"""Helpers for building small test inputs and comparing results."""

import itertools
import json
import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from chargegrid.operators import dbscan, scaling, silhouette, siting
from chargegrid.operators.spatial import boxtree, components
from chargegrid.schemas import FEEDS, STORED_POINT


@contextmanager
def as_if_huge():
    """Lower every size threshold, so that small inputs exercise the large-input code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scaling, "BROADCAST_ROWS", 0)
        patch.setattr(scaling, "ROWS_PER_KEY", 5)
        patch.setattr(scaling, "MAX_HOT_KEYS", 7)
        patch.setattr(scaling, "ROWS_PER_TASK", 40)
        patch.setattr(dbscan, "CROWD_SITES", 3)
        patch.setattr(boxtree, "BLOCK_ENTRIES", 6)
        patch.setattr(boxtree, "ROOT_ENTRIES", 6)
        patch.setattr(components, "FIRST_TILE_BITS", 2)
        patch.setattr(silhouette, "BLOCK_SITES", 7)
        patch.setattr(siting, "TILE_ROW_BITS", 3)
        patch.setattr(siting, "TILE_COLUMN_BITS", 4)
        yield


def march_timestamp(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a UTC timestamp in March 2026."""
    return datetime(2026, 3, day, hour, minute, second, microsecond, tzinfo=UTC)


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_points_df(spark, coords):
    """Build points in district 1 from ``(latitude, longitude)`` pairs, with ids that sort in input order."""
    rows = (
        {
            "point_id": point_id(index),
            "district": 1,
            "latitude": latitude,
            "longitude": longitude,
        }
        for index, (latitude, longitude) in enumerate(coords)
    )
    return make_df(spark, STORED_POINT, rows)


def point_id(number):
    return f"P{number:06d}"


def fail_on_nth_call(
    monkeypatch, target, method_name, call_number, predicate=lambda *args: True
):
    """Patch a method to raise on the nth call that satisfies ``predicate``, simulating an interrupted job."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if predicate(*args) and next(call_counter) == call_number:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def write_feed(path, feed, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(FEEDS[feed])), path)


def write_feeds(data_dir, **rows):
    """Write every feed to ``data_dir`` and return its path. Feeds with no rows given are written empty."""
    for feed in FEEDS:
        write_feed(Path(data_dir) / f"{feed}.parquet", feed, rows.get(feed, []))
    return str(data_dir)


def collect_dicts(rows):
    """Collect a DataFrame as dicts, with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples."""
    return sort_rows(
        tuple(row.values())
        for row in collect_dicts(rows.select(*columns) if columns else rows)
    )


def sort_rows(rows):
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def run_sql(query, data_dir):
    """Run a DuckDB query over the feeds in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect(
        config={"threads": 2, "memory_limit": "2GB", "temp_directory": ""}
    ) as connection:
        for feed in FEEDS:
            connection.read_parquet(f"{data_dir}/{feed}.parquet").create_view(feed)
        return connection.sql(query).to_arrow_table()


def _is_same_value(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and type(one) is type(other)


def is_same_row(one, other):
    return len(one) == len(other) and all(map(_is_same_value, one, other))


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples hold the same rows in any order, with a float tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert is_same_row(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(rows, query, data_dir):
    expected = run_sql(query, data_dir)
    assert rows.columns == expected.column_names
    assert_same_rows(
        collect_sorted_tuples(rows),
        [tuple(row.values()) for row in expected.to_pylist()],
    )


def get_physical_plan(rows):
    """Return the physical plan as text. After an action, this is the plan that was actually executed."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    """Set the given ``spark.sql`` configs inside the block and unset them on exit."""
    for name, value in changes.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in changes:
            spark.conf.unset(f"spark.sql.{name}")


@contextmanager
def work_done(spark, scratch):
    """Capture the block's task input and shuffle metrics, populated on exit from an event log under ``scratch``."""
    log_dir = Path(scratch, f"_events-{uuid.uuid4().hex}")
    metrics = SimpleNamespace()
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "log").open(encoding="utf-8") as lines:
        tasks = [
            json.loads(line).get("Task Metrics")
            for line in lines
            if '"SparkListenerTaskEnd"' in line
        ]
    records_read = [task["Input Metrics"]["Records Read"] for task in tasks if task]
    shuffle_writes = [task["Shuffle Write Metrics"] for task in tasks if task]
    metrics.rows_scanned, metrics.most_rows_scanned, metrics.scanning_tasks = (
        sum(records_read),
        max(records_read),
        sum(map(bool, records_read)),
    )
    metrics.tasks = len(tasks)
    metrics.most_rows_fetched = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks if task
    )
    metrics.rows_shuffled = sum(
        task["Shuffle Records Written"] for task in shuffle_writes
    )
    metrics.bytes_shuffled = sum(
        task["Shuffle Bytes Written"] for task in shuffle_writes
    )

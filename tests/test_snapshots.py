"""Tests that snapshots are valid for a plain CSV reader before, during and after publishing."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle, product
from random import Random

import pytest

from chargegrid.plans import ingest, ingest_sql
from chargegrid.schemas import TABLES
from chargegrid.sources.feeds import MissingInput
from chargegrid.sources.files import Folder
from chargegrid.sources.snapshots import publish_snapshots, read_snapshot
from tests.helpers import (
    assert_matches_sql,
    march_timestamp,
    make_df,
    fail_on_nth_call,
    collect_sorted_tuples,
    work_done,
)


def make_versioned_df(spark, number, rows=6):
    return spark.range(rows, numPartitions=3).selectExpr("id", f"{number} AS edition")


def as_published(number, rows=6):
    return [["id", "edition"], *([str(row), str(number)] for row in range(rows))]


def read_csv_rows(path):
    with open(path, encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_interrupted_publish_is_atomic_per_file_and_completes_on_rerun(
    spark, tmp_path, monkeypatch
):
    def fail_validation(staged_paths):
        assert read_csv_rows(staged_paths["a"]) == as_published(2)
        raise InterruptedError

    publish_snapshots(
        spark,
        {"a": make_versioned_df(spark, 1), "b": make_versioned_df(spark, 1)},
        str(tmp_path),
    )
    v2_tables = {
        "a": make_versioned_df(spark, 2),
        "b": make_versioned_df(spark, 2, rows=0),
    }
    with pytest.raises(InterruptedError):
        publish_snapshots(spark, v2_tables, str(tmp_path), fail_validation)
    assert (
        read_csv_rows(tmp_path / "a.csv")
        == read_csv_rows(tmp_path / "b.csv")
        == as_published(1)
    )

    fail_on_nth_call(monkeypatch, Folder, "swap_in", 2)
    with pytest.raises(InterruptedError):
        publish_snapshots(spark, v2_tables, str(tmp_path))
    assert (read_csv_rows(tmp_path / "a.csv"), read_csv_rows(tmp_path / "b.csv")) == (
        as_published(2),
        as_published(1),
    )

    publish_snapshots(spark, v2_tables, str(tmp_path))
    assert (read_csv_rows(tmp_path / "a.csv"), read_csv_rows(tmp_path / "b.csv")) == (
        as_published(2),
        as_published(2, rows=0),
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a.csv", "b.csv"]


def test_concurrent_reader_sees_only_complete_versions(spark, tmp_path):
    def publish_versions(*versions):
        for version in versions:
            publish_snapshots(
                spark, {"a": make_versioned_df(spark, version)}, str(tmp_path)
            )

    publish_versions(0)
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(publish_versions, 1, 2, 3)
        while not publish_future.done():
            assert read_csv_rows(tmp_path / "a.csv") in map(as_published, range(4))
    assert read_csv_rows(tmp_path / "a.csv") == as_published(3)


def test_concatenation_uses_one_task_per_non_empty_part_file(spark, tmp_path):
    parts_dir = tmp_path / "100% [é]"
    parts_dir.mkdir()
    parts = {
        str(i): Random(i).randbytes(size)
        for i, size in enumerate([1, 0, 4095, 9_000_001, 0, 7])
    }
    for name, content in parts.items():
        (parts_dir / name).write_bytes(content)
    folder = Folder(spark, str(parts_dir))
    with work_done(spark, tmp_path) as metrics:
        folder.join(list(parts), "whole")
    assert (parts_dir / "whole").read_bytes() == b"".join(
        parts.values()
    ) and metrics.tasks == 4
    folder.join(["1", "4"], "nothing")
    assert (parts_dir / "nothing").read_bytes() == b""


def test_publish_falls_back_to_stream_copy_without_concat_support(spark, tmp_path):
    # Hadoop ViewFs over a local directory does not support concatenating part files.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.snapshots.link./public", tmp_path.as_uri()
    )
    for version in (1, 2):
        publish_snapshots(
            spark, {"a": make_versioned_df(spark, version)}, "viewfs://snapshots/public"
        )
        assert read_csv_rows(tmp_path / "a.csv") == as_published(version)
    published_df = read_snapshot(
        spark, "viewfs://snapshots/public/a.csv", make_versioned_df(spark, 2).schema
    )
    assert collect_sorted_tuples(published_df) == collect_sorted_tuples(
        make_versioned_df(spark, 2)
    )


def test_special_characters_and_edge_case_floats_round_trip(spark, tmp_path):
    characters = ['"', ",", "\\", "\r", "\n", " ", "#", "\0", "﻿", "é"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    rows = (
        {
            "point_id": text,
            "status": text,
            "power_kw": power_kw,
            "updated_at": march_timestamp(2, microsecond=7),
        }
        for text, power_kw in zip(texts, cycle([0.1 + 0.2, -math.inf, 5e-324, None]))
    )
    points_df = make_df(spark, TABLES["points"], rows)
    publish_snapshots(spark, {"points": points_df}, str(tmp_path / "a [b]"))
    assert collect_sorted_tuples(
        read_snapshot(spark, str(tmp_path / "a [b]" / "points.csv"), TABLES["points"])
    ) == collect_sorted_tuples(points_df)
    assert sorted(
        row[0] for row in read_csv_rows(tmp_path / "a [b]" / "points.csv")[1:]
    ) == sorted(texts)
    with pytest.raises(MissingInput):
        read_snapshot(spark, str(tmp_path / "fleet.csv"), TABLES["fleet"])


def test_published_snapshots_match_refresh_control_totals(spark, small_data, tmp_path):
    table_names = "('points', 'pressure', 'fleet', 'energy')"
    query = f"FROM ({ingest_sql.REFRESH_TOTALS}) WHERE table_name IN {table_names}"
    assert_matches_sql(
        ingest.publish_snapshots(spark, small_data, str(tmp_path)), query, small_data
    )

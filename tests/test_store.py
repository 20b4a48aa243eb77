"""Test Store reads, writes, versioning and CSV exports."""

import csv
import math
from itertools import cycle, product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from chargegrid.schemas import TABLES
from chargegrid.sources.feeds import MissingInput
from chargegrid.sources.files import Folder
from chargegrid.sources.store import Store
from tests.helpers import make_df, fail_on_nth_call, collect_sorted_tuples

TABLE = "scenario_totals"


def make_totals_df(spark, *horizons):
    return make_df(
        spark,
        TABLES[TABLE],
        ({"scenario": ' a,"b"\nc', "horizon": horizon} for horizon in horizons),
    )


def horizons(df):
    return [horizon for (horizon,) in collect_sorted_tuples(df, "horizon")]


def test_missing_table_raises_with_table_name_unless_optional(store):
    with pytest.raises(MissingInput, match=TABLE):
        store.load(TABLE)
    assert horizons(store.load(TABLE, optional=True)) == []


def test_table_can_be_repeatedly_overwritten_from_itself(spark, store):
    store.replace(TABLE, make_totals_df(spark, 1, 2))
    for _ in range(3):
        assert (
            store.replace(
                TABLE, store.load(TABLE).withColumn("horizon", col("horizon") * 2)
            )
            == 2
        )
    assert horizons(store.load(TABLE)) == [8, 16]
    assert len(store.superseded(TABLE)) == 1


def test_replace_skips_empty_input_unless_allow_empty(spark, store):
    assert store.replace(TABLE, make_totals_df(spark)) == 0
    assert not store.has(TABLE)
    store.replace(TABLE, make_totals_df(spark, 1))
    store.replace(TABLE, make_totals_df(spark))
    assert horizons(store.load(TABLE)) == [1]
    store.replace(TABLE, make_totals_df(spark), allow_empty=True)
    assert horizons(store.load(TABLE)) == []


def test_failed_write_preserves_previous_version(spark, store):
    store.replace(TABLE, make_totals_df(spark, 1, 2))
    with pytest.raises(PySparkException):
        store.replace(
            TABLE,
            store.load(TABLE).withColumn(
                "horizon", expr("IF(horizon = 1, 9, raise_error('bad'))")
            ),
        )
    assert horizons(store.load(TABLE)) == [1, 2]


def test_interruption_before_commit_preserves_previous_version(
    spark, store, monkeypatch
):
    store.replace(TABLE, make_totals_df(spark, 1))
    fail_on_nth_call(monkeypatch, Folder, "touch", 1)
    with pytest.raises(InterruptedError):
        store.replace(TABLE, make_totals_df(spark, 2), "second")
    assert horizons(store.load(TABLE)) == [1] and not store.holds(TABLE, "second")
    store.replace(TABLE, make_totals_df(spark, 2), "second")
    assert horizons(store.load(TABLE)) == [2] and store.holds(TABLE, "second")


def test_appended_rows_are_visible_until_next_replace(spark, store):
    store.append(TABLE, make_totals_df(spark, 1), "first")
    store.append(TABLE, make_totals_df(spark, 2), "second")
    assert horizons(store.load(TABLE)) == [1, 2]
    assert horizons(store.load(TABLE, tag="second")) == [2]
    store.replace(TABLE, make_totals_df(spark, 3))
    assert horizons(store.load(TABLE)) == [3]


def test_versions_from_previous_run_are_listed_but_never_deleted(spark, store):
    store.replace(TABLE, make_totals_df(spark, 1))
    reopened_store = Store(spark, store.folder.root)
    for horizon in (2, 3, 4):
        reopened_store.replace(TABLE, make_totals_df(spark, horizon))
    assert [
        horizons(spark.read.parquet(path)) for path in reopened_store.superseded(TABLE)
    ] == [[1], [3]]


def test_export_overwrites_previous_export_with_standard_csv(spark, store):
    store.export(TABLE, make_totals_df(spark, 1))
    [part_file] = Path(store.export(TABLE, make_totals_df(spark, 2))).glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["scenario", "horizon", "deficit_total"],
            [' a,"b"\nc', "2", ""],
        ]
    assert collect_sorted_tuples(store.load_export(TABLE)) == [(' a,"b"\nc', 2, None)]


def test_exports_from_separate_runs_reuse_path_without_duplicates(spark, store):
    export_dir = Path(store.folder.root, "exports", TABLE)
    export_dir.mkdir(parents=True)
    (export_dir / "_notes.txt").write_text("not ours")
    for df in (
        make_totals_df(spark, 1, 2, 3).repartition(3),
        make_totals_df(spark),
        make_totals_df(spark, 4, 5).repartition(2),
    ):
        Store(spark, store.folder.root).export(TABLE, df)
        csv_df = spark.read.csv(
            str(export_dir), header=True, multiLine=True, escape='"', inferSchema=True
        )
        assert horizons(csv_df) == horizons(store.load_export(TABLE)) == horizons(df)
    assert not [entry for entry in export_dir.iterdir() if entry.is_dir()]
    assert (export_dir / "_notes.txt").read_text() == "not ours"


def test_failed_export_preserves_previous_and_partial_export_is_rejected(
    spark, store, monkeypatch
):
    store.export(TABLE, make_totals_df(spark, 1))
    with pytest.raises(PySparkException):
        store.export(
            TABLE,
            make_totals_df(spark, 2).withColumn(
                "horizon", expr("int(raise_error('bad'))")
            ),
        )
    assert horizons(store.load_export(TABLE)) == [1]
    fail_on_nth_call(monkeypatch, Folder, "put_in_place", 2)
    with pytest.raises(InterruptedError):
        store.export(TABLE, make_totals_df(spark, 3, 4).repartition(2))
    with pytest.raises(MissingInput, match="did not finish"):
        store.load_export(TABLE)


def test_upserts_are_merged_on_read_and_periodically_compacted(
    spark, store, monkeypatch
):
    def make_point_df(status, power_kw):
        return make_df(
            spark,
            TABLES["points"],
            [{"point_id": "A", "status": status, "power_kw": power_kw}],
        )

    monkeypatch.setattr("chargegrid.sources.store.COMPACT_AFTER", 3)
    store.replace("points", make_point_df("stored", 7.0))
    for batch_id, expected_dir_count in (
        (1, 2),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (4, 2),
    ):
        store.merge(
            "points", make_point_df(f"status {batch_id}", 22.0), f"batch-{batch_id}"
        )
        assert collect_sorted_tuples(store.load("points"), "status", "power_kw") == [
            (f"status {batch_id}", 7.0)
        ]
        assert (
            len({Path(file).parent for file in store.load("points").inputFiles()})
            == expected_dir_count
        )


def test_export_round_trips_special_characters(spark, store):
    characters = [
        '"',
        "'",
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "\N{ELECTRIC PLUG}",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    numbers = cycle([0.1 + 0.2, -math.inf, 5e-324, None])
    rows = [
        {"point_id": text, "status": text, "power_kw": number}
        for text, number in zip(texts, numbers)
    ]
    points_df = make_df(spark, TABLES["points"], rows)
    store.export("points", points_df)
    assert collect_sorted_tuples(store.load_export("points")) == collect_sorted_tuples(
        points_df
    )


def test_root_path_can_contain_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "plan [v2] {a,b}"))
    store.replace(TABLE, make_totals_df(spark, 1))
    store.export(TABLE, store.load(TABLE))
    assert horizons(store.load(TABLE)) == horizons(store.load_export(TABLE)) == [1]


def test_rejects_path_traversal_in_tag(spark, store):
    with pytest.raises(ValueError, match="tag"):
        store.replace(TABLE, make_totals_df(spark, 1), "../elsewhere")

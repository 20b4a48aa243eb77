"""Tests for the command-line interface."""

import pytest

from chargegrid import cli
from chargegrid.plans.catalog import QUERIES
from tests.helpers import march_timestamp, collect_sorted_tuples


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_lists_and_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert all(cli.main(["describe", name]) == 0 for name in QUERIES)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["describe", "nothing"], "no query 'nothing'"),
        (
            ["run", "network_kpis", "data", "colour=red"],
            "the parameters are: districts",
        ),
        (
            ["run", "district_lattice", "data", 'lattice={"step": 0}'],
            "must be positive",
        ),
        (["run", "prepare_store", "data"], "store_dir"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


def test_missing_feed_error_includes_feed_name(tmp_path, capsys):
    assert cli.main(["run", "fleet_evolution", str(tmp_path)]) == 1
    assert "vehicle_fleet" in capsys.readouterr().err


def test_run_prints_or_writes_result(spark, small_data, tmp_path, capsys):
    command = ["run", "top_priority_districts", small_data, "count=2", "scenario=haut"]
    assert cli.main(command) == 0
    assert "projected_pressure" in capsys.readouterr().out
    assert cli.main([*command, "--out", str(tmp_path / "top"), "--format", "csv"]) == 0
    assert collect_sorted_tuples(
        spark.read.csv(str(tmp_path / "top"), header=True), "rank"
    ) == [("1",), ("2",)]


def test_lists_superseded_versions(spark, store, capsys):
    for _ in range(2):
        store.replace("initial_ids", spark.range(1).toDF("point_id"))
    assert cli.main(["superseded", store.folder.root]) == 0
    [path] = capsys.readouterr().out.splitlines()
    assert "initial_ids/00000001." in path

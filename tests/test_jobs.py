"""Tests for the tables that batch jobs write to the store, including reruns after an interruption."""

import pytest
from pyspark.errors import ParseException

from chargegrid.config import MAIN_MODEL, CoverageConfig
from chargegrid.jobs import refresh, training, updates
from chargegrid.jobs.siting import get_production_model
from chargegrid.operators import runs
from chargegrid.plans import clustering, demand, ingest, network, siting
from chargegrid.schemas import MODEL_RUN, STORED_POINT
from chargegrid.sources.feeds import MissingInput
from chargegrid.sources.files import Folder
from chargegrid.sources.store import Store
from tests.helpers import (
    march_timestamp,
    make_df,
    make_points_df,
    fail_on_nth_call,
    collect_sorted_tuples,
    write_feed,
)


@pytest.fixture
def points_only(tmp_path):
    """Create a data directory with two points at the same coordinates and no other feeds."""
    point = {"district": 1, "status": "libre", "latitude": 48.0, "longitude": 2.0}
    write_feed(
        tmp_path / "data/stored_points.parquet",
        "stored_points",
        [{**point, "point_id": key} for key in "AB"],
    )
    return str(tmp_path / "data")


@pytest.fixture(scope="module")
def refreshed(spark, small_data, tmp_path_factory):
    """Return a store whose first refresh was interrupted partway through and then rerun."""
    root = str(tmp_path_factory.mktemp("refreshed"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_nth_call(patch, Folder, "touch", 4)
        ingest.refresh_all(spark, small_data, root)
    ingest.refresh_all(spark, small_data, root)
    return Store(spark, root)


def test_refresh_exports_all_tables_except_population(refreshed):
    for name in set(refresh.CONTROL_TOTAL_EXPRS) - {"population"}:
        assert collect_sorted_tuples(
            refreshed.load_export(name)
        ) == collect_sorted_tuples(refreshed.load(name).replace("", None)), name
    with pytest.raises(MissingInput):
        refreshed.load_export("population")


def test_reports_and_ad_hoc_queries_read_from_store(spark, refreshed):
    root = refreshed.folder.root
    expected = collect_sorted_tuples(refreshed.load("scenario_totals"))
    assert collect_sorted_tuples(demand.scenario_totals(spark, root)) == expected
    query = "SELECT scenario, horizon, sum(deficit) FROM Projections WHERE scenario != '{x}' GROUP BY ALL;"
    assert (
        collect_sorted_tuples(network.query_stored_tables(spark, root, query))
        == expected
    )
    with pytest.raises(ParseException):
        network.query_stored_tables(spark, root, "DROP TABLE points")


def test_prepare_store_is_noop_when_store_is_complete(spark, refreshed, tmp_path):
    assert (
        ingest.prepare_store(spark, str(tmp_path), refreshed.folder.root).first().action
        == "none"
    )


def test_upsert_is_idempotent(spark, store):
    def make_inventory_df(*rows):
        return make_df(
            spark,
            STORED_POINT,
            (dict(zip(("point_id", "status", "power_kw"), row)) for row in rows),
        )

    store.replace(
        "points", make_inventory_df(("kept", "old", 7.0), ("known", "old", None))
    )
    incoming_df = make_inventory_df(
        ("known", "new", 22.0), ("added", "new", 22.0), (None, "new", 22.0)
    )
    expected = [
        ("added", "new", 22.0, march_timestamp(9)),
        ("kept", "old", 7.0, None),
        ("known", "new", None, march_timestamp(9)),
    ]
    for expected_counts in ((1, 1), (0, 2)):
        result = updates.upsert_inventory(store, incoming_df, march_timestamp(9))
        assert (result.inserts, result.updates) == expected_counts
        assert (
            collect_sorted_tuples(
                store.load("points"), "point_id", "status", "power_kw", "updated_at"
            )
            == expected
        )


def test_status_refresh_updates_only_status_column(spark, small_data, store):
    changes_df = ingest.refresh_status(spark, small_data, store.folder.root)
    original_df = spark.read.parquet(f"{small_data}/stored_points.parquet")
    assert collect_sorted_tuples(
        store.load("points").drop("status")
    ) == collect_sorted_tuples(original_df.drop("status"))
    assert collect_sorted_tuples(
        store.load("points"), "point_id", "status"
    ) == collect_sorted_tuples(changes_df, "point_id", "status")
    assert collect_sorted_tuples(
        changes_df, "point_id", "status"
    ) != collect_sorted_tuples(original_df, "point_id", "status")


def test_status_refresh_without_feed_writes_nothing(spark, points_only, store):
    assert (
        collect_sorted_tuples(
            ingest.refresh_status(spark, points_only, store.folder.root), "status"
        )
        == [("libre",)] * 2
    )
    assert store.superseded("points") == []


@pytest.mark.parametrize(
    "now, run_at",
    [
        (march_timestamp(9, 4, 59), march_timestamp(8, 14)),
        (march_timestamp(9, 5), march_timestamp(9, 5)),
        (march_timestamp(9, 23, 1), march_timestamp(9, 14)),
    ],
)
def test_run_time_is_last_scheduled_time(now, run_at):
    assert training.get_last_scheduled_time(now) == run_at


def test_training_fails_when_required_score_is_missing(spark, points_only, store):
    with pytest.raises(training.TrainingFailed, match="coverage_coarse"):
        clustering.evaluate_clustering(
            spark, points_only, store.folder.root, require_score=True
        )
    assert store.load("model_runs").isEmpty()
    [attempt] = store.load("training_attempts").collect()
    assert (attempt.model, attempt.status, attempt.points, attempt.clusters) == (
        "coverage_coarse",
        "FAILED",
        2,
        0,
    )
    assert "fewer than two usable clusters" in attempt.failure_reason


def test_train_on_export_records_every_attempt_and_deduplicates_retries(
    spark, tmp_path, store
):
    def run_training(day):
        return training.train_on_export(
            source_store.export_path("points"), store, march_timestamp(day)
        )

    source_store = Store(spark, str(tmp_path / "publisher"))
    with pytest.raises(training.TrainingFailed, match="nothing is published"):
        run_training(1)
    source_store.export(
        "points",
        make_points_df(spark, [(48.0, 2.0)] * 5 + [(49.0, 2.0)] * 5 + [(None, None)]),
    )
    assert collect_sorted_tuples(run_training(2)) == collect_sorted_tuples(
        run_training(2)
    )
    # Simulate a corrupted export.
    source_store.folder.write(
        "exports/points/part-00000.csv", "point_id\none,too,few\n"
    )
    with pytest.raises(training.TrainingFailed, match="could not be read"):
        run_training(3)
    assert collect_sorted_tuples(
        store.load("training_attempts").drop("model", "run_at", "failure_reason")
    ) == [
        (1, "FAILED", 0, 0, 0, None, None, False, None),
        (2, "FINISHED", 11, 10, 2, 1.0, 1, True, 1),
        (3, "FAILED", 0, 0, 0, None, None, False, 1),
    ]


def test_promoting_model_with_different_radius_changes_recommendations(
    spark, refreshed, small_data
):
    def get_recommendations(**options):
        return collect_sorted_tuples(
            siting.recommend_sites(spark, refreshed.folder.root, **options)
        )

    ingest.ingest_boundaries(spark, small_data, refreshed.folder.root)
    baseline = get_recommendations(production_radius=True)
    refreshed.append(
        "model_runs",
        make_df(
            spark, MODEL_RUN, [{"model": MAIN_MODEL.name, "version": 1, "eps_m": 450.5}]
        ),
    )
    assert (
        get_recommendations(production_radius=True)
        == get_recommendations(coverage=CoverageConfig(450))
        != baseline
        == get_recommendations()
    )


def test_promotion_requires_strictly_better_score(spark):
    scores = enumerate([None, 0.4, 0.4, None, 0.6, 0.5], start=1)
    rows = (
        {
            "model": MAIN_MODEL.name,
            "version": run_version,
            "silhouette": score,
            "eps_m": 100.0 * run_version,
        }
        for run_version, score in scores
    )
    registry_df = make_df(spark, MODEL_RUN, rows)
    promoted_or_staged_df = runs.compute_champion_history(registry_df).filter(
        "promoted OR stage IS NOT NULL"
    )
    assert collect_sorted_tuples(promoted_or_staged_df, "version", "stage") == [
        (1, None),
        (2, None),
        (5, "production"),
        (6, "challenger"),
    ]
    assert collect_sorted_tuples(runs.get_model_stages(registry_df)) == [
        (MAIN_MODEL.name, 5, 6)
    ]
    version, model = get_production_model(registry_df)
    assert (version, model.eps_m) == (5, 500.0)


def test_invalid_production_radius_falls_back_with_warning(spark, caplog):
    registry_df = make_df(
        spark,
        MODEL_RUN,
        [{"model": MAIN_MODEL.name, "version": 1, "eps_m": float("nan")}],
    )
    assert get_production_model(registry_df) == (None, MAIN_MODEL)
    assert "falling back to 300 m" in caplog.text


def test_siting_reports_missing_inputs(spark, points_only, empty_data, caplog):
    with pytest.raises(MissingInput, match=r"lacks pressure .*; outlines"):
        siting.recommend_sites(spark, points_only)
    assert siting.recommend_sites(spark, empty_data).isEmpty()
    assert "no points and no pressure and no outlines" in caplog.text


def test_dashboard_requires_only_points(spark, points_only):
    rows = collect_sorted_tuples(
        network.district_dashboard(spark, points_only),
        "points",
        "evs",
        "residents",
        "mwh",
        "stress",
    )
    assert rows == [(2, None, None, None, None)]
    with pytest.raises(ValueError, match="unknown scenario"):
        network.district_dashboard(spark, points_only, scenario="steep")


def test_district_filter_none_matches_all_and_empty_list_matches_nothing(
    spark, points_only
):
    assert network.filter_points(spark, points_only, districts=None).count() == 2
    assert network.filter_points(spark, points_only, districts=[]).count() == 0

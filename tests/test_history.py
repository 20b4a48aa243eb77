"""Tests for estimates, forecasts and time slices computed from the status history."""

from datetime import timedelta

import pandas as pd
import pytest

from chargegrid.operators import history
from chargegrid.operators.forecast import forecast_occupancy
from chargegrid.operators.stations import compute_station_saturation
from chargegrid.plans import history as history_queries
from chargegrid.plans import history_sql
from chargegrid.schemas import FEEDS, STORED_POINT, STRING, TIMESTAMP, make_schema
from tests.helpers import (
    march_timestamp,
    make_df,
    sort_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
    work_done,
    write_feeds,
)

REPORT_SCHEMA = make_schema(point_key=STRING, status=STRING, snapshot_at=TIMESTAMP)

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["medium_data", "odd_data", "empty_data"]
)


def make_reports_df(spark, rows):
    return make_df(
        spark, REPORT_SCHEMA, (dict(zip(REPORT_SCHEMA.names, row)) for row in rows)
    )


def train_test_split(data_dir):
    """Split the national feed's labelled examples into train and test sets, holding out the last day."""
    feed_pdf = pd.read_parquet(f"{data_dir}/national_status.parquet")[
        ["id_pdc_itinerance", "horodatage", "occupation_pdc"]
    ]
    examples = (
        feed_pdf[feed_pdf.occupation_pdc.isin(["libre", "occupe"])]
        .dropna()
        .drop_duplicates()
    )
    examples = examples.assign(
        label=examples.occupation_pdc == "occupe", hour=examples.horodatage.dt.hour
    )
    days = examples.horodatage.dt.floor("D")
    return examples[days < days.max()], examples[days == days.max()]


@parametrize_datasets
def test_reporting_points_estimate_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = sort_rows(
        tuple(row.values())
        for row in run_sql(history_sql.EXACT_REPORTING_POINTS, data_dir).to_pylist()
    )
    actual = collect_sorted_tuples(
        history_queries.reporting_points_estimate(spark, data_dir)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimated_row, exact_row in zip(actual, expected):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    reports_df = spark.range(300_000).selectExpr(
        "'national' AS feed",
        "string(id) AS point_key",
        "timestamp_seconds(id % 2 * 86400) AS snapshot_at",
    )
    baseline, with_duplicates = (
        collect_sorted_tuples(
            history.estimate_reporting_points(df), "points_to_date", "points_that_day"
        )
        for df in (reports_df, reports_df.union(reports_df.coalesce(3)))
    )
    assert baseline == with_duplicates
    assert [*baseline[0], *baseline[1]] == pytest.approx(
        [150_000, 150_000, 300_000, 150_000], rel=0.03
    )


@parametrize_datasets
def test_forecast_covers_all_holdout_examples(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = (
        train_test_split(data_dir)[1]
        .groupby(["id_pdc_itinerance", "hour"])
        .label.agg(["size", "sum"])
        .reset_index()
    )
    forecast = collect_sorted_tuples(
        history_queries.occupancy_forecast(spark, data_dir)
    )
    assert [row[:4] for row in forecast] == sorted(
        counts.itertuples(index=False, name=None)
    )
    assert all(0 <= row[4] <= 1 for row in forecast)


@pytest.mark.parametrize(
    "scale, share_of_error", [("sf0.001", 1.0), ("sf0.01", 0.95), ("sf0.1", 0.95)]
)
def test_forecast_beats_global_mean_baseline(spark, data_root, scale, share_of_error):
    data_dir = str(data_root / scale)
    forecast = history_queries.occupancy_forecast(spark, data_dir).toArrow().to_pandas()

    def squared_error(probability):
        return (
            forecast.occupied * (1 - probability) ** 2
            + (forecast.examples - forecast.occupied) * probability**2
        ).sum()

    assert squared_error(forecast.probability) < share_of_error * squared_error(
        train_test_split(data_dir)[0].label.mean()
    )


def test_holdout_labels_do_not_leak_into_forecast(spark):
    train_rows = [
        ("A", "occupe", march_timestamp(2, 8)),
        ("A", "libre", march_timestamp(2, 20)),
        ("B", "libre", march_timestamp(2, 8)),
    ]
    free_forecast, occupied_forecast = (
        collect_sorted_tuples(
            forecast_occupancy(make_reports_df(spark, train_rows + holdout_rows)),
            "point_key",
            "probability",
        )
        for holdout_rows in (
            [(key, status, march_timestamp(3, 8)) for key in ("A", "unseen")]
            for status in ("libre", "occupe")
        )
    )
    assert free_forecast == occupied_forecast and len(free_forecast) == 2


def test_status_durations_span_time_buckets_of_hot_key(spark, any_size):
    statuses = ["Disponible", "Disponible", "Occupé (en charge)", "Réservé"]
    rows = [
        ("A", statuses[step % 4], march_timestamp(2) + timedelta(seconds=25 * step))
        for step in range(41)
    ]
    tiebreak_losers = [("A", "Arrêt", timestamp) for _, _, timestamp in rows[::3]]
    actual = collect_sorted_tuples(
        history.compute_status_durations(
            make_reports_df(
                spark,
                rows * 2 + tiebreak_losers + [("B", "Réservé", march_timestamp(2))],
            )
        )
    )
    assert actual == [("A", 41, 30, 500.0, 250.0, 250.0), ("B", 1, 0, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize(
    "as_of, end",
    [
        (march_timestamp(3, 3, 40), march_timestamp(3, 1)),
        (march_timestamp(3, 2, 10), march_timestamp(2, 23)),
        (march_timestamp(3, 0, 5), march_timestamp(2, 23)),
    ],
)
def test_filter_reports_for_run_uses_inclusive_bounds(spark, as_of, end):
    start = end - timedelta(minutes=2)
    epsilon = timedelta(microseconds=1)
    reports_df = make_reports_df(
        spark,
        [
            ("A", None, timestamp)
            for timestamp in (start - epsilon, start, end, end + epsilon, None)
        ],
    )
    assert collect_sorted_tuples(
        history.filter_reports_for_run(reports_df, as_of, minutes=2), "snapshot_at"
    ) == [(start,), (end,)]


def test_single_run_slice_matches_backfill(spark, medium_data):
    backfill = collect_sorted_tuples(
        history_queries.slice_status_history(spark, medium_data)
    )
    expected = [row[1:] for row in backfill if row[0] == march_timestamp(4, 14)]
    assert (
        collect_sorted_tuples(
            history_queries.slice_for_run(spark, medium_data, march_timestamp(4, 14))
        )
        == expected
        != []
    )


def test_status_durations_scan_each_feed_once(spark, small_data):
    assert (
        get_physical_plan(history_queries.status_durations(spark, small_data)).count(
            "FileScan"
        )
        == 2
    )


def test_station_is_saturated_when_any_point_is_occupied_and_none_is_free(spark):
    free = "Disponible"
    occupied = "Occupé (en charge)"
    timeline = [
        ("A", occupied, 0),
        ("B", free, 10),
        ("B", occupied, 100),
        ("A", "En maintenance", 130),
        ("A", free, 400),
    ]
    timeline += [
        ("A", occupied, 500),
        ("B", free, 500),
        ("B", occupied, 600),
        ("X", occupied, 0),
        ("A", None, 900),
    ]
    reports_df = make_reports_df(
        spark,
        [
            (key, status, march_timestamp(2) + timedelta(seconds=offset))
            for key, status, offset in timeline * 2
        ],
    )
    points_df = make_df(
        spark, STORED_POINT, [{"point_id": key, "station_id": "S"} for key in "ABC"]
    )
    assert collect_sorted_tuples(compute_station_saturation(points_df, reports_df)) == [
        ("S", 3, 2, 600.0, 310.0, 2, 300.0)
    ]


def test_replay_applies_latest_non_null_status_per_point(spark, tmp_path, store):
    reports = [
        ("A", "occupe", march_timestamp(2, 3)),
        ("A", None, march_timestamp(2, 12)),
        ("B", "occupe", march_timestamp(2, 4)),
        ("X", "libre", march_timestamp(2, 12)),
    ]
    feed_rows = [
        dict(zip(FEEDS["national_status"].names, (*report, march_timestamp(2, 13))))
        for report in reports
    ]
    points = [
        {"point_id": key, "status": "libre", "updated_at": march_timestamp(1)}
        for key in "AB"
    ]
    data_dir = write_feeds(
        tmp_path / "data", national_status=feed_rows, stored_points=points
    )
    runs_df = history_queries.replay_status_runs(spark, data_dir, store.folder.root)
    assert collect_sorted_tuples(runs_df) == [
        (march_timestamp(2, 5), 1, 1, 0, 1, 1),
        (march_timestamp(2, 14), 2, 1, 1, 0, 1),
    ]
    stored_rows = collect_sorted_tuples(
        store.load("points"), "point_id", "status", "updated_at"
    )
    assert stored_rows == [
        ("A", "Occupé (en charge)", march_timestamp(1)),
        ("B", "Disponible", march_timestamp(1)),
    ]


@pytest.mark.parametrize("count", [6000, 24_000])
def test_forecast_rows_per_task_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr("chargegrid.operators.scaling.ROWS_PER_TASK", 500)
    reports_df = spark.range(count).selectExpr(
        "string(id DIV 6) AS point_key",
        "'libre' AS status",
        "timestamp_seconds(id % 6 * 5 * 3600) AS snapshot_at",
    )
    with work_done(spark, tmp_path) as metrics:
        forecast = collect_sorted_tuples(forecast_occupancy(reports_df))
    assert [row[1:4] for row in forecast] == [(1, 1, 0)] * (count // 6)
    assert metrics.most_rows_fetched < 3000

"""Test streaming jobs with failures, restarts and late-arriving reports."""

import os
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chargegrid.config import MUNICIPAL, NATIONAL
from chargegrid.operators.status import as_reports
from chargegrid.plans import streams, streams_sql
from chargegrid.schemas import ARCHIVED_REPORT, STORED_POINT
from chargegrid.sources.files import Folder
from chargegrid.sources.store import Store
from chargegrid.streaming.archive import ReportArchive
from chargegrid.streaming.availability import count_hourly, track_availability
from chargegrid.streaming.batches import watch_folder
from chargegrid.streaming.status import with_current_statuses, track_statuses
from tests.helpers import (
    march_timestamp,
    make_df,
    is_same_row,
    get_physical_plan,
    run_sql,
    fail_on_nth_call,
    collect_sorted_tuples,
    work_done,
    write_feed,
    write_feeds,
)

parametrize_count_queries = pytest.mark.parametrize(
    "query", [streams.stream_district_availability, streams.stream_hourly_availability]
)


def make_municipal_report(point_id, status, timestamp):
    return {"id_pdc": point_id, "statut_pdc": status, "last_updated": timestamp}


def make_national_report(point_id, status, timestamp):
    return {
        "id_pdc_itinerance": point_id,
        "occupation_pdc": status,
        "horodatage": timestamp,
    }


def run_with_restart(spark, query, data_dir, store):
    """Run a query until the injected failure, restart it and return its result.

    Also asserts that three micro-batches were committed in total.
    """
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        query(spark, data_dir, store.folder.root)
    result_df = query(spark, data_dir, store.folder.root)
    assert len(list(Path(store.folder.root).glob("streams/*/commits/[0-9]*"))) == 3
    return result_df


def test_restart_after_compaction_does_not_double_count_on_same_store(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr("chargegrid.sources.store.COMPACT_AFTER", 1)
    for hour in range(3):
        write_feed(
            tmp_path / "polls" / f"{hour}.parquet",
            "national_status",
            [make_national_report("A", "libre", march_timestamp(3, hour))],
        )
    reports_df = as_reports(
        watch_folder(spark, str(tmp_path / "polls"), "national_status", batch_bytes=1),
        NATIONAL,
    )
    points_df = make_df(spark, STORED_POINT, [{"point_id": "A", "district": 1}])
    original_merge = Store.merge
    monkeypatch.setattr(Store, "merged", lambda _: None, raising=False)
    monkeypatch.setattr(
        Store, "merge", lambda *args: (original_merge(*args), store.merged())
    )
    fail_on_nth_call(monkeypatch, Store, "merged", 2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        count_hourly(reports_df, points_df, store).awaitTermination()
    store.replace("hourly_counts", store.load("hourly_counts"))
    count_hourly(reports_df, points_df, store).awaitTermination()
    assert collect_sorted_tuples(store.load("hourly_counts")) == [
        (march_timestamp(3, hour), 1, 1, 1, 0) for hour in range(3)
    ]


@pytest.mark.parametrize(
    "job, table",
    [(track_availability, "district_availability"), (count_hourly, "hourly_counts")],
)
def test_single_row_batch_cost_is_independent_of_point_count(
    spark, tmp_path, job, table
):
    def measure_batch_cost(num_points):
        run_dir = tmp_path / str(num_points)
        point_ids = [f"P{i}" for i in range(num_points)]
        write_feed(
            run_dir / "polls" / "1.parquet",
            "national_status",
            [
                make_national_report(point_id, "libre", march_timestamp(3))
                for point_id in point_ids
            ],
        )
        write_feed(
            run_dir / "2.parquet",
            "national_status",
            [make_national_report("P7", "occupe", march_timestamp(3, 0, 5))],
        )
        reports_df = as_reports(
            watch_folder(spark, str(run_dir / "polls"), "national_status"), NATIONAL
        )
        write_feed(
            run_dir / "points.parquet",
            "stored_points",
            [{"point_id": point_id, "district": 1} for point_id in point_ids],
        )
        store = Store(spark, str(run_dir / "store"))
        streaming_query = job(
            reports_df,
            spark.read.parquet(str(run_dir / "points.parquet")),
            store,
            "100 milliseconds",
        )
        try:
            streaming_query.processAllAvailable()
            with work_done(spark, run_dir) as metrics:
                (run_dir / "2.parquet").rename(run_dir / "polls" / "2.parquet")
                streaming_query.processAllAvailable()
        finally:
            streaming_query.stop()
        assert collect_sorted_tuples(store.load(table), "occupied") == [(1,)]
        (batch_progress,) = (
            progress
            for progress in streaming_query.recentProgress
            if progress.numInputRows == 1
        )
        return (
            metrics.rows_scanned,
            metrics.rows_shuffled,
            {operator.numRowsUpdated for operator in batch_progress.stateOperators},
        )

    small_network_cost = measure_batch_cost(10)
    large_network_cost = measure_batch_cost(2000)
    assert (
        small_network_cost == large_network_cost
        and large_network_cost[0] <= 2
        and large_network_cost[2] == {1}
    )


def test_availability_reflects_points_moved_or_removed_between_runs(
    spark, tmp_path, store
):
    reports = [
        make_national_report("A", "occupe", march_timestamp(3)),
        make_national_report("B", None, march_timestamp(3)),
        make_national_report("B", "occupe", None),
    ]
    data_dir = write_feeds(tmp_path / "data", national_status=reports)

    def run_availability_query(**district_by_point):
        points = [
            {"point_id": point_id, "district": district, "status": "libre"}
            for point_id, district in district_by_point.items()
        ]
        write_feed(f"{data_dir}/stored_points.parquet", "stored_points", points)
        return collect_sorted_tuples(
            streams.stream_district_availability(spark, data_dir, store.folder.root)
        )

    assert run_availability_query(A=1, B=1) == [(1, 2, 1, 1, 50.0)]
    assert run_availability_query(A=2) == [(2, 1, 0, 1, 0.0)]
    assert run_availability_query(A=None, B=3) == [(3, 1, 1, 0, 100.0)]


@pytest.mark.parametrize("folder", ["medium_data", "odd_data"])
def test_restarted_upsert_produces_one_valid_row_per_point(
    spark, request, store, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    fail_on_nth_call(
        monkeypatch,
        Folder,
        "touch",
        3,
        lambda _, relative_path: relative_path.startswith("tables/points/"),
    )
    merged_rows = collect_sorted_tuples(
        run_with_restart(spark, streams.stream_upsert_points, data_dir, store)
    )
    valid_rows = {
        tuple(row.values())
        for row in run_sql(streams_sql.POSSIBLE_MERGED_POINTS, data_dir).to_pylist()
    }
    assert all(
        any(is_same_row(row, valid_row) for valid_row in valid_rows)
        for row in merged_rows
    )
    assert [row[0] for row in merged_rows] == sorted({row[0] for row in valid_rows})


def test_restart_picks_up_new_reports_and_points(spark, tmp_path, store):
    def run_status_query(point_ids, reports):
        points = [{"point_id": point_id, "status": "stored"} for point_id in point_ids]
        data_dir = write_feeds(
            tmp_path / "data", stored_points=points, municipal_status=reports
        )
        return dict(
            collect_sorted_tuples(
                streams.stream_current_status(spark, data_dir, store.folder.root),
                "point_id",
                "status",
            )
        )

    assert run_status_query(
        "AB", [make_municipal_report("*A", "first", march_timestamp(3))]
    ) == {"A": "first", "B": "stored"}
    assert run_status_query(
        "ABC", [make_municipal_report("C", "second", march_timestamp(2))]
    ) == {"A": "first", "B": "stored", "C": "second"}


@pytest.mark.parametrize(
    "query, expected",
    [
        (streams.stream_current_status, ("B", "Disponible", march_timestamp(3))),
        (streams.stream_district_availability, (2, 1, 1, 0, 100.0)),
        (streams.stream_hourly_availability, (march_timestamp(3), 2, 1, 1, 0)),
    ],
)
def test_late_registered_point_matches_earlier_report(
    spark, tmp_path, store, query, expected
):
    feeds = {
        "municipal_status": [
            make_municipal_report("B", "Disponible", march_timestamp(3))
        ],
        "national_status": [make_national_report("B", "libre", march_timestamp(3))],
    }
    data_dir = write_feeds(tmp_path / "data", **feeds)
    assert collect_sorted_tuples(query(spark, data_dir, store.folder.root)) == []
    write_feed(
        f"{data_dir}/stored_points.parquet",
        "stored_points",
        [{"point_id": "B", "district": 2, "status": "stored"}],
    )
    assert collect_sorted_tuples(query(spark, data_dir, store.folder.root)) == [
        expected
    ]


@pytest.mark.parametrize(
    "query, table",
    [
        (streams.stream_current_status, "municipal_reports"),
        (streams.stream_upsert_points, "points"),
    ],
)
def test_single_row_batch_writes_one_row(spark, tmp_path, store, query, table):
    def ingest_and_list_files(point_ids):
        registry = [
            {"id_pdc_itinerance": point_id, "adresse_station": "75001"}
            for point_id in point_ids
        ]
        reports = [
            make_municipal_report(point_id, "Disponible", march_timestamp(3))
            for point_id in point_ids
        ]
        data_dir = write_feeds(
            tmp_path / "data", municipal_status=reports, national_registry=registry
        )
        query(spark, data_dir, store.folder.root)
        return set(Path(store.folder.root, "tables", table).glob("*/*.parquet"))

    initial_files = ingest_and_list_files([f"P{i}" for i in range(200)])
    assert (
        spark.read.parquet(
            *map(str, ingest_and_list_files(["P7"]) - initial_files)
        ).count()
        == 1
    )


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, store):
    write_feed(tmp_path / "stored_points.parquet", "stored_points", [{"point_id": "A"}])
    for day in range(1, 7):
        poll_path = tmp_path / "municipal_status.parquet" / f"{day}.parquet"
        write_feed(
            poll_path,
            "municipal_status",
            [make_municipal_report("A", "x", march_timestamp(day))],
        )
    statuses_df = streams.stream_current_status(
        spark, str(tmp_path), store.folder.root, batch_bytes=1
    )
    assert collect_sorted_tuples(statuses_df) == [("A", "x", march_timestamp(6))]
    assert len(list(Path(store.folder.root).glob("streams/*/commits/[0-9]*"))) == 6


def test_running_query_keeps_latest_report_regardless_of_arrival_order(
    spark, tmp_path, store
):
    batches = [
        (
            [
                make_municipal_report("A", "newer", march_timestamp(3)),
                make_municipal_report("B", "set", march_timestamp(3)),
            ],
            [("A", "newer"), ("B", "set")],
        ),
        (
            [
                make_municipal_report("A", "older", march_timestamp(2)),
                make_municipal_report("B", None, march_timestamp(4)),
            ],
            [("A", "newer"), ("B", "stored")],
        ),
    ]
    (tmp_path / "landing").mkdir()
    points_df = make_df(
        spark,
        STORED_POINT,
        [{"point_id": point_id, "status": "stored"} for point_id in "AB"],
    )
    reports_df = as_reports(
        watch_folder(spark, str(tmp_path / "landing"), "municipal_status"), MUNICIPAL
    )
    streaming_query = track_statuses(reports_df, store, every="100 milliseconds")
    try:
        for i, (rows, expected) in enumerate(batches):
            write_feed(tmp_path / "download.parquet", "municipal_status", rows)
            # Backdate each file's modification time to a month before the previous file's.
            os.utime(
                tmp_path / "download.parquet",
                (0, march_timestamp(1).timestamp() - i * 30 * 86_400),
            )
            (tmp_path / "download.parquet").rename(
                tmp_path / "landing" / f"{i}.parquet"
            )
            streaming_query.processAllAvailable()
            assert (
                collect_sorted_tuples(
                    with_current_statuses(points_df, store), "point_id", "status"
                )
                == expected
            )
    finally:
        streaming_query.stop()


def test_archive_filters_reads_by_date_and_prunes_deduplication_by_hour(
    spark, store, any_size
):
    def make_reports_df(*days):
        return make_df(
            spark,
            ARCHIVED_REPORT,
            (
                {"point_key": "A", "snapshot_at": march_timestamp(day, 23)}
                for day in days
            ),
        )

    archive = ReportArchive(store)
    archive.add(archive.unseen(make_reports_df(2, 3, 3, 4)))
    assert collect_sorted_tuples(
        archive.read(date(2026, 3, 3), date(2026, 3, 3)), "snapshot_at"
    ) == [(march_timestamp(3, 23),)]
    new_reports_df = archive.unseen(make_reports_df(4, 5))
    assert collect_sorted_tuples(new_reports_df, "snapshot_at") == [
        (march_timestamp(5, 23),)
    ]
    assert {Path(file).parent.parent.name for file in new_reports_df.inputFiles()} == {
        "report_date=2026-03-04"
    }
    assert re.search(
        r"PartitionFilters: \[[^\]]*report_hour", get_physical_plan(new_reports_df)
    )


def test_state_is_sharded_and_shard_assignment_is_stable_when_points_are_added(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr("chargegrid.streaming.keyed.POINTS_PER_SHARD", 100)
    monkeypatch.setattr("chargegrid.streaming.keyed.FEWEST_SHARDS", 1)

    def count_updated_state_rows(num_points, reports):
        write_feed(
            tmp_path / "polls" / f"{num_points}.parquet", "national_status", reports
        )
        reports_df = as_reports(
            watch_folder(spark, str(tmp_path / "polls"), "national_status"), NATIONAL
        )
        points_df = make_df(
            spark,
            STORED_POINT,
            ({"point_id": f"P{i}", "district": 1} for i in range(num_points)),
        )
        streaming_query = track_availability(reports_df, points_df, store)
        streaming_query.awaitTermination()
        return sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in streaming_query.recentProgress
        )

    # A double lacks the precision to distinguish these two timestamps.
    earlier, later = (
        march_timestamp(3, microsecond=micros).replace(year=9000) for micros in (0, 1)
    )
    assert (
        count_updated_state_rows(
            500, [make_national_report(f"P{i}", "libre", later) for i in range(600)]
        )
        == 5
    )
    assert (
        count_updated_state_rows(
            1200, [make_national_report(f"P{i}", "occupe", earlier) for i in range(800)]
        )
        == 5
    )
    assert collect_sorted_tuples(store.load("district_availability")) == [
        (1, 1200, 600, 200, 75.0)
    ]


def test_hourly_counts_default_to_rocksdb_state_store(spark, tmp_path, store):
    point_ids = [f"P{i}" for i in range(1000)]
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    write_feed(
        tmp_path / "polls" / "1.parquet",
        "national_status",
        [
            make_national_report(point_id, "libre", march_timestamp(3))
            for point_id in point_ids * 2
        ],
    )
    reports_df = as_reports(
        watch_folder(spark, str(tmp_path / "polls"), "national_status"), NATIONAL
    )
    points_df = make_df(
        spark,
        STORED_POINT,
        ({"point_id": point_id, "district": 1} for point_id in point_ids),
    )
    original_provider = spark.conf.get(provider_key)
    spark.conf.unset(provider_key)
    try:
        streaming_query = count_hourly(reports_df, points_df, store)
        streaming_query.awaitTermination()
        assert spark.conf.get(provider_key, None) is None
    finally:
        spark.conf.set(provider_key, original_provider)
    state_operators = streaming_query.recentProgress[0].stateOperators
    assert all(
        "rocksdbPutCount" in operator.customMetrics for operator in state_operators
    )
    assert min(operator.numRowsUpdated for operator in state_operators) <= 256
    assert collect_sorted_tuples(store.load("hourly_counts")) == [
        (march_timestamp(3), 1, 1000, 1000, 0)
    ]


@pytest.mark.parametrize("is_filter_full", [False, True])
def test_archive_shuffles_batch_once_and_deduplicates_exactly_with_saturated_filter(
    spark, tmp_path, store, huge_paths, monkeypatch, is_filter_full
):
    def make_reports_df(start, end):
        columns = (
            "'national' AS feed",
            "string(id % 9) AS point_key",
            "IF(id % 2 = 0, 'libre', NULL) AS status",
        )
        return spark.range(start, end).selectExpr(
            *columns, "timestamp_seconds(10 * id) AS snapshot_at"
        )

    if is_filter_full:
        monkeypatch.setattr("chargegrid.streaming.archive.FILTER_WORDS", 1)
    archive = ReportArchive(store)
    archive.add(archive.unseen(make_reports_df(-2000, 2000)))
    late_duplicates_df = make_reports_df(-2000, 2000).filter(
        "unix_seconds(snapshot_at) % 1010 = 0"
    )
    with work_done(spark, tmp_path) as metrics:
        archive.add(
            archive.unseen(
                make_reports_df(2000, 6000)
                .union(late_duplicates_df)
                .union(make_reports_df(5990, 6000))
            )
        )
    assert collect_sorted_tuples(
        archive.read().drop("report_date")
    ) == collect_sorted_tuples(make_reports_df(-2000, 6000))
    assert metrics.rows_shuffled < (9000 if is_filter_full else 5000)


def test_late_reports_in_large_batch_do_not_reshuffle_archived_hours(
    spark, tmp_path, store, monkeypatch
):
    def make_reports_df(start, end, step=1):
        columns = "'national' AS feed", "string(id) AS point_key", "'libre' AS status"
        return spark.range(start, end, step, 1).selectExpr(
            *columns, "timestamp_seconds(id) AS snapshot_at"
        )

    monkeypatch.setattr("chargegrid.streaming.archive.FILTER_WORDS", 8)
    archive = ReportArchive(store)
    archive.add(archive.unseen(make_reports_df(0, 36_100)))
    # Ten complete hours each receive a few duplicates. The latest, partial hour receives enough to saturate the filter.
    with work_done(spark, tmp_path) as metrics:
        archive.add(
            archive.unseen(
                make_reports_df(0, 36_000, 900).union(make_reports_df(36_050, 39_600))
            )
        )
    assert collect_sorted_tuples(
        archive.read().drop("report_date")
    ) == collect_sorted_tuples(make_reports_df(0, 39_600))
    assert metrics.rows_shuffled < 4500

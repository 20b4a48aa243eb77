"""Tests for streaming ingestion from directories of CSV downloads. All files and their defects are synthetic."""

import gzip
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from chargegrid.plans import streams, streams_sql
from chargegrid.sources.exports import CSV_OPTIONS
from chargegrid.sources.feeds import Feeds, MissingInput
from chargegrid.streaming import intake
from chargegrid.streaming.intake import land_downloads
from tests.helpers import (
    assert_matches_sql,
    march_timestamp,
    fail_on_nth_call,
    collect_sorted_tuples,
    work_done,
    write_feed,
)

HEADER = "id_pdc_itinerance,occupation_pdc,horodatage\n"


@pytest.fixture
def polls(tmp_path):
    """Create an empty directory for national status downloads, next to a feed with points A and B in district 1."""
    download_dir = tmp_path / "data [1]" / "national_status.csv"
    download_dir.mkdir(parents=True)
    points = [{"point_id": key, "district": 1, "source": "gireve"} for key in "AB"]
    write_feed(download_dir.parent / "stored_points.parquet", "stored_points", points)
    return download_dir


def write_atomically(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(".download")
    temp_path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    temp_path.rename(path)


def hourly(spark, polls, store, **options):
    return collect_sorted_tuples(
        streams.stream_hourly_availability(
            spark, str(polls.parent), store.folder.root, **options
        )
    )


def test_columns_are_resolved_by_name_across_download_formats(spark, polls, store):
    assert hourly(spark, polls, store) == []
    write_atomically(polls / "a b%20[1].csv", HEADER + "A,libre,2026-03-03T00:10:00Z\n")
    reordered_header = (
        "\N{BYTE ORDER MARK}horodatage,x,statut_actuel,ID_PDC_ITINERANCE\r\n"
    )
    write_atomically(
        polls / "day=3" / "2.csv.gz",
        reordered_header + "2026-03-03T01:20:00+01:00,,occupe,B\r\n" * 2,
    )
    write_atomically(polls / "3.csv", "<html>\nService unavailable\n</html>")
    write_atomically(polls / "4.csv", "")
    (polls / ".unfinished").write_text(HEADER + "A,libre,2026-03-03T09:00:00Z\n")
    assert hourly(spark, polls, store) == [(march_timestamp(3), 1, 2, 1, 1)]


def test_sample_feed_as_csv_downloads_matches_reference_sql(
    spark, small_data, tmp_path, store
):
    reports_df, points_df = map(
        Feeds(spark, small_data).read, ("national_status", "stored_points")
    )
    reports_df.repartition(7).write.options(**CSV_OPTIONS).csv(
        str(tmp_path / "national_status.csv")
    )
    points_df.write.parquet(str(tmp_path / "stored_points.parquet"))
    counts_df = streams.stream_hourly_availability(
        spark, str(tmp_path), store.folder.root
    )
    assert_matches_sql(counts_df, streams_sql.HOURLY_AVAILABILITY, small_data)


def test_new_downloads_are_ingested_incrementally(
    spark, polls, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(intake, "DOWNLOADS_PER_BATCH", 4)
    for i in range(10):
        write_atomically(polls / f"{i}.csv", HEADER + "A,libre,\n" * 100)
    backlog_query = land_downloads(str(polls), "national_status", store, "polls")
    backlog_query.awaitTermination()
    assert [batch.numInputRows for batch in backlog_query.recentProgress] == [4, 4, 2]

    write_atomically(polls / "new.csv", HEADER + "B,libre,\n")
    with work_done(spark, tmp_path) as metrics:
        land_downloads(str(polls), "national_status", store, "polls").awaitTermination()
    assert (
        metrics.rows_scanned == 2
        and spark.read.parquet(store.folder.path("landing/polls")).count() == 1001
    )


def test_download_ingested_twice_is_deduplicated(spark, polls, store, monkeypatch):
    write_atomically(polls / "1.csv", HEADER + "A,libre,2026-03-03T00:10:00Z\n")
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "written", lambda _: None, raising=False)
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path, **kwargs: (
            original_write(writer, path, **kwargs),
            writer.written(),
        ),
    )
    fail_on_nth_call(monkeypatch, DataFrameWriter, "written", 1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        hourly(spark, polls, store)
    assert hourly(spark, polls, store) == [(march_timestamp(3), 1, 1, 1, 0)]
    assert spark.read.parquet(store.folder.path("landing/*")).count() == 2


def test_registry_downloads_preserve_quoted_newlines(spark, polls, store):
    registry_csv = 'adresse_station,id_pdc_itinerance\n"Niveau -1\n75003,D\n",C\n'
    write_atomically(polls.parent / "national_registry.csv" / "1.csv", registry_csv)
    merged_df = streams.stream_upsert_points(
        spark, str(polls.parent), store.folder.root
    )
    assert collect_sorted_tuples(merged_df, "point_id", "inserted", "district") == [
        ("A", False, 1),
        ("B", False, 1),
        ("C", True, 3),
    ]


def test_long_running_stream_processes_new_downloads_and_stops_on_ingestion_failure(
    spark, polls, store
):
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            hourly, spark, polls, store, every="200 milliseconds"
        )
        try:
            write_atomically(
                polls / "1.csv", HEADER + "A,occupe,2026-03-03T00:10:00Z\n"
            )
            deadline = time.monotonic() + 120
            while not (
                counts := collect_sorted_tuples(
                    store.load("hourly_counts", optional=True)
                )
            ):
                assert not stream_future.done() and time.monotonic() < deadline
                time.sleep(0.5)
            assert counts == [(march_timestamp(3), 1, 1, 0, 1)]

            write_atomically(polls / "2.csv", '"' + "no header\n" * 200_000)
            with pytest.raises(StreamingQueryException, match="CSV header"):
                stream_future.result(120)
            assert spark.streams.active == []
        finally:
            for query in spark.streams.active:
                query.stop()
    write_atomically(polls / "2.csv", HEADER + "B,libre,2026-03-03T00:20:00Z\n")
    assert hourly(spark, polls, store) == [(march_timestamp(3), 1, 2, 1, 1)]


def test_long_running_stream_rejects_single_file_source(spark, polls, store):
    write_atomically(polls.parent / "municipal_status.csv", "id_pdc\n")
    with pytest.raises(MissingInput, match="must be a folder"):
        streams.stream_district_availability(
            spark, str(polls.parent), store.folder.root, every="1 second"
        )
    assert spark.streams.active == []


def test_archiving_shuffles_downloaded_reports_once(
    spark, tmp_path, polls, store, huge_paths
):
    (polls.parent / "municipal_status.csv").mkdir()
    write_atomically(
        polls / "1.csv",
        HEADER + "".join(f"P{i},libre,2026-03-03T00:10:00Z\n" for i in range(2000)),
    )
    with work_done(spark, tmp_path) as metrics:
        archived_df = streams.stream_status_archive(
            spark, str(polls.parent), store.folder.root
        )
    assert archived_df.count() == 2000 and metrics.rows_shuffled < 2100

"""Test sweep-line operators on the status history: shuffle volume and consistent results for hot and regular keys."""

from chargegrid.config import AVAILABLE, OCCUPIED, CandidateGrid
from chargegrid.functions.status import status_rank
from chargegrid.operators.stations import (
    build_expansion_plan,
    compute_station_saturation,
)
from chargegrid.operators.usage import compute_free_point_access
from chargegrid.schemas import LATEST_REPORT, STORED_POINT
from tests.helpers import (
    march_timestamp,
    make_df,
    settings,
    collect_sorted_tuples,
    work_done,
)

ORIGIN = {"latitude": CandidateGrid().latitude, "longitude": CandidateGrid().longitude}
POINTS, REPORTS = 20, 20_000


def make_origin_node_df(spark):
    return spark.createDataFrame([(0, 0, 5)], "row_no int, col_no int, district int")


def make_station_points_df(spark, point_ids):
    return make_df(
        spark,
        STORED_POINT,
        (
            {"point_id": point_id, "station_id": "S", "district": 5, **ORIGIN}
            for point_id in point_ids
        ),
    )


def make_reports_df(spark, events):
    """Build a reports DataFrame from ``(point_key, status, minute)`` tuples within a single hour."""
    rows = (
        (point_key, status, None if minute is None else march_timestamp(2, 0, minute))
        for point_key, status, minute in events
    )
    return make_df(
        spark,
        LATEST_REPORT,
        (dict(zip(("point_key", "status", "snapshot_at"), row)) for row in rows),
    )


def make_polled_station_data(spark):
    """Return points and their five-minute reports, alternating between available and occupied every ten reports."""
    reports_df = spark.range(REPORTS).selectExpr(
        f"string(id % {POINTS}) AS point_key",
        f"IF(id DIV {10 * POINTS} % 2 = 0, '{AVAILABLE}', '{OCCUPIED}') AS status",
        f"timestamp_seconds(id DIV {POINTS} * 300) AS snapshot_at",
    )
    return make_station_points_df(spark, map(str, range(POINTS))), reports_df


def make_dirty_station_data(spark):
    """Return synthetic points and reports with duplicate and null IDs, missing values and same-timestamp conflicts."""
    events = [
        ("A", AVAILABLE, 0),
        ("A", "Arrêt", 0),
        ("A", AVAILABLE, 10),
        ("A", OCCUPIED, 10),
        ("A", "", 30),
    ]
    events += [
        ("A", OCCUPIED, 40),
        ("A", "Réservé", 40),
        ("A", OCCUPIED, 45),
        ("A", None, 55),
        ("A", AVAILABLE, None),
    ]
    events += [("B", AVAILABLE, 20), ("B", "Inconnu", 25), ("B", "Inconnu", 50)]
    events += [
        (point_key, AVAILABLE, minute)
        for point_key in (None, "unlisted")
        for minute in (0, 59)
    ]
    return make_station_points_df(
        spark, ["A", "A", "B", "silent", None]
    ), make_reports_df(spark, events + events[:10])


def test_status_rank_preserves_sort_order_and_distinguishes_available_and_occupied(
    spark,
):
    statuses = [
        "",
        "Disponibl",
        AVAILABLE,
        f"{AVAILABLE} ",
        "Occupe",
        OCCUPIED,
        "Réservé",
        "disponible",
        "Écarté",
    ]
    statuses_df = spark.createDataFrame(
        [(status,) for status in [None, *statuses]], "status string"
    )
    ranks = collect_sorted_tuples(statuses_df.withColumn("rank", status_rank()))
    assert ranks == [(None, None), *zip(statuses, [0, 0, 1, 2, 2, 3, 4, 4, 4])]


def test_free_point_access_shuffles_each_report_once(spark, tmp_path):
    with work_done(spark, tmp_path) as metrics:
        actual = collect_sorted_tuples(
            compute_free_point_access(
                *make_polled_station_data(spark), make_origin_node_df(spark)
            )
        )
    assert [row[:7] for row in actual] == [
        (0, 0, 5, POINTS, 299_700.0, 150_000.0, 3000.0)
    ]
    assert metrics.rows_shuffled < 1.25 * REPORTS


def test_free_point_access_handles_dirty_data(spark, any_size):
    actual = collect_sorted_tuples(
        compute_free_point_access(
            *make_dirty_station_data(spark), make_origin_node_df(spark)
        )
    )
    assert actual == [(0, 0, 5, 5, 3000.0, 900.0, 1500.0, 30.0)]


def test_hot_key_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chargegrid.operators.scaling.ROWS_PER_KEY", 1000)
    reports_df = spark.range(REPORTS).selectExpr(
        "IF(id % 100 = 0, 'quiet', 'talkative') AS point_key",
        f"IF(id % 2 = 0, '{OCCUPIED}', '{AVAILABLE}') AS status",
        "timestamp_seconds(id) AS snapshot_at",
    )
    large_input_conf = {
        "adaptive.coalescePartitions.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_input_conf), work_done(spark, tmp_path) as metrics:
        actual = collect_sorted_tuples(
            compute_free_point_access(
                make_station_points_df(spark, ["quiet", "talkative"]),
                reports_df,
                make_origin_node_df(spark),
            )
        )
    assert [row[:7] for row in actual] == [(0, 0, 5, 2, 19_999.0, 10_198.0, 1.0)]
    assert metrics.most_rows_fetched < REPORTS / 2


def test_expansion_plan_shuffles_each_report_once(spark, tmp_path):
    projection_df = spark.createDataFrame([(5, 3)], "district int, deficit bigint")
    with work_done(spark, tmp_path) as metrics:
        plan = collect_sorted_tuples(
            build_expansion_plan(*make_polled_station_data(spark), projection_df)
        )
    assert plan == [(5, "S", POINTS, 149_700.0, 3, 3, POINTS + 3)]
    assert metrics.rows_shuffled < 1.25 * REPORTS


def test_station_saturation_handles_dirty_data(spark, any_size):
    assert collect_sorted_tuples(
        compute_station_saturation(*make_dirty_station_data(spark))
    ) == [("S", 5, 3, 3000.0, 1200.0, 3, 600.0)]

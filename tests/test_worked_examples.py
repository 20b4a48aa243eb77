"""Tests with hand-computed expected results, covering ties, nulls and boundary values. All data is synthetic."""

from datetime import date, timedelta
from functools import partial

import pytest

from chargegrid.config import AVAILABLE, MAIN_MODEL, OCCUPIED, POWER_BANDS
from chargegrid.operators import siting
from chargegrid.operators.clusters import compare_zones
from chargegrid.operators.runs import get_promotions
from chargegrid.operators.stations import compute_closure_impact
from chargegrid.operators.usage import compute_free_point_access
from chargegrid.plans import audit, clustering, demand, history, network
from chargegrid.schemas import FEEDS, MODEL_RUN, LATEST_REPORT, STORED_POINT
from tests.brute_force import moved
from tests.helpers import (
    assert_same_rows,
    march_timestamp,
    make_df,
    collect_sorted_tuples,
    write_feeds,
)

CITY = (48.815, 2.22)
TICK = timedelta(microseconds=1)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes the given feeds, runs a query on them and collects the result as sorted tuples."""
    return lambda query, **feeds: collect_sorted_tuples(
        query(spark, write_feeds(tmp_path, **feeds))
    )


def make_registry_row(key, postcode="75001", power=None, place=None):
    columns = (
        "id_pdc_itinerance",
        "id_pdc_local",
        "adresse_station",
        "puissance_nominale",
        "coordonneesxy",
    )
    return dict(zip(columns, (key, key, postcode, power, place)))


def reports(feed, *rows):
    """Build a status feed from (id, status, report time, poll time) tuples."""
    return {feed: [dict(zip(FEEDS[feed].names, row)) for row in rows]}


def make_point_row(key, district=1, **fields):
    return {"point_id": key, "district": district, **fields}


def make_fleet_row(district, ev_count, period=date(2025, 12, 31)):
    return {
        "codgeo": f"751{district:02d}",
        "date_arrete": period,
        "nb_vp_rechargeables_el": ev_count,
    }


def location_east_of_centre(distance_m):
    return dict(zip(("latitude", "longitude"), moved(CITY, east_m=distance_m)))


def test_ingest_audit_reconciles_registry_row_counts(ask):
    assert ask(
        audit.ingest_audit,
        municipal_registry=[make_registry_row("A", place="48, 2")] * 2
        + [
            make_registry_row(None),
            make_registry_row(None),
            make_registry_row("B", "75021"),
        ],
        national_registry=[
            make_registry_row("A"),
            make_registry_row("B", "75020", place="[2, 48]"),
            make_registry_row(None),
            make_registry_row("C", None),
        ],
        **reports("municipal_status", ("A", AVAILABLE, march_timestamp(2))),
    ) == [("belib", 5, 1, 2, 0, 2, 1, 1), ("gireve", 4, 1, 0, 2, 1, 1, 0)]


def test_source_conflicts_ignore_null_and_unknown_values(ask):
    municipal_rows = [
        make_registry_row("A", power=7.0, place="90, 0"),
        make_registry_row("B", power=7.0, place="48, 2"),
        make_registry_row("C"),
    ]
    national_rows = [
        make_registry_row("A", "75002", 7.0, "[0, 89.999]"),
        make_registry_row("A", power=22.0, place="[0, 90.001]"),
    ]
    assert ask(
        audit.source_conflicts,
        municipal_registry=municipal_rows,
        national_registry=[
            *national_rows,
            make_registry_row("B"),
            make_registry_row("B"),
            make_registry_row("D"),
        ],
        **reports(
            "municipal_status",
            ("A", AVAILABLE, march_timestamp(2)),
            ("B", AVAILABLE, march_timestamp(2)),
        ),
        **reports(
            "national_status",
            ("A", "libre", march_timestamp(2)),
            ("A", "occupe", march_timestamp(2)),
            ("B", "inconnu", march_timestamp(2)),
        ),
    ) == [("A", 2, True, True, True, 111.0), ("B", 2, False, False, False, None)]


def test_inventory_changes_count_added_removed_and_moved_points(ask):
    assert ask(
        audit.inventory_changes,
        stored_points=[
            make_point_row("stays"),
            make_point_row("goes", 2),
            make_point_row("moves", 2),
            make_point_row("found", None),
        ],
        national_registry=[
            make_registry_row(key) for key in ("stays", "moves", "found", "new", None)
        ],
        vehicle_fleet=[make_fleet_row(1, 1), make_fleet_row(2, 5)],
    ) == [(1, 1, 4, 1, 0, 2, 0, 1.0, 0.2), (2, 2, 0, 0, 1, 0, 1, 2.5, None)]


def test_feed_coverage_marks_point_stale_after_24_hours(ask):
    report_times = {
        "edge": march_timestamp(2),
        "over": march_timestamp(2) - TICK,
        "untimed": None,
        "stranger": march_timestamp(3),
        None: march_timestamp(3),
    }
    assert ask(
        audit.status_feed_coverage,
        national_registry=[
            make_registry_row(key)
            for key in ("edge", "edge", "over", "untimed", "mute")
        ],
        **reports(
            "national_status",
            *[
                (key, "libre", reported_at, march_timestamp(3))
                for key, reported_at in report_times.items()
            ]
            * 2,
        ),
    ) == [
        ("national", "edge", 2, 2, march_timestamp(2), "live"),
        ("national", "mute", 1, 0, None, "silent"),
        ("national", "over", 1, 2, march_timestamp(2) - TICK, "stale"),
        ("national", "stranger", 0, 2, march_timestamp(3), "unlisted"),
        ("national", "untimed", 1, 2, None, "stale"),
    ]


def test_feed_latency_marks_report_late_after_15_minutes(ask):
    report_times = [
        None,
        march_timestamp(3) + TICK,
        march_timestamp(3),
        march_timestamp(3),
        march_timestamp(2, 23, 45),
        march_timestamp(2, 23, 45) - TICK,
        march_timestamp(2),
        march_timestamp(1, 23, 59, 59),
    ]
    status_rows = [
        ("A", None, reported_at, march_timestamp(3)) for reported_at in report_times
    ] + [("A", None, None, march_timestamp(3) - TICK)]
    assert ask(
        audit.status_feed_latency, **reports("municipal_status", *status_rows)
    ) == [
        ("municipal", date(2026, 3, 2), 1, 1, 0, 0, 0, 0, None),
        ("municipal", date(2026, 3, 3), 8, 1, 1, 3, 3, 1, 86_401.0),
    ]


@pytest.mark.parametrize(
    "pages, verdict",
    [
        pytest.param(
            [(1, 3, "ab"), (2, 3, "c"), (2, 3, "c"), (3, 3, ""), (2, None, None)],
            "complete",
            id="repeat",
        ),
        pytest.param([(2, 3, "c")], "short", id="first page lost"),
        pytest.param(
            [(1, 2, ""), (1, 2, "ab")], "complete", id="empty, then fetched in full"
        ),
        pytest.param(
            [(1, 3, "ab"), (2, 4, "c")],
            "short",
            id="two requests that each lost a page",
        ),
        pytest.param([(1, 4, "ab"), (3, 4, "cd")], "short", id="a page number missing"),
        pytest.param([(1, 1, "ab")], "surplus", id="more than announced"),
        pytest.param(
            [(1, 1, "a"), (1, 1, "b"), (1, 0, "")],
            "complete",
            id="one-page requests of one size",
        ),
        pytest.param(
            [(1, 2, "a"), (1, 2, "b"), (2, 2, "c"), (2, 2, "d")],
            "unclear",
            id="longer requests of one size",
        ),
        pytest.param([(1, None, None)], "unclear", id="nothing announced"),
    ],
)
def test_page_audit_classifies_pagination_completeness(ask, pages, verdict):
    rows = [
        {
            "page_no": page_no,
            "total": total,
            "results": (
                None
                if iris_codes is None
                else [{"code_iris": code} for code in iris_codes]
            ),
        }
        for page_no, total, iris_codes in pages
    ]
    assert [row[-1] for row in ask(audit.energy_page_audit, energy_pages=rows)] == [
        verdict
    ]


def test_request_audit_resumes_at_first_missing_or_duplicated_page(ask):
    requests = [
        [(1, 3, "ab"), (2, None, None), (2, 3, "c"), (2, 3, "c"), (3, 3, "")],
        [(1, 6, "ab"), (2, 7, "ab"), (3, 7, "ef")],
        [(1, 1, "ab")],
        [(1, None, None)],
    ]
    rows = [
        {
            "request_id": request_id,
            "page_no": page_no,
            "total": total,
            "results": iris_codes and [{"code_iris": code} for code in iris_codes],
        }
        for request_id, pages in enumerate(requests)
        for page_no, total, iris_codes in (
            (*page, None if codes is None else list(codes)) for *page, codes in pages
        )
    ]
    assert ask(
        partial(audit.energy_request_audit, page_size=2), energy_request_pages=rows
    ) == [
        (0, 5, 1, 3, False, 3, 1, 0, None, "complete"),
        (1, 3, 0, 7, True, 4, 2, 2, 2, "short"),
        (2, 1, 0, 1, False, 2, 0, 0, None, "surplus"),
        (3, 1, 1, None, False, 0, 0, 0, 1, "unclear"),
    ]


def test_availability_history_uses_reports_polled_as_of_each_run(ask):
    assert ask(
        history.availability_history,
        stored_points=[
            make_point_row("A"),
            make_point_row("B"),
            make_point_row("C", status=AVAILABLE),
            make_point_row("D", None),
        ],
        **reports(
            "municipal_status",
            ("*A", AVAILABLE, march_timestamp(2, 4), march_timestamp(2, 5)),
            ("B", AVAILABLE, None, march_timestamp(2, 5) + TICK),
        ),
        **reports(
            "national_status",
            ("A", "occupe", march_timestamp(2, 4), march_timestamp(2, 14)),
            ("B", "occupe", march_timestamp(2), march_timestamp(2, 15)),
        ),
    ) == [
        (march_timestamp(2, 5), 1, 3, 1, 1, 0, 100.0),
        (march_timestamp(2, 14), 1, 3, 2, 1, 1, 50.0),
    ]


def test_utilisation_is_time_weighted(ask):
    status_hours = [
        ("libre", 0),
        ("libre", 1),
        (None, 2),
        ("libre", 15),
        ("occupe", 15),
        ("inconnu", 16),
        ("libre", 23),
    ]
    status_rows = [
        ("A", status, march_timestamp(2, hour)) for status, hour in status_hours
    ]
    assert ask(
        history.district_utilisation,
        stored_points=[
            make_point_row("A"),
            make_point_row("silent"),
            make_point_row("once", 2),
        ],
        vehicle_fleet=[make_fleet_row(1, 9)],
        **reports(
            "national_status", *status_rows, ("once", "occupe", march_timestamp(2))
        ),
    ) == [(1, 1, 15.0, 1.0, 6.2, 4.5), (2, 1, 0.0, 0.0, None, None)]


def test_pressure_history_counts_points_from_commissioning_date(ask):
    q1_end = date(2025, 3, 31)
    q2_end = date(2025, 6, 30)
    commissioning_dates = [
        "2025-04-01",
        "2025-04-01",
        "2025-06-30T23:00",
        "2025-06-30",
        "2025-07-01",
        "2025-02-30",
        None,
    ]
    assert ask(
        demand.pressure_history,
        stored_points=[
            make_point_row(f"P{i}", commissioned=day)
            for i, day in enumerate(commissioning_dates)
        ],
        vehicle_fleet=[
            make_fleet_row(1, None, q1_end),
            make_fleet_row(1, 2, q2_end),
            make_fleet_row(1, 3, q2_end),
            make_fleet_row(1, 9, None),
        ],
    ) == [(q1_end, 1, 0, 0, 2, None), (q2_end, 1, 5, 4, 2, 1.2)]


def test_growth_fit_uses_only_positive_ev_counts(ask):
    # Four calendar years are exactly four years of 365.25 days.
    start_date = date(2021, 12, 31)
    end_date = date(2025, 12, 31)
    fleet_rows = [
        make_fleet_row(1, 10, start_date),
        *[make_fleet_row(1, 80, end_date)] * 2,
        make_fleet_row(1, 0, date(2023, 12, 31)),
    ]
    fleet_rows += [
        make_fleet_row(2, 7, start_date),
        make_fleet_row(2, 7, end_date),
        make_fleet_row(3, None, start_date),
        make_fleet_row(3, 5, end_date),
    ]
    fleet_rows += [
        make_fleet_row(4, 10_000, start_date),
        make_fleet_row(4, 28_562, end_date),
    ]
    expected = [
        (1, 2, 2.0, 1280.0, "haut"),
        (2, 2, 1.0, 7.0, "bas"),
        (3, 1, None, None, None),
    ]
    central_boundary_row = (4, 2, 2.8562**0.25, 28_562 * 2.8562**0.75, "central")
    assert_same_rows(
        ask(demand.fleet_growth_fit, vehicle_fleet=fleet_rows),
        [*expected, central_boundary_row],
    )


def test_energy_per_resident_rounds_half_away_from_zero(ask):
    results = [
        {"code_iris": code, "conso_totale_mwh": 500.0, "nb_sites": 1}
        for code in ("75101A", "75120B", "75121C")
    ]
    assert ask(
        demand.energy_context,
        energy_pages=[
            {"code_departement": "75", "annee": 2022, "results": [*results, None]}
        ],
        district_population=[
            {"codgeo": "75101", "pop_total": 4000},
            {"codgeo": "75120", "pop_total": 0},
        ],
        stored_points=[make_point_row("A"), make_point_row("B")],
        vehicle_fleet=[make_fleet_row(1, 5)],
    ) == [
        (None, "75121C", None, 500.0, 1, None, None, None, None, None, None, None),
        (1, "75101A", None, 500.0, 1, 4000, None, 0.13, 0.3, 2, 5, 2.5),
        (20, "75120B", None, 500.0, 1, 0, None, None, None, None, None, None),
    ]


def test_cluster_includes_only_points_connected_within_radius(ask):
    points = [
        make_point_row(
            "b",
            2,
            station_id="S",
            status="libre",
            power_kw=7.0,
            **location_east_of_centre(0),
        ),
        make_point_row(
            "B",
            1,
            station_id="S",
            status=AVAILABLE,
            power_kw=float("nan"),
            **location_east_of_centre(0),
        ),
        make_point_row(
            "c", None, status=OCCUPIED, power_kw=22.0, **location_east_of_centre(299.9)
        ),
        make_point_row("A", 2, **location_east_of_centre(600)),
        make_point_row("nowhere"),
    ]
    expected_profile = (
        "B",
        3,
        1,
        2,
        29.0,
        CITY[0],
        CITY[0],
        CITY[1],
        location_east_of_centre(299.9)["longitude"],
        1,
    )
    assert ask(clustering.cluster_profiles, stored_points=points) == [expected_profile]


@pytest.fixture
def gaps(spark):
    rows = [
        (0, 1, 1, 400.0),
        (0, 0, 1, 400.0),
        (1, 0, 2, 325.0),
        (2, 0, 3, 320.0),
        (3, 0, 4, 400.0),
    ]
    return spark.createDataFrame(
        rows, "row_no int, col_no int, district int, distance_m double"
    )


@pytest.fixture
def pressure(spark):
    rows = [
        (1, 5.0, 5, 1, False),
        (2, 20.0, 20, 1, False),
        (3, None, 1, 0, True),
        (9, 99.0, 99, 1, False),
    ]
    return spark.createDataFrame(
        rows, "district int, pressure double, evs long, points long, unserved boolean"
    )


def test_site_scores_are_normalised_over_gaps_only(gaps, pressure):
    assert collect_sorted_tuples(
        siting.score_sites(gaps, pressure),
        "district",
        "coverage_score",
        "pressure_score",
        "priority",
    ) == [
        *[(1, 1.0, 0.25, 0.325)] * 2,
        (2, 0.812, 1.0, 0.981),
        (3, 0.8, 1.0, 0.98),
        (4, 1.0, None, None),
    ]


def test_demand_weight_shifts_ranking_from_distance_to_demand(gaps, pressure):
    ranked_df = siting.sweep_demand_weights(
        siting.score_sites(gaps, pressure), weights_pct=[0, 100], count=3
    )
    assert collect_sorted_tuples(
        ranked_df, "weight_pct", "rank", "row_no", "col_no", "priority"
    ) == [
        *[(0, 1, 0, 0, 1.0), (0, 2, 0, 1, 1.0), (0, 3, 1, 0, 0.812)],
        *[(100, 1, 1, 0, 1.0), (100, 2, 2, 0, 1.0), (100, 3, 0, 0, 0.25)],
    ]


def test_larger_radius_drops_gaps_and_rescales_remaining_scores(spark, gaps, pressure):
    runs = [(1, float("nan"), 0.1), (2, 100.0, 0.1), (3, 324.6, 0.2)]
    rows = (
        dict(zip(("version", "eps_m", "silhouette"), run), model=MAIN_MODEL.name)
        for run in runs
    )
    changes_df = siting.compare_gaps_by_promotion(
        gaps, pressure, get_promotions(make_df(spark, MODEL_RUN, rows), MAIN_MODEL)
    )
    assert set(
        collect_sorted_tuples(changes_df, "model_version", "in_production", "radius_m")
    ) == {(1, False, 300.0), (3, True, 325.0)}
    assert collect_sorted_tuples(
        changes_df.filter("in_production"),
        "row_no",
        "priority",
        "rank",
        "previous_rank",
    ) == [
        *[(0, 1.0, 1, 3), (0, 1.0, 2, 4)],
        *[(1, None, None, 1), (2, None, None, 2), (3, None, 3, 5)],
    ]


def test_compare_zones_classifies_each_change_type(spark):
    # Each string is one point's zone before and after; "-" means the point is absent from that snapshot.
    zone_transitions = [
        "ka",
        "mb",
        "nb",
        "nb",
        "sc",
        "sd",
        "re",
        "rf",
        "qf",
        "v-",
        "-g",
    ]

    def make_snapshot_df(snapshot_index):
        rows = [
            (f"P{i}", *CITY, transition[snapshot_index])
            for i, transition in enumerate(zone_transitions)
            if transition[snapshot_index] != "-"
        ]
        relocated_row = (
            "far",
            *moved(CITY, east_m=301 * snapshot_index),
            "wh"[snapshot_index],
        )
        return spark.createDataFrame(
            [*rows, relocated_row], ["point_id", "latitude", "longitude", "zone"]
        )

    changes_df = compare_zones(make_snapshot_df(0), make_snapshot_df(1), 300)
    assert collect_sorted_tuples(
        changes_df.selectExpr("change", "concat_ws('', first_point_id, main_partner)")
    ) == [
        *(("appeared", zones) for zones in ("g", "h")),
        *(("kept", zones) for zones in ("ak", "ka")),
        *(("merged", zones) for zones in ("bn", "mb", "nb")),
        *(("regrouped", zones) for zones in ("er", "fq", "qf", "re")),
        *(("split", zones) for zones in ("cs", "ds", "sc")),
        *(("vanished", zones) for zones in ("v", "w")),
    ]


def test_closure_impact_falls_back_to_nearest_point_outside_closed_station(
    spark, any_size
):
    station_points = [
        make_point_row(
            f"S{i}", station_id="S", **location_east_of_centre(300.4 + 5 * i)
        )
        for i in range(60)
    ]
    other_points = [
        make_point_row("T", station_id="T", **location_east_of_centre(-9000)),
        make_point_row("lone", **location_east_of_centre(500.4)),
        make_point_row("U", None, **location_east_of_centre(0)),
    ]
    nodes_df = spark.createDataFrame(
        [(0, 0, *CITY)], "row_no int, col_no int, latitude double, longitude double"
    )
    impact_df = compute_closure_impact(
        make_df(spark, STORED_POINT, station_points + other_points), nodes_df
    )
    assert collect_sorted_tuples(impact_df) == [
        ("S", 60, 1, 1, 500.0),
        ("T", 1, 0, 0, None),
    ]


def test_expansion_plan_allocates_deficit_by_largest_remainder(ask, any_size):
    occupied_minutes = {"A": 10, "B": 10, "C": 20, "D": 0}
    points = [make_point_row(key, station_id=key) for key in occupied_minutes] + [
        make_point_row("C2", 2, station_id="C")
    ]
    points += [
        make_point_row("C3", None, station_id="C"),
        make_point_row("E", 3, station_id="E"),
    ]
    status_rows = [
        (key, OCCUPIED, march_timestamp(2), march_timestamp(3))
        for key in occupied_minutes
    ]
    status_rows += [
        (key, AVAILABLE, march_timestamp(2, 0, minutes), march_timestamp(3))
        for key, minutes in occupied_minutes.items()
    ]
    # With 20% fleet growth, the districts need 10, 3 and 0 points, and currently have 4, 1 and 1.
    feeds = {
        "vehicle_fleet": [
            make_fleet_row(1, 85),
            make_fleet_row(2, 26),
            make_fleet_row(3, 1),
        ],
        **reports("municipal_status", *status_rows),
    }
    assert ask(
        partial(history.station_expansion_plan, scenario="bas", horizon=1),
        stored_points=points,
        **feeds,
    ) == [
        (1, "A", 1, 600.0, 6, 2, 3),
        (1, "B", 1, 600.0, 6, 1, 2),
        (1, "C", 3, 1200.0, 6, 3, 6),
        (1, "D", 1, 0.0, 6, 0, 1),
        (2, None, 0, 0.0, 2, 2, 2),
        (3, "E", 1, 0.0, 0, 0, 1),
    ]


def test_peak_load_carries_over_midnight_and_does_not_sum_back_to_back_sessions(ask):
    points = [
        make_point_row("A", power_kw=100.0),
        make_point_row("B", power_kw=100.0),
        make_point_row("C", power_kw=1000.0),
    ]
    status_rows = [
        ("A", OCCUPIED, march_timestamp(2, 23), march_timestamp(2)),
        ("A", AVAILABLE, march_timestamp(3, 1), march_timestamp(3)),
        ("A", OCCUPIED, march_timestamp(4, 9), march_timestamp(4)),
    ]
    status_rows += [
        (key, status, march_timestamp(3, hour), march_timestamp(3))
        for key in "BC"
        for status, hour in ((OCCUPIED, 1), ("other", 5))
    ]
    assert ask(
        history.district_peak_load,
        stored_points=points,
        **reports("municipal_status", *status_rows),
    ) == [
        (1, date(2026, 3, 2), 100_000, march_timestamp(2, 23), 1, 0.1),
        (1, date(2026, 3, 3), 100_000, march_timestamp(3), 1, 0.5),
        (1, date(2026, 3, 4), 0, march_timestamp(4), 0, 0.0),
    ]


def test_adjacent_wait_intervals_merge_and_end_at_unobserved_time(spark, any_size):
    north_offsets_m = {"A": 0, "B": 300.4, "silent": 0, "far": 300.6}
    points = (
        make_point_row(key, latitude=moved(CITY, north_m)[0], longitude=CITY[1])
        for key, north_m in north_offsets_m.items()
    )
    status_events = [
        ("A", AVAILABLE, 0),
        ("A", OCCUPIED, 10),
        ("A", AVAILABLE, 20),
        ("far", AVAILABLE, 0),
        ("far", "x", 59),
    ]
    status_events += [
        ("B", "other", 20),
        ("B", AVAILABLE, 35),
        ("B", OCCUPIED, 40),
        ("B", OCCUPIED, 50),
    ]
    status_rows = (
        {
            "point_key": key,
            "status": status,
            "snapshot_at": march_timestamp(2, 0, 0, second),
        }
        for key, status, second in status_events
    )
    nodes_df = spark.createDataFrame(
        [(0, 0, 5), (9, 9, 5)], "row_no int, col_no int, district int"
    )
    access_df = compute_free_point_access(
        make_df(spark, STORED_POINT, points),
        make_df(spark, LATEST_REPORT, status_rows),
        nodes_df,
    )
    assert collect_sorted_tuples(access_df) == [(0, 0, 5, 3, 50.0, 15.0, 25.0, 30.0)]


def test_power_map_and_power_mix_apply_map_filters(ask):
    power_by_point = {
        "edge": 7.0,
        "fast": 50.0,
        "weak": 6.9,
        "strong": 50.1,
        "unknown": None,
    }
    points = [
        make_point_row(key, power_kw=power, status="libre", station_id="S")
        for key, power in power_by_point.items()
    ]
    points += [
        make_point_row("busy", power_kw=22.0, status=OCCUPIED),
        make_point_row("away", 2, power_kw=22.0, status=AVAILABLE),
    ]
    filters = {"districts": [1], "statuses": [AVAILABLE], "power_kw": (7, 50)}
    (_, slow), (_, normal), (_, fast) = POWER_BANDS
    assert ask(partial(network.power_map, **filters), stored_points=points) == [
        ("edge", "S", None, None, 1, AVAILABLE, 7.0, slow),
        ("fast", "S", None, None, 1, AVAILABLE, 50.0, fast),
    ]
    power_mix = ask(
        partial(network.power_mix_by_district, **filters),
        stored_points=points,
        vehicle_fleet=[make_fleet_row(1, 30)],
    )
    assert set(power_mix) == {
        (1, slow, 1, 1, 1, 7.0, 50.0, 30.0),
        (1, normal, 0, 0, 0, 0.0, 0.0, None),
        (1, fast, 1, 1, 1, 50.0, 50.0, 30.0),
    }

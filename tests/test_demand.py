"""Test demand projections against known figures for a city of twenty districts."""

from datetime import date

import pytest

from chargegrid.config import ProjectionConfig
from chargegrid.operators import demand
from chargegrid.schemas import TABLES
from tests.helpers import make_df, collect_sorted_tuples

# District number -> (EV count, charge point count).
CITY_DISTRICT_COUNTS = {
    1: (2206, 200),
    2: (2192, 212),
    3: (870, 66),
    4: (755, 342),
    5: (1282, 179),
    6: (1419, 93),
    7: (13644, 207),
    8: (15338, 2223),
    9: (6617, 438),
    10: (1623, 540),
    11: (4133, 141),
    12: (4078, 463),
    13: (5317, 253),
    14: (2912, 423),
    15: (9122, 343),
    16: (10520, 893),
    17: (9349, 756),
    18: (1682, 230),
    19: (2179, 258),
    20: (1692, 152),
}


def run_projection(spark, district_counts, config=ProjectionConfig()):
    rows = (
        {"district": district, "evs": evs, "points": points}
        for district, (evs, points) in district_counts.items()
    )
    return demand.project_deficit(make_df(spark, TABLES["pressure"], rows), config)


@pytest.fixture(scope="module")
def projections(spark):
    return run_projection(spark, CITY_DISTRICT_COUNTS)


def test_total_deficits(projections):
    assert collect_sorted_tuples(
        demand.pivot_scenarios(demand.scenario_totals(projections))
    ) == [
        (1, 4320, 5789, 7590),
        (2, 6095, 10994, 16667),
        (3, 8800, 18406, 31313),
        (4, 12067, 28868, 55101),
        (5, 15990, 43709, 93218),
    ]


def test_per_district_projections(projections):
    rows = collect_sorted_tuples(projections.drop("evs", "points"))
    assert len(rows) == 300
    assert {
        (7, "bas", 1, 16372, 1637, 1430, 79.1, 3575.0),
        (4, "bas", 1, 906, 342, 0, 2.6, 0.0),
        (5, "central", 1, 1794, 179, 0, 10.0, 0.0),
        (7, "haut", 5, 143067, 14306, 14099, 691.1, 35247.5),
    } <= set(rows)


def test_stress_summary_at_three_year_horizon(projections):
    summary_df = demand.summarise_stress(projections).filter("horizon = 3")
    expected = [("bas", 7, 9, 4), ("central", 2, 11, 7), ("haut", 2, 5, 13)]
    assert (
        collect_sorted_tuples(summary_df, "scenario", "green", "amber", "red")
        == expected
    )


def test_ranks_top_priority_districts(projections):
    top_df = demand.top_priority_districts(demand.filter_projection(projections))
    assert collect_sorted_tuples(top_df, "rank", "district") == list(
        enumerate([7, 11, 15, 13, 6], start=1)
    )


def test_truncates_floating_point_growth_and_uses_sentinel_for_zero_points(spark):
    projection_df = demand.filter_projection(
        run_projection(spark, {1: (100, 0)}), "central", 2
    )
    assert collect_sorted_tuples(
        projection_df, "projected_evs", "projected_pressure"
    ) == [(195, 999.0)]


def test_custom_projection_config(spark):
    config = ProjectionConfig(
        growth_rates=(("double", 1),),
        horizons=(7,),
        target_pressure=20,
        mwh_per_point=4,
    )
    projections_df = run_projection(spark, {1: (10, 4)}, config)
    rows = collect_sorted_tuples(
        projections_df, "scenario", "horizon", "projected_evs", "deficit", "added_mwh"
    )
    assert rows == [("double", 7, 1280, 60, 240.0)]


def test_pressure_excludes_districts_missing_latest_quarter_and_flags_unserved(spark):
    fleet_rows = [
        (1, date(2025, 6, 30), 30),
        (1, date(2025, 3, 31), 20),
        (2, date(2025, 3, 31), 5),
        (3, None, 9),
    ]
    fleet_rows += [(4, date(2025, 6, 30), 7), (5, date(2025, 6, 30), None)]
    fleet_df = make_df(
        spark,
        TABLES["fleet"],
        (dict(zip(("district", "period", "evs"), row)) for row in fleet_rows),
    )
    points_df = make_df(
        spark,
        TABLES["points"],
        ({"point_id": "A", "district": district} for district in (1, 1, 2, None)),
    )
    actual = collect_sorted_tuples(
        demand.compute_district_pressure(points_df, fleet_df),
        "district",
        "pressure",
        "unserved",
    )
    assert actual == [(1, 15.0, False), (4, None, True), (5, None, False)]

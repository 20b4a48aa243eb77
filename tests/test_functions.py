"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from chargegrid.config import Territory
from chargegrid.functions import clock, districts, numeric, parsing, status
from chargegrid.schemas import DOUBLE, INT, STRING, TIMESTAMP, make_schema
from tests.helpers import march_timestamp, make_df, collect_dicts


def assert_maps(spark, column_fn, expected, data_type=STRING):
    """Assert that `column_fn` maps each key of `expected` to its value, and null to null."""
    expected = {None: None, **expected}
    input_df = make_df(
        spark, make_schema(given=data_type), ({"given": value} for value in expected)
    )
    actual = collect_dicts(input_df.withColumn("found", column_fn(col("given"))))
    assert {row["given"]: row["found"] for row in actual} == expected


def test_district_from_address_uses_first_standalone_postcode(spark):
    cases = {
        "1 rue A 75012 Ville": 12,
        "75116": 16,
        "BP 75310": 10,
        "F-75001,": 1,
        "x\n75020\N{NO-BREAK SPACE}y": 20,
        "\N{ELECTRIC PLUG}75003": 3,
        "F75012 puis 75003": 3,
        "CS 75999, 75008 Ville": None,
        **dict.fromkeys(
            [
                "75000",
                "75021",
                "750123",
                "7575012",
                "92100",
                "75012_",
                "é75012",
                "75012é",
                "",
            ]
        ),
        "\N{MATHEMATICAL BOLD CAPITAL A}75012": None,
        "75012\N{MATHEMATICAL BOLD CAPITAL A}": None,
        "7501\N{ARABIC-INDIC DIGIT TWO}": None,
    }
    assert_maps(spark, districts.district_from_address, cases)


def test_district_from_commune_and_block_codes(spark):
    invalid_cases = dict.fromkeys(
        ["75056", "75100", "75121", "751AB", " 75101", "75101\n", "751010101", ""]
    )
    assert_maps(
        spark,
        districts.district_from_code,
        {"75112": 12, "75117": 17, "75120.0": None, **invalid_cases},
    )
    assert_maps(
        spark,
        districts.district_from_loose_code,
        {"75101": 1, "75120.0": 20, **invalid_cases},
    )
    assert_maps(
        spark,
        districts.district_from_block,
        {"751010101": 1, "75120": 20, "750560000": None},
    )


def test_district_functions_support_custom_territory(spark):
    territory = Territory(department="69", commune_prefix="693", districts=9)
    cases = {"69003": 3, "69010": None, "75003": None}
    assert_maps(
        spark,
        lambda address: districts.district_from_address(address, territory),
        cases,
    )
    assert_maps(
        spark,
        lambda district: districts.commune_code(district, territory),
        {3: "69303"},
        INT,
    )


def test_district_labels(spark):
    assert_maps(
        spark,
        districts.district_label,
        {1: "1er arr.", 2: "2e arr.", 11: "11e arr."},
        INT,
    )


def test_numeric_parsers_accept_only_decimal_notation(spark):
    invalid_cases = dict.fromkeys(
        ["7,4", "7d", "7f", "NaN", "Infinity", "0x10", "1 2", "7\n", ".", "e5", ""]
    )
    assert_maps(
        spark,
        parsing.parse_double,
        {" 7.4 ": 7.4, "+.5e1": 5.0, "-3.": -3.0, **invalid_cases},
    )
    long_cases = {
        "12.0": 12,
        "-12.9": -12,
        "1e3": 1000,
        "1e-999999999": 0,
        "9223372036854775807.5": 2**63 - 1,
    }
    assert_maps(
        spark,
        parsing.parse_long,
        {
            **long_cases,
            "9223372036854775808": None,
            "1e999999999": None,
            **invalid_cases,
        },
    )


def test_date_and_instant_parsers_accept_only_iso_format(spark):
    invalid_cases = dict.fromkeys(
        ["2023-02-30", "2024", "2024-1-5", "04/11/2025", "0000-00-00", " 2024-12-31"]
    )
    assert_maps(
        spark,
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29), "2024-12-31T00:00:00": None, **invalid_cases},
    )
    instant_cases = {
        "2026-03-02T10:00:00Z": march_timestamp(2, 10),
        "2026-03-02T10:00:00.25+01:00": march_timestamp(2, 9, microsecond=250_000),
        **dict.fromkeys(
            [
                "2026-03-02T10:00:00",
                "2026-03-02T10:00Z",
                "2026-02-30T10:00:00Z",
                "2026-03-02T25:00:00Z",
            ]
        ),
    }
    assert_maps(spark, parsing.parse_instant, instant_cases)


def test_parse_coordinates_supports_both_axis_orders(spark):
    latitudes = {
        "48.85, 2.35": 48.85,
        "48.85": 48.85,
        "x,2": None,
        "[2.35, 48.85]": None,
    }
    assert_maps(
        spark,
        lambda text: parsing.parse_coordinates(text, longitude_first=False)[0],
        latitudes,
    )
    latitudes = {"[2.35, 48.85]": 48.85, "2.35,48.85": 48.85, "[2.35]": None}
    assert_maps(
        spark,
        lambda text: parsing.parse_coordinates(text, longitude_first=True)[0],
        latitudes,
    )


def test_half_even_and_half_up_rounding(spark):
    assert_maps(
        spark,
        lambda value: numeric.round_half_even(value, 2),
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01},
        DOUBLE,
    )
    assert_maps(
        spark,
        lambda value: numeric.round_half_up(value, 2),
        {0.125: 0.13, -0.125: -0.13, 0.124: 0.12},
        DOUBLE,
    )


def test_status_normalization_requires_exact_match(spark):
    normalized = {
        "libre": "Disponible",
        "occupe": "Occupé (en charge)",
        "inconnu": "Inconnu",
    }
    unchanged = {
        value: value for value in ("Libre", "libre ", "reserve", *normalized.values())
    }
    assert_maps(spark, status.common_status, {**normalized, **unchanged})


def test_date_and_hour_are_extracted_in_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    assert_maps(
        spark,
        clock.utc_date,
        {
            march_timestamp(2, 23, 59): date(2026, 3, 2),
            before_epoch: date(1969, 12, 31),
        },
        TIMESTAMP,
    )
    assert_maps(
        spark,
        clock.utc_hour,
        {march_timestamp(2, 0, 30): 0, before_epoch: 23},
        TIMESTAMP,
    )

"""Test reading feeds in their publishers' file formats. All files, including the malformed ones, are synthetic."""

import json
import os
from datetime import date

import pytest

from chargegrid.jobs.refresh import fresh_inventory
from chargegrid.operators.territory import (
    clean_energy,
    clean_fleet,
    clean_population,
    extract_energy_records,
)
from chargegrid.plans import audit, demand, history, siting
from chargegrid.schemas import DOUBLE, INT, make_schema
from chargegrid.sources.coercion import coerce_table
from chargegrid.sources.feeds import Feeds, MissingInput
from tests.helpers import (
    march_timestamp,
    get_physical_plan,
    collect_sorted_tuples,
    write_feed,
)
from tests.odd_feeds import make_square_ring


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_builds_inventory_from_csv_feeds(spark, tmp_path):
    files = {
        "municipal_registry.csv": (
            "\ufeffadresse_station;extra;id_pdc_local;id_pdc_itinerance;coordonneesxy;puissance_nominale\r\n"
            '"Niveau -1; ""B""\n75002 Ville";x;FR*1;FR1;48.86, 2.34;7,4\r\n'
        ),
        "municipal_status.csv": (
            "id_pdc;statut_pdc;last_updated\n"
            "FR*1;Disponible;2026-03-02T10:00:00Z\n"
            "FR*1;Réservé;2026-03-02T10:30:00+01:00\n"
        ),
        "national_registry.csv": (
            "id_pdc_itinerance,adresse_station,coordonneesXY,puissance_nominale\n"
            'FR1,75003,"[2.0, 48.0]",22\n'
            'FR2,75116 Ville,"[2.27, 48.85]",22.0\n'
            "FR3,92100 Ailleurs,,\n"
        ),
        "national_status.csv": "id_pdc_itinerance,statut_actuel\nFR2,occupe\n",
    }
    points_df = fresh_inventory(Feeds(spark, write_files(tmp_path, files)))
    assert collect_sorted_tuples(
        points_df,
        "point_id",
        "source",
        "district",
        "latitude",
        "longitude",
        "power_kw",
        "status",
    ) == [
        ("FR1", "belib", 2, 48.86, 2.34, None, "Disponible"),
        ("FR2", "gireve", 16, 48.85, 2.27, 22.0, "Occupé (en charge)"),
    ]


def test_status_defaults_to_unknown_when_status_feeds_are_missing(spark, tmp_path):
    files = {
        "municipal_registry.csv": "id_pdc_itinerance;adresse_station\nFR1;75001\n",
        "national_registry.csv": "id_pdc_itinerance,adresse_station\nFR2,75002\n",
    }
    points_df = fresh_inventory(Feeds(spark, write_files(tmp_path, files)))
    assert collect_sorted_tuples(points_df, "point_id", "status") == [
        ("FR1", "Inconnu"),
        ("FR2", "Inconnu"),
    ]


def test_unions_part_files_with_different_headers(spark, tmp_path):
    files = {
        "national_registry.csv/a b+%20[1].csv": 'id_pdc_itinerance,adresse_station\nA,"two\nlines"\n',
        "national_registry.csv/2.csv": "\ufeffadresse_station,extra,id_pdc_itinerance\r\nhere,x,B\r\n",
        "national_registry.csv/3.csv": "id_pdc_itinerance,adresse_station\nC,there\n",
        "national_registry.csv/4.csv": "id_pdc_itinerance\nD\n",
        "national_registry.csv/5.csv": "",
    }
    registry_df = Feeds(spark, write_files(tmp_path, files)).read("national_registry")
    actual = collect_sorted_tuples(registry_df, "id_pdc_itinerance", "adresse_station")
    assert actual == [("A", "two\nlines"), ("B", "here"), ("C", "there"), ("D", None)]


def test_status_poll_time_defaults_to_file_modification_time(spark, tmp_path):
    files = {
        "municipal_registry.csv": "id_pdc_local\nA\n",
        "national_registry.csv": "id_pdc_itinerance\nB\n",
        "municipal_status.csv": "id_pdc;statut_pdc;last_updated\nA;Disponible;2026-03-02T09:58:00Z\n",
        "national_status.csv": "id_pdc_itinerance,occupation_pdc,horodatage\nB,occupe,2026-03-01T09:00:00Z\n",
    }
    data_dir = write_files(tmp_path, files)
    for name in files:
        os.utime(tmp_path / name, (0, march_timestamp(2, 10).timestamp()))
    write_feed(
        tmp_path / "stored_points.parquet",
        "stored_points",
        [{"point_id": key, "district": 1} for key in "AB"],
    )
    assert collect_sorted_tuples(
        audit.status_feed_coverage(spark, data_dir), "point_key", "verdict"
    ) == [("A", "live"), ("B", "stale")]
    availability = collect_sorted_tuples(
        history.availability_history(spark, data_dir), "run_at", "available", "occupied"
    )
    assert availability == [
        (march_timestamp(2, 5), 0, 0),
        (march_timestamp(2, 14), 1, 1),
    ]


def test_reads_fleet_and_population_from_csv(spark, tmp_path):
    files = {
        "vehicle_fleet.csv": "codgeo;date_arrete;nb_vp_rechargeables_el;nb_vp\n75101;2025-03-31;12.0;NaN\n01001;;1;1\n",
        "district_population.csv": "CODGEO,pop_total,pop_majeurs_18plus\n75120,8,7\n,1,1\n",
    }
    feeds = Feeds(spark, write_files(tmp_path, files))
    assert collect_sorted_tuples(clean_fleet(feeds.read("vehicle_fleet"))) == [
        ("75101", None, date(2025, 3, 31), 12, None, 1)
    ]
    assert collect_sorted_tuples(
        clean_population(feeds.read("district_population"))
    ) == [(20, "75120", 8, 7, None, 87.5)]


def test_reads_energy_from_json_pages(spark, tmp_path):
    page = json.dumps(
        {"total": 1, "results": [{"code_iris": "751030101", "conso_totale_mwh": 2.5}]},
        indent=1,
    )
    files = {
        "energy_pages.json/annee=2022/1.json": page,
        "energy_pages.json/annee=2022/2.json": '{"total": 1, "results": []}',
        "energy_pages.json/annee=2022/3.json": page[:-8],
        "energy_pages.json/annee=2021/1.json": page.replace("2.5", "9"),
    }
    pages_df = Feeds(spark, write_files(tmp_path, files)).read("energy_pages")
    assert collect_sorted_tuples(
        extract_energy_records(pages_df), "district", "mwh"
    ) == [(3, 2.5)]
    assert collect_sorted_tuples(
        extract_energy_records(pages_df, year=2021), "district", "mwh"
    ) == [(3, 9.0)]


def test_invalid_json_value_becomes_null_without_dropping_record(spark, tmp_path):
    results = [
        {"code_iris": 751010101, "conso_totale_mwh": "many", "nb_sites": 12.0},
        {"code_iris": "751020101", "conso_totale_mwh": "2.5", "nb_sites": [3]},
        None,
        7,
    ]
    data_dir = write_files(
        tmp_path,
        {"energy_pages.json": json.dumps({"total": "four", "results": results})},
    )
    records_df = extract_energy_records(Feeds(spark, data_dir).read("energy_pages"))
    assert collect_sorted_tuples(records_df, "district", "mwh", "sites") == [
        (1, None, 12),
        (2, 2.5, None),
    ]


def test_energy_district_falls_back_to_commune_code_without_iris_column(spark):
    raw_df = spark.createDataFrame([("75104.0",), ("75056",)], "code_commune string")
    assert collect_sorted_tuples(clean_energy(raw_df), "commune_code", "district") == [
        ("75056", None),
        ("75104.0", 4),
    ]


def test_multi_file_feature_collection_matches_single_file(spark, tmp_path):
    rings = [
        make_square_ring(2.3, 48.8, 2.33, 48.83),
        make_square_ring(2.31, 48.81, 2.34, 48.84),
        make_square_ring(2.5, 48.8, 2.51, 48.81),
    ]
    features = [
        {
            "properties": {"c_ar": 1},
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        }
        for ring in rings
    ]

    def collect_lattice_nodes(dir_name, features_by_part):
        files = {
            f"district_boundaries.geojson{part}": json.dumps(
                {"features": part_features}
            )
            for part, part_features in features_by_part.items()
        }
        return collect_sorted_tuples(
            siting.district_lattice(spark, write_files(tmp_path / dir_name, files))
        )

    assert (
        collect_lattice_nodes(
            "parts", {"/a.json": features[:1], "/b.json": features[1:]}
        )
        == collect_lattice_nodes("whole", {"": features})
        != []
    )


def test_reads_from_cache_unless_missing_or_forced(spark, tmp_path):
    source_dir = write_files(tmp_path / "web", {"vehicle_fleet.csv": "codgeo\nfresh\n"})
    cache_dir = write_files(
        tmp_path / "cache", {"vehicle_fleet.csv": "codgeo\ncached\n"}
    )

    def read_first_code(**options):
        return Feeds(spark, source_dir, **options).read("vehicle_fleet").first().codgeo

    assert read_first_code(cache=cache_dir) == "cached"
    assert (
        read_first_code(cache=cache_dir, force=True)
        == read_first_code(cache=str(tmp_path / "nowhere"))
        == "fresh"
    )
    with pytest.raises(MissingInput, match="energy_pages"):
        Feeds(spark, source_dir, cache_dir).read("energy_pages")


def test_coerces_typed_columns_to_schema(spark):
    rows = [(12.0, "48.8"), (float("nan"), "1"), (3.0, "x"), (1e99, "2")]
    raw_df = spark.createDataFrame(rows, "district double, y string")
    assert collect_sorted_tuples(
        coerce_table(raw_df, make_schema(district=INT, y=DOUBLE), ["district"])
    ) == [(3, None), (12, 48.8)]


def test_predicate_pushdown_and_column_pruning(spark, small_data):
    assert "In(codgeo" in get_physical_plan(demand.fleet_evolution(spark, small_data))
    energy_plan = get_physical_plan(demand.energy_by_district(spark, small_data))
    assert "EqualTo(code_departement,75)" in energy_plan
    assert "nom_station" not in get_physical_plan(
        audit.filter_territory(spark, small_data)
    )

"""Generate a small synthetic dataset of feeds with deliberately malformed and edge-case rows."""

import json
import math
import random
from datetime import date, timedelta

from tests.helpers import march_timestamp, write_feeds

NAN = math.nan

ADDRESSES = [
    *(
        f"{district} rue Basse, 750{district:02d} Ville"
        for district in (1, 2, 3, 5, 16)
    ),
    "75116",
    "BP 75310",
    "Niveau -1\n75002\N{NO-BREAK SPACE}Ville",
    "CS 75999, 75008 Ville",
    "F75012 puis 75003",
    "é75012",
    "\N{MATHEMATICAL BOLD CAPITAL A}75012",
    "75012_",
    "750123",
    "75000",
    "75021",
    "92100 Ailleurs",
    "",
    None,
]
CODES = [
    *(f"751{district:02d}" for district in (1, 2, 3, 5, 7, 16, 20)),
    *("75101.0", " 75102", "75056", "75121", "751AB", "", None),
]
STATUSES = [
    "Disponible",
    "libre",
    "Occupé (en charge)",
    "occupe",
    "inconnu",
    "Inconnu",
    "libre ",
    "Réservé",
    "",
    None,
]
NAMES = [
    "A",
    "a",
    "É",
    "\N{ELECTRIC PLUG}",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    ' x, "y"\r\nz\\ ',
    "#",
    "",
    None,
]
POWERS = [0.0, -1.0, 3.7, 7.0, 7.4, 22.0, 22.08, 999.0, 22000.0, NAN, None]
DATES = [
    *("2021-05-01T00:00:00+00:00", "2024-12-31", "2025-01-01"),
    *("2023-02-30", "04/11/2025", "0000-00-00", "2022", None),
]
COORDINATES = ["48.8", "48,8, 2,3", "x,y", " +4.88e1 , .23E1", "NaN,7d", "", None]
EDGE_CASE_LOCATIONS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (48.82, 2.23),
    (2.3, 48.8),
    (91.0, 2.0),
    (10.0, 180.0),
    (10.0, -180.0),
]


def make_square_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_polygon_geojson(*rings):
    return json.dumps({"type": "Polygon", "coordinates": rings})


def write_edge_case_feeds(folder, seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def random_point_id():
        return choice(
            [
                None,
                "placeholder",
                "placeholder",
                *(f"FRE{rng.randrange(150)}" for _ in range(7)),
            ]
        )

    def random_local_id():
        point_id = random_point_id()
        return choice(
            [
                point_id,
                point_id and point_id.replace("E", "*E*"),
                point_id and point_id.replace("E", "*E*"),
            ]
        )

    def random_location():
        city_locations = [
            (
                round(48.81 + rng.random() * 0.05, 3),
                round(2.21 + rng.random() * 0.14, 3),
            )
            for _ in range(16)
        ]
        return choice(city_locations + EDGE_CASE_LOCATIONS)

    def make_registry_row(coordinates):
        return {
            "id_pdc_itinerance": random_point_id(),
            "id_pdc_local": random_local_id(),
            "id_station_itinerance": choice(["S1", "S2", None]),
            "nom_station": choice(NAMES),
            "nom_operateur": choice(NAMES),
            "adresse_station": choice(ADDRESSES),
            "code_insee_commune": choice(CODES),
            "coordonneesxy": choice([coordinates] * 12 + COORDINATES),
            "date_mise_en_service": choice(DATES),
            "puissance_nominale": choice(POWERS),
        }

    def random_timestamp():
        offset_us = choice(
            [
                0,
                0,
                1,
                -1,
                -120_000_000,
                -120_000_001,
                -300_000_000,
                -300_000_001,
                1_234_567_890,
            ]
        )
        return march_timestamp(
            choice([2, 3, 6]), choice([0, 1, 5, 14, 22, 23])
        ) + timedelta(microseconds=offset_us)

    def make_status_row(key, key_column, status_column, time_column):
        event_time = choice([None, *(random_timestamp() for _ in range(9))])
        return {
            key_column: key,
            status_column: choice(STATUSES),
            time_column: event_time,
            "polled_at": random_timestamp(),
        }

    def make_stored_point_row(index):
        latitude, longitude = choice(
            [*[random_location()] * 20, (None, 2.3), (48.8, None), (NAN, 2.3)]
        )
        return {
            "point_id": f"FRE{index}",
            "station_id": choice(["S1", "S2", "s1", None]),
            "station_name": choice(NAMES),
            "operator": choice(NAMES),
            "power_kw": choice(POWERS),
            "latitude": latitude,
            "longitude": longitude,
            "commune_code": choice(CODES),
            "commissioned": choice(DATES),
            "source": choice(["belib", "gireve"]),
            "status": choice(STATUSES),
            "district": choice([1, 1, 2, 3, 16, 0, 250, None]),
            "updated_at": choice([None, random_timestamp()]),
        }

    def make_energy_result():
        result = {
            "code_iris": choice([f"{choice(CODES)}0001", choice(CODES)]),
            "code_commune": choice(CODES),
            "code_grand_secteur": choice(["TERTIAIRE", None]),
            "conso_totale_mwh": choice([0.0, 0.125, -12.5, 1024.5, 62.5, NAN, None]),
            "nb_sites": choice([0, 1, 25, None]),
        }
        return choice([None, *[result] * 9])

    quarters = [date(2023, 12, 31), date(2024, 6, 30), date(2024, 12, 31), None]
    fleet_rows = [
        {
            "codgeo": choice(CODES),
            "date_arrete": choice(quarters),
            "nb_vp_rechargeables_el": choice([0, 7, 100, None]),
            "nb_vp": choice([0, 400, None]),
        }
        for _ in range(200)
    ]
    fleet_rows += [
        {"codgeo": "75109", "date_arrete": quarters[0], "nb_vp_rechargeables_el": 5},
        {"codgeo": "75110", "date_arrete": quarters[2]},
        {
            "codgeo": "92012",
            "date_arrete": date(2025, 3, 31),
            "nb_vp_rechargeables_el": 5,
        },
    ]
    concave_ring = [
        [2.28, 48.81],
        [2.3301, 48.8102],
        [2.3002, 48.8301],
        [2.3303, 48.8604],
        [2.28, 48.86],
        [2.28, 48.81],
    ]
    distant_polygons = [
        [make_square_ring(2.25, 48.84, 2.27, 48.87)],
        [make_square_ring(-3, -5, -2.99, -4.99)],
    ]
    boundaries = [
        (
            1,
            make_polygon_geojson(
                make_square_ring(2.22, 48.815, 2.25, 48.845),
                make_square_ring(2.229, 48.824, 2.238, 48.833),
            ),
        ),
        (2, make_polygon_geojson(make_square_ring(2.24, 48.80, 2.28, 48.83)[::-1])),
        (7, make_polygon_geojson(concave_ring)),
        (9, json.dumps({"coordinates": distant_polygons, "type": "MultiPolygon"})),
        (3, make_polygon_geojson(make_square_ring(179.98, 9.99, 180, 10.01))),
        (4, '{"type": "Point", "coordinates": [2.3, 48.85]}'),
        (4, '{"type": "Polygon", "coordinates": []}'),
        (4, make_polygon_geojson(make_square_ring(2, 48, 2.1, 48.1))[:-3]),
        (4, None),
    ]
    scores = [None, NAN, -0.5, 0.1, 0.4, 0.4]
    runs = [
        {
            "model": model,
            "version": version,
            "silhouette": choice(scores),
            "eps_m": choice([250.5, 350.0]),
        }
        for model in ("coverage_main", "Coverage_main", "trial")
        for version in (1, 2, 5, 70_000, 70_001, 2**40)
    ]
    runs += [
        {"model": "unscored", "version": version, "eps_m": 300.0} for version in (3, 4)
    ]
    page_bodies = [
        '{"total": 2, "results": [{"code_iris": "7\\u0035", "nb_sites": 3, "x": {}}, null, {}]}',
        '{\n "results": [\n {"conso_totale_mwh": 1.5e2, "nom_commune": "a\\"b"}\n ]\n}\n',
        '{"results": [{"nb_sites": 1}]',
        '{"results": [{"nb_sites": 1}], "total": ',
        '{"results": [{"nb_sites": 1}]} tail',
        "{'results': [{'nb_sites': 1}]}",
        '[{"results": [{"nb_sites": 1}]}]',
        '{"results": null}',
        '{"error": "busy"}',
        "",
        None,
    ]
    return write_feeds(
        folder,
        municipal_registry=[
            make_registry_row("{}, {}".format(*random_location())) for _ in range(150)
        ]
        * 2,
        national_registry=[
            make_registry_row("[{1}, {0}]".format(*random_location()))
            for _ in range(400)
        ],
        municipal_status=[
            make_status_row(random_local_id(), "id_pdc", "statut_pdc", "last_updated")
            for _ in range(400)
        ]
        * 2,
        national_status=[
            make_status_row(
                random_point_id(), "id_pdc_itinerance", "occupation_pdc", "horodatage"
            )
            for _ in range(900)
        ],
        vehicle_fleet=fleet_rows,
        district_population=[
            {
                "codgeo": code,
                "pop_total": choice([0, 100, 100, 20_000, None]),
                "pop_majeurs_18plus": choice([75, None]),
            }
            for code in CODES
        ],
        energy_pages=[
            {
                "code_departement": choice(["75", "75", "92"]),
                "annee": choice([2022, 2022, 2021]),
                "page_no": choice([1, 1, 2]),
                "total": choice([12, 24, None]),
                "results": choice(
                    [None, [], *[[make_energy_result() for _ in range(12)]] * 4]
                ),
            }
            for _ in range(30)
        ]
        * 2,
        district_boundaries=[
            {"feature_no": i, "c_ar": district, "geojson": geojson}
            for i, (district, geojson) in enumerate(boundaries)
        ],
        stored_points=[make_stored_point_row(i) for i in range(50, 190)],
        model_runs=[
            {**run, "run_id": i, "started_at": march_timestamp(1), "min_samples": 2}
            for i, run in enumerate(runs)
        ],
        landed_files=[
            {
                "file_id": i,
                "delivery_id": rng.randrange(15),
                "feed": "energy",
                "origin": choice(["cache", "web", "Web"]),
                "fetched_at": march_timestamp(choice([2, 3])),
                "body": body,
            }
            for i, body in enumerate(page_bodies * 3)
        ],
        energy_request_pages=[
            {
                "request_id": rng.randrange(25),
                "page_no": choice([1, 1, 1, 2, 0]),
                "total": choice([3, 3, 0, -1, 1000, None]),
                "results": choice(
                    [None, [], [None], *[[make_energy_result() for _ in range(3)]] * 4]
                ),
            }
            for _ in range(40)
        ]
        * 2,
    )

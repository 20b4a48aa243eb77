"""Explicit schemas for the input feeds and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_REGISTRY_COLUMNS = dict(
    id_pdc_itinerance=STRING,
    id_station_itinerance=STRING,
    nom_station=STRING,
    nom_amenageur=STRING,
    nom_operateur=STRING,
    adresse_station=STRING,
    coordonneesxy=STRING,
    date_mise_en_service=STRING,
    puissance_nominale=DOUBLE,
)

_POINT_COLUMNS = dict(
    point_id=STRING,
    station_id=STRING,
    station_name=STRING,
    owner=STRING,
    operator=STRING,
    power_kw=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    commune_code=STRING,
    commissioned=STRING,
    source=STRING,
    status=STRING,
    district=INT,
)

HARMONISED_POINT = make_schema(**_POINT_COLUMNS)
STORED_POINT = make_schema(**_POINT_COLUMNS, updated_at=TIMESTAMP)

ENERGY_RESULT = make_schema(
    code_iris=STRING,
    code_commune=STRING,
    nom_commune=STRING,
    code_grand_secteur=STRING,
    conso_totale_mwh=DOUBLE,
    nb_sites=LONG,
)

# An array of rings, each an array of [longitude, latitude] positions.
POLYGON = ArrayType(ArrayType(ArrayType(DOUBLE)))

MODEL_RUN = make_schema(
    run_id=LONG,
    model=STRING,
    version=LONG,
    started_at=TIMESTAMP,
    eps_m=DOUBLE,
    min_samples=INT,
    points=LONG,
    clusters=LONG,
    noise_points=LONG,
    silhouette=DOUBLE,
)

LATEST_REPORT = make_schema(point_key=STRING, status=STRING, snapshot_at=TIMESTAMP)
ARCHIVED_REPORT = make_schema(
    feed=STRING,
    point_key=STRING,
    status=STRING,
    snapshot_at=TIMESTAMP,
    report_date=DATE,
    report_hour=INT,
)

FEEDS = {
    "municipal_registry": make_schema(**_REGISTRY_COLUMNS, id_pdc_local=STRING),
    "national_registry": make_schema(**_REGISTRY_COLUMNS, code_insee_commune=STRING),
    "municipal_status": make_schema(
        id_pdc=STRING, statut_pdc=STRING, last_updated=TIMESTAMP, polled_at=TIMESTAMP
    ),
    "national_status": make_schema(
        id_pdc_itinerance=STRING,
        occupation_pdc=STRING,
        horodatage=TIMESTAMP,
        polled_at=TIMESTAMP,
    ),
    "vehicle_fleet": make_schema(
        codgeo=STRING,
        code_zone=STRING,
        date_arrete=DATE,
        nb_vp_rechargeables_el=LONG,
        nb_vp=LONG,
    ),
    "district_population": make_schema(
        codgeo=STRING, pop_total=LONG, pop_majeurs_18plus=LONG, pop_mineurs_0_17=LONG
    ),
    "energy_pages": make_schema(
        code_departement=STRING,
        annee=INT,
        page_no=INT,
        total=LONG,
        results=ArrayType(ENERGY_RESULT),
    ),
    "energy_request_pages": make_schema(
        request_id=LONG, page_no=INT, total=LONG, results=ArrayType(ENERGY_RESULT)
    ),
    "district_boundaries": make_schema(feature_no=LONG, c_ar=INT, geojson=STRING),
    "stored_points": STORED_POINT,
    "model_runs": MODEL_RUN,
    "landed_files": make_schema(
        file_id=LONG,
        delivery_id=LONG,
        feed=STRING,
        origin=STRING,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
}

TABLES = {
    "municipal_points": HARMONISED_POINT,
    "national_points": HARMONISED_POINT,
    "points": STORED_POINT,
    "fleet": make_schema(
        commune_code=STRING,
        zone_code=STRING,
        period=DATE,
        evs=LONG,
        cars=LONG,
        district=INT,
    ),
    "population": make_schema(
        district=INT,
        commune_code=STRING,
        residents=LONG,
        adults=LONG,
        minors=LONG,
        adult_pct=DOUBLE,
    ),
    "energy": make_schema(
        iris_code=STRING,
        commune_code=STRING,
        commune_name=STRING,
        sector=STRING,
        mwh=DOUBLE,
        sites=LONG,
        district=INT,
    ),
    "pressure": make_schema(
        district=INT,
        period=DATE,
        evs=LONG,
        cars=LONG,
        points=LONG,
        pressure=DOUBLE,
        ev_pct=DOUBLE,
        unserved=BOOLEAN,
    ),
    "projections": make_schema(
        district=INT,
        scenario=STRING,
        horizon=INT,
        evs=LONG,
        projected_evs=LONG,
        points=LONG,
        target_points=LONG,
        deficit=LONG,
        projected_pressure=DOUBLE,
        added_mwh=DOUBLE,
    ),
    "scenario_totals": make_schema(scenario=STRING, horizon=INT, deficit_total=LONG),
    "model_runs": MODEL_RUN,
    "outlines": make_schema(feature_no=LONG, district=INT, polygons=ArrayType(POLYGON)),
    "model_stages": make_schema(
        model=STRING, production_version=LONG, challenger_version=LONG
    ),
    "training_attempts": make_schema(
        attempt=INT,
        model=STRING,
        run_at=TIMESTAMP,
        status=STRING,
        failure_reason=STRING,
        rows_read=LONG,
        points=LONG,
        clusters=LONG,
        silhouette=DOUBLE,
        version=LONG,
        promoted=BOOLEAN,
        production_version=LONG,
    ),
    "skipped_deliveries": make_schema(
        feed=STRING, delivery_id=LONG, file_id=LONG, reason=STRING
    ),
    "quarantine": make_schema(file_id=LONG, feed=STRING, record_no=INT, record=STRING),
    "initial_ids": make_schema(point_id=STRING),
    "municipal_reports": LATEST_REPORT,
    "district_availability": make_schema(
        district=INT,
        points=LONG,
        available=LONG,
        occupied=LONG,
        availability_pct=DOUBLE,
    ),
    "hourly_counts": make_schema(
        hour_start=TIMESTAMP, district=INT, reports=LONG, available=LONG, occupied=LONG
    ),
}

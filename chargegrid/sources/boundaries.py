"""Parse district outlines from GeoJSON strings into typed geometry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, get, when

from chargegrid.functions.columns import with_pushdown_barrier
from chargegrid.functions.parsing import parse_json_document

_RINGS_TYPE = "array<array<array<double>>>"
# A MultiPolygon needs four consecutive opening brackets. Checking for them first avoids parsing most geometries twice.
_MULTIPOLYGON_NESTING_PATTERN = r"\[\s*\[\s*\[\s*\["

# Polygons need at least one ring; rings must be closed with 4+ positions; positions must start with two finite numbers.
_IS_WELL_FORMED = """
    size(polygons) > 0 AND forall(polygons, rings -> size(rings) > 0 AND forall(rings, ring ->
        size(ring) >= 4 AND get(ring, 0) = try_element_at(ring, -1)
        AND forall(ring, position -> abs(get(position, 0)) + abs(get(position, 1)) < double('inf'))))
"""


def _parse_coordinates_if_type(geometry_type: str, coordinates_ddl: str) -> Column:
    """Return the coordinates in a one-element array if the geometry is a ``geometry_type``; otherwise null or empty."""
    geometry = parse_json_document(
        "geojson", f"struct<type: string, coordinates: {coordinates_ddl}>"
    )
    return F.filter(array(geometry), lambda parsed: parsed["type"] == geometry_type)[
        "coordinates"
    ]


def parse_outlines(boundaries: DataFrame) -> DataFrame:
    """Parse each well-formed Polygon or MultiPolygon into ``feature_no, district, polygons``, skipping other features.

    ``polygons`` is nested as polygon, ring, position, coordinate. A polygon's first ring is its exterior and the
    others are holes. Positions are in longitude, latitude order.
    """
    multipolygon = when(
        col("geojson").rlike(_MULTIPOLYGON_NESTING_PATTERN),
        get(_parse_coordinates_if_type("MultiPolygon", f"array<{_RINGS_TYPE}>"), 0),
    )
    polygons = with_pushdown_barrier(
        coalesce(multipolygon, _parse_coordinates_if_type("Polygon", _RINGS_TYPE))
    )
    parsed = boundaries.select(
        "feature_no", col("c_ar").alias("district"), polygons.alias("polygons")
    )
    return parsed.filter(_IS_WELL_FORMED)


def describe_outlines(outlines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the polygon, hole and vertex counts and bounding box of each outline, followed by ``extra_columns``."""
    positions = "flatten(flatten(polygons))"
    return outlines.selectExpr(
        "feature_no",
        "district",
        "size(flatten(polygons)) - size(polygons) AS holes",
        f"transform({positions}, position -> position[1]) AS latitudes",
        f"transform({positions}, position -> position[0]) AS longitudes",
        "size(polygons) AS polygons",
        *extra_columns,
    ).selectExpr(
        "feature_no",
        "district",
        "polygons",
        "holes",
        "size(latitudes) AS vertices",
        "array_min(latitudes) AS min_latitude",
        "array_max(latitudes) AS max_latitude",
        "array_min(longitudes) AS min_longitude",
        "array_max(longitudes) AS max_longitude",
        *extra_columns,
    )


def compute_district_extents(outlines: DataFrame) -> DataFrame:
    """Compute the outline count, vertex count and overall bounding box of each district."""
    bounds = [
        f"{agg}({agg}_{axis}) AS {agg}_{axis}"
        for axis in ("latitude", "longitude")
        for agg in ("min", "max")
    ]
    by_district = describe_outlines(outlines).groupBy("district")
    return by_district.agg(
        count("*").alias("outlines"),
        F.sum("vertices").alias("vertices"),
        *map(expr, bounds),
    )

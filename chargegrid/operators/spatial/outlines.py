"""Point-in-polygon lookups against district outlines.

Outlines are exploded into edges, and each location is ray cast against only the intersections (``cuts``) of those
edges with its latitude. Edges are straight lines in degrees and winding order is ignored. Holes and boundaries count
as outside, and where outlines overlap the lowest ``feature_no`` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from chargegrid.config import CandidateGrid
from chargegrid.functions.numeric import total
from chargegrid.functions.sphere import is_valid_coordinate
from chargegrid.operators.scaling import Materialized, lookup_join, materialize
from chargegrid.operators.spatial.lattice import (
    explode_column_numbers,
    node_coordinates,
    explode_row_numbers,
)

_POLYGON_KEYS = ("feature_no", "district", "polygon_no")
_NODES_PER_PIECE = 64
# Latitude band height, as a multiple of the polygon's average edge height.
_EDGES_PER_BAND = 4

_EDGE_SPANS_LATITUDE_EXPR = (
    "latitude >= least(edge.y1, edge.y2) AND latitude <= greatest(edge.y1, edge.y2)"
)
_INTERSECTION_LONGITUDE_EXPR = "IF(latitude = edge.y2, edge.x2, edge.x1 + (edge.x2 - edge.x1) * (latitude - edge.y1) / (edge.y2 - edge.y1))"
# The longitude interval where an edge intersects the scanline. An edge counts as a crossing only if exactly one
# endpoint is north of the scanline, so a vertex on it counts once or not at all.
_INTERSECTION_EXPR = f"""named_struct(
    'ring', edge.ring,
    'crosses', (edge.y1 > latitude) != (edge.y2 > latitude),
    'west', IF(edge.y1 = edge.y2, least(edge.x1, edge.x2), {_INTERSECTION_LONGITUDE_EXPR}),
    'east', IF(edge.y1 = edge.y2, greatest(edge.x1, edge.x2), {_INTERSECTION_LONGITUDE_EXPR}))"""
# Even-odd rule: the location is on no edge, and an eastward ray crosses only the exterior ring an odd number of times.
_IS_INSIDE_EXPR = """
    NOT exists(cuts, cut -> longitude >= cut.west AND longitude <= cut.east)
    AND array(0) = aggregate(cuts, CAST(array() AS array<int>), (odd, cut) -> CASE
        WHEN NOT cut.crosses OR cut.west < longitude THEN odd
        WHEN array_contains(odd, cut.ring) THEN array_remove(odd, cut.ring)
        ELSE array_append(odd, cut.ring) END)"""


def _explode_polygons(outlines: DataFrame) -> DataFrame:
    return outlines.selectExpr(
        "feature_no", "district", "posexplode(polygons) AS (polygon_no, rings)"
    )


def _explode_edges(polygons: DataFrame) -> DataFrame:
    """Explode each polygon's rings into one row per ``edge``, keeping the other columns."""
    passthrough_cols = [name for name in polygons.columns if name != "rings"]
    start = "positions[vertex - 1]"
    end = "positions[vertex]"
    return (
        polygons.selectExpr(*passthrough_cols, "posexplode(rings) AS (ring, positions)")
        .withColumn("vertex", expr("explode(sequence(1, size(positions) - 1))"))
        .selectExpr(
            *passthrough_cols,
            f"struct(ring, {start}[0] AS x1, {start}[1] AS y1, {end}[0] AS x2, {end}[1] AS y2) AS edge",
        )
    )


def _select_first_outline(matches: DataFrame, *key_cols: str) -> DataFrame:
    return matches.groupBy(*key_cols).agg(
        min_by("district", "feature_no").alias("district"),
        F.min("feature_no").alias("feature_no"),
    )


def generate_lattice_nodes(
    outlines: DataFrame, lattice: CandidateGrid = CandidateGrid()
) -> DataFrame:
    """Return ``row_no, col_no, latitude, longitude, district, feature_no`` for nodes strictly inside an outline.

    Nodes are generated by a scanline fill of each polygon, which needs no join and skips empty areas. Scanlines are
    first split into short segments and repartitioned, so a very large polygon is spread across many tasks.
    """
    coordinates = node_coordinates(lattice)
    segments = (
        _compute_interior_spans(outlines, lattice)
        .withColumn("side", lit(float(_NODES_PER_PIECE * lattice.step)))
        .withColumn("piece", _explode_grid_cells("west", "east"))
        .repartition("feature_no", "row_no", "piece")
    )
    column_numbers = explode_column_numbers(
        lattice, "greatest(west, piece * side)", "least(east, (piece + 1) * side)"
    )
    interior_nodes = (
        segments.withColumn("col_no", column_numbers)
        .withColumns(coordinates)
        .filter(is_valid_coordinate() & expr("longitude > west AND longitude < east"))
    )
    nodes = _select_first_outline(interior_nodes, "row_no", "col_no").withColumns(
        coordinates
    )
    return nodes.select(
        "row_no", "col_no", "latitude", "longitude", "district", "feature_no"
    )


def _compute_interior_spans(outlines: DataFrame, lattice: CandidateGrid) -> DataFrame:
    """Return the open intervals, from ``west`` to ``east``, of each lattice row that lie inside each polygon."""
    scanlines = (
        _explode_edges(_explode_polygons(outlines))
        .withColumn(
            "row_no",
            explode_row_numbers(
                lattice, "least(edge.y1, edge.y2)", "greatest(edge.y1, edge.y2)"
            ),
        )
        .withColumn("latitude", node_coordinates(lattice)["latitude"])
        .filter(_EDGE_SPANS_LATITUDE_EXPR)
        .groupBy(*_POLYGON_KEYS, "row_no")
        .agg(expr(f"collect_list({_INTERSECTION_EXPR}) AS cuts"))
    )
    # An interval between adjacent intersection endpoints is entirely inside or outside, so only test its midpoint.
    return (
        scanlines.withColumn(
            "ends", expr("sort_array(array_union(cuts.west, cuts.east))")
        )
        .selectExpr("*", "posexplode_outer(ends) AS (position, west)")
        .withColumn("east", expr("get(ends, position + 1)"))
        .withColumn("longitude", expr("west / 2 + east / 2"))
        .filter(f"east IS NOT NULL AND {_IS_INSIDE_EXPR}")
        .select("feature_no", "district", "row_no", "west", "east")
    )


def locate_coordinates(locations: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return ``district`` and ``feature_no`` for each distinct ``latitude, longitude`` strictly inside an outline.

    Candidate polygons are prefiltered by bounding box. Each location is then joined to only the few edges in its own
    narrow latitude band, so the cost per location does not depend on polygon detail.
    """
    polygons = materialize(
        _compute_polygon_bounds(outlines),
        sides=collect_set("side"),
        vertices=total("vertices"),
    )
    candidates = materialize(
        _join_bounding_boxes(
            locations.filter(is_valid_coordinate())
            .select("latitude", "longitude")
            .distinct(),
            polygons,
        )
    )
    edges = _explode_edges(
        polygons.rows.select(*_POLYGON_KEYS, "height", "rings")
    ).withColumn(
        "band",
        _explode_grid_cells(
            "least(edge.y1, edge.y2)", "greatest(edge.y1, edge.y2)", "height"
        ),
    )
    # Bands are taller than the average edge, so an edge overlaps fewer than three bands on average.
    matches = (
        lookup_join(
            candidates.rows,
            edges,
            [*_POLYGON_KEYS, "band"],
            "inner",
            3 * polygons.facts["vertices"],
        )
        .filter(_EDGE_SPANS_LATITUDE_EXPR)
        .groupBy("latitude", "longitude", *_POLYGON_KEYS)
        .agg(expr(f"collect_list({_INTERSECTION_EXPR}) AS cuts"))
        .filter(_IS_INSIDE_EXPR)
    )
    return _select_first_outline(matches, "latitude", "longitude")


def _compute_polygon_bounds(outlines: DataFrame) -> DataFrame:
    """Return each polygon with its bounding box, a matching grid cell size (``side``) and its band ``height``."""
    # Deduplicate identical polygons up front, since only the first can ever be selected.
    deduplicated = (
        _explode_polygons(outlines)
        .groupBy("rings")
        .agg(F.min(struct(*_POLYGON_KEYS)).alias("first"))
    )
    with_bounds = deduplicated.selectExpr(
        "first.*",
        "rings",
        "transform(flatten(rings), position -> position[0]) AS xs",
        "transform(flatten(rings), position -> position[1]) AS ys",
    ).selectExpr(
        "*",
        "array_min(xs) AS west",
        "array_max(xs) AS east",
        "array_min(ys) AS south",
        "array_max(ys) AS north",
        "size(ys) AS vertices",
    )
    # Round cell sizes to powers of 4 degrees so there are only about a dozen grid resolutions.
    cell_size = (
        "pow(4, rint(log(4, least(greatest(east - west, north - south, 1e-6), 256))))"
    )
    total_edge_height = "aggregate(zip_with(ys, slice(ys, 2, vertices), (a, b) -> nvl(abs(a - b), 0)), 0D, (sum, up) -> sum + up)"
    band_height = f"greatest({_EDGES_PER_BAND} * {total_edge_height} / vertices, 1e-9)"
    return with_bounds.withColumns(
        {"side": expr(cell_size), "height": expr(band_height)}
    ).drop("xs", "ys")


def _join_bounding_boxes(locations: DataFrame, polygons: Materialized) -> DataFrame:
    """Join each location to every polygon whose bounding box contains it, and add its ``band`` in that polygon.

    Each location is looked up once per grid resolution in use.
    """
    # A bounding box is at most two cells wide, so it overlaps at most nine cells.
    cells = polygons.rows.drop("rings").withColumn(
        "cell_y", _explode_grid_cells("south", "north")
    )
    cells = cells.withColumn("cell_x", _explode_grid_cells("west", "east"))
    probes = locations.withColumn(
        "side", explode(lit(sorted(polygons.facts["sides"])).cast("array<double>"))
    )
    probes = probes.selectExpr(
        "*", "floor(latitude / side) AS cell_y", "floor(longitude / side) AS cell_x"
    )
    return (
        lookup_join(
            probes, cells, ["side", "cell_y", "cell_x"], "inner", 9 * polygons.size
        )
        .filter(
            "latitude > south AND latitude < north AND longitude > west AND longitude < east"
        )
        .selectExpr(
            "latitude", "longitude", *_POLYGON_KEYS, "floor(latitude / height) AS band"
        )
    )


def _explode_grid_cells(low: str, high: str, cell_size: str = "side") -> Column:
    """Generate one row per grid cell that overlaps a range of degrees, clamped to +/-181."""
    first, last = (
        f"floor(greatest(-181D, least(181D, {bound})) / {cell_size})"
        for bound in (low, high)
    )
    return expr(f"explode(sequence({first}, {last}))")


def locate_points(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Find each point's outline and validate the point's district against it.

    The ``verdict`` is one of ``unlocated``, ``outside``, ``agrees`` or ``differs``.
    """
    matches = locate_coordinates(points, outlines).withColumnRenamed(
        "district", "outline_district"
    )
    verdict = (
        when(~is_valid_coordinate(), "unlocated")
        .when(col("feature_no").isNull(), "outside")
        .when(col("district") == col("outline_district"), "agrees")
        .otherwise("differs")
    )
    joined = lookup_join(
        points.select("point_id", "district", "latitude", "longitude"),
        matches,
        ["latitude", "longitude"],
    )
    return joined.select(
        "point_id",
        "district",
        "feature_no",
        "outline_district",
        verdict.alias("verdict"),
    )

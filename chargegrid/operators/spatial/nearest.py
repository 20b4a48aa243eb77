"""Distance from each lattice node to its nearest charge point.

Most nodes have a point nearby and are resolved by a radius search, in which each point enumerates the indices of its
surrounding nodes. Only the unmatched nodes fall back to a tree search over all points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    degrees,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    radians,
    rint,
    when,
)

from chargegrid.config import EARTH_RADIUS_M, CandidateGrid
from chargegrid.functions.sphere import (
    metres_to_chord,
    is_valid_coordinate,
    squared_chord_to_metres,
    squared_chord_between,
    unit_vector,
)
from chargegrid.operators.scaling import materialize, repartition_by_size
from chargegrid.operators.spatial.boxtree import BoxTree
from chargegrid.operators.spatial.lattice import (
    explode_column_numbers,
    node_coordinates,
    explode_row_numbers,
)

_NODE_KEYS = ["row_no", "col_no"]

# Search radii in lattice steps: the one tried before the tree search, and the largest that can replace it.
_FIRST_REACH_STEPS, _MAX_REACH_STEPS = 2, 6


def compute_nearest_distances(
    nodes: DataFrame,
    points: DataFrame,
    within_m: float | None = None,
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Add each node's ``distance_m``, in whole metres, to the nearest point with valid coordinates and a district.

    The distance is null if there is no such point. If ``within_m`` is set, distances at or beyond it may also be null,
    which allows a cheaper query plan.
    """
    locations = (
        points.filter(is_valid_coordinate() & col("district").isNotNull())
        .select("latitude", "longitude")
        .distinct()
    )
    step_m = math.radians(lattice.step) * EARTH_RADIUS_M
    if within_m is not None and within_m <= _MAX_REACH_STEPS * step_m:
        nearest = _find_nearest_in_radius(nodes, locations, within_m + 1, lattice)
    else:
        nearest = _find_nearest_with_fallback(
            nodes, locations, _FIRST_REACH_STEPS * step_m, lattice
        )
    return nearest.select(
        *nodes.columns,
        rint(squared_chord_to_metres(col("squared_chord"))).alias("distance_m"),
    )


def explode_to_nearby_nodes(
    locations: DataFrame, radius_m: float, lattice: CandidateGrid
) -> DataFrame:
    """Pair each location with every lattice node in its search radius's bounding box, adding ``squared_chord``."""
    angle = radius_m / EARTH_RADIUS_M
    # The radius in degrees of latitude and longitude. A radius that includes a pole spans all longitudes.
    lat_delta = math.degrees(angle)
    lon_delta = degrees(asin(math.sin(angle) / cos(radians("spot_latitude"))))
    # Duplicate locations near the antimeridian with a 360-degree offset to cover nodes on the other side.
    lon_offsets = "IF(abs(spot_longitude) + run < 180, array(0D), array(0D, -360 * signum(spot_longitude)))"
    pairs = (
        locations.withColumnsRenamed(
            {"latitude": "spot_latitude", "longitude": "spot_longitude"}
        )
        .withColumns(
            {
                "rise": lit(lat_delta),
                "run": when(
                    F.abs("spot_latitude") + lat_delta < 90, lon_delta
                ).otherwise(180.0),
            }
        )
        .withColumn("turn", explode(expr(lon_offsets)))
        .withColumn(
            "row_no",
            explode_row_numbers(
                lattice, "spot_latitude - rise", "spot_latitude + rise"
            ),
        )
        .withColumn(
            "col_no",
            explode_column_numbers(
                lattice, "spot_longitude + turn - run", "spot_longitude + turn + run"
            ),
        )
        .withColumns(node_coordinates(lattice))
    )
    squared_distance = squared_chord_between(
        "latitude", "longitude", "spot_latitude", "spot_longitude"
    )
    return pairs.withColumn("squared_chord", squared_distance)


def _find_nearest_in_radius(
    nodes: DataFrame, locations: DataFrame, radius_m: float, lattice: CandidateGrid
) -> DataFrame:
    """Add each node's ``squared_chord`` to its nearest location, or null if none is within the radius.

    No spatial join is needed, and partial aggregation takes the minimum before the shuffle, even in dense areas.
    """
    nearest = (
        explode_to_nearby_nodes(locations, radius_m, lattice)
        .groupBy(*_NODE_KEYS)
        .agg(F.min("squared_chord").alias("squared_chord"))
    )
    # Drop matches in bounding box corners: the node may have a nearer location whose box does not include it.
    within_radius = nearest.filter(
        col("squared_chord") <= metres_to_chord(radius_m) ** 2
    )
    # Force a sort-merge join: both sides are generated, so their sizes are unknown and broadcasting is unsafe.
    return nodes.join(within_radius.hint("merge"), _NODE_KEYS, "left")


def _find_nearest_with_fallback(
    nodes: DataFrame, locations: DataFrame, radius_m: float, lattice: CandidateGrid
) -> DataFrame:
    targets = materialize(
        locations.withColumns(
            {"target": monotonically_increasing_id(), **unit_vector()}
        )
    )
    first_pass = materialize(
        _find_nearest_in_radius(nodes, targets.rows, radius_m, lattice),
        reached=count("squared_chord"),
    )
    unmatched_count = first_pass.size - first_pass.facts["reached"]
    if not (targets.size and unmatched_count):
        return first_pass.rows
    unmatched = (
        first_pass.rows.filter("squared_chord IS NULL")
        .drop("squared_chord")
        .withColumns(unit_vector())
    )
    tree = BoxTree(
        targets.rows.selectExpr("*", "1L AS weight", "0D AS variance"), targets.size
    )
    tree_matches = tree.nearest(
        repartition_by_size(unmatched, _NODE_KEYS, unmatched_count), _NODE_KEYS
    ).select(first_pass.rows.columns)
    return first_pass.rows.filter("squared_chord IS NOT NULL").union(tree_matches)

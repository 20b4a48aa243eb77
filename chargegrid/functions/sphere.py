"""Spherical geometry and distance expressions.

Spatial operators work on unit vectors ``x, y, z``. The *chord* (Euclidean distance) between two vectors increases with
great-circle distance, needs no trigonometry to compare, and has no discontinuity at the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, sqrt, when

from chargegrid.config import EARTH_RADIUS_M

AXES = ("x", "y", "z")

# Shifts and masks that spread the bits of a 32-bit integer over alternate bit positions of a 64-bit integer.
_BIT_INTERLEAVE_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that latitude and longitude are within their valid ranges. Returns false for nulls and NaN."""
    return expr(
        f"{latitude} IS NOT NULL AND {latitude} >= -90 AND {latitude} <= 90 "
        f"AND {longitude} IS NOT NULL AND {longitude} >= -180 AND {longitude} <= 180"
    )


def unit_vector() -> dict[str, Column]:
    """Return the unit vector columns ``x, y, z`` computed from ``latitude, longitude``."""
    return {
        "x": expr("cos(radians(latitude)) * cos(radians(longitude))"),
        "y": expr("cos(radians(latitude)) * sin(radians(longitude))"),
        "z": expr("sin(radians(latitude))"),
    }


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance to a chord length. Half the circumference or more covers the whole sphere."""
    angle = metres / EARTH_RADIUS_M
    return 2 * math.sin(angle / 2) if angle < math.pi else 3.0


def squared_chord_to_metres(squared_chord: Column) -> Column:
    """Convert a squared chord length to a great-circle distance in metres, preserving nulls."""
    half_chord = sqrt(squared_chord) / 2
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * EARTH_RADIUS_M)


def squared_norm_sql(component_template: str) -> str:
    """Build SQL for a vector's squared norm from a SQL template for its component along the axis ``{a}``."""
    return " + ".join(
        f"({component_template}) * ({component_template})".format(a=axis)
        for axis in AXES
    )


def squared_chord(prefix: str) -> Column:
    """Return the squared chord length between ``x, y, z`` and the vector whose column names have the given prefix."""
    return expr(squared_norm_sql("{a} - " + prefix + "{a}"))


def squared_chord_between(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the squared chord length between two coordinates in degrees, using the haversine formula."""
    sin_half_dlat = f"sin(radians({other_latitude} - {latitude}) / 2)"
    sin_half_dlon = f"sin(radians({other_longitude} - {longitude}) / 2)"
    cos_lat_product = f"cos(radians({latitude})) * cos(radians({other_latitude}))"
    return expr(
        f"4 * ({sin_half_dlat} * {sin_half_dlat} + {cos_lat_product} * {sin_half_dlon} * {sin_half_dlon})"
    )


def z_order() -> Column:
    """Return the locality-preserving Z-order (Morton) index of ``x, y, z``, at a resolution of about a centimetre.

    The coordinate with the largest magnitude selects one of six cube faces, and the other two are bit-interleaved.
    Unlike a Z-order curve over latitude and longitude, this one is not distorted near the poles.
    """
    steps = ", ".join(
        f"struct({shift} AS shift, {mask}L AS mask)"
        for shift, mask in _BIT_INTERLEAVE_MASKS.items()
    )

    def spread_bits(coordinate: str) -> str:
        quantized = f"bigint(({coordinate} + 1) * {2**29})"
        return f"aggregate(array({steps}), {quantized}, (bits, step) -> (bits | shiftleft(bits, step.shift)) & step.mask)"

    face = (
        "array_position(array(x, -x, y, -y, z, -z), greatest(abs(x), abs(y), abs(z)))"
    )
    u_bits = spread_bits(f"IF({face} <= 2, y, x)")
    v_bits = spread_bits(f"IF({face} >= 5, y, z)")
    return expr(f"shiftleft({face}, 60) | shiftleft({u_bits}, 1) | {v_bits}")

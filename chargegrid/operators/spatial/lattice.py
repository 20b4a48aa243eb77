"""Conversions between coordinates in degrees and lattice row and column numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from chargegrid.config import CandidateGrid

# Ranges are padded by this fraction of a step so that rounding does not drop a node exactly on the boundary.
_TOLERANCE = 1e-6


def node_coordinates(lattice: CandidateGrid) -> dict[str, Column]:
    """Return expressions that compute ``latitude, longitude`` from ``row_no, col_no``."""
    step = float(lattice.step)
    return {
        "latitude": lattice.latitude + step * col("row_no"),
        "longitude": lattice.longitude + step * col("col_no"),
    }


def explode_row_numbers(lattice: CandidateGrid, south: str, north: str) -> Column:
    """Generate one row per lattice row number between two latitudes, given as SQL expressions."""
    return _explode_index_range(
        lattice.latitude,
        lattice.step,
        f"greatest({south}, -90D)",
        f"least({north}, 90D)",
    )


def explode_column_numbers(lattice: CandidateGrid, west: str, east: str) -> Column:
    """Generate one row per lattice column number between two longitudes, given as SQL expressions."""
    return _explode_index_range(
        lattice.longitude,
        lattice.step,
        f"greatest({west}, -180D)",
        f"least({east}, 180D)",
    )


def _explode_index_range(origin: float, step: float, low: str, high: str) -> Column:
    first = f"ceil(({low} - {origin!r}D) / {step!r}D - {_TOLERANCE}D)"
    last = f"floor(({high} - {origin!r}D) / {step!r}D + {_TOLERANCE}D)"
    return expr(
        f"explode(IF({first} <= {last}, sequence(int({first}), int({last})), NULL))"
    )

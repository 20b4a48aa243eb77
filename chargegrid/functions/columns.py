"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def column(value: Column | str) -> Column:
    """Return a Column, given either a Column or a column name."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expensive expression, such as a parse.

    The optimiser pushes a filter below a projection by inlining the expression at every reference to its column. It
    cannot do so for a generator's output, so the value is wrapped in a single-element array and exploded.
    """
    return explode(array(value))

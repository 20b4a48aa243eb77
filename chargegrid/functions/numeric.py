"""Rounding and division helpers that follow the conventions of the published metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, signum, try_divide, when


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even on the scaled double. ``bround`` rounds the decimal representation, so it differs on 1.015."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero on the scaled double, avoiding the per-row decimal that ``round`` allocates."""
    scale = 10.0**digits
    scaled = value * scale
    nearest = rint(scaled)
    return (
        when(F.abs(scaled - nearest) == 0.5, scaled + signum(scaled) / 2).otherwise(
            nearest
        )
        / scale
    )


def safe_divide(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Return the rounded quotient, or null if the denominator is 0."""
    return round_half_even(try_divide(numerator, denominator), digits)


def percent(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """Return the rounded percentage, or null if the denominator is 0."""
    return round_half_even(try_divide(numerator, denominator) * 100, digits)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return nanvl(value, lit(None))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))

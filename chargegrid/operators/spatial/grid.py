"""Fixed-radius neighbour search as an equi-join on cubic spatial buckets.

Each row has a unit vector and its search radius as a ``chord`` length, so one job can handle several radii.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chargegrid.functions.sphere import AXES, squared_chord
from chargegrid.operators.scaling import is_broadcastable, lookup_join

BUCKET_COLS = tuple(f"bucket_{axis}" for axis in AXES)

# Bucket width in multiples of the radius, so a search overlaps at most two buckets per axis.
_BUCKET_RADII = 3


def assign_bucket(df: DataFrame, radius: str = "chord", prefix: str = "") -> DataFrame:
    """Add the coordinates of the bucket containing each row."""
    width = f"({_BUCKET_RADII} * {radius})"
    return df.selectExpr(
        "*", *(f"floor({prefix}{axis} / {width}) AS bucket_{axis}" for axis in AXES)
    )


def explode_to_nearby_buckets(df: DataFrame, radius: str = "chord") -> DataFrame:
    """Replicate each row to every bucket that its search radius overlaps."""
    width = f"({_BUCKET_RADII} * {radius})"
    for axis in AXES:
        bucket_range = f"sequence(floor(({axis} - {radius}) / {width}), floor(({axis} + {radius}) / {width}))"
        df = df.selectExpr("*", f"explode({bucket_range}) AS bucket_{axis}")
    return df


def prefix_as_other(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``chord``, plus the unit vector and the given columns prefixed with ``other_``."""
    return df.selectExpr(
        "chord", *(f"{name} AS other_{name}" for name in (*AXES, *columns))
    )


def join_within_radius(
    probes: DataFrame, candidates: DataFrame, max_rows: int, radius: str = "chord"
) -> DataFrame:
    """Join each probe to every candidate that has the same ``chord`` and lies within the radius.

    ``candidates`` must come from :func:`prefix_as_other`. Probes must have bounded density, which keeps the number of
    pairs linear. Candidates may be arbitrarily dense, as skewed buckets are split. ``max_rows`` is an upper bound on
    the row count of either side.
    """
    exploded = explode_to_nearby_buckets(probes, radius)
    bucketed = assign_bucket(candidates, radius, "other_")
    left_df, lookup_df = (
        (exploded, bucketed) if is_broadcastable(max_rows) else (bucketed, exploded)
    )
    pairs = lookup_join(left_df, lookup_df, ["chord", *BUCKET_COLS], "inner", max_rows)
    return pairs.filter(
        squared_chord("other_") <= expr(f"({radius}) * ({radius})")
    ).drop(*BUCKET_COLS)

"""Column expressions for charge-point statuses and IDs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, when

from chargegrid.config import AVAILABLE, OCCUPIED, STATUS_MAPPING
from chargegrid.functions.columns import column
from chargegrid.functions.numeric import percent


def common_status(
    status: Column | str = "status", recoding: Mapping[str, str] = STATUS_MAPPING
) -> Column:
    """Map a status to its canonical value. Only exact matches are mapped, so misspelled values stay visible."""
    status = column(status)
    mapped_status = status
    for alias, canonical in recoding.items():
        mapped_status = when(status == alias, canonical).otherwise(mapped_status)
    return mapped_status


def _get_status_aliases(canonical: str) -> list[str]:
    return [
        canonical,
        *(alias for alias, target in STATUS_MAPPING.items() if target == canonical),
    ]


def is_available(status: Column | str = "status") -> Column:
    """Check whether the status is the canonical or national value for available."""
    return column(status).isin(_get_status_aliases(AVAILABLE))


def is_occupied(status: Column | str = "status") -> Column:
    """Check whether the status is the canonical or national value for occupied."""
    return column(status).isin(_get_status_aliases(OCCUPIED))


def status_rank(status: Column | str = "status") -> Column:
    """Return a small integer sort key for a canonical status. Only available and occupied get unique ranks."""
    status = column(status)
    return sum(
        (status >= bound).cast("int") + (status > bound).cast("int")
        for bound in (AVAILABLE, OCCUPIED)
    )


def availability_pct() -> Column:
    """Return the percentage of in-service points that are available, from the ``available`` and ``occupied`` counts."""
    return percent("available", col("available") + col("occupied"), 1)


def to_roaming_id(local_id: Column | str) -> Column:
    """Convert a local ID to a roaming ID by removing the ``*`` separators."""
    return replace(column(local_id), lit("*"))

"""Expressions for extracting districts from addresses and official codes, and for formatting district labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lpad,
    regexp_extract,
    substring,
    substring_index,
    try_element_at,
    when,
)

from chargegrid.config import Territory
from chargegrid.functions.columns import column

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def district_from_address(
    address: Column | str, territory: Territory = Territory()
) -> Column:
    """Extract the district from the last two digits of the first standalone department postcode, or null if invalid."""
    # A literal prefix lets the regex engine skip ahead. The lookbehind spans up to two UTF-16 code units so that it
    # also matches letters outside the Basic Multilingual Plane.
    prefix_pattern = (
        f"{territory.department}(?<!{_WORD_CHARACTER}{{1,2}}{territory.department})"
    )
    postcode_pattern = f"{prefix_pattern}[0-9]([0-9]{{2}})(?!{_WORD_CHARACTER})"
    digits = regexp_extract(address, postcode_pattern, 1)
    # A map lookup evaluates the regex once, whereas a range check would evaluate it for each bound.
    map_entries = ", ".join(
        f"'{district:02d}', {district}"
        for district in range(1, territory.districts + 1)
    )
    return try_element_at(expr(f"map({map_entries})"), digits)


def is_district_code(code: Column | str, territory: Territory = Territory()) -> Column:
    """Check for an exact match with a district's commune code. This predicate can be pushed down to Parquet scans."""
    return column(code).isin(territory.commune_codes)


def district_from_code(
    code: Column | str, territory: Territory = Territory()
) -> Column:
    """Return the district whose commune code matches exactly, or null if there is none."""
    return when(
        is_district_code(code, territory), substring(code, -2, 2).try_cast("int")
    )


def district_from_loose_code(
    code: Column | str, territory: Territory = Territory()
) -> Column:
    """Like :func:`district_from_code`, but ignore a decimal suffix such as the ``.0`` added by spreadsheets."""
    return district_from_code(substring_index(code, ".", 1), territory)


def district_from_block(
    block_code: Column | str, territory: Territory = Territory()
) -> Column:
    """Extract the district from a census block code, which is prefixed with its commune code."""
    return district_from_code(
        substring(block_code, 1, len(territory.commune_prefix) + 2), territory
    )


def commune_code(district: Column | str, territory: Territory = Territory()) -> Column:
    """Return the commune code of a district."""
    return concat(
        lit(territory.commune_prefix), lpad(column(district).cast("string"), 2, "0")
    )


def district_label(
    district: Column | str = "district", suffix: str = " arr."
) -> Column:
    """Format a district as a French ordinal: ``1er arr.``, ``2e arr.`` and so on."""
    district = column(district)
    return concat(
        district.cast("string"),
        when(district == 1, "er" + suffix).otherwise("e" + suffix),
    )

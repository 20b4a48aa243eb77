"""Strict string parsers that return null for malformed values.

Spark's casts are too lenient for feed data (``7d``, ``NaN``, a bare year), so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    split,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from chargegrid.functions.columns import column

# A decimal number with optional sign, exponent and surrounding spaces; an ISO 8601 date; an ISO 8601 timestamp.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number as a double. Values such as ``7,4``, ``7d`` and ``NaN`` become null."""
    text = column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_long(text: Column | str) -> Column:
    """Parse a decimal number and truncate it to a long. Exact over the full 64-bit range, and null on overflow."""
    magnitude = F.abs(parse_double(text))
    # Check the magnitude first so that extreme exponents never reach the arbitrary-precision cast.
    exact_value = trim(column(text)).try_cast("decimal(38,19)").try_cast("bigint")
    return when(magnitude < 1, lit(0).cast("bigint")).when(
        magnitude < 1e19, exact_value
    )


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    text = column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp. Seconds and a UTC offset are required, so the session time zone has no effect."""
    text = column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


_PARSERS = {
    StringType: column,
    DoubleType: parse_double,
    LongType: parse_long,
    IntegerType: lambda text: parse_long(text).try_cast("int"),
    DateType: parse_date,
    TimestampType: parse_instant,
}


def parse_as(text: Column | str, data_type: DataType) -> Column:
    """Parse a string as the given type, falling back to Spark's lenient cast for types without a strict parser."""
    parser = _PARSERS.get(type(data_type))
    return parser(text) if parser else column(text).try_cast(data_type)


def parse_coordinates(
    text: Column | str, longitude_first: bool
) -> tuple[Column, Column]:
    """Parse (latitude, longitude) from ``lat, lon`` or, if ``longitude_first``, from ``[lon, lat]``."""
    parts = split(btrim(text, lit("[]")) if longitude_first else column(text), ",")
    first = parse_double(get(parts, 0))
    second = parse_double(get(parts, 1))
    return (second, first) if longitude_first else (first, second)


def parse_json_document(text: Column | str, schema: str) -> Column:
    """Strictly parse one JSON value with the given schema, returning null if it is truncated or has trailing content.

    ``from_json`` alone returns partial results on error and ignores trailing content. Wrapping the input in an object
    makes both cases invalidate the wrapper, so they are reported in the corrupt-record field.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "fault",
    }
    wrapped = concat(lit('{"document":'), text, lit(',"closed":true}'))
    parsed = from_json(
        wrapped, f"document {schema}, closed boolean, fault string", options
    )
    valid_records = F.filter(
        array(parsed), lambda record: record["closed"] & record["fault"].isNull()
    )
    return get(valid_records, 0)["document"]

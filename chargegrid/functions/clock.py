"""UTC date and time arithmetic on epoch offsets, so that results never depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_seconds,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(
        lit(
            (to_utc(moment) - datetime.fromtimestamp(0, UTC))
            // timedelta(microseconds=1)
        )
    )


def period_index(moment: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods from the epoch to the timestamp. The period must be at least one second."""
    return floor(unix_seconds(moment) / (period_micros // MICROS_PER_SECOND))


def period_start(index: Column, period_micros: int) -> Column:
    """Return the start timestamp of a period, given its index from :func:`period_index`."""
    return timestamp_micros(index.cast("bigint") * period_micros)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(moment, MICROS_PER_DAY).cast("int"))


def utc_hour(moment: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(moment, MICROS_PER_HOUR), 24).cast("int")

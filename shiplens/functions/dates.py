"""Dates, durations and time zones.

Casting a timestamp to a date depends on the session time zone. These functions use epoch offsets
instead, so a job gives the same result on every cluster.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    month,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

from shiplens.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

DayMode = Literal["calendar", "elapsed"]

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def hours_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / (SECONDS_PER_HOUR * 1_000_000)


def day_diff(
    end: ColumnOrName, start: ColumnOrName, mode: DayMode = "calendar"
) -> Column:
    """Return the number of days from ``start`` to ``end`` as a bigint.

    ``calendar`` counts UTC date boundaries crossed. ``elapsed`` counts whole 24-hour periods,
    truncated toward zero. From 23:00 to 01:00 the next day, they return 1 and 0 respectively.
    """
    if mode == "calendar":
        return datediff(utc_date(end), utc_date(start)).cast("bigint")
    if mode == "elapsed":
        return (seconds_between(end, start) / SECONDS_PER_DAY).cast("bigint")
    raise ValueError(f"mode must be 'calendar' or 'elapsed', not {mode!r}")


def month_number(date: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return (year(date) * 12 + month(date)).cast("bigint")


def to_local_timestamp(timestamp: ColumnOrName, zone: str) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), expr(EPOCH_NTZ))
    return convert_timezone(lit("UTC"), lit(zone), utc_ntz)


def ntz_to_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    since_epoch = as_column(timestamp_ntz) - expr(EPOCH_NTZ)
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))

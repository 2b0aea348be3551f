"""Strict parsers for timestamps and numbers in raw string columns.

Spark's casts are lenient: they trim whitespace and accept ``NaN``, ``1e3`` or a date without a
time. The export uses one format per type, so anything else is malformed and parses to null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, when

from shiplens.functions import ColumnOrName, as_column
from shiplens.functions.dates import EPOCH_NTZ

Parser = Callable[[ColumnOrName], Column]

# Sum cents in a wider type to avoid overflow.
WIDE_CENTS_TYPE = "decimal(20,0)"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_INTEGER_PATTERN = r"\A-?\d{1,18}\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp."""
    text = as_column(text)
    since_epoch = text.try_cast("timestamp_ntz") - expr(EPOCH_NTZ)
    return when(
        text.rlike(_TIMESTAMP_PATTERN), timestamp_seconds(since_epoch.cast("bigint"))
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse up to 18 digits with an optional minus sign as a bigint."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_cents(text: ColumnOrName) -> Column:
    """Parse an amount as integer cents using decimal arithmetic, rounding half away from zero."""
    text = as_column(text)
    return when(
        text.rlike(_DECIMAL_PATTERN),
        (text.try_cast("decimal(19,2)") * 100).try_cast("bigint"),
    )


def is_missing(text: ColumnOrName) -> Column:
    """Return true for null or empty strings."""
    text = as_column(text)
    return text.isNull() | (text == "")


def is_malformed(text: ColumnOrName, parser: Parser) -> Column:
    """Return true for non-empty strings that ``parser`` cannot parse."""
    return ~is_missing(text) & parser(text).isNull()

"""Timestamp expressions that use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,9})?"
ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def parse_timestamp(column: str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` (space or `T` separator), returning null for invalid input.

    Fractional seconds and a zone offset are optional. Timestamps without an offset are UTC.
    """
    text = col(column)
    with_offset = when(text.rlike(rf"{DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.when(
        text.rlike(rf"{DATETIME_PATTERN}{ZONE_OFFSET_PATTERN}\z"), text
    ).try_cast("timestamp")


def utc_date(column: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(column) / 86_400).cast("int"))


def truncate_timestamp(column: str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other `interval`."""
    epoch_micros = unix_micros(column)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_hour(column: str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(floor(unix_seconds(column) / 3_600), lit(24)).cast("int")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def to_micros(interval: timedelta) -> int:
    """Convert a timedelta to microseconds."""
    return interval // timedelta(microseconds=1)

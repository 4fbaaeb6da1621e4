"""UTC time arithmetic on epoch seconds, so that results never depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    replace,
    rint,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000

_LOCAL_TIME_LENGTH = len("2025-11-03 14:00:00")
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def epoch_minute(time: ColumnOrName) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return floor(unix_seconds(time) / 60)


def epoch_hour(time: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(time) / 3600)


def epoch_day(time: ColumnOrName) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return floor(unix_seconds(time) / 86400).cast("int")


def from_epoch_hour(hour: ColumnOrName) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_seconds(as_column(hour) * 3600)


def floor_hour(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of its UTC hour."""
    return from_epoch_hour(epoch_hour(time))


def floor_day(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of its UTC day."""
    return from_epoch_hour(epoch_day(time).cast("long") * 24)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(epoch_day(time))


def add_hours(time: ColumnOrName, hours: Column | int) -> Column:
    """Add a number of elapsed hours to ``time``."""
    return timestamp_micros(unix_micros(time) + hours * MICROS_PER_HOUR)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert possibly fractional epoch milliseconds to a timestamp, or null if out of range."""
    return timestamp_micros(rint(as_column(millis) * 1000).try_cast("long"))


def format_utc(time: ColumnOrName) -> Column:
    """Format ``time`` in UTC as ``2025-11-03 14:05:09``, truncating fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def iso_text(time: ColumnOrName) -> Column:
    """Format ``time`` as ISO 8601 (``2025-11-03T14:05:09Z``), the format used for data exchange."""
    return concat(replace(format_utc(time), lit(" "), lit("T")), lit("Z"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a date and time separated by ``T`` or a space, with an optional ``Z`` or offset (UTC by default).

    Returns null for other formats and for invalid dates.
    """
    text = as_column(text)
    zoned_text = when(
        length(text) == _LOCAL_TIME_LENGTH, concat(text, lit("Z"))
    ).otherwise(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), zoned_text.try_cast("timestamp"))

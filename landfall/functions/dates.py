"""Date and timestamp expressions.

Spark's built-in date functions use the session time zone. These work from epoch microseconds, so
a record is written to the same partition regardless of which session writes it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    day,
    expr,
    from_utc_timestamp,
    get,
    lit,
    lpad,
    month,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_millis,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
    year,
)

from landfall.functions.numbers import floor_div

MICROS_PER_SECOND = 10**6
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Inclusive bounds of years 1 to 9999, the range that fits a four-digit year partition.
_MIN_TIMESTAMP_MICROS = -62_135_596_800 * MICROS_PER_SECOND
_MAX_TIMESTAMP_MICROS = 253_402_300_800 * MICROS_PER_SECOND - 1

_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TWO_DIGITS = f"array{tuple(f'{number:02d}' for number in range(32))}"


def is_in_calendar_range(timestamp: Column) -> Column:
    """Check whether the UTC year is between 1 and 9999. Null input returns null."""
    return unix_micros(timestamp).between(_MIN_TIMESTAMP_MICROS, _MAX_TIMESTAMP_MICROS)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date, with no restriction on the year."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def to_local_date(timestamp: Column, timezone: str = "UTC") -> Column:
    """Return the date in ``timezone``, or null outside years 1 to 9999."""
    local_ts = _shift_to_timezone(timestamp, timezone)
    return when(is_in_calendar_range(local_ts), utc_date(local_ts))


def to_local_timestamp_ntz(timestamp: Column, timezone: str = "UTC") -> Column:
    """Return the local time in ``timezone`` as TIMESTAMP_NTZ, or null outside years 1 to 9999."""
    local_ts = _shift_to_timezone(timestamp, timezone)
    timestamp_ntz = timestamp_add(
        "MICROSECOND", unix_micros(local_ts), expr(_NTZ_EPOCH_SQL)
    )
    return when(is_in_calendar_range(local_ts), timestamp_ntz)


def from_utc_timestamp_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    return timestamp_micros(
        timestamp_diff("MICROSECOND", expr(_NTZ_EPOCH_SQL), timestamp_ntz)
    )


def format_local_timestamp(timestamp: Column, timezone: str = "UTC") -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in ``timezone``, with fractional seconds if nonzero."""
    return to_local_timestamp_ntz(timestamp, timezone).cast("string")


def date_parts(date: Column) -> dict[str, Column]:
    """Return a date's ``year``, ``month`` and ``day`` as zero-padded strings."""
    two_digit_lookup = expr(_TWO_DIGITS)
    return {
        "year": lpad(year(date).cast("string"), 4, "0"),
        "month": get(two_digit_lookup, month(date)),
        "day": get(two_digit_lookup, day(date)),
    }


def partition_date() -> Column:
    """Parse a date from the ``year``, ``month`` and ``day`` string columns; null if invalid."""
    date_str = concat("year", lit("-"), "month", lit("-"), "day")
    return when(
        date_str.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), date_str.try_cast("date")
    )


def floor_to_millis(timestamp: Column) -> Column:
    """Truncate a timestamp to milliseconds, matching the precision of the JSON sink."""
    return timestamp_millis(unix_millis(timestamp))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return try_subtract(unix_micros(end), unix_micros(start))


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def _shift_to_timezone(timestamp: Column, timezone: str) -> Column:
    if timezone == "UTC":
        return timestamp
    # Timestamps far outside the supported range could overflow when the UTC offset is added.
    in_safe_range = unix_micros(timestamp).between(
        _MIN_TIMESTAMP_MICROS - MICROS_PER_DAY, _MAX_TIMESTAMP_MICROS + MICROS_PER_DAY
    )
    return when(in_safe_range, from_utc_timestamp(timestamp, timezone))

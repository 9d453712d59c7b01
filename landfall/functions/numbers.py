"""Exact integer division, strict numeric parsing and byte unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    format_number,
    lit,
    nullif,
    pmod,
    regexp_substr,
    when,
)

MIB = 2**20
GIB = 2**30


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down. Exact at full 64-bit precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding up."""
    return -floor_div(-dividend, divisor)


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_digits(text: Column) -> Column:
    """Check whether ``text`` consists of one or more ASCII digits."""
    return text.rlike(r"^\d+\z")


def parse_digits(text: Column) -> Column:
    """Parse a digit-only string as BIGINT; null for any other input or on overflow."""
    return when(is_digits(text), text.try_cast("bigint"))


def parse_quantity(text: Column, unit: str) -> Column:
    """Parse the unsigned decimal from a string such as ``81.25MB``; null for any other input."""
    number_str = regexp_substr(text, lit(rf"^\d+(?:\.\d+)?(?=\Q{unit}\E\z)"))
    return nullif(number_str.cast("double"), lit(float("inf")))


def bytes_to_unit(size_bytes: Column, unit: int) -> Column:
    """Convert bytes to ``MIB`` or ``GIB``, using half-even rounding to two decimal places."""
    return bround(size_bytes / unit, 2)


def format_with_commas(count: Column) -> Column:
    """Format an integer with thousands separators, e.g. ``1,204,311``."""
    return format_number(count, 0)

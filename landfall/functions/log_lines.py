"""Log line parsing: ``yyyy-MM-dd HH:mm:ss - logger - file - LEVEL - TAG | key=value | ...``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    instr,
    lit,
    map_from_entries,
    regexp_substr,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_timestamp,
    when,
)

from landfall.functions.binding import with_value

ANY_TAG = "[A-Z0-9_]+"

_HEADER = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?: - [^ ]+){3} - "


def logged_at(line: Column) -> Column:
    """Parse the UTC timestamp of a header line; null for any other line."""
    timestamp = try_to_timestamp(concat(substring(line, 1, 19), lit("Z")))
    return when(line.rlike(_HEADER), timestamp)


def has_tag(line: Column, tag_pattern: str = ANY_TAG) -> Column:
    """Check whether a line has a header and its message starts with a matching tag."""
    return (
        line.rlike(rf"{_HEADER}(?:{tag_pattern})(?: \| |\z)")
        & logged_at(line).isNotNull()
    )


def parse_header(line: Column) -> dict[str, Column]:
    """Extract ``logger``, ``file``, ``level`` and ``message`` from a header line."""
    tokens = split(line, " ", 10)
    positions = {"logger": 3, "file": 5, "level": 7, "message": 9}
    return {name: get(tokens, position) for name, position in positions.items()}


def split_message(line: Column) -> Column:
    """Split the message of a header line on the `` | `` delimiter."""
    return split(parse_header(line)["message"], r" \| ")


def extract_tag(parts: Column) -> Column:
    """Return the first message part if it is a tag, otherwise null."""
    return regexp_substr(parts[0], lit(rf"^{ANY_TAG}\z"))


def field_values(parts: Column, key: str) -> Column:
    """Return all values of ``key`` in a tagged message, in order."""
    prefix = f"{key}="
    matches = F.filter(parts, lambda part: part.startswith(prefix))
    return transform(matches, lambda part: substr(part, lit(len(prefix) + 1)))


def field_value(parts: Column, key: str) -> Column:
    """Return the first value of ``key`` in a tagged message, or null if the key is missing."""
    return get(field_values(parts, key), 0)


def field_map(parts: Column) -> Column:
    """Parse ``key=value`` message parts into a map, skipping the first part.

    Duplicate keys keep their first value.
    """
    pairs = F.filter(parts, lambda part, index: (index > 0) & part.contains("="))

    def parse_entry(pair: Column) -> Column:
        value = substr(pair, instr(pair, "=") + 1)
        return struct(substring_index(pair, "=", 1).alias("key"), value.alias("value"))

    def deduplicate_by_key(entries: Column) -> Column:
        def keep_first_occurrences(keys: Column) -> Column:
            return F.filter(
                entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
            )

        return with_value(entries["key"], keep_first_occurrences)

    return map_from_entries(
        with_value(transform(pairs, parse_entry), deduplicate_by_key)
    )

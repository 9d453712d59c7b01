"""Object path and folder URI parsing. All comparisons are literal and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    try_to_date,
    url_decode,
    when,
)

from landfall.schema import DATE_COLUMNS

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DATE_PARTITION_PATTERN = r"/year=([^/]+)/month=([^/]+)/day=([^/]+)/"
_DATA_FILE_PATTERN = DATE_PARTITION_PATTERN + r"[^/]+\z"


def ensure_trailing_slash(uri: Column) -> Column:
    """Return ``uri`` with a trailing ``/``, or null if it is null or empty."""
    return when(uri.endswith("/"), uri).when(uri != "", concat(uri, lit("/")))


def unescape_path(path: Column) -> Column:
    """URL-decode a path from Spark's ``_metadata`` column to match the object store path."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def file_name(path: Column) -> Column:
    """Return the segment after the last ``/``, which is empty for a folder marker."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the prefix up to and including the last ``/``, or an empty string if there is none."""
    return left(path, length(path) - length(file_name(path)))


def ancestor_folders(path: Column) -> Column:
    """Return every prefix of ``path`` that ends in ``/``, shortest first."""
    segments = split(path, "/")
    folder_segments = F.slice(segments, 1, size(segments) - 1)
    return transform(
        folder_segments,
        lambda _, index: concat(
            array_join(F.slice(segments, 1, index + 1), "/"), lit("/")
        ),
    )


def is_folder_marker(path: Column) -> Column:
    """Check whether an object is a folder placeholder."""
    return path.endswith("/")


def is_hidden(path: Column) -> Column:
    """Check whether any segment starts with ``_`` or ``.``. Spark file sources skip such paths."""
    return path.rlike(r"(?:^|/)[_.]")


def is_data_file(path: Column) -> Column:
    """Check whether the path ends in ``/year=Y/month=M/day=D/NAME``."""
    return path.rlike(_DATA_FILE_PATTERN)


def partition_values(path: Column) -> dict[str, Column]:
    """Extract a data file's ``year``, ``month`` and ``day`` strings; nulls for any other path."""
    values = (regexp_extract(path, _DATA_FILE_PATTERN, group) for group in (1, 2, 3))
    return {
        name: nullif(nullif(value, lit("")), lit(NULL_PARTITION))
        for name, value in zip(DATE_COLUMNS, values)
    }


def parse_partition_date(path: Column) -> Column:
    """Parse the date from a data file's ``year=yyyy/month=MM/day=dd`` path; null if invalid."""
    partition_path = regexp_extract(
        path, r"/year=((?!0000)\d{4}/month=\d\d/day=\d\d)/[^/]+\z", 1
    )
    return try_to_date(regexp_replace(partition_path, r"/[a-z]+=", "-"))

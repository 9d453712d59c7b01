"""Batch and streaming readers for a folder of JSON files with a declared schema.

Files are read as lines and decoded by :mod:`landfall.operators.decode`, so a file, a stream and a
string column all produce the same records.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, octet_length, substring_index
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from landfall.functions.paths import unescape_path
from landfall.operators.decode import parse_raw_records, cast_fields
from landfall.schema import RECORD_SCHEMA
from landfall.settings import DEFAULT_MAX_FILES_PER_TRIGGER
from landfall.storage import hadoop

# By default a stream skips files a week older than the newest, and stops tracking their paths.
_UNLIMITED_FILE_AGE = "365000d"


def read_json(
    spark: SparkSession,
    folder: str,
    schema: StructType = RECORD_SCHEMA,
    *,
    recursive: bool = False,
    lenient_times: bool = False,
) -> DataFrame:
    """Read records from the files currently in ``folder``."""
    return _parse_records(
        load_lines(spark.read, folder, recursive), schema, lenient_times
    )


def read_json_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = RECORD_SCHEMA,
    *,
    max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER,
    max_bytes: int | None = None,
    recursive: bool = False,
    lenient_times: bool = False,
) -> DataFrame:
    """Stream records from the files in ``folder``, reading each path once regardless of file age.

    A micro-batch is limited to ``max_files`` new files, or to ``max_bytes`` if set. The rest are
    deferred to later batches. ``lenient_times`` also accepts anything Spark's own timestamp parser
    does, which reads ``"2025"`` as a date and ``"12:30"`` as a time on the current date.
    """
    rate_limit = (
        {"maxBytesPerTrigger": max_bytes}
        if max_bytes
        else {"maxFilesPerTrigger": max_files}
    )
    lines = load_lines(spark.readStream.options(**rate_limit), folder, recursive)
    return _parse_records(lines, schema, lenient_times)


def load_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, recursive: bool = False
) -> DataFrame:
    """Load each ``line`` of the non-hidden files in ``folder``, and subfolders if ``recursive``.

    Recursive file lookup is always enabled, and unwanted nested files are pruned before reading.
    Spark's default lookup is unsafe with producer-chosen names: a file such as ``report[1].json``
    makes a stream read the rest of that batch twice, and a subfolder such as ``retry=1`` hides all
    its sibling files.
    """
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="[!_.]*")
    lines = (
        reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        .schema("line string")
        .text(folder, lineSep="\n")
    )
    if recursive:
        return lines
    path = col("_metadata.file_path")
    prefix = hadoop.qualify_uri(lines.sparkSession, folder).rstrip("/") + "/"
    is_top_level = substring_index(path, "/", prefix.count("/") + 1) == path
    # Spark evaluates the filter on every row, so check a cheaper common-case predicate first.
    parent_bytes = octet_length(path) - octet_length("_metadata.file_name")
    parent_matches_prefix = (parent_bytes == len(prefix.encode())) & path.startswith(
        prefix
    )
    return lines.filter(parent_matches_prefix | is_top_level)


def source_file_name() -> Column:
    """Return the name of the file that a row was read from."""
    return unescape_path(col("_metadata.file_name"))


def _parse_records(
    lines: DataFrame, schema: StructType, lenient_times: bool = False
) -> DataFrame:
    return parse_raw_records(lines, schema).select(
        cast_fields(col("raw"), schema, lenient_times)
    )

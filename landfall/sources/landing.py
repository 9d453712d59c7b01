"""Write data to a source folder for the ingest job to pick up.

The job reads each path once, so these writers generate unique file names unless names are provided.
Files become visible only when they are complete.
"""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    pmod,
    struct,
    substring,
    timestamp_micros,
    translate,
    unix_micros,
)

from landfall.functions.dates import MICROS_PER_SECOND, format_local_timestamp
from landfall.functions.json_text import LOSSLESS_JSON_OPTIONS
from landfall.functions.numbers import floor_div
from landfall.functions.paths import file_name
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import row_number, running
from landfall.session import get_shuffle_partitions
from landfall.sources.listing import list_files
from landfall.storage import hadoop, task_files
from landfall.storage.compression import FAST_GZIP_OPTIONS
from landfall.storage.folders import map_partitions_in_folder, resolve_task_folder
from landfall.storage.scratch import materialize

# Write only data files to a source folder: no ``_SUCCESS`` marker and no local checksum files.
DATA_FILES_ONLY_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Gzip is not splittable (one task reads the whole file), so limit the records per file.
_COMPRESSED_WRITE_OPTIONS = FAST_GZIP_OPTIONS | {"maxRecordsPerFile": "100000"}


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files, one or more per task."""
    lines.select("line").write.mode("append").options(**DATA_FILES_ONLY_OPTIONS).text(
        folder
    )


def write_records(records: DataFrame, folder: str, *, compress: bool = False) -> None:
    """Write typed rows as JSON Lines files with microsecond precision, gzipped if ``compress``."""
    options = (
        DATA_FILES_ONLY_OPTIONS
        | LOSSLESS_JSON_OPTIONS
        | (_COMPRESSED_WRITE_OPTIONS if compress else {})
    )
    records.write.mode("append").options(**options).json(folder)


def write_named_files(parts: DataFrame, folder: str) -> int:
    """Write one file per relative ``path`` from its binary ``content``, ordered by ``part_no``.

    The sort can spill to disk and the output is streamed, so a file need not fit in memory.
    As with any upload, an existing file at the same path is overwritten. Returns the file count.
    """
    num_partitions = get_shuffle_partitions(parts.sparkSession)
    sorted_parts = parts.repartition(num_partitions, "path").sortWithinPartitions(
        "path", "part_no"
    )
    return _run_write_tasks(sorted_parts.drop("part_no"), folder, task_files.write_task)


def encode_line(line: Column) -> Column:
    """Encode a line as newline-terminated UTF-8. Null becomes empty bytes."""
    return coalesce(concat(line, lit("\n")), lit("")).cast("binary")


def write_uploads(uploads: DataFrame, lines: DataFrame, folder: str) -> int:
    """Write each upload's lines to its ``path``, which must be unique. Returns the file count.

    An upload without lines produces an empty file.
    """
    paths = uploads.select("upload_id", "path")
    lines_with_paths = lookup_join(lines, paths, ["upload_id"]).unionByName(
        paths, allowMissingColumns=True
    )
    parts = lines_with_paths.select(
        "path",
        col("line_no").alias("part_no"),
        encode_line(col("line")).alias("content"),
    )
    return write_named_files(parts, folder)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each ``path``, by ``landed_at`` and then ``upload_id``."""
    latest = F.max(struct("landed_at", "upload_id")).alias("latest")
    return uploads.groupBy("path").agg(latest).select("path", "latest.*")


def timestamped_name(
    path: Column, timestamp: Column, extra_nanos: Column | int = 0
) -> Column:
    """Build the name ``yyyyMMdd_HHmmss_<nine fractional digits>_<file name>``, in UTC.

    ``extra_nanos`` supplies the sub-microsecond digits and must be below 1,000.
    """
    datetime_text = translate(
        substring(format_local_timestamp(timestamp), 1, 19), " -:", "_"
    )
    nanos = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)) * 1000 + extra_nanos
    return format_string("%s_%09d_%s", datetime_text, nanos, file_name(path))


def write_timestamped_uploads(
    uploads: DataFrame, lines: DataFrame, folder: str
) -> DataFrame:
    """Write uploads directly to ``folder`` under timestamped names, so re-uploads are ingested.

    Returns the stored ``path`` of each ``upload_id``. If names collide, the highest id is kept.
    """
    renamed = uploads.withColumn(
        "path", timestamped_name(col("path"), col("landed_at"))
    )
    deduplicated = renamed.groupBy("path").agg(F.max("upload_id").alias("upload_id"))
    write_uploads(deduplicated, lines, folder)
    return deduplicated


def upload_files(spark: SparkSession, origin: str, folder: str) -> DataFrame:
    """Copy a file, or a folder's files, directly into ``folder``, prefixed with the current time.

    Nested, hidden and empty files are included. Only paths are shuffled and the bytes are streamed,
    so a file may have any size. Files with the same name get timestamps a nanosecond apart. Returns
    each relative ``path`` with its ``stored_name``.
    """
    if hadoop.is_file(spark, origin):
        origin, _, name = hadoop.qualify_uri(spark, origin).rpartition("/")
        files = spark.range(1).select(lit(name).alias("path"))
    else:
        files = list_files(spark, origin)
    path = col("path")
    named_files = files.withColumn("name", file_name(path))
    numbered_files = running(named_files, ["name"], ["path"], n=row_number())
    nanos = col("n") + time.time_ns()
    stored_name = timestamped_name(
        path, timestamp_micros(floor_div(nanos, 1000)), nanos % 1000
    )
    manifest = materialize(
        numbered_files.select(path, stored_name.alias("stored_name"))
    )
    copy_files(manifest, f"{origin}/", folder)
    return manifest


def copy_files(files: DataFrame, origin: str, folder: str) -> int:
    """Copy each ``path`` under ``origin`` to ``stored_name`` in ``folder`` and return the count."""
    spark = files.sparkSession
    copy_task = partial(task_files.copy_task, origin=resolve_task_folder(spark, origin))
    repartitioned = files.repartition(spark.sparkContext.defaultParallelism, "path")
    return _run_write_tasks(repartitioned, folder, copy_task)


def _run_write_tasks(df: DataFrame, folder: str, task: Callable) -> int:
    with hadoop.TemporaryFolder(df.sparkSession, folder, ".staging") as staging:
        staged_task = partial(task, staging=staging.name)
        write_results = map_partitions_in_folder(
            df, folder, staged_task, task_files.WRITE_RESULT_DDL
        )
        return write_results.agg(F.sum("files")).first()[0] or 0

"""Distributed listing of a folder tree, without reading file contents."""

import itertools
import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from landfall.functions.numbers import GIB, MIB, bytes_to_unit, format_with_commas
from landfall.operators.ordered import row_number, running
from landfall.run_log import log_event
from landfall.storage import task_files
from landfall.storage.folders import map_partitions_in_folder
from landfall.storage.scratch import create_scratch_folder


def list_files(
    spark: SparkSession, folder: str, listing_folder: str | None = None
) -> DataFrame:
    """List the relative ``path``, ``size_bytes`` and ``modified_at`` of each file under ``folder``.

    Hidden and empty files are included. The tree is traversed breadth-first, and each level's
    folder listings and file size lookups are distributed across the cluster. Missing or unreadable
    folders are logged and skipped. The result is written to the new folder ``listing_folder``,
    where :func:`read_stored_listing` can reload it, or to scratch space by default.
    """
    listing_folder = listing_folder or create_scratch_folder(spark, "listing")
    num_partitions = spark.sparkContext.defaultParallelism
    schema = task_files.LISTING_DDL
    frontier = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    for depth in itertools.count():
        entries = map_partitions_in_folder(
            frontier, folder, task_files.list_task, schema
        )
        repartitioned = entries.repartition(num_partitions, "path")
        sized_entries = map_partitions_in_folder(
            repartitioned, folder, task_files.size_task, schema
        )
        sized_entries.write.parquet(f"{listing_folder}/depth={depth}")
        level_entries = spark.read.schema(schema).parquet(
            f"{listing_folder}/depth={depth}"
        )
        if not (folder_count := _count_folders_and_log_errors(level_entries, folder)):
            break
        frontier = level_entries.filter("kind = 'folder'").repartition(
            min(folder_count, num_partitions), "path"
        )
    return read_stored_listing(spark, listing_folder)


def read_stored_listing(spark: SparkSession, listing_folder: str) -> DataFrame:
    """Read the file entries of a listing written by :func:`list_files`."""
    entries = spark.read.schema(task_files.LISTING_DDL).parquet(listing_folder)
    return entries.filter("kind = 'file'").select("path", "size_bytes", "modified_at")


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """List files with full paths, as expected by the ``store_objects`` reports."""
    prefix = lit(folder.rstrip("/") + "/")
    return list_files(spark, folder).withColumn("path", concat(prefix, "path"))


def number_files(files: DataFrame) -> DataFrame:
    """Add ``file_num``, a 1-based row number in code point order of ``path``."""
    return running(files, [], ["path"], file_num=row_number())


def with_size_units(files: DataFrame, bytes_column: str = "size_bytes") -> DataFrame:
    """Add the size in MiB and GiB to two decimals, and as text with thousands separators."""
    size = col(bytes_column)
    return files.withColumns(
        {
            "size_mb": bytes_to_unit(size, MIB),
            "size_gb": bytes_to_unit(size, GIB),
            "size_text": format_with_commas(size),
        }
    )


def summarize_files(files: DataFrame) -> DataFrame:
    """Return one row with the file count and the total size in bytes, MiB and GiB."""
    total_bytes = coalesce(F.sum("size_bytes"), lit(0))
    return files.agg(
        F.count("*").alias("total_files"),
        total_bytes.alias("total_bytes"),
        bytes_to_unit(total_bytes, MIB).alias("total_size_mb"),
        bytes_to_unit(total_bytes, GIB).alias("total_size_gb"),
    )


def log_totals(files: DataFrame) -> Row:
    """Log and return the totals of a listing, without collecting individual file entries."""
    totals = summarize_files(files).first()
    log_event("LISTING_TOTALS", **totals.asDict())
    return totals


def build_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered files under ``folder`` with their sizes, and log the totals."""
    files = list_files(spark, folder)
    log_totals(files)
    return with_size_units(number_files(files)).select(
        "path", "file_num", "size_bytes", "size_mb", "size_text"
    )


def compute_file_digests(files: DataFrame, folder: str) -> DataFrame:
    """Compute ``size_bytes`` and ``content_sha256`` by reading each ``path`` under ``folder``."""
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    paths = files.select("path").repartition(num_partitions, "path")
    return map_partitions_in_folder(
        paths, folder, task_files.digest_task, task_files.DIGEST_DDL
    )


def _count_folders_and_log_errors(level_entries: DataFrame, folder: str) -> int:
    """Count the subfolders in a level, and log each kind of error once with one example."""
    non_file_entries = level_entries.filter(col("kind") != "file")
    kind_stats = (
        non_file_entries.groupBy("kind").agg(F.count("*"), F.min("error")).collect()
    )
    for kind, count, error in kind_stats:
        if error:
            tag = "S3_PATH_NOT_EXISTS" if kind == "missing" else "S3_LISTING_ERROR"
            log_event(
                tag, level=logging.WARNING, path=folder, folders=count, error=error
            )
    return sum(count for kind, count, _ in kind_stats if kind == "folder")

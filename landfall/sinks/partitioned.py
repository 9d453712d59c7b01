"""Read and write the date-partitioned JSON table that ingestion appends to."""

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from landfall.functions.dates import partition_date
from landfall.functions.json_text import SINK_JSON_OPTIONS
from landfall.functions.paths import unescape_path
from landfall.schema import (
    DATE_COLUMNS,
    RECORD_SCHEMA,
    with_audit_fields,
    with_date_fields,
)
from landfall.storage import hadoop


def cluster_by_date(records: DataFrame) -> DataFrame:
    """Rebalance rows by date to reduce the output file count. Skewed partitions are split."""
    return records.hint("rebalance", *DATE_COLUMNS)


def build_sink_writer(
    records: DataFrame, root: str, checkpoint: str, file_format: str = "json"
) -> DataStreamWriter:
    """Build an exactly-once writer appending an enriched stream under ``year=/month=/day=``.

    There is no watermark, so late rows are appended to their event date's partition. JSON output
    omits null fields and stores timestamps at millisecond precision.
    """
    return (
        records.writeStream.format(file_format)
        .outputMode("append")
        .options(path=root, checkpointLocation=checkpoint, **SINK_JSON_OPTIONS)
        .partitionBy(*DATE_COLUMNS)
    )


def append_partitioned(records: DataFrame, root: str) -> None:
    """Append an enriched batch, partitioned by date. Do not use on a streaming sink's root."""
    writer = cluster_by_date(records).write.mode("append").options(**SINK_JSON_OPTIONS)
    writer.partitionBy(*DATE_COLUMNS).json(root)


def overwrite_date_range(
    records: DataFrame, root: str, start_date: date, end_date: date
) -> None:
    """Overwrite an inclusive date range of a JSON table with enriched ``records``.

    Records are written to a new folder under ``root`` whose name encodes the date range and its
    current maximum ``processed_at``. Readers in this module filter out existing rows in that range
    up to that cutoff, so rows that a stream appends later stay visible. The overwrite takes effect
    only once the folder is complete, and existing files are never modified.
    """
    spark = records.sparkSession
    existing = read_sink(spark, root).filter(
        partition_date().between(start_date, end_date)
    )
    cutoff_micros = existing.agg(F.max(unix_micros("processed_at"))).first()[0] or 0
    sequence_no = len(_list_overwrite_folders(spark, root))
    name = (
        f"{sequence_no:012d}_{start_date}_{end_date}_{cutoff_micros}_{uuid.uuid4().hex}"
    )
    folder = f"{root.rstrip('/')}/_replacements/{name}"
    append_partitioned(records, folder)
    hadoop.write_text(spark, f"{folder}/_COMPLETE", "")


def read_sink(
    spark: SparkSession,
    root: str,
    schema: StructType = RECORD_SCHEMA,
    file_format: str = "json",
) -> DataFrame:
    """Read a table with the given input ``schema``, applying any date range overwrites.

    Always read a streaming sink at its root: only there does Spark use the commit log to exclude
    files from failed batches.
    """
    reader = spark.read.schema(with_date_fields(with_audit_fields(schema))).format(
        file_format
    )
    return _read_current_rows(spark, root, reader.load, col("processed_at"))


def read_committed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read each current ``line`` of a JSON table with its partition values, file path and size."""

    def read_with_metadata(folder: str) -> DataFrame:
        metadata = col("_metadata")
        return read_lines(spark, folder).select(
            "*",
            unescape_path(metadata["file_path"]).alias("path"),
            metadata["file_size"].alias("size_bytes"),
        )

    processed_at = from_json("line", "processed_at timestamp")["processed_at"]
    return _read_current_rows(spark, root, read_with_metadata, processed_at)


def list_committed_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files that a stream has committed at ``root``, in the ``sink_commits`` schema.

    Spark lists them from the sink's commit log without reading their content. ``batch_id`` is null.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files.select(
        unescape_path(col("_metadata.file_path")).alias("path"),
        lit(f"{hadoop.qualify_uri(spark, root)}/").alias("sink_uri"),
        lit(None).cast("bigint").alias("batch_id"),
        col("_metadata.file_size").alias("size_bytes"),
        col("_metadata.file_modification_time").alias("committed_at"),
    )


def read_lines(
    spark: SparkSession, root: str, partition_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Read each record of a table as an unparsed ``line``, with its partition values as strings."""
    reader = spark.read.schema(
        ", ".join(f"{c} string" for c in ("line", *partition_columns))
    )
    if hadoop.glob(spark, f"{root}/{partition_columns[0]}=*"):
        return reader.text(root, lineSep="\n")
    # The table is empty, and the text source rejects partition columns that have no folders.
    null_partition_values = dict.fromkeys(partition_columns, lit(None).cast("string"))
    return (
        reader.schema("line string")
        .text(root)
        .withColumns(null_partition_values)
        .limit(0)
    )


def summarize_sink(spark: SparkSession, root: str) -> DataFrame:
    """Count committed files, bytes and rows per date partition of a JSON table."""
    files = (
        read_committed_lines(spark, root)
        .groupBy(*DATE_COLUMNS, "path", "size_bytes")
        .count()
    )
    return files.groupBy(*DATE_COLUMNS).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.sum("count").alias("row_count"),
    )


def _list_overwrite_folders(spark: SparkSession, root: str) -> list[str]:
    markers = hadoop.glob(spark, f"{root}/_replacements/*/_COMPLETE")
    return [marker.removesuffix("/_COMPLETE") for marker in markers]


def _read_current_rows(
    spark: SparkSession,
    root: str,
    read_folder: Callable[[str], DataFrame],
    processed_at: Column,
) -> DataFrame:
    rows = read_folder(root)
    for folder in _list_overwrite_folders(spark, root):
        start_date, end_date, cutoff_micros, _ = folder.split("_")[-4:]
        in_range = partition_date().between(
            *map(date.fromisoformat, (start_date, end_date))
        )
        is_after_cutoff = unix_micros(processed_at) > int(cutoff_micros)
        rows = rows.filter(~in_range.eqNullSafe(True) | is_after_cutoff).unionByName(
            read_folder(folder)
        )
    return rows

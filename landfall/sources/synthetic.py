"""Synthetic load-test workloads of sequentially numbered records."""

from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
    transform,
)

from landfall.functions.json_text import SINK_JSON_OPTIONS
from landfall.sources.landing import DATA_FILES_ONLY_OPTIONS

DEFAULT_EVENT_TIME = datetime(2024, 1, 1, tzinfo=UTC)
RECORDS_PER_FILE = 10_000

JsonLayout = Literal["array", "lines"]


def generate_records(
    spark: SparkSession, count: int, event_time: datetime = DEFAULT_EVENT_TIME
) -> DataFrame:
    """Generate records ``(id_i, name_i, i, event_time)`` for ``i`` in ``range(count)``."""
    return (
        spark.range(count)
        .select(_build_record(col("id"), event_time).alias("record"))
        .select("record.*")
    )


def write_workload(
    spark: SparkSession,
    folder: str,
    count: int,
    copies: int = 1,
    layout: JsonLayout = "lines",
    records_per_file: int = RECORDS_PER_FILE,
    event_time: datetime = DEFAULT_EVENT_TIME,
) -> None:
    """Write ``copies`` copies of ``count`` generated records under unique file names.

    A file holds at most ``records_per_file`` records, as JSON Lines or as a single-line array.
    Each file is generated from its index by the task that writes it, which avoids a shuffle.
    """
    files_per_copy = -(-count // records_per_file)
    file_count = files_per_copy * copies
    if file_count == 0:
        return
    num_partitions = min(file_count, spark.sparkContext.defaultParallelism)
    files = spark.range(file_count, numPartitions=num_partitions)
    start_index = col("id") % files_per_copy * records_per_file
    indices = sequence(
        start_index, least(start_index + records_per_file, lit(count)) - 1
    )
    if layout == "array":
        content = transform(indices, lambda index: _build_record(index, event_time))
        lines_per_file = 1
    elif layout == "lines":
        files = files.select(explode(indices).alias("number"))
        content = _build_record(col("number"), event_time)
        lines_per_file = records_per_file
    else:
        raise ValueError(f"unknown layout {layout!r}")
    writer = files.select(to_json(content, SINK_JSON_OPTIONS)).write.mode("append")
    writer.options(maxRecordsPerFile=lines_per_file, **DATA_FILES_ONLY_OPTIONS).text(
        folder
    )


def _build_record(index: Column, event_time: datetime) -> Column:
    suffix = index.cast("string")
    return struct(
        concat(lit("id_"), suffix).alias("id"),
        concat(lit("name_"), suffix).alias("name"),
        index.cast("int").alias("value"),
        lit(event_time).alias("timestamp"),
    )

"""Compact a sink's small files into fewer, larger files, preserving every line unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    crc32,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    xxhash64,
)

from landfall.functions import paths
from landfall.functions.numbers import MIB, ceil_div
from landfall.operators.joins import lookup_join
from landfall.schema import DATE_COLUMNS
from landfall.sinks.partitioned import read_lines
from landfall.storage.compression import FAST_GZIP_OPTIONS
from landfall.storage.scratch import materialize

TARGET_FILE_BYTES = 128 * MIB

_PARTITION_COLUMNS = ("sink", *DATE_COLUMNS)


def compact(
    lines: DataFrame,
    commits: DataFrame,
    destination: str,
    target_bytes: int = TARGET_FILE_BYTES,
    *,
    compress: bool = False,
) -> DataFrame:
    """Copy the ``lines`` of the paths in ``commits`` into files of about ``target_bytes``.

    ``destination`` must not exist. Each input sink root becomes ``destination/sink=<digest>``, with
    the same date partitions below it. A large partition is split into one task per output file.
    ``compress`` gzips the output; all sizes still refer to uncompressed lines.

    Returns one row per input folder with its original file count and the row count, byte size,
    CRC-32 sum and file count read back from the output.
    """
    folder, line = col("folder"), col("line")
    input_files = materialize(
        lines.groupBy("path")
        .agg(F.sum(octet_length(line) + 1).alias("bytes"))
        .join(commits.select("path").distinct(), "path", "left_semi")
        .withColumn("folder", paths.parent_folder(col("path")))
    )
    layout = (
        input_files.groupBy(folder)
        .agg(
            count("*").alias("files_before"),
            ceil_div(F.sum("bytes"), target_bytes).alias("files"),
        )
        .withColumn(
            "sink",
            md5(regexp_replace(folder, paths.DATE_PARTITION_PATTERN + r"\z", "/dates")),
        )
        .withColumns(paths.partition_values(concat(folder, lit("part"))))
    )
    # Materialize for size statistics: a small lookup is then broadcast, so lines shuffle only once.
    targets = lookup_join(input_files, layout, ["folder"]).select(
        "path", "files", *_PARTITION_COLUMNS
    )
    lines_with_targets = lookup_join(lines, materialize(targets), ["path"])
    file_no = pmod(xxhash64("path", "line_no"), col("files")).alias("file_no")
    repartitioned = lines_with_targets.select(
        line, *_PARTITION_COLUMNS, file_no
    ).repartition(*_PARTITION_COLUMNS, "file_no")
    writer = repartitioned.drop("file_no").write.options(
        **(FAST_GZIP_OPTIONS if compress else {})
    )
    writer.partitionBy(*_PARTITION_COLUMNS).text(destination)

    output_lines = read_lines(lines.sparkSession, destination, _PARTITION_COLUMNS)
    output_stats = output_lines.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        F.sum(octet_length(line) + 1).alias("size_bytes"),
        F.sum(crc32(line)).alias("crc_sum"),
        count_distinct("_metadata.file_name").alias("files_after"),
    )
    return lookup_join(layout, output_stats, _PARTITION_COLUMNS).select(
        "folder", "files_before", "row_count", "size_bytes", "crc_sum", "files_after"
    )

"""Reports on an object store listing (``path``, ``size_bytes``, ``modified_at``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    instr,
    length,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from landfall.functions import paths
from landfall.functions.numbers import MIB, ceil_div
from landfall.operators.ordered import exact_percentile, rank_for_percentiles
from landfall.sinks.compaction import TARGET_FILE_BYTES

SMALL_FILE_BYTES = MIB


def get_stored_files(objects: DataFrame) -> DataFrame:
    """Return the files in the listing, excluding folder markers."""
    return objects.filter(~paths.is_folder_marker(col("path")))


def summarize_by_parent_folder(objects: DataFrame) -> DataFrame:
    """Summarize the files directly in each ``parent`` folder. A marker-only folder has 0 files.

    Recursive totals build on these rows, so they explode one row per folder instead of per file.
    """
    path = col("path")
    is_file = ~paths.is_folder_marker(path)
    size = when(is_file, col("size_bytes"))
    return objects.groupBy(paths.parent_folder(path).alias("parent")).agg(
        count_if(is_file).alias("files"),
        zeroifnull(F.sum(size)).alias("size_bytes"),
        F.max(size).alias("largest_bytes"),
        F.max(when(is_file, col("modified_at"))).alias("last_modified"),
    )


def compute_folder_sizes(objects: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes for every folder. A bucket has depth 1."""
    parent = col("parent")
    scheme_end = when(parent.contains("://"), instr(parent, "://") + 2).otherwise(0)
    folders = F.filter(
        paths.ancestor_folders(parent), lambda folder: length(folder) > scheme_end
    )
    direct_files = when(col("folder") == parent, col("files")).otherwise(0)
    return (
        summarize_by_parent_folder(objects)
        .select("*", posexplode(folders).alias("level", "folder"))
        .groupBy("folder")
        .agg(
            (F.max("level") + 1).alias("depth"),
            F.sum("files").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.sum(direct_files).alias("direct_files"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def small_files(objects: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Find sink partitions that would have fewer files if compacted to ``target_bytes`` each."""
    path, size = col("path"), col("size_bytes")
    data_files = objects.filter(paths.is_data_file(path)).select(
        paths.parent_folder(path).alias("folder"),
        size,
        xxhash64(path).alias("tie_break"),
    )
    return (
        rank_for_percentiles(data_files, ["folder"], ["size_bytes", "tie_break"])
        .groupBy("folder")
        .agg(
            count("*").alias("files"),
            F.sum(size).alias("size_bytes"),
            count_if(size < SMALL_FILE_BYTES).alias("small_files"),
            exact_percentile("size_bytes", 50).alias("median_bytes"),
            greatest(ceil_div(F.sum(size), target_bytes), lit(1)).alias("target_files"),
        )
        .filter(col("files") > col("target_files"))
    )

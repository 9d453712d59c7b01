"""Read text files as numbered lines, the input format of the log and upload jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    rtrim,
    xxhash64,
)

from landfall.operators.joins import lookup_join
from landfall.sources.json_files import load_lines
from landfall.storage.scratch import materialize


def read_numbered_lines(spark: SparkSession, folder: str, id_column: str) -> DataFrame:
    """Read the non-hidden files under ``folder`` as rows of ``path``, ``line_no`` and ``line``.

    The column named by ``id_column``, such as ``attempt_id`` or ``upload_id``, holds the path hash.
    Large files are read in parallel; only the per-split line counts are sorted.
    """
    lines = materialize(
        load_lines(spark.read, folder, recursive=True).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            rtrim("line", lit("\r")).alias("line"),
        )
    )
    splits = lines.groupBy("path", "split").agg(
        count("*").alias("n"), F.max("row").alias("last")
    )
    cumulative_lines = F.sum("n").over(Window.partitionBy("path").orderBy("split"))
    offsets = splits.select(
        "path", "split", (cumulative_lines - col("last")).alias("shift")
    )
    return lookup_join(lines, offsets, ["path", "split"]).select(
        xxhash64("path").alias(id_column),
        "path",
        (col("row") + col("shift")).cast("int").alias("line_no"),
        "line",
    )

"""Stream a JSON sink into a typed Parquet replica for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from landfall.functions.dates import date_parts, partition_date
from landfall.functions.paths import parse_partition_date
from landfall.reports.sink import decode_sink_lines
from landfall.settings import DEFAULT_MAX_FILES_PER_TRIGGER, IngestSettings
from landfall.sinks.partitioned import cluster_by_date, read_sink, build_sink_writer
from landfall.sources.json_files import load_lines
from landfall.storage import hadoop
from landfall.streaming.ingest import validate_checkpoint
from landfall.streaming.runner import StreamJob


def build_parquet_replication_job(
    spark: SparkSession,
    sink: str,
    table: str,
    checkpoint: str,
    max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamJob:
    """Build a job that appends committed ``sink`` records to the Parquet ``table`` exactly once.

    Files are discovered through the sink's commit log, so output from failed batches is ignored.
    The sink is never modified. Each record keeps the date in its partition path, or gets null if
    the path has no valid date.
    """
    if not hadoop.glob(spark, f"{sink}/_spark_metadata"):
        raise ValueError(
            f"{sink} has no commit log; start the job that writes it first"
        )
    validate_checkpoint(spark, IngestSettings(sink, table, checkpoint))
    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    lines = load_lines(reader, sink, recursive=True)
    decoded = decode_sink_lines(
        lines.withColumn("date", parse_partition_date(col("_metadata.file_path")))
    )
    records = decoded.withColumns(date_parts(col("date"))).drop("date")
    writer = build_sink_writer(cluster_by_date(records), table, checkpoint, "parquet")
    return StreamJob(
        spark, writer, lambda: read_sink(spark, table, file_format="parquet")
    )


def compute_daily_profile(records: DataFrame) -> DataFrame:
    """Compute record count, distinct ids and names, value sum and time bounds per date partition."""
    return records.groupBy(partition_date().alias("event_date")).agg(
        count("*").alias("records"),
        count_distinct("id").alias("distinct_ids"),
        count_distinct("name").alias("distinct_names"),
        F.sum("value").alias("value_sum"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("processed_at").alias("last_processed_at"),
    )

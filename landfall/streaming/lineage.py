"""Ingest with lineage columns that track each record's source file and micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from landfall.functions.dates import partition_date
from landfall.operators.enrich import enrich
from landfall.settings import IngestSettings
from landfall.sinks.versioned import AppendTable
from landfall.sources.json_files import source_file_name
from landfall.sources.landing import upload_files
from landfall.sources.listing import compute_file_digests
from landfall.streaming.ingest import build_ingest_job, read_source
from landfall.streaming.runner import StreamJob, build_foreach_batch_job


def build_lineage_ingest_job(
    spark: SparkSession, settings: IngestSettings
) -> StreamJob:
    """Build an ingest job that writes Parquet with added ``source_file`` and ``batch_id`` columns."""
    records = _with_source_file(read_source(spark, settings))
    enriched = enrich(records, settings.time_column, settings.zone)
    table = AppendTable(spark, settings.destination, _with_batch_id(enriched, 0).schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(_with_batch_id(batch, batch_id), batch_id)

    return build_foreach_batch_job(
        enriched, settings.checkpoint, append_batch, table.read
    )


def upload_and_verify(
    spark: SparkSession, origin: str, settings: IngestSettings
) -> DataFrame:
    """Upload and ingest the files under ``origin``, then return a per-file verification report.

    Sink records get a ``source_file`` column. Sizes and digests come from the uploaded copies, and
    record counts from the committed sink. The job must not be running elsewhere.
    """
    uploaded = upload_files(spark, origin, settings.source)
    job = build_ingest_job(spark, settings, _with_source_file)
    job.drain()
    count_exprs = {
        "records": count("*"),
        "undated": count_if(partition_date().isNull()),
        "dated_partitions": count_distinct(partition_date()),
    }
    sink_counts = (
        job.read()
        .groupBy(col("source_file").alias("stored_name"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    digests = compute_file_digests(
        uploaded.select(col("stored_name").alias("path")), settings.source
    )
    return (
        uploaded.join(digests.withColumnRenamed("path", "stored_name"), "stored_name")
        .join(sink_counts, "stored_name", "left")
        .fillna(0, list(count_exprs))
        .select("path", "stored_name", "size_bytes", "content_sha256", *count_exprs)
    )


def _with_source_file(records: DataFrame) -> DataFrame:
    return records.withColumn("source_file", source_file_name())


def _with_batch_id(records: DataFrame, batch_id: int) -> DataFrame:
    return records.withColumn("batch_id", lit(batch_id).cast("bigint"))

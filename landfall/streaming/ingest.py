"""Ingest new JSON files, add audit and date columns, and write date-partitioned JSON."""

import re
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.enrich import enrich
from landfall.settings import IngestSettings
from landfall.sinks.partitioned import cluster_by_date, read_sink, build_sink_writer
from landfall.sources.json_files import read_json_stream
from landfall.storage import hadoop
from landfall.streaming.runner import StreamJob, supervised

Transform = Callable[[DataFrame], DataFrame]

# Spark counts a batch's input in lines; this observed metric counts decoded records.
RECORDS_METRIC = "decoded_records"


class CheckpointMismatchError(RuntimeError):
    """Raised when resuming from a checkpoint would cause silent data loss."""


def read_source(spark: SparkSession, settings: IngestSettings) -> DataFrame:
    """Read the source configured in ``settings`` as a stream of typed records."""
    _enforce_recursive_setting(spark, settings)
    records = read_json_stream(
        spark,
        settings.source,
        settings.schema,
        max_files=settings.max_files,
        max_bytes=settings.max_bytes,
        recursive=settings.recursive,
        lenient_times=settings.lenient_times,
    )
    return records.observe(RECORDS_METRIC, count("*").alias("records"))


def build_ingest_job(
    spark: SparkSession, settings: IngestSettings, transform: Transform | None = None
) -> StreamJob:
    """Build the ingest job. ``transform`` is applied to the typed records before enrichment."""
    validate_checkpoint(spark, settings)
    records = read_source(spark, settings)
    if transform:
        records = transform(records)
    enriched = enrich(records, settings.time_column, settings.zone)
    if settings.cluster_by_date:
        enriched = cluster_by_date(enriched)
    table = settings.destination
    file_format = settings.sink_format
    writer = build_sink_writer(enriched, table, settings.checkpoint, file_format)
    return StreamJob(
        spark, writer, lambda: read_sink(spark, table, records.schema, file_format)
    )


def ingest_available(
    spark: SparkSession, settings: IngestSettings, transform: Transform | None = None
) -> None:
    """Ingest all unprocessed files and block until they are committed."""
    build_ingest_job(spark, settings, transform).drain()


def running_ingest(
    spark: SparkSession, settings: IngestSettings
) -> AbstractContextManager[StreamingQuery]:
    """Run the ingest job on its interval trigger for the duration of a ``with`` block."""
    return supervised(build_ingest_job(spark, settings).start(settings.interval))


def validate_checkpoint(spark: SparkSession, settings: IngestSettings) -> None:
    """Raise if the destination is ahead of the checkpoint, e.g. after the checkpoint was lost.

    Spark would treat the next batch ids as already committed and silently drop their rows.
    """
    sink_batch_id = _get_last_batch_id(spark, f"{settings.destination}/_spark_metadata")
    if sink_batch_id >= 0 and sink_batch_id > (
        checkpoint_batch_id := _get_last_batch_id(
            spark, f"{settings.checkpoint}/offsets"
        )
    ):
        raise CheckpointMismatchError(
            f"{settings.destination} holds {sink_batch_id + 1} batches but {settings.checkpoint} knows"
            f" {checkpoint_batch_id + 1}; restore the checkpoint or choose a new destination"
        )


def _enforce_recursive_setting(spark: SparkSession, settings: IngestSettings) -> None:
    """Mark non-recursive checkpoints and raise if ``recursive`` is later enabled on one.

    Spark has already marked the nested files as seen without reading them.
    """
    marker = f"{settings.checkpoint.rstrip('/')}/top-level-only"
    marker_exists = hadoop.is_file(spark, marker)
    if settings.recursive and marker_exists:
        raise CheckpointMismatchError(
            f"{settings.checkpoint} has passed over the subfolders of {settings.source};"
            " ingest them with a job of their own"
        )
    if not settings.recursive and not marker_exists:
        hadoop.write_text(spark, marker, "")


def _get_last_batch_id(spark: SparkSession, log_folder: str) -> int:
    entries = hadoop.glob(spark, f"{log_folder}/*")
    matches = (re.search(r"/(\d+)(\.compact)?$", entry) for entry in entries)
    return max((int(match[1]) for match in matches if match), default=-1)

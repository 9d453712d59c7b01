"""Launch the ingest service: log the config, list the source, and run the query with monitoring."""

import logging
import threading
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.reports.events import summarize_run
from landfall.run_log import log_event
from landfall.session import use_stream_defaults
from landfall.settings import IngestSettings
from landfall.sinks.partitioned import read_sink
from landfall.sources.listing import list_files, log_totals, read_stored_listing
from landfall.streaming.ingest import Transform, build_ingest_job
from landfall.streaming.monitor import read_events, record_events
from landfall.streaming.runner import await_termination


@dataclass(frozen=True)
class LaunchResult:
    """Result of a completed launch. The source totals are ``None`` if the listing failed."""

    settings: IngestSettings
    events_folder: str
    attempt_id: int
    source_files: int | None
    source_bytes: int | None


def launch_ingest(
    spark: SparkSession,
    settings: IngestSettings,
    events_folder: str,
    *,
    bounded: bool = False,
    stop: threading.Event | None = None,
    transform: Transform | None = None,
    inventory: DataFrame | None = None,
) -> LaunchResult:
    """Run the ingest job until it fails, ``stop`` is set or, if ``bounded``, the source is drained.

    Query events and the source listing are written to ``events_folder``. If the source is too large
    to list on every launch, pass an object store ``inventory`` with a ``size_bytes`` column.
    """
    attempt_id = time.time_ns() // 1000
    log_event(
        "STREAMING_CONFIG",
        attempt_id=attempt_id,
        source=settings.source,
        dest=settings.destination,
        checkpoint=settings.checkpoint,
        max_files_per_trigger=settings.max_files,
        max_bytes_per_trigger=settings.max_bytes,
        trigger_interval=settings.interval,
    )
    listing_path = _listing_folder(events_folder, attempt_id)
    source_files, source_bytes = _save_listing(
        spark, settings.source, listing_path, inventory
    )
    query_name = f"ingest_{attempt_id}"
    with use_stream_defaults(spark), record_events(
        spark, query_name, events_folder, attempt_id
    ):
        job = build_ingest_job(spark, settings, transform)
        await_termination(
            job.start(None if bounded else settings.interval, query_name), stop
        )
    return LaunchResult(settings, events_folder, attempt_id, source_files, source_bytes)


def build_launch_report(spark: SparkSession, run: LaunchResult) -> DataFrame:
    """Return a single-row report of source totals, query progress and the sink row count."""
    settings = run.settings
    sink_df = read_sink(
        spark, settings.destination, settings.schema, settings.sink_format
    )
    return summarize_run(read_events(spark, run.events_folder, run.attempt_id)).select(
        lit(run.source_files).cast("bigint").alias("source_files"),
        lit(run.source_bytes).cast("bigint").alias("source_bytes"),
        "*",
        lit(sink_df.count()).cast("bigint").alias("sink_rows"),
    )


def read_listing(spark: SparkSession, events_folder: str, attempt_id: int) -> DataFrame:
    """Read the source file listing saved when the attempt was launched."""
    return read_stored_listing(spark, _listing_folder(events_folder, attempt_id))


def _listing_folder(events_folder: str, attempt_id: int) -> str:
    return f"{events_folder.rstrip('/')}/_listings/{attempt_id}"


def _save_listing(
    spark: SparkSession, source: str, folder: str, inventory: DataFrame | None
) -> tuple[int | None, int | None]:
    """Save the source listing and return file and byte totals. Errors are logged, not raised."""
    log_event("LISTING_START", path=source, stored_in=folder)
    try:
        totals = log_totals(
            list_files(spark, source, folder) if inventory is None else inventory
        )
    except Exception as exc:
        log_event("S3_LISTING_ERROR", level=logging.ERROR, path=source, error=exc)
        return None, None
    return totals["total_files"], totals["total_bytes"]

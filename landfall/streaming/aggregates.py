"""Streaming aggregations materialized as tables.

Spark keeps the running aggregates in the checkpoint's state store and partially aggregates
before the shuffle, so a hot key costs one row per task. Each batch upserts only the rows that
changed. No watermark is set, because late rows must not be dropped. Callers that can tolerate
dropping them can bound the state of the windowed jobs by passing a watermarked stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    struct,
    when,
    window,
    zeroifnull,
)

from landfall.functions.dates import millis_between
from landfall.functions.labels import first_label
from landfall.reports.events import has_exception, with_payload
from landfall.sinks.versioned import KeyedTable
from landfall.streaming.dedup import deduplicate_stream
from landfall.streaming.runner import StreamJob, build_foreach_batch_job


def build_upsert_job(
    aggregated: DataFrame, keys: Sequence[str], output: str, checkpoint: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregation into ``output`` on ``keys``."""
    table = KeyedTable(aggregated.sparkSession, output, aggregated.schema, keys)
    return build_foreach_batch_job(aggregated, checkpoint, table.upsert, table.read)


def hourly_totals(records: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Aggregate record counts and value statistics by name and UTC hour of event time."""
    totals = records.groupBy(window("timestamp", "1 hour"), "name").agg(
        count("*").alias("records"),
        F.sum("value").alias("value_sum"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
    )
    flattened = totals.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )
    return build_upsert_job(flattened, ["window_start", "name"], output, checkpoint)


def sliding_load(
    records: DataFrame,
    output: str,
    checkpoint: str,
    length: str = "15 minutes",
    slide: str = "5 minutes",
) -> StreamJob:
    """Count incoming records, files and undated records per sliding window to show load spikes."""
    load = records.groupBy(window("landed_at", length, slide)).agg(
        count("*").alias("records"),
        count_if(col("row_no") == 1).alias("files_started"),
        count_if(col("timestamp").isNull()).alias("undated"),
    )
    flattened = load.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "*",
    ).drop("window")
    return build_upsert_job(flattened, ["window_start"], output, checkpoint)


def name_state(records: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Track each name's running totals and latest value by event time, even with late data."""
    reading = when(
        col("value").isNotNull() & col("timestamp").isNotNull(),
        struct("timestamp", "landed_at", "file_id", "row_no", "value"),
    )
    latest = F.max(reading)
    state = (
        records.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            count("*").alias("records"),
            F.sum("value").alias("value_sum"),
            F.max("landed_at").alias("last_landed_at"),
            latest["value"].alias("latest_value"),
            latest["timestamp"].alias("latest_at"),
        )
    )
    return build_upsert_job(state, ["name"], output, checkpoint)


def run_pairing(events: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Summarize each query run's start, end and progress. Killed runs stay in state ``no_end``."""
    run_events = with_payload(events, "runId", "numInputRows", "exception").filter(
        col("runId").isNotNull()
    )
    projected = run_events.select(
        "attempt_id",
        "event_no",
        "kind",
        "received_at",
        col("runId").alias("run_id"),
        "numInputRows",
        has_exception().alias("failed"),
    )
    is_start, is_progress, is_end = (
        col("kind") == k for k in ("started", "progress", "terminated")
    )
    started_at = F.min(when(is_start, col("received_at")))
    ended_at = F.min(when(is_end, col("received_at")))
    state_conditions = {
        "no_end": ended_at.isNull(),
        "failed": bool_or(is_end & col("failed")),
    }
    runs = (
        deduplicate_stream(projected)
        .groupBy("run_id")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            millis_between(started_at, ended_at).alias("duration_ms"),
            count_if(is_progress).alias("progress_events"),
            zeroifnull(F.sum(when(is_progress, col("numInputRows")))).alias(
                "input_rows"
            ),
            first_label(state_conditions, otherwise="normal").alias("state"),
        )
    )
    return build_upsert_job(runs, ["run_id"], output, checkpoint)

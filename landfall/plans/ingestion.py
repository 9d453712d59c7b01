"""End-to-end ingestion plans: write archived input to files, stream them and read the sink."""

import math
from dataclasses import replace
from datetime import UTC, datetime
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    unix_micros,
    unix_millis,
    when,
)

from landfall.functions.dates import partition_date, utc_date
from landfall.functions.numbers import is_finite
from landfall.plans import shared_sql as sql
from landfall.schema import DATE_COLUMNS, RECORD_COLUMNS
from landfall.settings import DEFAULT_MAX_FILES_PER_TRIGGER, IngestSettings
from landfall.sinks.partitioned import read_sink
from landfall.sources.json_files import read_json_stream
from landfall.sources.landing import (
    write_lines,
    write_records,
    write_uploads,
    get_latest_uploads,
)
from landfall.sources.tables import load_table, load_tables
from landfall.storage.scratch import create_scratch_folder
from landfall.streaming.ingest import ingest_available, build_ingest_job, running_ingest
from landfall.streaming.lineage import build_lineage_ingest_job
from landfall.streaming.replay import split_by_arrival
from landfall.streaming.runner import StreamJob
from landfall.streaming.service import launch_ingest, build_launch_report

CUTOVER = datetime(2026, 1, 1, tzinfo=UTC)

# Replays don't need to wait for the service's default 10-second trigger interval.
REPLAY_INTERVAL = "100 milliseconds"


def create_scratch_settings(spark: SparkSession, **overrides) -> IngestSettings:
    """Create settings with new source, sink and checkpoint paths on shared scratch storage."""
    work_dir = create_scratch_folder(spark, "ingest")
    paths = (
        create_scratch_folder(spark, "source"),
        f"{work_dir}/table",
        f"{work_dir}/checkpoint",
    )
    return IngestSettings(*paths, **overrides)


def stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on all landed lines and return the committed sink records."""
    settings = create_scratch_settings(spark)
    write_lines(load_table(spark, data_dir, "landed_lines"), settings.source)
    ingest_available(spark, settings)
    return read_sink(spark, settings.destination).select(
        "id",
        "name",
        "value",
        unix_millis("timestamp").alias("event_ms"),
        "processed_at",
        "processing_status",
        *DATE_COLUMNS,
    )


# Excludes ``processed_at``, which depends on wall-clock time.
INGESTED_RECORDS_SQL = f"""
WITH {sql.RECORDS}
SELECT id, name, value, epoch_ms(date_trunc('millisecond', timestamp)) AS event_ms,
    'processed' AS processing_status, {sql.date_parts("timestamp")}
FROM records
"""


def json_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed lines as typed records without enrichment, reading each file once."""
    settings = create_scratch_settings(spark)
    write_lines(load_table(spark, data_dir, "landed_lines"), settings.source)
    records = read_json_stream(spark, settings.source).select(
        "id", "name", "value", unix_micros("timestamp").alias("event_us")
    )
    sink_options = {
        "path": settings.destination,
        "checkpointLocation": settings.checkpoint,
    }
    job = StreamJob(
        spark,
        records.writeStream.format("parquet").options(**sink_options),
        lambda: spark.read.schema(records.schema).parquet(settings.destination),
    )
    job.drain()
    return job.read()


JSON_STREAM_SCAN_SQL = f"""
WITH {sql.RECORDS}
SELECT id, name, value, epoch_us(timestamp) AS event_us FROM records
"""


def json_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the sink's raw JSON lines with the audit fields removed."""
    line = regexp_replace(
        "value", r',?"processed_at":"[^"]*","processing_status":"\w*"}\z', "}"
    )
    return spark.read.text(_ingest_feed(spark, data_dir)).select(
        line.alias("json_text")
    )


JSON_APPEND_SINK_SQL = f"SELECT {sql.RECORD_JSON} AS json_text FROM feed_records"


def date_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and count the records in each ``year=/month=/day=`` partition."""
    partition = regexp_extract(
        "_metadata.file_path", r"/(year=[^/]+/[^/]+/[^/]+)/[^/]+\z", 1
    )
    sink_df = read_sink(spark, _ingest_feed(spark, data_dir))
    return sink_df.groupBy(partition.alias("folder")).agg(count("*").alias("records"))


DATE_PARTITIONED_SINK_SQL = f"""
WITH dated AS (SELECT {sql.date_parts("timestamp")} FROM feed_records),
named AS (SELECT coalesce(COLUMNS(*), '__HIVE_DEFAULT_PARTITION__') FROM dated)
SELECT 'year=' || year || '/month=' || month || '/day=' || day AS folder, count(*) AS records
FROM named GROUP BY ALL
"""


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads landed before ``CUTOVER``, then resume from the checkpoint for the rest.

    Returns totals per run and date. Each path is read only once, so later overwrites are ignored.
    """
    uploads, lines = load_tables(spark, data_dir, "uploads", "landed_lines")
    nonempty_uploads = uploads.join(
        lines.select("upload_id").distinct(), "upload_id", "left_semi"
    )
    settings = create_scratch_settings(spark, cluster_by_date=True)
    is_before_cutover = col("landed_at") < CUTOVER
    for run_no, in_run in enumerate((is_before_cutover, ~is_before_cutover), start=1):
        write_uploads(
            get_latest_uploads(nonempty_uploads.filter(in_run)), lines, settings.source
        )
        job = build_ingest_job(
            spark, settings, methodcaller("withColumn", "run_no", lit(run_no))
        )
        job.drain()
    return (
        job.read()
        .groupBy("run_no", *DATE_COLUMNS)
        .agg(count("*").alias("records"), F.sum("value").alias("value_sum"))
    )


STREAM_CHECKPOINT_RESUME_SQL = f"""
WITH {sql.RECORDS},
read_uploads AS (
    SELECT upload_id, CASE WHEN landed_at < '{CUTOVER}' THEN 1 ELSE 2 END AS run_no
    FROM uploads
    WHERE upload_id IN (SELECT upload_id FROM landed_lines) AND NOT regexp_matches(path, '^[_.]|/')
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY run_no, landed_at DESC, upload_id DESC) = 1)
SELECT run_no, {sql.date_parts("timestamp")}, count(*) AS records, sum(value)::BIGINT AS value_sum
FROM records JOIN read_uploads USING (upload_id) GROUP BY ALL
"""


def stream_file_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one file per upload, limiting each micro-batch to a quarter of them (rounded up)."""
    lines = load_table(spark, data_dir, "landed_lines")
    file_name = format_string("upload_%d.json", "upload_id")
    uploads = lines.select("upload_id").distinct().withColumn("path", file_name)
    settings = create_scratch_settings(spark)
    file_count = write_uploads(uploads, lines, settings.source)
    max_files = min(max(math.ceil(file_count / 4), 1), DEFAULT_MAX_FILES_PER_TRIGGER)
    job = build_lineage_ingest_job(spark, replace(settings, max_files=max_files))
    job.drain()
    upload_id = regexp_extract("source_file", r"-?\d+", 0).cast("bigint")
    return (
        job.read()
        .groupBy("source_file", "batch_id")
        .agg(count("*").alias("records"))
        .select(upload_id.alias("upload_id"), "records", "batch_id")
    )


# Excludes ``batch_id``, which depends on file order.
RECORDS_PER_UPLOAD_SQL = f"""
WITH {sql.RECORDS}
SELECT upload_id, count(*) AS records FROM records GROUP BY ALL
"""


def stream_interval_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed on a processing-time trigger and count files and records by arrival date."""
    feed = load_table(spark, data_dir, "feed_records")
    sink_df = _ingest_while_landing(
        feed, split_by_arrival(feed, unix_micros("landed_at"))
    )
    return sink_df.groupBy(utc_date(col("landed_at")).alias("landed_date")).agg(
        count_distinct("file_id").alias("files"), count("*").alias("records")
    )


STREAM_INTERVAL_TRIGGER_SQL = """
SELECT landed_at::DATE AS landed_date, count(DISTINCT file_id) AS files, count(*) AS records
FROM feed_records GROUP BY ALL
"""


def stream_append_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in two batches through one query and flag partitions written by both."""
    feed = load_table(spark, data_dir, "feed_records")
    is_before_cutover = col("landed_at") < CUTOVER
    rows_before = count_if(is_before_cutover)
    rows_after = count_if(~is_before_cutover)
    sink_df = _ingest_while_landing(
        feed, [feed.filter(is_before_cutover), feed.filter(~is_before_cutover)]
    )
    return sink_df.groupBy(partition_date().alias("event_date")).agg(
        rows_before.alias("first_wave_rows"),
        rows_after.alias("second_wave_rows"),
        ((rows_before > 0) & (rows_after > 0)).alias("reopened"),
    )


STREAM_APPEND_LATE_SQL = f"""
SELECT {sql.valid_timestamp_or_null("timestamp")}::DATE AS event_date,
    count(*) FILTER (landed_at < '{CUTOVER}') AS first_wave_rows,
    count(*) - first_wave_rows AS second_wave_rows,
    first_wave_rows > 0 AND second_wave_rows > 0 AS reopened
FROM feed_records GROUP BY event_date
"""


def monitored_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service on all landed lines and reconcile its progress metrics with the sink."""
    settings = create_scratch_settings(spark)
    write_lines(load_table(spark, data_dir, "landed_lines"), settings.source)
    run = launch_ingest(
        spark, settings, create_scratch_folder(spark, "events"), bounded=True
    )
    return build_launch_report(spark, run)


# Excludes ``source_files`` and ``batches``, which depend on how the lines are split into files.
LAUNCH_TOTALS_SQL = f"""
WITH {sql.RECORDS}
SELECT (SELECT coalesce(sum(strlen(line) + 1), 0)::BIGINT FROM landed_lines) AS source_bytes,
    1::BIGINT AS started_events, 1::BIGINT AS terminated_events, 'normal' AS end_status,
    count(*) AS input_rows, count(*) AS sink_rows
FROM records
"""


def ingest_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a feed with a custom schema and event-time column, and compute daily totals."""
    events = load_table(spark, data_dir, "events")
    settings = create_scratch_settings(
        spark, schema=events.schema, time_column="ts", cluster_by_date=True
    )
    write_records(events, settings.source)
    ingest_available(spark, settings)
    value = col("value")
    return (
        read_sink(spark, settings.destination, settings.schema)
        .groupBy(*DATE_COLUMNS)
        .agg(
            count("*").alias("records"),
            count_distinct("user_id").alias("users"),
            F.sum(when(is_finite(value), value)).alias("value_sum"),
        )
    )


INGEST_DAILY_TOTALS_SQL = f"""
SELECT {sql.date_parts("ts")}, count(*) AS records, count(DISTINCT user_id) AS users,
    sum(value) FILTER (isfinite(value)) AS value_sum
FROM events GROUP BY ALL
"""


def _ingest_feed(spark: SparkSession, data_dir: str) -> str:
    feed = load_table(spark, data_dir, "feed_records")
    settings = create_scratch_settings(spark)
    write_records(feed.select(*RECORD_COLUMNS), settings.source)
    ingest_available(spark, settings)
    return settings.destination


def _ingest_while_landing(feed: DataFrame, input_batches: list[DataFrame]) -> DataFrame:
    spark = feed.sparkSession
    settings = create_scratch_settings(
        spark, schema=feed.schema, interval=REPLAY_INTERVAL, cluster_by_date=True
    )
    with running_ingest(spark, settings) as query:
        for batch_df in input_batches:
            write_records(batch_df, settings.source)
            query.processAllAvailable()
    return read_sink(spark, settings.destination, settings.schema)

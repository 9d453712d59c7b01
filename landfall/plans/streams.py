"""Plans that replay a full table through a stateful streaming job, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from landfall.plans import shared_sql as sql
from landfall.schema import RECORD_COLUMNS
from landfall.sources.tables import load_table
from landfall.streaming import aggregates, log_watch
from landfall.streaming.bursts import upload_bursts
from landfall.streaming.dedup import deduplicated_ingest
from landfall.streaming.replay import replay
from landfall.streaming.sequence import numbered_ingest


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals per name and hourly event-time window, including late records."""
    feed = _load_arrivals(spark, data_dir, "name", "value", "timestamp")
    return replay(feed, unix_micros("landed_at"), aggregates.hourly_totals)


STREAM_HOURLY_TOTALS_SQL = """
SELECT date_trunc('hour', timestamp::TIMESTAMP) AS window_start, name, count(*) AS records,
    sum(value)::BIGINT AS value_sum, min(value) AS value_min, max(value) AS value_max
FROM feed_records WHERE timestamp IS NOT NULL GROUP BY ALL
"""


def stream_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming files and records in 15-minute sliding windows."""
    feed = _load_arrivals(spark, data_dir, "row_no", "timestamp")
    return replay(feed, unix_micros("landed_at"), aggregates.sliding_load)


STREAM_SLIDING_LOAD_SQL = """
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, landed_at::TIMESTAMP) - to_minutes(unnest([0, 5, 10]))
        AS window_start
    FROM feed_records)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS records,
    count(*) FILTER (row_no = 1) AS files_started, count(*) - count(timestamp) AS undated
FROM windows GROUP BY window_start
"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, deduplicating records with a non-null ID, and return the sink rows."""
    feed = _load_arrivals(spark, data_dir, *RECORD_COLUMNS)
    return replay(feed, unix_micros("landed_at"), deduplicated_ingest).select(
        *RECORD_COLUMNS
    )


STREAM_DEDUP_SQL = """
WITH records AS (SELECT id, name, value, timestamp::TIMESTAMP AS timestamp FROM feed_records)
SELECT DISTINCT * FROM records WHERE id IS NOT NULL
UNION ALL
SELECT * FROM records WHERE id IS NULL
"""


def stream_name_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value and running totals for each name."""
    feed = _load_arrivals(
        spark, data_dir, "file_id", "row_no", "name", "value", "timestamp"
    )
    return replay(feed, unix_micros("landed_at"), aggregates.name_state)


STREAM_NAME_STATE_SQL = """
WITH latest AS (
    SELECT name, value AS latest_value, timestamp::TIMESTAMP AS latest_at
    FROM feed_records WHERE value IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY timestamp DESC, landed_at DESC, file_id DESC, row_no DESC) = 1)
SELECT name, count(*) AS records, sum(value)::BIGINT AS value_sum,
    max(landed_at)::TIMESTAMP AS last_landed_at, latest_value, latest_at
FROM feed_records LEFT JOIN latest USING (name) WHERE name IS NOT NULL GROUP BY ALL
"""


def stream_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless sequence numbers per name, continuing across batches and restarts."""
    key_cols = ("file_id", "row_no", "name")
    feed = _load_arrivals(spark, data_dir, *key_cols)
    return replay(feed, unix_micros("landed_at"), numbered_ingest).select(
        *key_cols, "seq_no"
    )


STREAM_ROW_NUMBER_SQL = """
SELECT file_id, row_no, name,
    row_number() OVER (PARTITION BY name ORDER BY landed_at, file_id, row_no) AS seq_no
FROM feed_records
"""


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each producer's uploads into bursts and flag those with ten or more files."""
    return replay(
        load_table(spark, data_dir, "uploads"), unix_micros("landed_at"), upload_bursts
    )


STREAM_UPLOAD_BURSTS_SQL = """
WITH pauses AS (
    SELECT *, epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER (
        PARTITION BY producer ORDER BY landed_at) > 300000000 AS opens
    FROM uploads),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY producer ORDER BY landed_at) AS burst_no
    FROM pauses)
SELECT producer, min(landed_at)::TIMESTAMP AS burst_start, max(landed_at)::TIMESTAMP AS burst_end,
    count(*) AS uploads, count(*) >= 10 AS large
FROM numbered GROUP BY producer, burst_no
"""


def stream_memory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an attempt's memory usage rises to the 90% threshold."""
    lines = load_table(spark, data_dir, "run_log_lines")
    return replay(lines, col("line_no"), log_watch.memory_alerts)


STREAM_MEMORY_ALERTS_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT attempt_id, line_no, logged_at, used_pct,
    lag(used_pct) OVER (PARTITION BY attempt_id ORDER BY line_no) AS previous_pct
FROM samples WHERE used_pct IS NOT NULL QUALIFY used_pct >= 90 AND coalesce(previous_pct < 90, true)
"""


def stream_heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalls from gaps in the memory usage heartbeat, logged every five seconds."""
    load_attempts = partial(load_table, spark, data_dir, "job_attempts")
    job = partial(log_watch.heartbeat_gaps, load_attempts=load_attempts)
    return replay(load_table(spark, data_dir, "run_log_lines"), col("line_no"), job)


STREAM_HEARTBEAT_GAPS_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT attempt_id, line_no, deployment_id, pod_name,
    lag(logged_at) OVER (PARTITION BY attempt_id ORDER BY line_no) AS silent_from,
    logged_at AS silent_until, date_diff('second', silent_from, logged_at) AS gap_seconds
FROM samples LEFT JOIN job_attempts USING (attempt_id) QUALIFY gap_seconds > 15
"""


def stream_run_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events per query run, flagging runs killed without a termination event."""
    events = load_table(spark, data_dir, "listener_events")
    return replay(events, unix_micros("received_at"), aggregates.run_pairing)


STREAM_RUN_PAIRING_SQL = f"""
WITH {sql.QUERY_EVENTS}
SELECT body ->> '$.runId' AS run_id,
    (min(received_at) FILTER (kind = 'started'))::TIMESTAMP AS started_at,
    (min(received_at) FILTER (kind = 'terminated'))::TIMESTAMP AS ended_at,
    floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000)::BIGINT AS duration_ms,
    count(*) FILTER (kind = 'progress') AS progress_events,
    coalesce(sum({sql.extract_integer("body", "numInputRows")}) FILTER (kind = 'progress'), 0)::BIGINT
        AS input_rows,
    CASE WHEN ended_at IS NULL THEN 'no_end'
         WHEN bool_or(kind = 'terminated' AND (body ->> '$.exception') <> '') THEN 'failed'
         ELSE 'normal' END AS state
FROM query_events WHERE run_id IS NOT NULL GROUP BY run_id
"""


def _load_arrivals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the feed's arrival times and only the ``columns`` needed for the replay."""
    return load_table(spark, data_dir, "feed_records").select("landed_at", *columns)

"""Plans for monitoring streaming query runs, micro-batches and failures across job attempts."""

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import shared_sql as sql
from landfall.reports import attempts, batches, events
from landfall.reports.deployments import get_readable_files
from landfall.sources.tables import load_table, load_tables


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the progress events of all runs into a typed table of batches and their sources."""
    return events.build_progress_table(load_table(spark, data_dir, "listener_events"))


STREAM_PROGRESS_SQL = f"""
WITH {sql.QUERY_EVENTS},
progress AS (
    SELECT *, json_extract(body, '$.sources[*]') AS sources
    FROM query_events WHERE kind = 'progress' AND body IS NOT NULL),
per_source AS (
    SELECT *, unnest(if(len(sources) > 0, range(1, len(sources) + 1), [0])) AS n FROM progress)
SELECT attempt_id, event_no, n::INTEGER AS source_no, body ->> '$.runId' AS run_id,
    {sql.extract_integer("body", "batchId")} AS batch_id,
    {sql.extract_double("body", "inputRowsPerSecond")} AS input_rate,
    {sql.extract_double("body", "processedRowsPerSecond")} AS process_rate,
    body ->> '$.sink.description' AS sink, sources[n] ->> '$.description' AS source,
    nullif((sources[n] -> '$.startOffset')::VARCHAR, 'null') AS start_offset,
    nullif((sources[n] -> '$.endOffset')::VARCHAR, 'null') AS end_offset,
    {sql.extract_integer("sources[n]", "numInputRows")} AS input_rows,
    {sql.extract_double("sources[n]", "inputRowsPerSecond")} AS source_input_rate
FROM per_source
"""


def stream_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started, idle and terminated events with query name and termination status."""
    return events.build_lifecycle_table(load_table(spark, data_dir, "listener_events"))


STREAM_LIFECYCLE_SQL = f"""
WITH {sql.QUERY_EVENTS},
names AS (
    SELECT attempt_id, first(body ->> '$.name' ORDER BY event_no) AS name
    FROM query_events WHERE kind = 'started' GROUP BY attempt_id)
SELECT attempt_id, event_no, kind AS event, received_at::TIMESTAMP AS received_at,
    body ->> '$.id' AS query_id, body ->> '$.runId' AS run_id, name,
    if(kind = 'terminated', body ->> '$.exception', NULL) AS exception,
    CASE WHEN kind <> 'terminated' THEN NULL WHEN body IS NULL THEN 'unknown'
         WHEN exception <> '' THEN 'failed' ELSE 'normal' END AS status
FROM query_events LEFT JOIN names USING (attempt_id)
WHERE kind IN ('started', 'idle', 'terminated')
"""


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a running query had no input, and the event that ended each one."""
    return events.find_idle_periods(load_table(spark, data_dir, "listener_events"))


IDLE_PERIODS_SQL = """
WITH heard AS (SELECT DISTINCT attempt_id, event_no, kind, received_at FROM listener_events)
SELECT idle.attempt_id, min(idle.event_no) AS first_event_no, max(idle.event_no) AS last_event_no,
    count(*) AS idle_events, min(idle.received_at)::TIMESTAMP AS idle_from,
    max(idle.received_at)::TIMESTAMP AS idle_until, busy.kind AS ended_by
FROM (SELECT * FROM heard WHERE kind = 'idle') idle
ASOF LEFT JOIN (SELECT * FROM heard WHERE kind <> 'idle') busy
    ON idle.attempt_id = busy.attempt_id AND idle.event_no < busy.event_no
GROUP BY idle.attempt_id, busy.event_no, busy.kind
"""


def batch_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect replays, gaps and checkpoint resets in each deployment's batch ID sequence."""
    return batches.find_batch_discontinuities(
        *_load_attempts_and_events(spark, data_dir)
    )


BATCH_CONTINUITY_SQL = f"""
WITH {sql.QUERY_EVENTS}
SELECT attempt_id, event_no, deployment_id,
    CASE WHEN query_id <> lag(query_id) OVER by_time THEN 'new_checkpoint'
         WHEN batch_id <= lag(batch_id) OVER by_time THEN 'replay'
         WHEN batch_id - 1 > lag(batch_id) OVER by_time THEN 'gap' END AS finding,
    batch_id, lag(batch_id) OVER by_time AS previous_batch_id,
    attempt_id <> lag(attempt_id) OVER by_time AS after_restart
FROM batches JOIN job_attempts USING (attempt_id)
WHERE query_id IS NOT NULL AND batch_id IS NOT NULL AND batch_start IS NOT NULL
WINDOW by_time AS (PARTITION BY deployment_id ORDER BY batch_start, attempt_id, event_no)
QUALIFY finding IS NOT NULL
"""


def daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rows per second, batch durations and trigger overruns per deployment and day."""
    return batches.compute_daily_throughput(*_load_attempts_and_events(spark, data_dir))


DAILY_THROUGHPUT_SQL = f"""
WITH {sql.QUERY_EVENTS}
SELECT deployment_id, batch_start::DATE AS batch_date, count(*) AS batches,
    sum(b.input_rows)::BIGINT AS input_rows, sum(duration_ms)::BIGINT AS busy_ms,
    1000 * sum(b.input_rows) / nullif(busy_ms, 0) AS rows_per_second,
    list(duration_ms ORDER BY duration_ms)[(count(*) * 95 + 99) // 100] AS p95_ms,
    count(*) FILTER (duration_ms > 10000) AS overruns
FROM batches b JOIN job_attempts USING (attempt_id)
WHERE batch_start IS NOT NULL AND duration_ms IS NOT NULL GROUP BY 1, 2
"""


def batch_memory_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the memory samples immediately before and after each batch."""
    tables = load_tables(spark, data_dir, "listener_events", "run_log_lines")
    return batches.compute_batch_memory_change(*tables)


BATCH_MEMORY_CHANGE_SQL = f"""
WITH {sql.QUERY_EVENTS}, {sql.LOG_EVENTS}
SELECT attempt_id, event_no, input_rows,
    last(used_pct ORDER BY logged_at, line_no)
        FILTER (logged_at <= batch_start) AS used_pct_before,
    first(used_pct ORDER BY logged_at, line_no)
        FILTER (logged_at >= batch_start + to_milliseconds(duration_ms)) AS used_pct_after,
    used_pct_after - used_pct_before AS used_pct_change
FROM batches LEFT JOIN (SELECT * FROM samples WHERE used_pct IS NOT NULL) USING (attempt_id)
WHERE batch_start IS NOT NULL AND duration_ms IS NOT NULL GROUP BY 1, 2, 3
"""


def crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed attempts per deployment."""
    return attempts.find_crash_loops(load_table(spark, data_dir, "job_attempts"))


CRASH_LOOPS_SQL = f"""
WITH marked AS (
    SELECT *, {sql.HAS_FAILED} AS failed,
        count(*) FILTER (NOT {sql.HAS_FAILED}) OVER by_start AS stretch,
        row_number() OVER by_start AS n, lead(attempt_id) OVER by_start IS NULL AS is_latest
    FROM job_attempts
    WINDOW by_start AS (PARTITION BY deployment_id ORDER BY started_at, attempt_id))
SELECT deployment_id, first(attempt_id ORDER BY n) AS first_attempt_id,
    last(attempt_id ORDER BY n) AS last_attempt_id, min(started_at)::TIMESTAMP AS loop_start,
    last(finished_at ORDER BY n)::TIMESTAMP AS loop_end, count(*) AS failures,
    count(*) FILTER (exit_code = 137) AS memory_kills, count(DISTINCT pod_name) AS pods,
    bool_or(is_latest) AS ongoing
FROM marked WHERE failed GROUP BY deployment_id, stretch HAVING failures >= 3
"""


def restart_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each failure until its deployment resumed processing data."""
    return batches.compute_recovery_times(*_load_attempts_and_events(spark, data_dir))


RESTART_RECOVERY_TIME_SQL = f"""
WITH {sql.QUERY_EVENTS},
failures AS (
    SELECT attempt_id, deployment_id, finished_at::TIMESTAMP AS failed_at
    FROM job_attempts WHERE {sql.HAS_FAILED} AND finished_at IS NOT NULL)
SELECT f.*, first(b.attempt_id ORDER BY batch_start, b.attempt_id) AS recovered_by,
    min(batch_start) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000 AS outage_ms
FROM failures f LEFT JOIN (SELECT * FROM batches JOIN job_attempts USING (attempt_id)) b
    ON b.deployment_id = f.deployment_id AND b.attempt_id <> f.attempt_id
    AND batch_start >= failed_at
GROUP BY 1, 2, 3
"""


def pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source file was picked up within one trigger interval."""
    files = get_readable_files(
        *load_tables(spark, data_dir, "deployments", "store_objects")
    )
    return batches.compute_pickup_delays(
        files, *_load_attempts_and_events(spark, data_dir)
    )


PICKUP_DELAY_SQL = f"""
WITH {sql.QUERY_EVENTS}, {sql.SOURCE_FILES}
SELECT f.deployment_id, path, min(batch_start) AS next_batch_at,
    (epoch_us(next_batch_at) - epoch_us(modified_at)) // 1000 AS delay_ms,
    coalesce(delay_ms <= 10000, false) AS on_time
FROM source_files f LEFT JOIN (SELECT * FROM batches JOIN job_attempts USING (attempt_id)) b
    ON b.deployment_id = f.deployment_id AND batch_start >= modified_at::TIMESTAMP
GROUP BY f.deployment_id, path, modified_at
"""


def location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent attempts that share a checkpoint or destination."""
    return attempts.find_location_conflicts(
        *load_tables(spark, data_dir, "deployments", "job_attempts")
    )


LOCATION_CONFLICTS_SQL = f"""
WITH runs AS (
    SELECT attempt_id, started_at::TIMESTAMP AS began,
        coalesce(finished_at::TIMESTAMP, 'infinity') AS ended,
        {sql.folder("checkpoint_uri")} AS state, {sql.folder("dest_uri")} AS dest
    FROM job_attempts JOIN deployments USING (deployment_id))
SELECT a.attempt_id AS attempt_a, b.attempt_id AS attempt_b,
    coalesce(a.state = b.state, false) AS same_checkpoint,
    coalesce(a.dest = b.dest, false) AS same_dest, greatest(a.began, b.began) AS overlap_start,
    nullif(least(a.ended, b.ended), 'infinity') AS overlap_end
FROM runs a JOIN runs b ON a.attempt_id < b.attempt_id AND (a.state = b.state OR a.dest = b.dest)
WHERE greatest(a.began, b.began) < least(a.ended, b.ended)
"""


def _load_attempts_and_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "job_attempts", "listener_events")

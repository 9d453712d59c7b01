"""Query plans for analyzing run logs across all deployments."""

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import shared_sql as sql
from landfall.reports import logs as reports
from landfall.reports.attempts import classify_failures
from landfall.sources.tables import load_table, load_tables


def run_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log header line into a timestamp, level, event tag and map of fields."""
    return reports.log_events(load_table(spark, data_dir, "run_log_lines"))


RUN_LOG_EVENTS_SQL = f"WITH {sql.LOG_EVENTS} SELECT * EXCLUDE (pairs) FROM log_events"


def run_log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each logged error with its traceback and exception class."""
    return reports.log_errors(load_table(spark, data_dir, "run_log_lines"))


RUN_LOG_ERRORS_SQL = rf"""
WITH {sql.LOG_EVENTS},
errors AS (
    SELECT e.attempt_id, e.line_no, logged_at, event, count(*) - 1 AS continuation_lines,
        string_agg(l.line, chr(10) ORDER BY l.line_no) AS full_text
    FROM log_lines l ASOF JOIN log_events e
        ON l.attempt_id = e.attempt_id AND l.line_no >= e.line_no
    WHERE level = 'ERROR' GROUP BY ALL)
SELECT *, regexp_extract_all(full_text, '([\w$.]*(Error|Exception)):', 1)[-1] AS exception_class
FROM errors
"""


def run_log_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged progress lines into typed batch metrics."""
    return reports.parse_progress_lines(load_table(spark, data_dir, "run_log_lines"))


RUN_LOG_PROGRESS_SQL = rf"""
WITH {sql.LOG_EVENTS}
SELECT attempt_id, line_no, logged_at, {sql.parse_digits("fields['batch_id']")} AS batch_id,
    {sql.parse_quantity("fields['input_rate']", " rows/sec")} AS input_rate,
    {sql.parse_quantity("fields['process_rate']", " rows/sec")} AS process_rate,
    {sql.parse_quantity("fields['memory_rss']", "MB")} AS rss_mb,
    len([pair FOR pair IN pairs IF pair.key = 'desc'])::INTEGER AS sources,
    try_cast(list_sum([
        try_cast(pair.value AS HUGEINT) FOR pair IN pairs
        IF pair.key = 'input_rows' AND regexp_full_match(pair.value, '\d+')
    ]) AS BIGINT) AS input_rows
FROM log_events WHERE event = 'QUERY_PROGRESS'
"""


def logged_inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each attempt's logged file listing with its logged summary."""
    return reports.audit_logged_inventory(load_table(spark, data_dir, "run_log_lines"))


LOGGED_INVENTORY_AUDIT_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT attempt_id, count(*) FILTER (event = 'S3_FILE') AS listed_files,
    coalesce(sum({sql.parse_digits("replace(fields['size_bytes'], ',', '')")})
        FILTER (event = 'S3_FILE'), 0)::BIGINT AS listed_bytes,
    last({sql.parse_digits("fields['total_files']")} ORDER BY line_no)
        FILTER (event = 'S3_LISTING_SUMMARY') AS reported_files,
    CASE WHEN bool_or(event = 'S3_PATH_NOT_EXISTS') THEN 'missing_path'
         WHEN bool_or(event = 'S3_LISTING_ERROR') THEN 'partial'
         WHEN reported_files IS NULL THEN 'no_summary'
         WHEN reported_files <> listed_files THEN 'mismatch' ELSE 'ok' END AS status
FROM log_events WHERE starts_with(event, 'S3_') GROUP BY attempt_id
"""


def memory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each attempt's memory samples, including its memory limit and exit code."""
    return reports.profile_memory(
        *load_tables(spark, data_dir, "job_attempts", "run_log_lines")
    )


MEMORY_PROFILE_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT attempt_id, exit_code, memory_limit_mb, count(line_no) AS samples,
    max(rss_mb) AS peak_rss_mb, avg(rss_mb) AS mean_rss_mb,
    arg_max(rss_mb, line_no) - arg_min(rss_mb, line_no) AS rss_growth_mb,
    min(available_gb) AS min_available_gb, max(used_pct) AS peak_used_pct
FROM job_attempts LEFT JOIN samples USING (attempt_id) GROUP BY ALL
"""


def run_failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed attempts from their logs and scheduler status, with counts per class."""
    return classify_failures(
        *load_tables(spark, data_dir, "job_attempts", "run_log_lines")
    )


RUN_FAILURE_TRIAGE_SQL = f"""
WITH classes (priority, failure_class, pattern) AS (VALUES
    (1, 'memory', 'OutOfMemoryError|OOMKilled|memory pressure'),
    (2, 'missing_connector', 'ClassNotFoundException'),
    (3, 'access_denied', 'AccessDeniedException|InvalidAccessKeyId|403 Forbidden'),
    (4, 'image_pull', 'ImagePullBackOff|no match for platform')),
texts AS (
    SELECT attempt_id, line_no, line FROM run_log_lines
    UNION ALL
    SELECT attempt_id, NULL, unnest([reason, message, if(exit_code = 137, 'OOMKilled', NULL)])
    FROM job_attempts),
findings AS (
    SELECT attempt_id, failure_class, min(line_no) AS evidence_line_no
    FROM texts JOIN classes ON regexp_matches(line, pattern)
    GROUP BY attempt_id, failure_class, priority
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY priority) = 1)
SELECT attempt_id, deployment_id, coalesce(failure_class, 'other') AS failure_class,
    evidence_line_no, count(*) OVER (PARTITION BY failure_class) AS class_attempts
FROM job_attempts LEFT JOIN findings USING (attempt_id) WHERE {sql.HAS_FAILED}
"""

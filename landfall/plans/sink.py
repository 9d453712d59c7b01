"""Plans for reading, auditing and maintaining the sink tables written by ingest jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from landfall.functions.dates import date_parts, partition_date
from landfall.plans import shared_sql as sql
from landfall.plans.ingestion import CUTOVER, create_scratch_settings
from landfall.reports import sink as reports
from landfall.reports.store import small_files
from landfall.schema import RECORD_COLUMNS
from landfall.sinks.backfill import backfill
from landfall.sinks.compaction import compact
from landfall.sinks.latest import LatestRecordsTable
from landfall.sinks.partitioned import append_partitioned, read_sink
from landfall.sources.landing import write_records
from landfall.sources.tables import load_table, load_tables
from landfall.storage.scratch import create_scratch_folder
from landfall.streaming.healing import replay_missing_records, build_replay_report
from landfall.streaming.ingest import ingest_available

READ_DAYS = (date(2025, 12, 3), date(2025, 12, 9))
BACKFILL_DAYS = (date(2025, 12, 8), date(2025, 12, 21))


def output_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count committed files, bytes and rows per date partition."""
    return reports.summarize_partitions(*_load_lines_and_commits(spark, data_dir))


OUTPUT_PARTITION_SUMMARY_SQL = f"""
SELECT sink_uri, {sql.PARTITION_VALUES}, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes,
    sum(lines)::BIGINT AS row_count, max(committed_at)::TIMESTAMP AS last_committed_at
FROM (SELECT DISTINCT * FROM sink_commits)
JOIN (SELECT path, count(*) AS lines FROM sink_lines GROUP BY ALL) USING (path)
GROUP BY ALL
"""


def sink_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one week of the sink as typed rows, from committed files only."""
    return reports.get_committed_records(
        *_load_lines_and_commits(spark, data_dir), READ_DAYS
    )


SINK_RANGE_READ_SQL = f"""
WITH {sql.SINK_RECORDS}
SELECT * FROM sink_records
WHERE {sql.PARTITION_DATE} BETWEEN '{READ_DAYS[0]}' AND '{READ_DAYS[1]}'
"""


def sink_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of each partition's committed lines and return its statistics."""
    destination = f"{create_scratch_folder(spark, 'compacted')}/sinks"
    return compact(*_load_lines_and_commits(spark, data_dir), destination)


# Omits ``crc_sum`` (DuckDB has no equivalent function) and ``files_after``.
COMMITTED_FOLDER_TOTALS_SQL = f"""
SELECT {sql.PARENT_FOLDER} AS folder, count(DISTINCT path) AS files_before,
    count(*) AS row_count, sum(strlen(line) + 1)::BIGINT AS size_bytes
FROM sink_lines WHERE path IN (SELECT path FROM sink_commits) GROUP BY ALL
"""


def sink_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the object listing against commits for uncommitted, missing or wrong-size files."""
    return reports.audit_commits(
        *load_tables(spark, data_dir, "store_objects", "sink_commits")
    )


SINK_COMMIT_AUDIT_SQL = f"""
SELECT path, CASE
        WHEN c.size_bytes IS NULL AND {sql.IS_DATA_FILE} THEN 'uncommitted'
        WHEN o.size_bytes IS NULL THEN 'missing'
        WHEN o.size_bytes <> c.size_bytes THEN 'size_differs' END AS problem,
    o.size_bytes AS stored_bytes, c.size_bytes AS committed_bytes, batch_id
FROM store_objects o FULL JOIN (SELECT DISTINCT * FROM sink_commits) c USING (path)
WHERE problem IS NOT NULL
"""


def source_sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sink against the source feed to find missing and surplus records."""
    feed = load_table(spark, data_dir, "feed_records")
    return reports.reconcile(feed, *_load_lines_and_commits(spark, data_dir))


SOURCE_SINK_RECONCILIATION_SQL = f"""
WITH {sql.SINK_RECORDS},
sides AS (
    SELECT id, name, value, timestamp, 'sink' AS side FROM sink_records
    UNION ALL
    SELECT id, name, value, timestamp::TIMESTAMP, 'source' FROM feed_records
    WHERE coalesce(landed_at::TIMESTAMP <= (SELECT max(processed_at) FROM sink_records), true))
SELECT id, name, value, date_trunc('millisecond', timestamp) AS timestamp,
    count(*) FILTER (side = 'source') AS source_copies,
    count(*) FILTER (side = 'sink') AS sink_copies,
    CASE WHEN sink_copies < source_copies THEN 'lost' ELSE 'surplus' END AS problem
FROM sides GROUP BY 1, 2, 3, 4 HAVING source_copies <> sink_copies
"""


def lost_record_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sink, replay missing records through its ingest job, and report the counts."""
    feed = load_table(spark, data_dir, "feed_records")
    source_df, sink_df = reports.get_reconciliation_inputs(
        feed, *_load_lines_and_commits(spark, data_dir)
    )
    settings = create_scratch_settings(spark, cluster_by_date=True)
    write_records(sink_df, settings.source)
    ingest_available(spark, settings)
    missing_df = replay_missing_records(source_df, settings, name="reconciliation")
    ingest_available(spark, settings)
    return build_replay_report(missing_df, read_sink(spark, settings.destination))


LOST_RECORD_REPLAY_SQL = f"""
SELECT id, name, value, timestamp, source_copies, sink_copies AS copies_before,
    source_copies - sink_copies AS replayed, source_copies AS copies_after,
    {sql.valid_timestamp_or_null("timestamp")}::DATE AS event_date
FROM ({SOURCE_SINK_RECONCILIATION_SQL}) WHERE problem = 'lost'
"""


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions across all sinks where frequent triggers produced too many small files."""
    return small_files(load_table(spark, data_dir, "store_objects"))


SMALL_FILE_REPORT_SQL = f"""
SELECT {sql.PARENT_FOLDER} AS folder, count(*) AS files, sum(o.size_bytes)::BIGINT AS size_bytes,
    count(*) FILTER (o.size_bytes < 2^20) AS small_files,
    list(o.size_bytes ORDER BY o.size_bytes)[(count(*) + 1) // 2] AS median_bytes,
    greatest(ceil(sum(o.size_bytes) / 2^27), 1)::BIGINT AS target_files
FROM store_objects o WHERE {sql.IS_DATA_FILE} GROUP BY folder HAVING files > target_files
"""


def partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which a sink has no committed partition."""
    return reports.find_partition_gaps(load_table(spark, data_dir, "sink_commits"))


PARTITION_GAPS_SQL = f"""
WITH dates AS (
    SELECT DISTINCT sink_uri, {sql.PARTITION_DATE} AS date
    FROM (SELECT sink_uri, {sql.PARTITION_VALUES} FROM sink_commits) WHERE date IS NOT NULL)
SELECT sink_uri, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY sink_uri ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INTEGER AS missing_days
FROM dates QUALIFY missing_days > 0
"""


def batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the committed sink, backfill two weeks from the feed, and return daily totals."""
    committed = reports.get_committed_records(*_load_lines_and_commits(spark, data_dir))
    initial_records = committed.drop("path", "line_no").withColumns(
        date_parts(partition_date())
    )
    table_path = create_scratch_folder(spark, "backfill")
    append_partitioned(initial_records, table_path)
    feed = load_table(spark, data_dir, "feed_records").select(*RECORD_COLUMNS)
    backfill(feed, table_path, *BACKFILL_DAYS)
    totals = (
        read_sink(spark, table_path)
        .groupBy(partition_date().alias("event_date"))
        .agg(count("*").alias("records"), F.sum("value").alias("value_sum"))
    )
    is_rebuilt = coalesce(col("event_date").between(*BACKFILL_DAYS), lit(False))
    return totals.withColumn("rebuilt", is_rebuilt)


_IS_REBUILT = (
    f"coalesce(event_date BETWEEN '{BACKFILL_DAYS[0]}' AND '{BACKFILL_DAYS[1]}', false)"
)
BATCH_BACKFILL_SQL = f"""
WITH {sql.SINK_RECORDS},
final AS (
    SELECT {sql.PARTITION_DATE} AS event_date, value FROM sink_records WHERE NOT {_IS_REBUILT}
    UNION ALL
    SELECT timestamp::DATE AS event_date, value FROM feed_records WHERE {_IS_REBUILT})
SELECT event_date, count(*) AS records, sum(value)::BIGINT AS value_sum, {_IS_REBUILT} AS rebuilt
FROM final GROUP BY event_date
"""


def latest_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, one arrival year at a time, into a table of the latest record per ID."""
    feed = load_table(spark, data_dir, "feed_records").select(
        *RECORD_COLUMNS, "landed_at", "file_id", "row_no"
    )
    table = LatestRecordsTable(
        spark, create_scratch_folder(spark, "latest"), feed.schema
    )
    table.merge(feed.filter(col("landed_at") < CUTOVER))
    table.merge(feed.filter(col("landed_at") >= CUTOVER))
    return table.read()


LATEST_RECORD_UPSERT_SQL = """
SELECT id, name, value, timestamp::TIMESTAMP AS timestamp, landed_at::TIMESTAMP AS landed_at,
    file_id, row_no
FROM feed_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY timestamp DESC NULLS LAST, landed_at DESC, file_id DESC, row_no DESC
) = 1
"""


def _load_lines_and_commits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "sink_lines", "sink_commits")

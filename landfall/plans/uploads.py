"""Plans for landing files in a source folder, listing them, and auditing producer uploads."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from landfall.plans import shared_sql as sql
from landfall.plans.ingestion import create_scratch_settings
from landfall.reports import uploads as reports
from landfall.schema import RECORD_COLUMNS
from landfall.sources import listing
from landfall.sources.json_files import read_json
from landfall.sources.landing import (
    write_uploads,
    write_timestamped_uploads,
    get_latest_uploads,
)
from landfall.sources.synthetic import write_workload
from landfall.sources.tables import load_table, load_tables
from landfall.storage.scratch import create_scratch_folder
from landfall.streaming.lineage import upload_and_verify

WORKLOAD_COPIES = 20

_CONTENTS_SQL = """
contents AS (
    SELECT upload_id, coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '') AS content
    FROM uploads LEFT JOIN landed_lines USING (upload_id) GROUP BY ALL)"""


def land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each upload under a timestamped name and return the file sizes and checksums."""
    folder = create_scratch_folder(spark, "source")
    stored_files = write_timestamped_uploads(
        *_load_uploads_and_lines(spark, data_dir), folder
    )
    return (
        listing.compute_file_digests(stored_files, folder)
        .join(stored_files, "path")
        .select(
            col("path").alias("stored_name"),
            "upload_id",
            "size_bytes",
            "content_sha256",
        )
    )


LAND_FILES_SQL = f"""
WITH {_CONTENTS_SQL},
stored AS (
    SELECT strftime(landed_at::TIMESTAMP, '%Y%m%d_%H%M%S_%f000_') || split_part(path, '/', -1)
        AS stored_name, max(upload_id) AS upload_id
    FROM uploads GROUP BY ALL)
SELECT stored_name, upload_id, strlen(content) AS size_bytes, sha256(content) AS content_sha256
FROM stored JOIN contents USING (upload_id)
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the source folder from its uploads and return a numbered file listing with sizes."""
    uploads, lines = _load_uploads_and_lines(spark, data_dir)
    folder = create_scratch_folder(spark, "source")
    write_uploads(get_latest_uploads(uploads), lines, folder)
    return listing.build_file_inventory(spark, folder)


FILE_INVENTORY_SQL = f"""
WITH {_CONTENTS_SQL},
latest AS (
    SELECT path, last(upload_id ORDER BY landed_at, upload_id) AS upload_id
    FROM uploads GROUP BY ALL)
SELECT path, row_number() OVER (ORDER BY path) AS file_num, strlen(content) AS size_bytes,
    round_even(size_bytes / 2^20, 2) AS size_mb, format('{{:,}}', size_bytes) AS size_text
FROM latest JOIN contents USING (upload_id)
"""


def upload_and_confirm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload every file in the restored folder, ingest the copies, and verify the output."""
    uploads, lines = _load_uploads_and_lines(spark, data_dir)
    origin_folder = create_scratch_folder(spark, "origin")
    write_uploads(get_latest_uploads(uploads), lines, origin_folder)
    return upload_and_verify(
        spark, origin_folder, create_scratch_settings(spark, cluster_by_date=True)
    )


# Omits ``stored_name``, which contains the upload timestamp.
CONFIRMED_UPLOADS_SQL = f"""
WITH {_CONTENTS_SQL}, {sql.RECORDS},
latest AS (
    SELECT path, last(upload_id ORDER BY landed_at, upload_id) AS upload_id
    FROM uploads GROUP BY ALL),
counts AS (
    SELECT upload_id, count(*) AS n, count(day) AS dated, count(DISTINCT day) AS days
    FROM (SELECT upload_id, {sql.valid_timestamp_or_null("timestamp")}::DATE AS day FROM records) GROUP BY ALL)
SELECT path, strlen(content) AS size_bytes, sha256(content) AS content_sha256,
    coalesce(n, 0) AS records, coalesce(n - dated, 0) AS undated,
    coalesce(days, 0) AS dated_partitions
FROM latest JOIN contents USING (upload_id) LEFT JOIN counts USING (upload_id)
"""


def synthetic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feed-sized workload of replicated JSON array files and count copies per record."""
    num_records = math.ceil(
        load_table(spark, data_dir, "feed_records").count() / WORKLOAD_COPIES
    )
    folder = create_scratch_folder(spark, "source")
    write_workload(spark, folder, num_records, copies=WORKLOAD_COPIES, layout="array")
    return (
        read_json(spark, folder)
        .groupBy(*RECORD_COLUMNS)
        .agg(count("*").alias("copies"))
    )


SYNTHETIC_RECORDS_SQL = f"""
WITH workload AS (SELECT ceil(count(*) / {WORKLOAD_COPIES})::BIGINT AS n FROM feed_records)
SELECT 'id_' || i AS id, 'name_' || i AS name, i::INTEGER AS value,
    TIMESTAMP '2024-01-01' AS timestamp, {WORKLOAD_COPIES}::BIGINT AS copies
FROM (SELECT unnest(range(n)) AS i FROM workload)
"""


def skipped_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that a running job silently skips, with the reason for each."""
    return reports.find_skipped_uploads(*_load_uploads_and_lines(spark, data_dir))


SKIPPED_UPLOADS_SQL = """
SELECT upload_id, path, CASE
        WHEN regexp_matches(path, '(^|/)[_.]') THEN 'hidden'
        WHEN contains(path, '/') THEN 'nested'
        WHEN row_number() OVER (PARTITION BY path ORDER BY landed_at, upload_id) > 1
            THEN 'overwrite' END AS reason,
    (SELECT count(*) FROM landed_lines l WHERE l.upload_id = u.upload_id) AS unread_lines
FROM uploads u QUALIFY reason IS NOT NULL
"""


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with the same content as an earlier upload, and link each to its original."""
    return reports.find_duplicate_uploads(*_load_uploads_and_lines(spark, data_dir))


DUPLICATE_UPLOADS_SQL = """
WITH contents AS (
    SELECT upload_id, list(line ORDER BY line_no) AS lines FROM landed_lines GROUP BY ALL)
SELECT upload_id,
    first(upload_id) OVER (PARTITION BY lines ORDER BY landed_at, upload_id) AS original_upload_id,
    count(*) OVER (PARTITION BY lines) AS copies, len(lines) AS line_count
FROM contents JOIN uploads USING (upload_id) QUALIFY upload_id <> original_upload_id
"""


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize parse failures and record completeness per producer."""
    return reports.summarize_upload_quality(*_load_uploads_and_lines(spark, data_dir))


UPLOAD_QUALITY_REPORT_SQL = f"""
WITH {sql.RECORDS},
dated AS (SELECT *, {sql.valid_timestamp_or_null("timestamp")} AS time FROM records)
SELECT producer, count(DISTINCT upload_id) AS uploads,
    count(*) - count(pos) AS empty_uploads, count(pos) AS records,
    count(pos) - count(object) AS malformed_lines, count(pos) - count(id) AS null_ids,
    count(pos) - count(value) AS null_values, count(pos) - count(time) AS undated,
    count(id || name || value || time) / nullif(count(pos), 0) AS complete_share
FROM uploads LEFT JOIN dated USING (upload_id) GROUP BY producer
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types each producer sends, with first and last seen times."""
    return reports.summarize_schema_drift(*_load_uploads_and_lines(spark, data_dir))


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {sql.FIELDS}
SELECT producer, field, json_type, count(*) AS occurrences,
    min(landed_at)::TIMESTAMP AS first_seen, max(landed_at)::TIMESTAMP AS last_seen,
    field IN ('id', 'name', 'value', 'timestamp') AS declared
FROM fields JOIN uploads USING (upload_id) GROUP BY ALL
"""


def _load_uploads_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "uploads", "landed_lines")

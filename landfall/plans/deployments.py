"""Query plans for auditing deployment settings and storage, and planning backlog batches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import shared_sql as sql
from landfall.reports import delivery
from landfall.reports import deployments as reports
from landfall.reports.store import compute_folder_sizes, get_stored_files
from landfall.sources.listing import number_files, with_size_units
from landfall.sources.tables import load_table, load_tables

RETENTION_CUTOFF = datetime(2026, 1, 12, tzinfo=UTC)

_DELIVERY_TABLES = ("deployments", "store_objects", "sink_commits", "checkpoint_files")
_FILE_CAP_SQL = """CASE WHEN max_files IS NULL THEN 20000
    ELSE nullif(try_cast(regexp_extract(max_files, '^ *([0-9]+) *$', 1) AS INTEGER), 0) END"""


def deployment_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each deployment's file limit and object store options, and list invalid settings."""
    return reports.resolve_settings(load_table(spark, data_dir, "deployments"))


DEPLOYMENT_SETTINGS_SQL = f"""
SELECT deployment_id, {_FILE_CAP_SQL} AS file_cap, nullif(endpoint, '') AS endpoint,
    coalesce(store_region, 'us-east-1') AS store_region, true AS path_style,
    if(access_key_set AND secret_key_set, 'access_keys', 'instance_profile') AS auth_method,
    list_filter([
        if(source_uri <> '', NULL, 'no_source'), if(dest_uri <> '', NULL, 'no_dest'),
        if(checkpoint_uri <> '', NULL, 'no_checkpoint'), if(file_cap > 0, NULL, 'bad_cap')
    ], lambda problem: problem IS NOT NULL) AS problems
FROM deployments
"""


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total size of each deployment's source folder."""
    return reports.summarize_source_inventory(
        *_load_deployments_and_objects(spark, data_dir)
    )


INVENTORY_SUMMARY_SQL = f"""
WITH matched AS (
    SELECT deployment_id, source_uri, path, if(ends_with(path, '/'), NULL, size_bytes) AS bytes
    FROM deployments LEFT JOIN store_objects ON starts_with(path, {sql.folder("source_uri")}))
SELECT deployment_id, CASE
        WHEN coalesce(source_uri, '') = '' THEN 'unset'
        WHEN count(path) = 0 THEN 'missing'
        WHEN coalesce(sum(bytes), 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
    count(bytes) AS total_files, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    round_even(total_bytes / 2^20, 2) AS total_size_mb,
    round_even(total_bytes / 2^30, 2) AS total_size_gb, max(bytes) AS largest_bytes
FROM matched GROUP BY deployment_id, source_uri
"""


def inventory_file_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sequential number to each stored file, ordered by path."""
    files = get_stored_files(load_table(spark, data_dir, "store_objects"))
    return number_files(files).select("path", "file_num")


INVENTORY_FILE_NUMBERS_SQL = """
SELECT path, row_number() OVER (ORDER BY path) AS file_num
FROM store_objects WHERE NOT ends_with(path, '/')
"""


def size_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored file's size in MiB, in GiB and as bytes with thousands separators."""
    files = get_stored_files(load_table(spark, data_dir, "store_objects"))
    return with_size_units(files.select("path", "size_bytes"))


SIZE_UNITS_SQL = """
SELECT path, size_bytes, round_even(size_bytes / 2^20, 2) AS size_mb,
    round_even(size_bytes / 2^30, 2) AS size_gb, format('{:,}', size_bytes) AS size_text
FROM store_objects WHERE NOT ends_with(path, '/')
"""


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file counts and sizes for every folder in every bucket."""
    return compute_folder_sizes(load_table(spark, data_dir, "store_objects"))


FOLDER_SIZE_ROLLUP_SQL = """
WITH cuts AS (
    SELECT *, NOT ends_with(path, '/') AS is_file, list_filter(
        range(if(contains(path, '://'), strpos(path, '://') + 3, 1), length(path) + 1),
        lambda i: path[i] = '/') AS slashes
    FROM store_objects),
prefixes AS (
    SELECT *, path[:unnest(slashes)] AS folder, generate_subscripts(slashes, 1)::INTEGER AS depth
    FROM cuts)
SELECT folder, depth, count(*) FILTER (is_file) AS files,
    coalesce(sum(size_bytes) FILTER (is_file), 0)::BIGINT AS size_bytes,
    count(*) FILTER (is_file AND depth = len(slashes)) AS direct_files,
    (max(modified_at) FILTER (is_file))::TIMESTAMP AS last_modified
FROM prefixes GROUP BY folder, depth
"""


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each deployment's checkpoint is consistent with its sink before a restart."""
    return reports.audit_checkpoints(*_load_deployments_and_objects(spark, data_dir))


CHECKPOINT_AUDIT_SQL = rf"""
WITH folders AS (
    SELECT deployment_id, {sql.folder("checkpoint_uri")} AS state, {sql.folder("dest_uri")} AS dest
    FROM deployments WHERE checkpoint_uri <> '' AND dest_uri <> ''),
entries AS (
    SELECT {sql.PARENT_FOLDER} AS log, ends_with(path, '.compact') AS is_compact,
        try_cast(regexp_extract(path, '/(\d{{1,18}})(\.compact)?$', 1) AS BIGINT) AS n
    FROM store_objects),
figures AS (
    SELECT deployment_id,
        max(n) FILTER (log = state || 'offsets/' AND NOT is_compact) AS last_planned,
        max(n) FILTER (log = state || 'commits/' AND NOT is_compact) AS last_committed,
        max(n) FILTER (log = dest || '_spark_metadata/') AS last_in_sink
    FROM folders LEFT JOIN entries ON starts_with(log, state) OR starts_with(log, dest)
    GROUP BY deployment_id)
SELECT *, CASE
    WHEN coalesce(last_planned, last_committed, last_in_sink) IS NULL THEN 'unused'
    WHEN last_in_sink > coalesce(last_planned, -1) THEN 'sink_ahead'
    WHEN coalesce(last_in_sink, -1) < last_committed THEN 'sink_behind'
    WHEN last_planned > coalesce(last_committed, -1) THEN 'unfinished_batch'
    ELSE 'ok' END AS status
FROM figures
"""


def backlog_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan micro-batches by each deployment's file limit, flagging those larger than the heap."""
    attempts = load_table(spark, data_dir, "job_attempts")
    return reports.plan_backlog_batches(
        *_load_deployments_and_objects(spark, data_dir), attempts
    )


BACKLOG_BATCH_PLAN_SQL = f"""
WITH {sql.SOURCE_FILES},
numbered AS (
    SELECT deployment_id, size_bytes AS bytes, {_FILE_CAP_SQL} AS cap,
        row_number() OVER (PARTITION BY deployment_id ORDER BY modified_at, path) - 1 AS n
    FROM source_files),
heaps AS (
    SELECT deployment_id, last(heap_mb ORDER BY started_at, attempt_id) AS heap_mb
    FROM job_attempts WHERE heap_mb IS NOT NULL GROUP BY ALL)
SELECT deployment_id, n // cap AS batch_no, count(*) AS files, sum(bytes)::BIGINT AS size_bytes,
    max(bytes) AS largest_bytes, sum(bytes) > max(heap_mb) * 2^20 AS over_heap
FROM numbered LEFT JOIN heaps USING (deployment_id) WHERE cap IS NOT NULL GROUP BY 1, 2
"""


def byte_budget_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan micro-batches by byte size instead of file count to fit the memory budget for data."""
    return reports.plan_byte_budget_batches(
        *_load_deployments_and_objects(spark, data_dir)
    )


BYTE_BUDGET_BATCHES_SQL = f"""
WITH RECURSIVE {sql.SOURCE_FILES},
queue AS MATERIALIZED (
    SELECT deployment_id, path, size_bytes,
        row_number() OVER (PARTITION BY deployment_id ORDER BY modified_at, path) AS n
    FROM source_files),
walk AS (
    SELECT *, 0::BIGINT AS batch_no, size_bytes AS filled FROM queue WHERE n = 1
    UNION ALL
    SELECT q.*, batch_no + (filled + q.size_bytes > {reports.BATCH_BYTE_BUDGET})::INTEGER,
        if(filled + q.size_bytes > {reports.BATCH_BYTE_BUDGET}, 0, filled) + q.size_bytes
    FROM walk w JOIN queue q ON q.deployment_id = w.deployment_id AND q.n = w.n + 1)
SELECT deployment_id, path, batch_no,
    (sum(size_bytes) OVER (PARTITION BY deployment_id, batch_no))::BIGINT AS batch_bytes,
    size_bytes > {reports.BATCH_BYTE_BUDGET} AS oversized
FROM walk
"""


def source_file_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's delivery status based on checkpoint state and sink commits."""
    return delivery.get_file_delivery_status(
        *load_tables(spark, data_dir, *_DELIVERY_TABLES)
    )


_CHECKPOINT_ENTRIES_SQL = r"""
entries AS (
    SELECT path, regexp_replace(path, '[a-z]+/\d+$', '') AS state, split_part(path, '/', -2) AS log,
        split_part(path, '/', -1)::BIGINT AS n
    FROM store_objects WHERE regexp_matches(path, '/(offsets|commits)/\d{1,18}$')),
done AS (SELECT state, max(n) AS last_done FROM entries WHERE log = 'commits' GROUP BY state)"""

SOURCE_FILE_DELIVERY_SQL = f"""
WITH {sql.SOURCE_FILES}, {_CHECKPOINT_ENTRIES_SQL}
SELECT deployment_id, f.path, t.batch_id, t.taken_at::TIMESTAMP AS taken_at, CASE
        WHEN t.batch_id IS NULL THEN 'unread'
        WHEN NOT coalesce(max(last_done) >= t.batch_id, false) THEN 'unfinished'
        WHEN count(c.path) = 0 THEN 'no_output'
        WHEN bool_or(o.size_bytes IS DISTINCT FROM c.size_bytes) THEN 'damaged'
        WHEN max(f.modified_at) > t.taken_at THEN 'overwritten' ELSE 'delivered' END AS status
FROM source_files f
LEFT JOIN checkpoint_files t
    ON t.path = f.path AND {sql.folder("t.checkpoint_uri")} = {sql.folder("f.checkpoint_uri")}
LEFT JOIN done ON state = {sql.folder("f.checkpoint_uri")}
LEFT JOIN sink_commits c ON c.batch_id = t.batch_id AND c.committed_at >= t.taken_at
    AND {sql.folder("c.sink_uri")} = {sql.folder("f.dest_uri")}
LEFT JOIN store_objects o ON o.path = c.path
GROUP BY deployment_id, f.path, t.batch_id, t.taken_at
"""


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List old source files, orphaned output and checkpoint entries that are safe to expire."""
    return delivery.find_expirable_objects(
        *load_tables(spark, data_dir, *_DELIVERY_TABLES), RETENTION_CUTOFF
    )


RETENTION_PLAN_SQL = f"""
WITH {_CHECKPOINT_ENTRIES_SQL}
SELECT path, CASE
        WHEN path IN (
            SELECT path FROM ({SOURCE_FILE_DELIVERY_SQL})
            GROUP BY path HAVING bool_and(status = 'delivered')) THEN 'source'
        WHEN {sql.IS_DATA_FILE} AND EXISTS (
            FROM sink_commits c WHERE c.committed_at > o.modified_at AND c.sink_uri =
                regexp_replace(o.path, 'year=[^/]+/month=[^/]+/day=[^/]+/[^/]+$', '')) THEN 'stray'
        WHEN path IN (
            SELECT path FROM entries JOIN done USING (state)
            WHERE n <= last_done - {delivery.RETAINED_BATCHES}
                AND state IN (SELECT {sql.folder("checkpoint_uri")} FROM deployments))
            THEN 'checkpoint' END AS kind,
    size_bytes, modified_at::TIMESTAMP AS modified_at
FROM store_objects o ANTI JOIN sink_commits USING (path)
WHERE kind IS NOT NULL AND o.modified_at < '{RETENTION_CUTOFF}'
"""


def _load_deployments_and_objects(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return load_tables(spark, data_dir, "deployments", "store_objects")

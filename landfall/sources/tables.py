"""The operational tables of an ingest fleet, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    # One row per file uploaded to a source folder; ``path`` is relative to that folder.
    "uploads": "upload_id bigint, path string, producer string, landed_at timestamp",
    # The raw lines of the uploaded files.
    "landed_lines": "upload_id bigint, line_no int, line string",
    # Records from an already typed feed, keyed by ``file_id`` and ``row_no``.
    "feed_records": (
        "file_id bigint, row_no int, landed_at timestamp,"
        " id string, name string, value int, timestamp timestamp"
    ),
    # The raw lines of a sink's data files, both committed and uncommitted.
    "sink_lines": "path string, line_no int, line string",
    # The files that each sink has committed. May contain duplicate rows.
    "sink_commits": (
        "path string, sink_uri string, batch_id bigint, size_bytes bigint, committed_at timestamp"
    ),
    # A listing of the fleet's buckets; a path ending in ``/`` is a folder marker.
    "store_objects": "path string, size_bytes bigint, modified_at timestamp",
    # The raw settings of each deployed job; null means unset.
    "deployments": (
        "deployment_id bigint, job_name string, source_uri string, dest_uri string,"
        " checkpoint_uri string, max_files string, endpoint string, store_region string,"
        " access_key_set boolean, secret_key_set boolean"
    ),
    # One row per container start, as reported by the scheduler.
    "job_attempts": (
        "attempt_id bigint, deployment_id bigint, pod_name string, restart_count int,"
        " started_at timestamp, finished_at timestamp, exit_code int, reason string,"
        " message string, memory_limit_mb int, heap_mb int"
    ),
    # The log output of each attempt. May contain duplicate rows.
    "run_log_lines": "attempt_id bigint, line_no int, line string",
    # The streaming query listener events of each attempt. May contain duplicate rows.
    "listener_events": (
        "attempt_id bigint, event_no int, kind string, received_at timestamp, payload string"
    ),
    # The source files that each checkpoint has assigned to a batch. May contain duplicate rows.
    "checkpoint_files": "checkpoint_uri string, path string, batch_id bigint, taken_at timestamp",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, inferring its schema if it is not in ``TABLE_SCHEMAS``."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [load_table(spark, data_dir, name) for name in names]

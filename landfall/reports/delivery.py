"""Reports on source-to-sink file delivery and on objects eligible for expiration.

The inputs use the schemas of the ``deployments``, ``store_objects``, ``sink_commits`` and
``checkpoint_files`` tables. These reports never modify the object store.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from landfall.functions import paths
from landfall.functions.labels import first_label
from landfall.operators.joins import lookup_join, salted_join
from landfall.reports.deployments import get_readable_files
from landfall.storage.scratch import materialize

RETAINED_BATCHES = 10

_CHECKPOINT_ENTRY_PATTERN = r"(?s)^(.*/)(offsets|commits)/(\d{1,18})\z"


def get_file_delivery_status(
    deployments: DataFrame,
    objects: DataFrame,
    commits: DataFrame,
    checkpoint_files: DataFrame,
) -> DataFrame:
    """Return each deployment's source files with their ``batch_id``, ``taken_at`` and ``status``.

    The status is the first of these that applies:

    - ``unread``: the file is not assigned to a batch.
    - ``unfinished``: its batch is not committed in the checkpoint.
    - ``no_output``: the sink has committed nothing for that batch since ``taken_at``, for example
      because it skipped a batch ID it had already seen.
    - ``damaged``: some of that output is missing or has changed size.
    - ``overwritten``: the source file was modified after ``taken_at``.
    - ``delivered``: none of the above.
    """
    checkpoint = paths.ensure_trailing_slash(col("checkpoint_uri")).alias("checkpoint")
    sink = paths.ensure_trailing_slash(col("dest_uri")).alias("sink")
    files = get_readable_files(deployments, objects).select(
        "deployment_id", "path", "modified_at", checkpoint, sink
    )
    assignments = checkpoint_files.select(
        checkpoint, "path", "batch_id", "taken_at"
    ).distinct()
    with_batch = files.join(assignments, ["checkpoint", "path"], "left")
    with_last_commit = materialize(
        lookup_join(
            with_batch, _get_last_committed_batch(objects), ["checkpoint"], "left"
        )
    )

    taken_at = col("taken_at")
    status_conditions = {
        "unread": col("batch_id").isNull(),
        "unfinished": ~(col("last_done") >= col("batch_id")).eqNullSafe(True),
        "no_output": ~(col("last_output_at") >= taken_at).eqNullSafe(True),
        "damaged": col("last_damaged_at") >= taken_at,
        "overwritten": col("modified_at") > taken_at,
    }
    commit_times = _get_batch_commit_times(objects, commits)
    return salted_join(
        with_last_commit, commit_times, ["sink", "batch_id"], "path", "left"
    ).select(
        "deployment_id",
        "path",
        "batch_id",
        taken_at,
        first_label(status_conditions, otherwise="delivered").alias("status"),
    )


def find_expirable_objects(
    deployments: DataFrame,
    objects: DataFrame,
    commits: DataFrame,
    checkpoint_files: DataFrame,
    cutoff: datetime,
    retained_batches: int = RETAINED_BATCHES,
) -> DataFrame:
    """Find objects modified before ``cutoff`` whose deletion would not lose data or break restarts.

    A ``source`` file was delivered by every deployment that reads it. A ``stray`` is an orphan
    data file that was never committed, although its sink has committed since. A ``checkpoint``
    entry is at least ``retained_batches`` behind the last committed batch. Committed output is
    never listed.
    """
    path = col("path")
    delivery_flags = (
        get_file_delivery_status(deployments, objects, commits, checkpoint_files)
        .groupBy(path)
        .agg(bool_and(col("status") == "delivered").alias("is_delivered"))
    )
    sinks = commits.groupBy("sink_uri").agg(
        F.max("committed_at").alias("last_commit_at")
    )
    active_checkpoints = deployments.select(
        paths.ensure_trailing_slash(col("checkpoint_uri")).alias("checkpoint")
    )
    checkpoints = _get_last_committed_batch(objects).join(
        active_checkpoints.distinct(), "checkpoint"
    )

    sink_root = regexp_replace(path, paths.DATE_PARTITION_PATTERN + r"[^/]+\z", "/")
    candidates = (
        _with_checkpoint_entry(objects.filter(col("modified_at") < cutoff))
        .join(commits, "path", "left_anti")
        .join(delivery_flags, "path", "left")
        .withColumn("sink_uri", when(paths.is_data_file(path), sink_root))
    )
    kind_conditions = {
        "source": col("is_delivered"),
        "stray": col("last_commit_at") > col("modified_at"),
        "checkpoint": col("batch_no") <= col("last_done") - retained_batches,
    }
    return (
        lookup_join(
            lookup_join(candidates, sinks, ["sink_uri"], "left"),
            checkpoints,
            ["checkpoint"],
            "left",
        )
        .select(
            path,
            first_label(kind_conditions).alias("kind"),
            "size_bytes",
            "modified_at",
        )
        .filter(col("kind").isNotNull())
    )


def _with_checkpoint_entry(objects: DataFrame) -> DataFrame:
    """Parse ``checkpoint``, ``log`` and ``batch_no`` from checkpoint entry paths; null otherwise."""
    groups = (
        regexp_extract("path", _CHECKPOINT_ENTRY_PATTERN, group) for group in (1, 2, 3)
    )
    checkpoint, log, batch_no = (nullif(group, lit("")) for group in groups)
    entry_cols = {
        "checkpoint": checkpoint,
        "log": log,
        "batch_no": batch_no.cast("bigint"),
    }
    return objects.withColumns(entry_cols)


def _get_last_committed_batch(objects: DataFrame) -> DataFrame:
    entries = _with_checkpoint_entry(objects.filter(col("path").contains("/commits/")))
    commit_entries = entries.filter(col("log") == "commits")
    return commit_entries.groupBy("checkpoint").agg(
        F.max("batch_no").alias("last_done")
    )


def _get_batch_commit_times(objects: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the latest commit time of any file, and of any damaged file, per sink and batch ID.

    These two timestamps are enough to check every source file, which avoids joining input files
    to output files.
    """
    stored_sizes = objects.select("path", col("size_bytes").alias("stored_bytes"))
    is_damaged = ~col("size_bytes").eqNullSafe(col("stored_bytes"))
    return (
        commits.join(stored_sizes, "path", "left")
        .groupBy(paths.ensure_trailing_slash(col("sink_uri")).alias("sink"), "batch_id")
        .agg(
            F.max("committed_at").alias("last_output_at"),
            F.max(when(is_damaged, col("committed_at"))).alias("last_damaged_at"),
        )
    )

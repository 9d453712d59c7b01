"""Reports on job attempts: the container starts recorded by the scheduler for each deployment."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from landfall.functions.labels import first_label
from landfall.functions.paths import ensure_trailing_slash
from landfall.operators.intervals import find_overlapping_pairs
from landfall.operators.ordered import group_size, row_number, running, running_total
from landfall.storage.scratch import materialize

EXIT_SUCCESS = 0
EXIT_OOM_KILLED = 137
EXIT_SIGTERM = 143

# Substrings that identify each known failure class. The first matching class takes precedence.
FAILURE_SIGNATURES = {
    "memory": ("OutOfMemoryError", "OOMKilled", "memory pressure"),
    "missing_connector": ("ClassNotFoundException",),
    "access_denied": ("AccessDeniedException", "InvalidAccessKeyId", "403 Forbidden"),
    "image_pull": ("ImagePullBackOff", "no match for platform"),
}


def has_failed() -> Column:
    """Return whether an attempt exited with an error code or finished without an exit code."""
    is_clean_exit = col("exit_code").isin(EXIT_SUCCESS, EXIT_SIGTERM)
    return coalesce(~is_clean_exit, col("finished_at").isNotNull())


def was_oom_killed() -> Column:
    """Return whether an attempt was OOM-killed; null if it has no exit code."""
    return col("exit_code") == EXIT_OOM_KILLED


def match_failure_signatures(text: Column) -> dict[str, Column]:
    """Map each failure class to whether ``text`` contains any of its signatures."""
    return {
        failure_class: reduce(operator.or_, map(text.contains, signatures))
        for failure_class, signatures in FAILURE_SIGNATURES.items()
    }


def classify_failures(attempts: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Classify failed attempts, adding the first matching log line and the count per class."""
    log_matches = match_failure_signatures(col("line"))
    first_lines = (
        F.min(when(matched, col("line_no"))).alias(c)
        for c, matched in log_matches.items()
    )
    evidence = (
        log_lines.filter(reduce(operator.or_, log_matches.values()))
        .groupBy("attempt_id")
        .agg(*first_lines)
    )
    status_matches = match_failure_signatures(concat_ws("\n", "reason", "message"))
    rules = {
        name: matched | col(name).isNotNull()
        for name, matched in status_matches.items()
    }
    rules["memory"] |= was_oom_killed()
    failure_class = col("failure_class")
    first_line = coalesce(*(when(failure_class == name, col(name)) for name in rules))
    classified = materialize(
        attempts.filter(has_failed())
        .join(evidence, "attempt_id", "left")
        .withColumn("failure_class", first_label(rules, otherwise="other"))
        .select(
            "attempt_id",
            "deployment_id",
            failure_class,
            first_line.alias("evidence_line_no"),
        )
    )
    # Small enough to broadcast: one row per failure class.
    counts = broadcast(
        classified.groupBy(failure_class).agg(count("*").alias("class_attempts"))
    )
    return classified.join(counts, "failure_class").select(
        *classified.columns, "class_attempts"
    )


def find_crash_loops(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed attempts per deployment."""
    order_cols = ["started_at", "attempt_id"]
    numbered_attempts = running(
        attempts,
        ["deployment_id"],
        order_cols,
        stretch=running_total((~has_failed()).cast("int")),
        position=row_number(),
        attempts=group_size(),
    )
    first = F.min(struct(*order_cols))
    last = F.max(struct(*order_cols, "finished_at"))
    failure_streaks = (
        numbered_attempts.filter(has_failed())
        .groupBy("deployment_id", "stretch")
        .agg(
            first["attempt_id"].alias("first_attempt_id"),
            last["attempt_id"].alias("last_attempt_id"),
            first["started_at"].alias("loop_start"),
            last["finished_at"].alias("loop_end"),
            count("*").alias("failures"),
            count_if(was_oom_killed()).alias("memory_kills"),
            count_distinct("pod_name").alias("pods"),
            bool_or(col("position") == col("attempts")).alias("ongoing"),
        )
    )
    return failure_streaks.filter(col("failures") >= min_failures).drop("stretch")


def find_location_conflicts(deployments: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find pairs of concurrent attempts that share a checkpoint or destination."""
    locations = deployments.select(
        "deployment_id",
        ensure_trailing_slash(col("checkpoint_uri")).alias("checkpoint"),
        ensure_trailing_slash(col("dest_uri")).alias("dest"),
    )
    roles = stack(lit(2), lit("checkpoint"), "checkpoint", lit("dest"), "dest")
    attempt_locations = attempts.join(locations, "deployment_id").select(
        "attempt_id",
        "started_at",
        "finished_at",
        "checkpoint",
        "dest",
        roles.alias("role", "uri"),
    )
    pairs = find_overlapping_pairs(
        attempt_locations.filter(col("uri").isNotNull()),
        ["role", "uri"],
        identity="attempt_id",
        start="started_at",
        end="finished_at",
    )
    earlier, later = col("earlier"), col("later")
    same_checkpoint, same_dest = (
        coalesce(earlier[role] == later[role], lit(False))
        for role in ("checkpoint", "dest")
    )
    # A pair sharing both locations matches once per role; keep the checkpoint row to deduplicate.
    return pairs.filter((col("role") == "checkpoint") | ~same_checkpoint).select(
        least(earlier["attempt_id"], later["attempt_id"]).alias("attempt_a"),
        greatest(earlier["attempt_id"], later["attempt_id"]).alias("attempt_b"),
        same_checkpoint.alias("same_checkpoint"),
        same_dest.alias("same_dest"),
        later["started_at"].alias("overlap_start"),
        least(earlier["finished_at"], later["finished_at"]).alias("overlap_end"),
    )

"""Monitor the fleet's logs as a stream to detect memory pressure and stalls as they happen.

Both jobs compare each memory log line with the previous one from the same attempt, so an attempt's
lines must arrive in order. The last line of each attempt is stored in the checkpoint, and each
batch is processed as a static DataFrame, so a very long log is distributed across many tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_seconds

from landfall.operators.joins import lookup_join
from landfall.operators.ordered import previous, running_by_sequence
from landfall.reports.logs import parse_memory_lines
from landfall.sinks.versioned import AppendTable, KeyedTable
from landfall.streaming.runner import StreamJob, build_foreach_batch_job

ALERT_THRESHOLD_PERCENT = 90.0
GAP_THRESHOLD_SECONDS = 15


def memory_alerts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    threshold: float = ALERT_THRESHOLD_PERCENT,
) -> StreamJob:
    """Emit an alert each time an attempt's memory usage rises to ``threshold`` percent or above."""
    samples = parse_memory_lines(lines).select(
        "attempt_id", "line_no", "logged_at", "used_pct"
    )
    used_pct = col("used_pct")
    previous_pct = col("previous.used_pct")

    def detect_alerts(paired: DataFrame) -> DataFrame:
        crosses_threshold = (used_pct >= threshold) & (
            previous_pct.isNull() | (previous_pct < threshold)
        )
        return paired.filter(crosses_threshold).select(
            *samples.columns, previous_pct.alias("previous_pct")
        )

    return _build_monitoring_job(
        samples.filter(used_pct.isNotNull()), detect_alerts, output, checkpoint
    )


def heartbeat_gaps(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    load_attempts: Callable[[], DataFrame],
    silence_seconds: int = GAP_THRESHOLD_SECONDS,
) -> StreamJob:
    """Emit a row for each gap longer than ``silence_seconds`` between an attempt's memory lines.

    ``load_attempts`` is called for each batch to pick up newly started attempts.
    """
    heartbeats = parse_memory_lines(lines).select("attempt_id", "line_no", "logged_at")
    gap = unix_seconds("logged_at") - unix_seconds("previous.logged_at")

    def detect_gaps(paired: DataFrame) -> DataFrame:
        pods = load_attempts().select("attempt_id", "deployment_id", "pod_name")
        return lookup_join(
            paired.filter(gap > silence_seconds), pods, ["attempt_id"], "left"
        ).select(
            "attempt_id",
            "line_no",
            "deployment_id",
            "pod_name",
            col("previous.logged_at").alias("silent_from"),
            col("logged_at").alias("silent_until"),
            gap.alias("gap_seconds"),
        )

    return _build_monitoring_job(heartbeats, detect_gaps, output, checkpoint)


def _build_monitoring_job(
    samples: DataFrame,
    detect: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
) -> StreamJob:
    """Build a job that adds a ``previous`` struct to each sample and appends ``detect``'s output."""
    spark, keys = samples.sparkSession, ["attempt_id"]
    sample = struct(*samples.drop(*keys).columns)
    findings = AppendTable(
        spark, output, detect(samples.withColumn("previous", sample)).schema
    )
    last_seen = KeyedTable(
        spark, f"{checkpoint}/last_seen", samples.schema, keys, precedence=["line_no"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            previous_samples = last_seen.read_keys(batch, before=batch_id)
            combined = batch.unionByName(previous_samples).distinct()
            paired = running_by_sequence(
                combined, keys, ["line_no"], previous=previous(sample)
            )
            # Lines up to each attempt's high-water mark were evaluated in an earlier batch.
            high_water_marks = previous_samples.select(
                *keys, col("line_no").alias("judged_until")
            )
            is_new = coalesce(col("line_no") > col("judged_until"), lit(True))
            new_findings = (
                lookup_join(detect(paired), high_water_marks, keys, "left")
                .filter(is_new)
                .drop("judged_until")
            )
            findings.append(new_findings, batch_id)
            last_seen.upsert(batch, batch_id)
        finally:
            batch.unpersist()

    return build_foreach_batch_job(samples, checkpoint, process_batch, findings.read)

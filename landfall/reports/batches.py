"""Reports that track micro-batches across the attempts of a deployment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_add,
    try_divide,
    unix_micros,
    when,
)

from landfall.functions.dates import millis_between, utc_date
from landfall.functions.labels import first_label
from landfall.operators.asof import asof_join
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import (
    exact_percentile,
    previous,
    rank_for_percentiles,
    running,
)
from landfall.reports.attempts import has_failed
from landfall.reports.events import get_non_empty_batches
from landfall.reports.logs import parse_memory_lines
from landfall.settings import TRIGGER_MS
from landfall.storage.scratch import materialize


def get_deployment_batches(
    attempts: DataFrame, events: DataFrame, *required_cols: str
) -> DataFrame:
    """Return the non-empty batches of known attempts with their ``deployment_id``.

    See :func:`~landfall.reports.events.get_non_empty_batches` for ``required_cols``.
    """
    deployment_lookup = attempts.select("attempt_id", "deployment_id")
    return lookup_join(
        get_non_empty_batches(events, *required_cols), deployment_lookup, ["attempt_id"]
    )


def find_batch_discontinuities(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Find new checkpoints, replays and gaps in each deployment's batch sequence."""
    batches = get_deployment_batches(
        attempts, events, "query_id", "batch_id", "batch_start"
    )
    with_previous = running(
        materialize(batches),
        ["deployment_id"],
        ["batch_start", "attempt_id", "event_no"],
        before=previous(struct("attempt_id", "query_id", "batch_id")),
    )
    batch_id = col("batch_id")
    previous_batch = col("before")
    finding_conditions = {
        "new_checkpoint": col("query_id") != previous_batch["query_id"],
        "replay": batch_id <= previous_batch["batch_id"],
        "gap": batch_id > try_add(previous_batch["batch_id"], lit(1)),
    }
    return with_previous.select(
        "attempt_id",
        "event_no",
        "deployment_id",
        first_label(finding_conditions).alias("finding"),
        batch_id,
        previous_batch["batch_id"].alias("previous_batch_id"),
        (col("attempt_id") != previous_batch["attempt_id"]).alias("after_restart"),
    ).filter(col("finding").isNotNull())


def compute_daily_throughput(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute rows per second, batch durations and trigger overruns per deployment and UTC day."""
    batches = get_deployment_batches(attempts, events, "batch_start", "duration_ms")
    with_date = materialize(
        batches.withColumn("batch_date", utc_date(col("batch_start")))
    )
    keys = ["deployment_id", "batch_date"]
    total_rows = F.sum("input_rows")
    busy_ms = F.sum("duration_ms")
    return (
        rank_for_percentiles(with_date, keys, ["duration_ms", "attempt_id", "event_no"])
        .groupBy(*keys)
        .agg(
            count("*").alias("batches"),
            total_rows.alias("input_rows"),
            busy_ms.alias("busy_ms"),
            try_divide(1000.0 * total_rows, busy_ms).alias("rows_per_second"),
            exact_percentile("duration_ms", 95).alias("p95_ms"),
            count_if(col("duration_ms") > TRIGGER_MS).alias("overruns"),
        )
    )


def compute_batch_memory_change(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare an attempt's memory usage just before each batch started and just after it ended."""
    readings = parse_memory_lines(lines).select(
        "attempt_id", "line_no", "logged_at", "used_pct"
    )
    samples = materialize(readings.distinct()).filter(col("used_pct").isNotNull())
    start_us = unix_micros("batch_start")
    end_us = start_us + col("duration_ms") * 1000
    matched = get_non_empty_batches(events, "batch_start", "duration_ms")
    for output_col, direction, time_us in (
        ("before", "backward", start_us),
        ("after", "forward", end_us),
    ):
        matched = asof_join(
            matched,
            samples,
            ["attempt_id"],
            at=time_us,
            candidate_at=unix_micros("logged_at"),
            direction=direction,
            tie_break=col("line_no"),
            into=output_col,
        )
    pct_before = col("before.used_pct")
    pct_after = col("after.used_pct")
    return matched.select(
        "attempt_id",
        "event_no",
        "input_rows",
        pct_before.alias("used_pct_before"),
        pct_after.alias("used_pct_after"),
        (pct_after - pct_before).alias("used_pct_change"),
    )


def compute_recovery_times(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the time from each failure until another attempt of the deployment processed data."""
    failures = attempts.filter(has_failed() & col("finished_at").isNotNull()).select(
        "attempt_id", "deployment_id", col("finished_at").alias("failed_at")
    )
    batch_starts = get_deployment_batches(attempts, events, "batch_start").select(
        "deployment_id", "batch_start", "attempt_id"
    )
    matched = _with_next_batch(
        failures, _with_next_batch_from_other_attempt(batch_starts), "failed_at"
    )
    next_batch = col("next_batch")
    # Clock skew can place one of the failed attempt's own batches after its finish time.
    recovery = when(
        next_batch["attempt_id"] == col("attempt_id"), next_batch["other"]
    ).otherwise(next_batch.dropFields("other"))
    return matched.select(
        *failures.columns,
        recovery["attempt_id"].alias("recovered_by"),
        recovery["batch_start"].alias("recovered_at"),
        millis_between(col("failed_at"), recovery["batch_start"]).alias("outage_ms"),
    )


def compute_pickup_delays(
    files: DataFrame, attempts: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the time from each source file's arrival to its deployment's next non-empty batch."""
    batch_starts = get_deployment_batches(attempts, events, "batch_start").select(
        "deployment_id", "batch_start", "attempt_id"
    )
    arrivals = files.select("deployment_id", "path", "modified_at")
    next_batch_at = col("next_batch.batch_start")
    delay_ms = millis_between(col("modified_at"), next_batch_at)
    return _with_next_batch(arrivals, batch_starts, "modified_at").select(
        "deployment_id",
        "path",
        next_batch_at.alias("next_batch_at"),
        delay_ms.alias("delay_ms"),
        coalesce(delay_ms <= TRIGGER_MS, lit(False)).alias("on_time"),
    )


def _with_next_batch(
    df: DataFrame, batch_starts: DataFrame, time_col: str
) -> DataFrame:
    return asof_join(
        df,
        batch_starts,
        ["deployment_id"],
        at=unix_micros(time_col),
        candidate_at=unix_micros("batch_start"),
        direction="forward",
        tie_break=col("attempt_id"),
        into="next_batch",
    )


def _with_next_batch_from_other_attempt(batch_starts: DataFrame) -> DataFrame:
    """Add ``other``, the deployment's next batch from a different attempt."""
    keys = ["deployment_id"]
    desc_order = [bitwise_not(unix_micros("batch_start")), bitwise_not("attempt_id")]
    batch = struct("batch_start", "attempt_id")
    with_successor = running(
        materialize(batch_starts.distinct()),
        keys,
        desc_order,
        successor=previous(batch),
    )
    boundary_batch = when(
        col("successor.attempt_id") != col("attempt_id"), col("successor")
    )
    filled = running(
        materialize(with_successor),
        keys,
        desc_order,
        later_handover=previous(boundary_batch),
    )
    return filled.select(
        *batch_starts.columns, coalesce(boundary_batch, "later_handover").alias("other")
    )

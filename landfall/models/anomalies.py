"""Anomaly detection for attempts, to catch memory leaks and slowdowns before they cause failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log10,
    percentile_approx,
    regr_slope,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from landfall.reports.events import get_non_empty_batches
from landfall.reports.logs import parse_memory_lines

ANOMALY_THRESHOLD = 3.5

# Minimum standard deviation per signal, so that noise is not flagged in a low-variance fleet.
SIGNALS = {
    "rss_mb_per_minute": 1.0,
    "peak_used_pct": 2.0,
    "log_batch_ms": 0.1,
    "log_rows_per_second": 0.1,
    "idle_share": 0.05,
}

_MIN_SAMPLES_FOR_TREND = 3
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def attempt_signals(
    attempts: DataFrame, lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute ``SIGNALS`` per attempt, ignoring its outcome. Insufficient data gives null."""
    minutes = unix_seconds("logged_at") / 60
    rss_slope = when(
        count("rss_mb") >= _MIN_SAMPLES_FOR_TREND, regr_slope("rss_mb", minutes)
    )
    memory_stats = (
        parse_memory_lines(lines)
        .distinct()
        .groupBy("attempt_id")
        .agg(
            rss_slope.alias("rss_mb_per_minute"),
            F.max("used_pct").alias("peak_used_pct"),
        )
    )
    rows_per_second = try_divide(1000.0 * F.sum("input_rows"), F.sum("duration_ms"))
    batch_stats = (
        get_non_empty_batches(events, "duration_ms")
        .groupBy("attempt_id")
        .agg(
            log10(avg("duration_ms")).alias("log_batch_ms"),
            log10(rows_per_second).alias("log_rows_per_second"),
        )
    )
    idle_stats = (
        events.filter(col("kind").isin("idle", "progress"))
        .select("attempt_id", "event_no", "kind")
        .distinct()
        .groupBy("attempt_id")
        .agg(avg((col("kind") == "idle").cast("int")).alias("idle_share"))
    )
    signals = attempts.select("attempt_id", "deployment_id")
    for stats in (memory_stats, batch_stats, idle_stats):
        signals = signals.join(stats, "attempt_id", "left")
    return signals


def score_attempts(
    signals: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the largest absolute robust z-score, with its signal name and direction.

    Z-scores use the fleet's median and IQR so that outliers do not mask each other. An attempt
    whose signals are all null scores 0.
    """
    quartiles = signals.agg(
        *(percentile_approx(s, [0.25, 0.5, 0.75]) for s in SIGNALS)
    ).first()
    deviations = []
    for (name, min_stddev), signal_quartiles in zip(SIGNALS.items(), quartiles):
        q1, median, q3 = signal_quartiles or (0.0, 0.0, 0.0)
        z = (col(name) - median) / max((q3 - q1) / _NORMAL_IQR, min_stddev)
        direction = when(z > 0, "high").when(z < 0, "low")
        deviation = struct(
            F.abs(z).alias("size"),
            lit(name).alias("signal"),
            direction.alias("direction"),
        )
        deviations.append(when(z.isNotNull(), deviation))
    max_deviation = greatest(*deviations)
    score = zeroifnull(max_deviation["size"])
    return signals.withColumns(
        {
            "score": score,
            "top_signal": max_deviation["signal"],
            "direction": max_deviation["direction"],
            "is_anomaly": score >= threshold,
        }
    )

"""Per-deployment linear regression of batch duration on input row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from landfall.reports.batches import get_deployment_batches
from landfall.settings import TRIGGER_MS

MIN_BATCHES = 3

# An R-squared below this is floating-point error from a slope that is exactly zero.
_ZERO_CORRELATION_TOLERANCE = 1e-26


def fit_batch_duration(
    attempts: DataFrame, events: DataFrame, trigger_ms: int = TRIGGER_MS
) -> DataFrame:
    """Regress duration on row count per deployment and estimate row capacity per trigger interval.

    Deployments with fewer than ``MIN_BATCHES`` batches, or a constant batch size, are omitted.
    """
    duration = col("duration_ms")
    input_rows = col("input_rows")
    has_zero_slope = regr_r2(duration, input_rows) < _ZERO_CORRELATION_TOLERANCE
    slope = when(has_zero_slope, 0.0).otherwise(regr_slope(duration, input_rows))
    coefficients = (
        get_deployment_batches(attempts, events, "duration_ms")
        .groupBy("deployment_id")
        .agg(
            count("*").alias("batches"),
            regr_intercept(duration, input_rows).alias("overhead_ms"),
            slope.alias("ms_per_row"),
        )
    )
    budget_ms = trigger_ms - col("overhead_ms")
    ms_per_row = col("ms_per_row")
    return coefficients.filter(
        (col("batches") >= MIN_BATCHES) & ms_per_row.isNotNull()
    ).withColumn(
        "rows_per_trigger",
        when((ms_per_row > 0) & (budget_ms > 0), budget_ms / ms_per_row),
    )

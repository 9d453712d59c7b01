"""Query plans for fitting capacity and early-warning models to historical deployment data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.models import memory_risk
from landfall.models.anomalies import attempt_signals, score_attempts
from landfall.models.batch_duration import fit_batch_duration
from landfall.models.log_templates import mine_templates
from landfall.models.volume_forecast import forecast_hourly_volume
from landfall.plans import shared_sql as sql
from landfall.sources.tables import load_table, load_tables
from landfall.storage.scratch import materialize, create_scratch_folder

RISK_TRAINING_END = datetime(2026, 1, 1, tzinfo=UTC)
FORECAST_START = datetime(2026, 1, 12, tzinfo=UTC)


def oom_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier attempts, save the model and score each later launch's OOM kill risk."""
    tables = load_tables(
        spark, data_dir, "job_attempts", "deployments", "store_objects"
    )
    features = materialize(memory_risk.build_launch_features(*tables))
    model_path = f"{create_scratch_folder(spark, 'model')}/memory_risk"
    memory_risk.train(features, RISK_TRAINING_END, model_path)
    holdout_df = features.filter(col("started_at") >= RISK_TRAINING_END)
    return memory_risk.score(holdout_df, model_path).select(
        "attempt_id", "killed", "risk"
    )


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployment's batch overhead, time per row and row capacity per trigger."""
    return fit_batch_duration(
        *load_tables(spark, data_dir, "job_attempts", "listener_events")
    )


BATCH_DURATION_MODEL_SQL = f"""
WITH {sql.QUERY_EVENTS},
sums AS (
    SELECT deployment_id, count(*) AS n, sum(input_rows) AS x, sum(duration_ms) AS y,
        sum(input_rows::HUGEINT * input_rows) AS xx, sum(input_rows::HUGEINT * duration_ms) AS xy
    FROM batches JOIN job_attempts USING (attempt_id) WHERE duration_ms IS NOT NULL
    GROUP BY ALL HAVING n >= 3 AND min(input_rows) < max(input_rows)),
slopes AS (SELECT *, (n * xy - x * y) / (n * xx - x * x) AS ms_per_row FROM sums)
SELECT deployment_id, n AS batches, (y - ms_per_row * x) / n AS overhead_ms, ms_per_row,
    CASE WHEN ms_per_row > 0 AND overhead_ms < 10000
        THEN (10000 - overhead_ms) / ms_per_row END AS rows_per_trigger
FROM slopes
"""


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly arrival volume from prior weeks and return it with the actuals."""
    return forecast_hourly_volume(
        load_table(spark, data_dir, "feed_records"), FORECAST_START
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from untagged log lines, flagging those linked to unclassified failures."""
    return mine_templates(
        *load_tables(spark, data_dir, "run_log_lines", "job_attempts")
    )


def attempt_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each attempt's deviation from the fleet in memory usage, throughput or idleness."""
    tables = load_tables(
        spark, data_dir, "job_attempts", "run_log_lines", "listener_events"
    )
    return score_attempts(materialize(attempt_signals(*tables)))

"""Predict whether an attempt will be OOM-killed, using features available at launch."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from landfall.functions.numbers import MIB
from landfall.operators.ordered import preceding_max, previous, running, running_total
from landfall.reports.attempts import has_failed, was_oom_killed
from landfall.reports.deployments import file_cap, get_readable_files
from landfall.settings import DEFAULT_MAX_FILES_PER_TRIGGER
from landfall.storage.scratch import materialize

FEATURES = (
    "first_batch_load",
    "backlog_load",
    "largest_file_load",
    "heap_share",
    "restarts",
    "kill_rate",
    "after_kill",
)

# Defaults for attempts whose memory limits were not recorded.
_DEFAULT_HEAP_MB = 512
_DEFAULT_HEAP_SHARE = 0.5


def build_launch_features(
    attempts: DataFrame, deployments: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return each attempt's ``FEATURES`` as of its start, its timestamps and the ``killed`` label.

    The backlog is the source files that arrived since the deployment's last clean exit. Load
    features are the log ratio of a data size to the heap size. Features are never null.
    """
    file_limits = deployments.select("deployment_id", file_cap().alias("cap"))
    enriched_attempts = attempts.join(
        _build_deployment_history(attempts, deployments, objects), "attempt_id"
    ).join(file_limits, "deployment_id", "left")
    heap, limit = (when(col(c) > 0, col(c)) for c in ("heap_mb", "memory_limit_mb"))
    heap_mb = coalesce(heap, limit * _DEFAULT_HEAP_SHARE, lit(_DEFAULT_HEAP_MB))

    def log_heap_ratio(size_bytes: Column) -> Column:
        return log((greatest(size_bytes / MIB, lit(0)) + 1) / heap_mb)

    batch_fraction = try_divide(
        coalesce("cap", lit(DEFAULT_MAX_FILES_PER_TRIGGER)), "waiting_files"
    )
    features = {
        "first_batch_load": log_heap_ratio(
            col("waiting_bytes") * least(batch_fraction, lit(1))
        ),
        "backlog_load": log_heap_ratio(col("waiting_bytes")),
        "largest_file_load": log_heap_ratio(col("largest_bytes")),
        "heap_share": coalesce(heap / limit, lit(_DEFAULT_HEAP_SHARE)),
        "restarts": log1p(greatest("restart_count", lit(0))),
        "kill_rate": col("kills") / (col("ends") + 1),
        "after_kill": zeroifnull(col("after_kill").cast("int")),
    }
    return enriched_attempts.withColumns(features).select(
        "attempt_id",
        "started_at",
        "finished_at",
        was_oom_killed().alias("killed"),
        *FEATURES,
    )


def train(features: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit a logistic regression on attempts that finished before ``cutoff``, and save it.

    If either class is missing from the training data, the model predicts the constant kill rate.
    """
    training_data = features.filter(
        col("killed").isNotNull() & (col("finished_at") < cutoff)
    )
    training_data = training_data.withColumn("label", col("killed").cast("double"))
    kill_rate = training_data.agg(avg("label")).first()[0] or 0.0
    if 0 < kill_rate < 1:
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-4),
        ]
    else:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({kill_rate}) AS risk FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(training_data).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the OOM-kill probability predicted by the saved model."""
    scored = PipelineModel.load(model_path).transform(features)
    if "risk" not in scored.columns:
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    return scored.select(*features.columns, "risk")


def _build_deployment_history(
    attempts: DataFrame, deployments: DataFrame, objects: DataFrame
) -> DataFrame:
    """Compute point-in-time deployment statistics as of each attempt's start.

    File arrivals, attempt ends and attempt starts share one timeline to prevent future data leakage.
    """
    arrivals = get_readable_files(deployments, objects).select(
        "deployment_id",
        col("modified_at").alias("at"),
        xxhash64("path").alias("item"),
        "size_bytes",
    )
    # An end at or before the attempt's own start would leak its label into its features.
    ends = attempts.filter(col("finished_at") > col("started_at")).select(
        "deployment_id",
        col("finished_at").alias("at"),
        col("attempt_id").alias("item"),
        coalesce(was_oom_killed(), lit(False)).alias("is_kill"),
        (~has_failed()).alias("is_clean"),
    )
    starts = attempts.select(
        "deployment_id",
        col("started_at").alias("at"),
        lit(0).alias("item"),
        "attempt_id",
    )
    timeline = arrivals.unionByName(ends, True).unionByName(starts, True)
    partition_cols = ["deployment_id"]
    order_cols = ["at", "attempt_id", "item"]
    size = col("size_bytes")
    is_kill = col("is_kill")
    totals = running(
        materialize(timeline),
        partition_cols,
        order_cols,
        files=running_total(size.isNotNull().cast("int")),
        bytes=running_total(zeroifnull(size)),
        largest_bytes=preceding_max(size),
        ends=running_total(is_kill.isNotNull().cast("int")),
        kills=running_total(zeroifnull(is_kill.cast("int"))),
        after_kill=previous(is_kill),
    )
    processed_totals = previous(when(col("is_clean"), struct("files", "bytes")))
    history = running(
        materialize(totals.filter(size.isNull())),
        partition_cols,
        order_cols,
        done=processed_totals,
    )
    return history.filter(col("attempt_id").isNotNull()).select(
        "attempt_id",
        (col("files") - zeroifnull("done.files")).alias("waiting_files"),
        (col("bytes") - zeroifnull("done.bytes")).alias("waiting_bytes"),
        "largest_bytes",
        "ends",
        "kills",
        "after_kill",
    )

"""Reports over the recorded events of streaming queries.

An event has ``attempt_id``, ``event_no``, ``kind``, ``received_at`` and a JSON ``payload``. A
collector may deliver duplicate events, so every report deduplicates them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    lit,
    min_by,
    posexplode_outer,
    schema_of_variant,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from landfall.functions.labels import first_label
from landfall.operators.decode import decode_object
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import running_by_sequence, running_total

_PAYLOAD_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("runId", StringType())
    .add("name", StringType())
    .add("exception", StringType())
    .add("timestamp", TimestampType())
    .add("batchId", LongType())
    .add("numInputRows", LongType())
    .add("inputRowsPerSecond", DoubleType())
    .add("processedRowsPerSecond", DoubleType())
    .add("durationMs", StructType().add("triggerExecution", LongType()))
    .add("sink", StructType().add("description", StringType()))
    .add("sources", StringType())
)
_SOURCE_SCHEMA = (
    StructType()
    .add("description", StringType())
    .add("startOffset", StringType())
    .add("endOffset", StringType())
    .add("numInputRows", LongType())
    .add("inputRowsPerSecond", DoubleType())
)


def with_payload(events: DataFrame, *fields: str) -> DataFrame:
    """Replace ``payload`` with the named fields and ``is_object`` (false if null or truncated)."""
    return decode_object(
        events, "payload", StructType([_PAYLOAD_SCHEMA[name] for name in fields])
    )


def has_exception() -> Column:
    """Return whether the payload's ``exception`` is neither null nor empty."""
    return coalesce(col("exception") != "", lit(False))


def build_progress_table(events: DataFrame) -> DataFrame:
    """Return one row per progress event and source.

    ``source_no`` starts at 1, or is 0 for an event with no sources.
    """
    fields = (
        "runId",
        "batchId",
        "inputRowsPerSecond",
        "processedRowsPerSecond",
        "sink",
        "sources",
    )
    progress = with_payload(
        events.filter(col("kind") == "progress").distinct(), *fields
    )
    per_source = progress.filter("is_object").select(
        "attempt_id",
        "event_no",
        col("runId").alias("run_id"),
        col("batchId").alias("batch_id"),
        col("inputRowsPerSecond").alias("input_rate"),
        col("processedRowsPerSecond").alias("process_rate"),
        col("sink.description").alias("sink"),
        posexplode_outer(from_json("sources", "array<string>")).alias(
            "index", "source"
        ),
    )
    offsets = from_json("source", "startOffset variant, endOffset variant")

    def get_offset_json(name: str) -> Column:
        """Return the offset as JSON, using the variant to preserve the quotes on string values."""
        offset = col("offsets")[name]
        is_string = schema_of_variant(offset) == "STRING"
        return when(is_string, to_json(offset)).otherwise(col(name))

    return decode_object(
        per_source.withColumn("offsets", offsets), "source", _SOURCE_SCHEMA
    ).select(
        "attempt_id",
        "event_no",
        zeroifnull(col("index") + 1).alias("source_no"),
        "run_id",
        "batch_id",
        "input_rate",
        "process_rate",
        "sink",
        col("description").alias("source"),
        get_offset_json("startOffset").alias("start_offset"),
        get_offset_json("endOffset").alias("end_offset"),
        col("numInputRows").alias("input_rows"),
        col("inputRowsPerSecond").alias("source_input_rate"),
    )


def build_lifecycle_table(events: DataFrame) -> DataFrame:
    """Return started, idle and terminated events with the query name and any termination status."""
    kind = col("kind")
    query_names = (
        with_payload(events.filter(kind == "started"), "name")
        .groupBy("attempt_id")
        .agg(min_by("name", "event_no").alias("name"))
    )
    lifecycle = events.filter(kind.isin("started", "idle", "terminated")).distinct()
    decoded = with_payload(lifecycle, "id", "runId", "exception")
    return lookup_join(decoded, query_names, ["attempt_id"], "left").select(
        "attempt_id",
        "event_no",
        kind.alias("event"),
        "received_at",
        col("id").alias("query_id"),
        col("runId").alias("run_id"),
        "name",
        when(kind == "terminated", col("exception")).alias("exception"),
        _end_status().alias("status"),
    )


def summarize_run(events: DataFrame) -> DataFrame:
    """Summarize a single run in one row: start and termination counts, status and input totals."""
    kind = col("kind")
    input_rows = when(kind == "progress", col("numInputRows"))
    return with_payload(events.distinct(), "numInputRows", "exception").agg(
        count_if(kind == "started").alias("started_events"),
        count_if(kind == "terminated").alias("terminated_events"),
        F.min(_end_status()).alias("end_status"),
        count_if(input_rows > 0).alias("batches"),
        zeroifnull(F.sum(input_rows)).alias("input_rows"),
    )


def get_non_empty_batches(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return non-empty batches with ``input_rows`` and ``required_cols``, dropping rows with nulls.

    The supported columns are ``query_id``, ``batch_id``, ``batch_start`` and ``duration_ms``.
    """
    payload_paths = {
        "query_id": "id",
        "batch_id": "batchId",
        "batch_start": "timestamp",
        "duration_ms": "durationMs.triggerExecution",
    }
    required_paths = {name: payload_paths[name] for name in required_cols}
    fields = (path.split(".")[0] for path in required_paths.values())
    progress = with_payload(
        events.filter(col("kind") == "progress"), "numInputRows", *fields
    )
    batches = progress.select(
        "attempt_id",
        "event_no",
        col("numInputRows").alias("input_rows"),
        *(col(path).alias(name) for name, path in required_paths.items()),
    )
    return batches.filter(col("input_rows") > 0).dropna().distinct()


def find_idle_periods(events: DataFrame) -> DataFrame:
    """Find each attempt's periods of consecutive idle events and the event kind that ends each."""
    is_idle = col("kind") == "idle"
    non_idle_flag = (~is_idle).cast("int")
    with_non_idle_count = running_by_sequence(
        events.drop("payload").distinct(),
        ["attempt_id"],
        ["event_no"],
        interruptions=running_total(non_idle_flag),
    )
    idle_event_no = when(is_idle, col("event_no"))
    idle_at = when(is_idle, col("received_at"))
    # Gaps and islands: an idle period and its ending event have the same prior non-idle count.
    period_id = col("interruptions") - non_idle_flag
    periods = with_non_idle_count.groupBy("attempt_id", period_id.alias("stretch")).agg(
        F.min(idle_event_no).alias("first_event_no"),
        F.max(idle_event_no).alias("last_event_no"),
        count(idle_event_no).alias("idle_events"),
        F.min(idle_at).alias("idle_from"),
        F.max(idle_at).alias("idle_until"),
        F.max(when(~is_idle, col("kind"))).alias("ended_by"),
    )
    return periods.filter(col("idle_events") > 0).drop("stretch")


def _end_status() -> Column:
    status = first_label(
        {"unknown": ~col("is_object"), "failed": has_exception()}, "normal"
    )
    return when(col("kind") == "terminated", status)

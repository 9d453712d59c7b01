"""Sessionize each producer's uploads into bursts as they arrive.

Spark's session windows either drop late rows or re-emit every session in each batch. This job
instead merges each batch into a stored table, so a late upload can still merge two bursts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
)

from landfall.functions.numbers import floor_div
from landfall.sinks.versioned import KeyedTable
from landfall.streaming.runner import StreamJob, build_foreach_batch_job

BURST_GAP = timedelta(minutes=5)
LARGE_BURST_THRESHOLD = 10

_SCHEMA = "producer string, burst_start timestamp, burst_end timestamp, uploads bigint"


def upload_bursts(
    uploads: DataFrame,
    output: str,
    checkpoint: str,
    gap: timedelta = BURST_GAP,
    large_from: int = LARGE_BURST_THRESHOLD,
) -> StreamJob:
    """Group each producer's consecutive uploads that are at most ``gap`` apart into bursts.

    The output has one row per burst, including bursts that are still open. The table is versioned
    by the checkpoint's batch ids, so it also serves as the job's state.
    """
    table = KeyedTable(uploads.sparkSession, output, _SCHEMA, ["producer", "burst_end"])
    has_uploads = col("uploads") > 0

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        cutoff = batch.agg(F.min("landed_at")).scalar() - gap
        candidates = table.read(before=batch_id).filter(
            has_uploads & (col("burst_end") >= cutoff)
        )
        table.upsert(
            _compute_burst_updates(
                _aggregate_by_time_bucket(batch, gap), candidates, gap
            ),
            batch_id,
        )

    def read_bursts() -> DataFrame:
        return (
            table.read()
            .filter(has_uploads)
            .withColumn("large", col("uploads") >= large_from)
        )

    return build_foreach_batch_job(uploads, checkpoint, process_batch, read_bursts)


def _aggregate_by_time_bucket(uploads: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate uploads into one interval per producer and time bucket of width ``gap``.

    A producer's uploads in one bucket always belong to the same burst. This bounds the rows per
    producer by the time range covered rather than by the number of uploads.
    """
    bucket = floor_div(unix_micros("landed_at"), gap // timedelta(microseconds=1))
    intervals = uploads.groupBy("producer", bucket.alias("slot")).agg(
        F.min("landed_at").alias("burst_start"),
        F.max("landed_at").alias("burst_end"),
        count("*").alias("uploads"),
    )
    return intervals.drop("slot")


def _compute_burst_updates(
    incoming: DataFrame, stored: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new or extended bursts, plus a tombstone (0 uploads) for each superseded burst."""
    start = col("burst_start")
    end = col("burst_end")
    is_new = col("is_new")
    intervals = incoming.withColumn("is_new", lit(True)).unionByName(
        stored.withColumn("is_new", lit(False))
    )
    window = Window.partitionBy("producer").orderBy(start, is_new)
    merge_cutoff = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    bursts = (
        intervals.withColumn("opens", start > merge_cutoff)
        .withColumn("burst_no", count_if("opens").over(window))
        .groupBy("producer", "burst_no")
        .agg(
            F.min(start).alias("burst_start"),
            F.max(end).alias("last_end"),
            F.sum("uploads").alias("uploads"),
            bool_or(is_new).alias("is_new"),
            collect_list(when(~is_new, end)).alias("old_ends"),
        )
        .filter(is_new)
    )
    upsert_keys = explode(array_union("old_ends", array("last_end")))
    return bursts.withColumn("burst_end", upsert_keys).select(
        "producer",
        start,
        end,
        when(end == col("last_end"), col("uploads")).otherwise(0).alias("uploads"),
    )

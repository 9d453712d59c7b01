"""Interval overlap self-join, with cost proportional to the number of overlaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, stack, struct

from landfall.operators.joins import lookup_join
from landfall.operators.ordered import nulls_last, running, running_total
from landfall.session import get_shuffle_partitions
from landfall.storage.scratch import materialize

_MAX_MATCHES_PER_ROW = 1024


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], *, identity: str, start: str, end: str
) -> DataFrame:
    """Return each pair of intervals with the same ``keys`` that overlap for a positive duration.

    ``end`` is exclusive, and a null ``end`` means the interval is unbounded. Empty intervals are
    ignored. ``identity`` must be unique within each group. The result contains ``keys`` and the
    structs ``earlier`` and ``later``, which hold the two input rows ordered by start.

    Intervals are numbered by start, so the later intervals that overlap a given one (those that
    start before it ends) form a contiguous range of numbers. That range is exploded and equi-joined.
    """
    non_empty = intervals.filter(col(end).isNull() | (col(end) > col(start)))
    endpoints = non_empty.select(
        *keys,
        identity,
        struct(*intervals.columns).alias("interval"),
        stack(lit(2), col(start), lit(1), col(end), lit(0)).alias("time", "opens"),
    )
    start_counts = running(
        materialize(endpoints),
        keys,
        [*nulls_last("time"), "opens", identity],
        started=running_total(col("opens")),
    )
    numbered = materialize(
        start_counts.groupBy(*keys, "interval").agg(
            F.min("started").alias("number"), F.max("started").alias("last_partner")
        )
    )
    first_match = col("first_partner")
    last_match = col("last_partner")
    match_ranges = numbered.filter(last_match > col("number")).withColumn(
        "first_partner",
        explode(sequence(col("number") + 1, last_match, lit(_MAX_MATCHES_PER_ROW))),
    )
    # An explicit partition count stops AQE from coalescing these few rows into one task before the explode.
    num_partitions = get_shuffle_partitions(intervals.sparkSession)
    matches = match_ranges.repartition(
        num_partitions, *keys, "number", "first_partner"
    ).select(
        *keys,
        col("interval").alias("earlier"),
        explode(
            sequence(
                first_match, least(first_match + _MAX_MATCHES_PER_ROW - 1, last_match)
            )
        ).alias("number"),
    )
    later = numbered.select(*keys, "number", col("interval").alias("later"))
    return lookup_join(matches, later, [*keys, "number"]).drop("number")

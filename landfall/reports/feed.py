"""Exact reports over a typed feed: the record fields, ``file_id``, ``row_no`` and ``landed_at``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    inline,
    lag,
    lit,
    row_number,
    struct,
    trunc,
)

from landfall.functions.dates import (
    MICROS_PER_HOUR,
    to_local_date,
    date_parts,
    micros_between,
    utc_date,
)
from landfall.operators import ordered
from landfall.operators.joins import lookup_join
from landfall.schema import DATE_COLUMNS, RECORD_COLUMNS
from landfall.storage.scratch import materialize

WATERMARK_DELAY_HOURS = (1, 6, 24, 168)

_ROLLUP_LEVELS = ["day", "month", "year", "total"]


def number_records(feed: DataFrame) -> DataFrame:
    """Add ``row_num``, a global row number in event-time order with null timestamps last."""
    return ordered.with_global_row_number(feed, _event_order(), "row_num")


def number_per_name(feed: DataFrame) -> DataFrame:
    """Add ``row_num`` and ``gap_us`` (time since the previous record), partitioned by name."""
    numbered = ordered.running(
        feed,
        ["name"],
        _event_order(),
        row_num=ordered.row_number(),
        before=ordered.preceding_max(col("timestamp")),
    )
    gap_us = micros_between(col("before"), col("timestamp"))
    return numbered.withColumn("gap_us", gap_us).drop("before")


def profile_lateness(feed: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles and count records for past partitions, per name."""
    event_time = col("timestamp")
    arrival_time = col("landed_at")
    delay = col("delay")
    delays = feed.filter(event_time.isNotNull()).select(
        "name",
        micros_between(event_time, arrival_time).alias("delay"),
        (utc_date(event_time) < utc_date(arrival_time)).alias("reopens"),
        F.hash("file_id", "row_no").alias("tie_break"),
    )
    return (
        ordered.rank_for_percentiles(delays, ["name"], ["delay", "tie_break"])
        .groupBy("name")
        .agg(
            count("*").alias("records"),
            count_if(delay < 0).alias("early_records"),
            count_if("reopens").alias("old_partition_records"),
            *(
                ordered.exact_percentile("delay", p).alias(f"p{p}_us")
                for p in (50, 95, 99)
            ),
            F.max(delay).alias("max_us"),
        )
    )


def compute_watermark_loss(
    feed: DataFrame, delay_hours: Sequence[int] = WATERMARK_DELAY_HOURS
) -> DataFrame:
    """Count the records that each watermark delay would drop as late, per arrival date.

    A record's lateness is measured against the maximum event time of all earlier arrivals.
    """
    timestamped = feed.filter(col("timestamp").isNotNull())
    arrivals = materialize(
        timestamped.groupBy("landed_at").agg(F.max("timestamp").alias("newest"))
    )
    prior_max_times = ordered.running(
        arrivals, [], ["landed_at"], front=ordered.preceding_max(col("newest"))
    )
    lateness_us = micros_between(col("timestamp"), col("front"))
    loss_aggs = (
        struct(
            lit(hours).alias("delay_hours"),
            count("*").alias("records"),
            count_if(lateness_us > hours * MICROS_PER_HOUR).alias("dropped"),
        )
        for hours in delay_hours
    )
    return (
        timestamped.join(prior_max_times, "landed_at")
        .groupBy(utc_date(col("landed_at")).alias("landed_date"))
        .agg(array(*loss_aggs).alias("losses"))
        .select("landed_date", inline("losses"))
        .withColumn("dropped_share", col("dropped") / col("records"))
    )


def build_calendar_rollup(feed: DataFrame) -> DataFrame:
    """Roll up totals by day, month, year and overall, with exact distinct record and ID counts.

    Duplicate records share a date, and an ID is counted only on the first day it appears in each
    period. Every metric can therefore be derived from daily aggregates, and only the daily rows
    are expanded across the four rollup levels.
    """
    total_aggs = [
        *(
            F.sum(name).alias(name)
            for name in ("records", "distinct_records", "value_sum")
        ),
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"),
    ]
    new_id_counts = (
        count_if(f"new_in_{level}").alias(f"new_in_{level}") for level in _ROLLUP_LEVELS
    )
    daily_totals = (
        _aggregate_by_id_and_date(feed).groupBy("date").agg(*total_aggs, *new_id_counts)
    )
    level_index = bit_count(grouping_id())
    id_count = array(*(F.sum(f"new_in_{level}") for level in _ROLLUP_LEVELS))[
        level_index
    ]
    rolled_up = (
        daily_totals.withColumns(date_parts(col("date")))
        .rollup(*DATE_COLUMNS)
        .agg(
            lit(_ROLLUP_LEVELS)[level_index].alias("level"),
            id_count.alias("distinct_ids"),
            *total_aggs,
        )
    )
    count_cols = ["records", "distinct_records", "distinct_ids"]
    # Spark's rollup emits no grand total for empty input, so union in a placeholder row.
    empty_total = feed.sparkSession.range(1).select(lit("total").alias("level"))
    return (
        rolled_up.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", *DATE_COLUMNS)
        .agg(F.sum("distinct_ids").alias("distinct_ids"), *total_aggs)
        .fillna(0, count_cols)
        .select(
            "level", *DATE_COLUMNS, *count_cols, "value_sum", "value_min", "value_max"
        )
    )


def get_top_names_per_day(feed: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` names by record count per event date, with their share of its total."""
    name_counts = feed.groupBy(
        utc_date(col("timestamp")).alias("event_date"), "name"
    ).agg(count("*").alias("records"))
    daily_totals = name_counts.groupBy("event_date").agg(
        F.sum("records").alias("total")
    )
    # Spark applies the rank limit in every task before the shuffle, which limits skew by date.
    # The null name ranks last and is filtered afterwards, so both branches share one scan.
    name = col("name")
    rank_window = Window.partitionBy("event_date").orderBy(
        name.isNull(), desc("records"), name
    )
    top_names = name_counts.withColumn(
        "name_rank", row_number().over(rank_window)
    ).filter((col("name_rank") <= top_n) & name.isNotNull())
    share = col("records") / col("total")
    return lookup_join(top_names, daily_totals, ["event_date"]).select(
        "event_date", "name_rank", "name", "records", share.alias("share")
    )


def _aggregate_by_id_and_date(feed: DataFrame) -> DataFrame:
    """Aggregate by ID and ``date``, flagging the ID's first date in each rollup period."""
    date = col("date")
    record_counts = feed.groupBy(*RECORD_COLUMNS).count()
    daily_totals = record_counts.groupBy(
        "id", to_local_date(col("timestamp")).alias("date")
    ).agg(
        F.sum("count").alias("records"),
        count("*").alias("distinct_records"),
        F.sum(col("value") * col("count")).alias("value_sum"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
    )
    # Each ID now has at most one row per calendar day, so window partitions are bounded in size.
    id_window = Window.partitionBy("id").orderBy(date)
    is_first = row_number().over(id_window) == 1
    previous_date = lag(date).over(id_window)
    is_new = {"day": lit(True), "total": is_first}
    for level in ("month", "year"):
        is_new[level] = is_first | ~trunc(date, level).eqNullSafe(
            trunc(previous_date, level)
        )
    has_id = col("id").isNotNull()
    return daily_totals.withColumns(
        {f"new_in_{level}": flag & has_id for level, flag in is_new.items()}
    )


def _event_order() -> list[Column | str]:
    return [*ordered.nulls_last("timestamp"), "file_id", "row_no"]

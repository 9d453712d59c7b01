"""Approximate feed statistics computed from mergeable per-task sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from landfall.functions.dates import utc_date

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_WEEK_DAYS = 7
_MERGE_GROUPS = 512


def build_daily_id_sketches(feed: DataFrame) -> DataFrame:
    """Per event date, count the records with an id and build a mergeable HLL ``sketch`` of ids."""
    valid_records = feed.dropna(subset=["id", "timestamp"])
    # Hash the ids first, because the sketch ignores empty strings.
    return valid_records.groupBy(utc_date(col("timestamp")).alias("event_date")).agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64("id"), _HLL_PRECISION).alias("sketch"),
    )


def distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per date and trailing week, using only stored sketches.

    A date may have several sketches, such as one from each load.
    """
    is_same_day = col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        sketches.withColumn("age", explode(lit(list(range(_WEEK_DAYS)))))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            F.sum(when(is_same_day, col("records"))).alias("records"),
            estimate_distinct(when(is_same_day, col("sketch"))).alias("day_ids"),
            estimate_distinct(col("sketch")).alias("week_ids"),
        )
        .filter(col("records").isNotNull())
    )


def estimate_value_quantiles(feed: DataFrame) -> DataFrame:
    """Return the exact count, min and max and approximate p50, p90 and p99 of ``value`` by name."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        feed.filter(col("value").isNotNull())
        .groupBy("name")
        .agg(
            count("*").alias("records"),
            F.min("value").alias("value_min"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
            F.max("value").alias("value_max"),
        )
    )


def find_frequent_ids(feed: DataFrame, k: int = 1000) -> DataFrame:
    """Find heavy hitters: ids that account for at least 1 / ``k`` of the records with an id.

    A fixed-size frequent-items sketch selects candidates, so the many rare ids are never
    shuffled. Its count error is less than 0.35 / ``k`` of the total, so every qualifying id is
    among its top ``2 * k``. A second scan then counts only the candidates.
    """
    ids = feed.select("id").dropna()
    max_items_tracked = lit(10 * k)
    max_candidates = lit(2 * k)
    # Merge the per-task sketches in two stages, so that no single task receives them all.
    partial_sketches = ids.groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS))).agg(
        call_function("approx_top_k_accumulate", col("id"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("records"),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", merged_sketch, max_candidates)
    # Group by a constant key to skip empty partitions, whose sketches cannot be combined.
    candidates = (
        partial_sketches.groupBy(lit(True))
        .agg(top_items.alias("top"), F.sum("records").alias("total_records"))
        .select(explode("top.item").alias("id"), "total_records")
    )
    # There are at most 2 * k candidates, so they are safe to broadcast.
    return (
        ids.join(broadcast(candidates), "id")
        .groupBy("id", "total_records")
        .agg(count("*").alias("estimated_records"))
        .filter(col("estimated_records") * k >= col("total_records"))
        .select("id", "estimated_records", "total_records")
    )

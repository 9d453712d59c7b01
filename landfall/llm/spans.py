"""Zero-based, half-open spans over a document's bytes, words or lines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from landfall.llm.arrays import span_coverage_mask, unpack_lists, owners

SPANS_DDL = "array<struct<start: int, stop: int>>"


def merge_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document key."""
    window = Window.partitionBy(key_col).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(
        prev_max_stop.isNull() | (col("start") > prev_max_stop), col("start")
    )
    return (
        spans.select(key_col, col("start").cast("int"), col("stop").cast("int"))
        .withColumn("opens", merged_start)
        .select(key_col, F.max("opens").over(window).alias("start"), "stop")
        .groupBy(key_col, "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy(key_col)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def with_spans(df: DataFrame, spans: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Left join ``spans`` onto ``df``, using an empty array for unmatched rows.

    The spans are far smaller than the texts, so a shuffle hash join avoids sorting the texts.
    """
    joined = df.join(spans.hint("shuffle_hash"), key_col, "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_DDL)))


def total_length(spans: Column | str) -> Column:
    """Return the number of elements covered by ``spans``, which must already be merged."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def in_spans_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask over concatenated sequences, true within each sequence's own ``spans``."""
    flat_spans, span_offsets = unpack_lists(spans)
    row_idx = owners(span_offsets)
    starts, stops = (
        np.minimum(
            offsets[row_idx] + flat_spans.field(bound).to_numpy(), offsets[row_idx + 1]
        )
        for bound in ("start", "stop")
    )
    return span_coverage_mask(offsets[-1], starts, stops)

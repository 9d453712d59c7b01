"""Skew-resistant window functions: row numbers, running totals and previous values.

A standard window sends a whole group to one task. These operators split large groups into blocks
of consecutive rows and run a parallel prefix scan: each block is scanned independently, then
combined with a carry value computed from one summary row per block. The input rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from landfall.functions.json_text import LOSSLESS_JSON_OPTIONS
from landfall.functions.numbers import ceil_div, floor_div
from landfall.operators.joins import lookup_join
from landfall.session import get_shuffle_partitions

SEQUENCE_BLOCK_ROWS = 8192

_BLOCKS_PER_PARTITION = 4
_MAX_BOUNDARIES = 16_384
_SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class Scan:
    """Defines how one output column of :func:`running` is computed block by block.

    Attributes:
        within: Computes a row's block-local result, given the ordered window over its block.
        summary: Aggregates a block to a single value, given the sort key of its rows.
        across: Computes the carry from other blocks, given the summaries and the window over them.
        combine: Merges the results of ``within`` and ``across``; the latter may be null.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(value: Column) -> Scan:
    """Return a scan for the cumulative sum of a non-null ``value``, including the current row."""
    return Scan(
        within=lambda rows: F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        across=lambda block_total, blocks: F.sum(block_total).over(
            _preceding_frame(blocks)
        ),
        combine=_add_offset,
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group, as BIGINT."""
    return running_total(lit(1))


def group_size() -> Scan:
    """Return a scan for the total row count of each group."""
    return Scan(
        within=lambda rows: count("*").over(_unbounded_frame(rows)),
        summary=lambda _: count("*"),
        across=lambda block_size, blocks: F.sum(block_size).over(
            _unbounded_frame(blocks)
        )
        - block_size,
        combine=_add_offset,
    )


def previous(value: Column) -> Scan:
    """Return a scan for the last non-null ``value`` before the current row."""
    return Scan(
        within=lambda rows: last(value, ignorenulls=True).over(_preceding_frame(rows)),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda block_last, blocks: last(block_last, ignorenulls=True).over(
            _preceding_frame(blocks)
        ),
        combine=coalesce,
    )


def preceding_max(value: Column) -> Scan:
    """Return a scan for the maximum ``value`` before the current row."""
    return Scan(
        within=lambda rows: F.max(value).over(_preceding_frame(rows)),
        summary=lambda _: F.max(value),
        across=lambda block_max, blocks: F.max(block_max).over(
            _preceding_frame(blocks)
        ),
        combine=greatest,
    )


def preceding_min(value: Column) -> Scan:
    """Return a scan for the minimum ``value`` before the current row."""
    return Scan(
        within=lambda rows: F.min(value).over(_preceding_frame(rows)),
        summary=lambda _: F.min(value),
        across=lambda block_min, blocks: F.min(block_min).over(
            _preceding_frame(blocks)
        ),
        combine=least,
    )


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order ``column`` ascending with nulls last."""
    return [col(column).isNull(), col(column)]


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    /,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed within each group of ``keys`` in ascending ``order``.

    Null keys form their own group, and empty ``keys`` means a single global ordering. ``order``
    should be unique within a group, since tied rows are assigned to the same block.

    Block boundaries are computed eagerly from a bounded sample of the order columns, as in range
    partitioning. They affect only load balancing: every row is processed, and the result is the
    same for any boundaries. ``rows`` is read several times, so it should be materialized or cheap
    to recompute.
    """
    group_hash = xxhash64(lit(0), *keys)
    sort_key = _place([group_hash, *order])
    boundaries = _choose_block_boundaries(rows, sort_key)
    large_groups = sorted(
        {
            lower.group
            for lower, upper in pairwise(boundaries)
            if lower.group == upper.group
        }
    )
    if keys and not large_groups:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
    is_large = group_hash.isin(large_groups)
    with_blocks = _assign_blocks(rows, when(is_large, sort_key), boundaries)
    # Safe to broadcast: at most one block per boundary plus one per large group (< 2 * _MAX_BOUNDARIES rows).
    carries = broadcast(
        _compute_carries(with_blocks.filter(is_large), keys, order, scans)
    )
    scanned = _scan_blocks(with_blocks, keys, order, scans)
    return _add_carries(
        lookup_join(scanned, carries, [*keys, "_block"], "left"), rows.columns, scans
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number over all rows sorted by ``order``.

    Unlike :func:`running`, this reuses the row shuffle to compute block sizes, which saves a pass
    over ``rows``. Select the required columns before calling this function, not after.
    """
    sort_key = _place(order)
    if not (boundaries := _choose_block_boundaries(rows, sort_key)):
        return running(rows, [], order, **{output_col: row_number()})
    with_blocks = _assign_blocks(rows, sort_key, boundaries).repartition("_block")
    # Spark reuses an exchange only if its consumers read the same columns, so hash all of them.
    digest = F.max(xxhash64(*rows.columns)).alias("digest")
    block_sizes = with_blocks.groupBy("_block").agg(count("*").alias("size"), digest)
    # This unpartitioned window processes at most len(boundaries) + 1 rows.
    block_offset = (
        F.sum("size")
        .over(_preceding_frame(Window.orderBy("_block", "digest")))
        .alias("_before")
    )
    local_row_number = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    with_offsets = with_blocks.withColumn(output_col, local_row_number).join(
        broadcast(block_sizes.select("_block", block_offset)), "_block", "left"
    )
    return with_offsets.select(
        *rows.columns, _add_offset(col(output_col), col("_before")).alias(output_col)
    )


def running_by_sequence(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **scans: Scan
) -> DataFrame:
    """Like :func:`running`, where ``order`` starts with an integer such as a line number.

    Fixed ranges of that integer define blocks of bounded size, so no sampling is needed.
    """
    # Wrapping the keys in a struct makes a plain join null-safe, so it can reuse the window's
    # shuffle. The leading hash gives the sort a cheap first comparison.
    group_columns = {"_group_hash": xxhash64(lit(0), *keys), "_group": struct(*keys)}
    block = floor_div(col(order[0]), SEQUENCE_BLOCK_ROWS)
    with_blocks = rows.withColumns(group_columns | {"_block": block})
    carries = _compute_carries(with_blocks, list(group_columns), order, scans)
    scanned = _scan_blocks(with_blocks, list(group_columns), order, scans)
    return _add_carries(
        scanned.join(carries, [*group_columns, "_block"], "left"), rows.columns, scans
    )


def rank_for_percentiles(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the rank and group size needed for :func:`exact_percentile` of the first ``order`` column."""
    return running(rows, keys, order, _rank=row_number(), _size=group_size())


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`rank_for_percentiles` output to the value at rank ``ceil(n * percent / 100)``."""
    return F.max(
        when(col("_rank") == ceil_div(col("_size") * percent, 100), col(value_col))
    )


def _choose_block_boundaries(rows: DataFrame, sort_key: Column) -> list[Row]:
    """Sample up to ``_MAX_BOUNDARIES`` evenly spaced sort keys, as ordered ``(group, json)`` rows."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sample_size = (
        min(num_partitions * _BLOCKS_PER_PARTITION, _MAX_BOUNDARIES)
        * _SAMPLES_PER_BLOCK
    )
    evenly_spaced = F.filter(
        sort_array(collect_list(sort_key)),
        lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0,
    )
    boundaries = rows.sample(min(1.0, sample_size / max(rows.count(), 1)), seed=0).agg(
        F.slice(evenly_spaced, 1, _MAX_BOUNDARIES).alias("cuts")
    )
    boundary = col("cut")
    return (
        boundaries.select(explode("cuts").alias("cut"))
        .select(
            boundary["term_0"].alias("group"),
            to_json(boundary, LOSSLESS_JSON_OPTIONS).alias("json"),
        )
        .collect()
    )


def _assign_blocks(
    rows: DataFrame, sort_key: Column, boundaries: list[Row]
) -> DataFrame:
    """Add ``_block``, the number of boundaries at or before ``sort_key``, or 0 if the key is null.

    Each level of the binary search is a separate projection so that Spark can use codegen; a
    higher-order function would be interpreted.
    """
    block = col("_block")
    rows = rows.withColumns({"_place": sort_key, "_block": lit(0)})
    pivots_schema = ArrayType(rows.schema["_place"].dataType)
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(
            boundary.json for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
        )
        at_or_after_pivot = get(
            from_json(lit(f"[{pivots}]"), pivots_schema), block
        ) <= col("_place")
        rows = rows.withColumn(
            "_block", 2 * block + when(at_or_after_pivot, 1).otherwise(0)
        )
    return rows.drop("_place")


def _compute_carries(
    with_blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    scans: dict[str, Scan],
) -> DataFrame:
    """Compute each block's carry from the other blocks in its group, omitting single-block groups."""
    sort_key = _place(order)
    summaries = with_blocks.groupBy(*keys, "_block").agg(
        *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
    )
    # This window spans a whole group, but processes only one summary row per block.
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    carry = struct(
        *(
            scan.across(col(name), summary_window).alias(name)
            for name, scan in scans.items()
        )
    )
    is_split = count("*").over(_unbounded_frame(summary_window)) > 1
    carries = summaries.select(
        *keys, "_block", carry.alias("_carry"), is_split.alias("_is_split")
    )
    return carries.filter("_is_split").drop("_is_split")


def _scan_blocks(
    with_blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    scans: dict[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*keys, "_block").orderBy(*order)
    return with_blocks.withColumns(
        {name: scan.within(window) for name, scan in scans.items()}
    )


def _add_carries(
    scanned: DataFrame, columns: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    carry = col("_carry")
    results = (
        scan.combine(col(name), carry[name]).alias(name) for name, scan in scans.items()
    )
    return scanned.select(*columns, *results)


def _place(order: Sequence[str | Column]) -> Column:
    sort_columns = (
        col(column) if isinstance(column, str) else column for column in order
    )
    return struct(
        *(column.alias(f"term_{index}") for index, column in enumerate(sort_columns))
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_offset(own: Column, carry: Column) -> Column:
    return own + coalesce(carry, lit(0))

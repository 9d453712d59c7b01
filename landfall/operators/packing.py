"""Parallel next-fit bin packing of ordered items into size-limited batches.

Each batch boundary depends on all earlier batches. To avoid processing a whole group in one task,
groups are split into pages with a bounded row count. For every possible batch start, each page
computes its exit: the first subsequent batch start beyond the page. Pointer doubling over these
links finds each page's actual entry position, after which pages assign batch numbers independently.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.functions.numbers import floor_div
from landfall.operators.asof import asof_join
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import group_size, row_number, running, running_total
from landfall.storage.scratch import materialize

PAGE_ROWS = 65_536


def pack_in_order(
    items: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size_col: str,
    max_batch_size: int,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add ``batch_no``, the 0-based batch number within each group of ``keys``.

    An item is added to the current batch if the sum of ``size_col`` stays within
    ``max_batch_size``; otherwise it starts a new batch. An oversized item therefore gets its own
    batch. Sizes must be non-negative.
    """
    numbered = running(
        materialize(items),
        keys,
        order,
        _position=row_number(),
        _filled=running_total(col(size_col)),
        _items=group_size(),
    )
    paged_items = materialize(
        numbered.withColumn("_page", _page(col("_position"), page_rows))
    )
    first_page_defaults = {"_entry": 1, "_entry_batch": 0}
    multi_page_groups = paged_items.where(col("_items") > page_rows)
    if multi_page_groups.isEmpty():
        with_entries = paged_items.withColumns(
            {name: lit(value) for name, value in first_page_defaults.items()}
        )
    else:
        entries = _compute_page_entries(
            _compute_page_exits(multi_page_groups, keys, size_col, max_batch_size),
            keys,
            page_rows,
        )
        with_entries = lookup_join(
            paged_items, entries, [*keys, "_page"], "left"
        ).fillna(first_page_defaults)
    columns = items.columns
    schema = items.withColumn("batch_no", lit(0).cast("bigint")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def assign_batches(page: pa.Table) -> pa.Table:
        page = page.sort_by("_position")
        entry = page["_entry"][0].as_py()
        batch_no = page["_entry_batch"][0].as_py() - 1
        batch_size, batch_numbers = 0, []
        for position, item_size in zip(
            page["_position"].to_pylist(), page[size_col].to_pylist()
        ):
            if position == entry or (
                position > entry and batch_size + item_size > max_batch_size
            ):
                batch_size, batch_no = 0, batch_no + 1
            batch_size += item_size
            batch_numbers.append(batch_no)
        return (
            page.select(columns)
            .append_column("batch_no", [batch_numbers])
            .cast(arrow_schema)
        )

    return with_entries.groupBy(*keys, "_page").applyInArrow(assign_batches, schema)


def _page(position: Column, page_rows: int) -> Column:
    return floor_div(position - 1, page_rows)


def _compute_page_exits(
    paged_items: DataFrame, keys: Sequence[str], size_col: str, max_batch_size: int
) -> DataFrame:
    """For a batch starting at each position, find the first batch start past its page, ``_hops`` batches later."""
    with_overflow = asof_join(
        paged_items.select(*keys, "_page", "_position", "_filled", "_items", size_col),
        paged_items.select(*keys, "_position", "_filled"),
        keys,
        at=col("_filled") - col(size_col) + max_batch_size + 1,
        candidate_at=col("_filled"),
        direction="forward",
        tie_break=col("_position"),
        into="_overflow",
    )
    next_batch_start = greatest(
        col("_position") + 1, coalesce("_overflow._position", col("_items") + 1)
    )
    batch_links = with_overflow.select(
        *keys, "_page", "_position", next_batch_start.alias("_exit")
    )

    def resolve_exits(page: pa.Table) -> pa.Table:
        page = page.sort_by("_position")
        first_position = page["_position"][0].as_py()
        exits = page["_exit"].to_pylist()
        hops = [1] * len(page)
        for index in reversed(range(len(page))):
            next_index = exits[index] - first_position
            if next_index < len(page):
                exits[index], hops[index] = exits[next_index], hops[next_index] + 1
        positions = page.drop_columns("_exit")
        return positions.append_column("_exit", pa.array(exits)).append_column(
            "_hops", pa.array(hops)
        )

    schema = batch_links.withColumn("_hops", col("_exit")).schema.toNullable()
    return materialize(
        batch_links.groupBy(*keys, "_page").applyInArrow(resolve_exits, schema)
    )


def _compute_page_entries(
    exits: DataFrame, keys: Sequence[str], page_rows: int
) -> DataFrame:
    """For each page after the first, find the first actual batch start in or after it, and its batch number."""

    def extend_paths(paths: DataFrame, links: DataFrame) -> DataFrame:
        next_links = links.select(
            *keys,
            col("_position").alias("_exit"),
            struct("_exit", "_hops").alias("_onward"),
        )
        return lookup_join(paths, next_links, [*keys, "_exit"]).select(
            *keys,
            "_position",
            "_onward._exit",
            (col("_hops") + col("_onward._hops")).alias("_hops"),
        )

    start_links = exits.where(col("_position") == 1).drop("_page")
    paths_from_start = start_links.withColumns(
        {"_exit": col("_position"), "_hops": lit(0)}
    )
    # Only exit positions can be page entries. Paths converge quickly, so there are few distinct exits.
    exit_positions = exits.select(*keys, col("_exit").alias("_position")).distinct()
    reachable = lookup_join(
        exits.drop("_page"), exit_positions, [*keys, "_position"], "left_semi"
    )
    links = materialize(reachable.unionByName(start_links))
    while not links.isEmpty():
        paths_from_start = materialize(
            paths_from_start.unionByName(extend_paths(paths_from_start, links))
        )
        links = materialize(extend_paths(links, links))
    batch_starts = paths_from_start.select(
        *keys, col("_exit").alias("_position"), col("_hops").alias("_batch")
    )
    next_page = col("_page") + 1
    exit_page = _page(col("_exit"), page_rows)
    return (
        lookup_join(exits, batch_starts, [*keys, "_position"])
        .where(exit_page >= next_page)
        .select(
            *keys,
            explode(sequence(next_page, exit_page)).alias("_page"),
            col("_exit").alias("_entry"),
            (col("_batch") + col("_hops")).alias("_entry_batch"),
        )
    )

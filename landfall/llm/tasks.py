"""Helpers for running NumPy code over a DataFrame in size-bounded batches.

A task is a generator that takes an Arrow record batch and yields dicts of output columns.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.arrays import to_list_array, slice_by_budget, run_offsets

Columns = dict[str, pa.Array | np.ndarray | list]
Task = Callable[[pa.RecordBatch], Iterator[Columns]]

MIB = 2**20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def iter_slices(
    batch: pa.RecordBatch, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` whose ``column`` totals at most ``size`` bytes or list elements.

    Rows are never split, so a row larger than ``size`` gets its own slice.
    """
    values = batch[column]
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    for row_slice in slice_by_budget(length_fn(values).fill_null(0).to_numpy(), size):
        yield batch[row_slice]


def map_slices(
    df: DataFrame, task: Task, schema: str, column: str = "text", size: int = 4 * MIB
) -> DataFrame:
    """Apply ``task`` to each slice from :func:`iter_slices`, so memory use scales with ``size``."""

    def process_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        for batch_slice in iter_slices(batch, column, size):
            yield from task(batch_slice)

    return map_batches(df, process_slices, schema)


def map_batches(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply ``task`` to each Arrow batch of ``df``."""
    output_schema = _arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _run_task(task, batch, output_schema)

    return df.mapInArrow(process_batches, schema)


def map_partitions(
    df: DataFrame, task: Task, schema: str, size: int = sys.maxsize
) -> DataFrame:
    """Apply ``task`` to each partition, either whole or in consecutive chunks of ``size`` rows."""
    output_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, remaining = [], size
        for batch in batches:
            while len(batch) > remaining:
                yield from _run_task(
                    task, pa.concat_batches([*buffer, batch[:remaining]]), output_schema
                )
                buffer = []
                batch = batch[remaining:]
                remaining = size
            buffer.append(batch)
            remaining -= len(batch)
        if remaining < size:
            yield from _run_task(task, pa.concat_batches(buffer), output_schema)

    return df.mapInArrow(process_partition, schema)


def pack_by_group(group: np.ndarray, **columns: pa.Array | np.ndarray) -> Columns:
    """Pack small records into one row of list columns per ``group`` to reduce shuffle cost."""
    order = np.argsort(group, kind="stable")
    offsets = run_offsets(group[order])
    list_columns = {
        name: to_list_array(values.take(order), offsets)
        for name, values in columns.items()
    }
    return {"group": group[order[offsets[:-1]]], **list_columns}


def map_packed_groups(packed_df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Unpack each group of :func:`pack_by_group` rows and apply ``task`` to its records.

    Each group must fit in memory.
    """
    output_schema = _arrow_schema(schema)

    def process_group(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _run_task(task, _unpack_records(table), output_schema), output_schema
        )

    return packed_df.groupBy("group").applyInArrow(process_group, schema)


def cogroup_with_packed(
    df: DataFrame, packed_df: DataFrame, task: Callable, schema: str
) -> DataFrame:
    """Apply ``task`` to each ``group`` of ``df`` and the matching records of ``packed_df``."""
    output_schema = _arrow_schema(schema)

    def process_cogroup(table: pa.Table, packed_table: pa.Table) -> pa.Table:
        bound_task = partial(task, pa.concat_batches(table.to_batches()))
        return pa.Table.from_batches(
            _run_task(bound_task, _unpack_records(packed_table), output_schema),
            output_schema,
        )

    return (
        df.groupBy("group")
        .cogroup(packed_df.groupBy("group"))
        .applyInArrow(process_cogroup, schema)
    )


def _unpack_records(table: pa.Table) -> pa.RecordBatch:
    names = [name for name in table.column_names if name != "group"]
    return pa.record_batch(
        {name: pc.list_flatten(table[name]).combine_chunks() for name in names}
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _run_task(
    task: Task, input_batch: pa.RecordBatch, output_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in task(input_batch):
        output_batch = pa.RecordBatch.from_pydict(columns, schema=output_schema)
        if output_batch.num_rows:
            yield output_batch
    # Workers are reused, and Arrow would otherwise hold its peak allocation for their lifetime.
    pa.default_memory_pool().release_unused()

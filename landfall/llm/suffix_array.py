"""Remove long duplicate byte substrings using a range-partitioned suffix sort.

Every pass follows the same steps. Suffixes are range-partitioned by prefix using sampled range
bounds. Each bucket is sorted with multikey quicksort and adjacent entries are compared. The first
and last entries of each bucket are carried forward for comparison across bucket boundaries.

Shuffling a full window per suffix would multiply the corpus size by the window length, so windows
are grouped into blocks (see :mod:`landfall.llm.suffix_blocks`), about one per 100 bytes:

1. Sort the suffixes of all blocks by a short prefix. Most are unique and are filtered out here.
2. Fetch the bytes of the remaining candidates and sort them in full. Each bucket resolves all
   blocks except those whose core may continue in the next bucket, which are split into narrower
   blocks for the next pass.
3. Once each block is a single suffix, compare the boundary entries across buckets.

Ties are broken by position, so heavily duplicated strings spread over as many buckets as needed.
Hashes only determine block boundaries; matching always compares the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, struct, substring, xxhash64

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    unpack_strings,
    uint64_windows,
    unpack_lists,
    lengths_to_offsets,
    owners,
    to_binary_array,
    extract_substrings,
    segment_sums,
    winnow,
)
from landfall.llm.multikey_sort import multikey_quicksort, common_prefix_lengths
from landfall.llm.spans import SPANS_DDL, in_spans_mask, merge_spans, with_spans
from landfall.llm.suffix_blocks import Blocks
from landfall.llm.tasks import (
    MIB,
    Columns,
    Task,
    select_id_and_text,
    map_partitions,
    map_slices,
)
from landfall.storage.scratch import ScratchTables, materialize

_PREFIX_BYTES = 32
_BAND_REDUCTION_FACTOR = 16
_SCAN_BYTES = 2**17

_POSITIONS_DDL = "doc_id long, first int, stop int, core int"
# The byte range ``start:stop`` of a document. If ``bytes`` is set, the row is a block to sort whose
# suffix starts at offset ``core``. If ``bytes`` is null, the row is a duplicate span.
_BLOCKS_DDL = "doc_id long, start int, stop int, core int, known boolean, bytes binary"


@dataclass(frozen=True)
class BucketConfig:
    """Partitioning settings for a sort pass. These never affect the result.

    Attributes:
        size: Approximate number of bytes sorted in memory at once.
        max_ranges: Maximum number of range partitions to sample bounds for. If more buckets are
            needed, each partition is sorted on disk and split into several buckets.
    """

    size: int = 12 * MIB
    max_ranges: int = 20_000

    def map(
        self,
        df: DataFrame,
        row_bytes: int,
        sort_cols: list[Column | str],
        task: Task,
        schema: str,
    ) -> DataFrame:
        """Range-partition a materialized table by ``sort_cols`` and run ``task`` on each bucket."""
        capacity = self.size // row_bytes + 1
        num_buckets = df.count() // capacity + 1
        partitioned_df = df.repartitionByRange(
            min(num_buckets, self.max_ranges), *sort_cols
        )
        if num_buckets <= self.max_ranges:
            return map_partitions(partitioned_df, task, schema)
        return map_partitions(
            partitioned_df.sortWithinPartitions(*sort_cols), task, schema, capacity
        )


def repeated_byte_spans(
    docs: DataFrame, min_bytes: int = 400, config: BucketConfig = BucketConfig()
) -> DataFrame:
    """Return ``doc_id`` and maximal ``spans`` of repeated UTF-8 bytes for each affected document.

    A byte is repeated if it lies in a substring of length ``min_bytes`` that also occurs at another
    position in any document. All occurrences are reported, including the first and any that
    overlap. Matches never cross document boundaries. Duplicate rows count as separate occurrences,
    and rows with a null ID are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts_df = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    # Use the largest power of two that leaves at least a third of the window for the core.
    band = 2 ** (max(2 * min_bytes // 3, 1).bit_length() - 1)
    block_bytes = min_bytes + band
    capacity = config.size // block_bytes + 1

    with ScratchTables() as tables:
        with ScratchTables() as prefix_tables:
            positions_df = _find_shared_prefix_positions(
                texts_df, min_bytes, band, config, prefix_tables
            )
            fetch_task = partial(_fetch_blocks, min_bytes, band, capacity)
            candidates_df = texts_df.join(positions_df.hint("shuffle_hash"), "doc_id")
            result_df = tables.write(
                map_slices(candidates_df, fetch_task, _BLOCKS_DDL, size=MIB)
            )

        is_span = col("bytes").isNull()
        spans_df = result_df.filter(is_span)
        for pass_band, next_band in _iter_pass_bands(band):
            blocks_df = result_df.filter(~is_span)
            core = substring("bytes", col("core") + 1, min_bytes - pass_band + 1)
            sort_cols = [core, xxhash64("bytes"), "doc_id", "start"]
            sort_task = partial(_sort_blocks, min_bytes, pass_band, next_band, capacity)
            result_df = tables.write(
                config.map(blocks_df, block_bytes, sort_cols, sort_task, _BLOCKS_DDL)
            )
            spans_df = spans_df.union(result_df.filter(is_span))

        boundary_df = result_df.filter(~is_span)
        cross_bucket_df = boundary_df.join(
            boundary_df.groupBy("bytes").count().filter("count > 1"),
            "bytes",
            "left_semi",
        )
        return materialize(merge_spans(spans_df.unionByName(cross_bucket_df), "doc_id"))


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, config: BucketConfig = BucketConfig()
) -> DataFrame:
    """Remove repeated bytes, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` per row.

    See :func:`repeated_byte_spans` for which ``spans`` are removed. ``kept`` holds the remaining
    bytes and is binary because a span may end inside a multi-byte character. Null text is treated
    as empty, and nothing is removed from rows with a null ID.
    """
    spans_df = repeated_byte_spans(docs, min_bytes, config)
    schema = f"doc_id long, n_bytes long, spans {SPANS_DDL}, kept binary"
    return map_slices(
        with_spans(select_id_and_text(docs), spans_df),
        _remove_byte_spans,
        schema,
        size=MIB,
    )


def _iter_pass_bands(band: int) -> Iterator[tuple[int, int]]:
    """Yield ``(band, next_band)`` for each pass. The last pass sorts individual suffixes."""
    while band > 1:
        next_band = max(band // _BAND_REDUCTION_FACTOR, 1)
        yield band, next_band
        band = next_band
    yield 1, 1


def _find_shared_prefix_positions(
    texts_df: DataFrame,
    window: int,
    band: int,
    config: BucketConfig,
    tables: ScratchTables,
) -> DataFrame:
    """Return the positions (``places``) of blocks whose prefix may be shared, per document."""
    lead = min(_PREFIX_BYTES, window - band + 1)
    extract_task = partial(_extract_block_prefixes, window, band, lead)
    prefixes_df = tables.write(
        map_slices(texts_df, extract_task, f"lead binary, {_POSITIONS_DDL}")
    )
    sort_cols = ["lead", "doc_id", "core"]
    sort_task = partial(_sort_prefixes, lead)
    candidates_df = tables.write(
        config.map(prefixes_df, 2 * _PREFIX_BYTES, sort_cols, sort_task, _POSITIONS_DDL)
    )
    tables.drop(keep_last=1)
    position = struct("first", "stop", "core")
    return candidates_df.groupBy("doc_id").agg(collect_set(position).alias("places"))


def _extract_block_prefixes(
    window: int, band: int, lead: int, rows: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the prefix and position of each block: a run of windows that select the same suffix."""
    data, offsets = unpack_strings(rows["text"])
    for chunk_start in range(0, len(data) - window + 1, _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
        bounds = offsets - chunk_start
        ngrams = uint64_windows(chunk) << np.uint64(8 * max(8 - lead, 0))
        text_idx, core, first, stop = winnow(
            ngrams * GOLDEN_RATIO_64, bounds.clip(0, len(chunk)), window, band
        )
        prefixes = sliding_window_view(chunk, lead)[core]
        yield {
            "lead": to_binary_array(prefixes.ravel(), lead * np.arange(len(core) + 1)),
            "doc_id": rows["doc_id"].take(text_idx),
            "first": first - bounds[text_idx],
            "stop": stop - bounds[text_idx],
            "core": core - bounds[text_idx],
        }


def _sort_prefixes(lead: int, bucket: pa.RecordBatch) -> Iterator[Columns]:
    keys = unpack_strings(bucket["lead"])[0].reshape(-1, lead)
    order = multikey_quicksort(keys)
    matches_previous = common_prefix_lengths(keys[order]) == lead
    # Keep the first and last suffix for the next pass, as they may match across bucket boundaries.
    matches_previous[0] = True
    candidates = bucket.take(order[matches_previous | np.roll(matches_previous, -1)])
    yield dict(zip(candidates.column_names, candidates.columns))


def _fetch_blocks(
    window: int, band: int, capacity: int, rows: pa.RecordBatch
) -> Iterator[Columns]:
    """Fetch block bytes, collapsing local duplicates (e.g. periodic text) before the shuffle."""
    data, offsets = unpack_strings(rows["text"])
    positions, position_offsets = unpack_lists(rows["places"])
    text_idx = owners(position_offsets)
    first, stop, core = (
        offsets[text_idx] + field.to_numpy() for field in positions.flatten()
    )
    doc_id = rows["doc_id"].to_numpy()[text_idx]
    shift = -offsets[text_idx]
    blocks = Blocks.over(
        data,
        window,
        band,
        doc_id=doc_id,
        shift=shift,
        first=first,
        stop=stop,
        core=core,
    )[stop - 1 + window <= offsets[text_idx + 1]]
    for start in range(0, len(blocks), capacity):
        comparison = blocks[start : start + capacity].compare()
        yield _blocks_to_rows(comparison.found, with_bytes=False)
        yield _blocks_to_rows(comparison.distinct, with_bytes=True)


def _sort_blocks(
    window: int, band: int, next_band: int, capacity: int, bucket: pa.RecordBatch
) -> Iterator[Columns]:
    data, offsets = unpack_strings(bucket["bytes"])
    comparison = Blocks.over(
        data,
        window,
        band,
        doc_id=bucket["doc_id"].to_numpy(),
        shift=bucket["start"].to_numpy() - offsets[:-1],
        first=offsets[:-1],
        stop=offsets[1:] - window + 1,
        core=offsets[:-1] + bucket["core"].to_numpy(),
        known=np.asarray(bucket["known"]),
    ).compare()
    yield _blocks_to_rows(comparison.found, with_bytes=False)

    at_boundary = np.isin(comparison.group, comparison.group[[0, -1]])
    for duplicates in comparison.distinct[comparison.undecided() & ~at_boundary].refine(
        capacity
    ):
        yield _blocks_to_rows(duplicates, with_bytes=False)
    for sub_blocks in comparison.distinct[at_boundary].narrowed(next_band):
        duplicates, distinct, _ = sub_blocks.compare()
        yield _blocks_to_rows(duplicates, with_bytes=False)
        yield _blocks_to_rows(distinct, with_bytes=True)


def _blocks_to_rows(blocks: Blocks, with_bytes: bool) -> Columns:
    rows = blocks.rows
    first = rows["first"]
    lengths = rows["stop"] - 1 + blocks.window - rows["first"]
    return {
        "doc_id": rows["doc_id"].copy(),
        "start": first + rows["shift"],
        "stop": first + rows["shift"] + lengths,
        "core": rows["core"] - first,
        "known": rows["known"].copy(),
        "bytes": (
            extract_substrings(blocks.data, first, lengths)
            if with_bytes
            else pa.nulls(len(rows))
        ),
    }


def _remove_byte_spans(rows: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = unpack_strings(rows["text"])
    keep_mask = ~in_spans_mask(rows["spans"], offsets)
    yield {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": rows["spans"],
        "kept": to_binary_array(
            data[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))
        ),
    }

"""Vectorized NumPy operations on ragged arrays, stored as a flat array plus offsets.

Sequence ``i`` covers ``offsets[i]:offsets[i + 1]``. All spans are half-open.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_GATHER_BYTES = 2**16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to zero."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total at most ``budget``.

    An item larger than ``budget`` gets its own slice.
    """
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def span_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking elements covered by at least one span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_bucket(values: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash integers uniformly into ``num_buckets`` buckets."""
    return (mix64(values) % np.uint64(num_buckets)).astype(np.int64)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    words = uint64_windows(data)
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    hashes = (words[starts] & masks[np.minimum(lengths, 8)]) + lengths.astype(
        np.uint64
    ) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_words = (
        words[starts[span_ids] + byte_offsets]
        & masks[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_words + mix64(byte_offsets)), lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` hashes into an n-gram hash."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


class Anchors(NamedTuple):
    """Anchors selected by winnowing, as parallel arrays.

    In sequence ``owner``, all windows starting in ``first:stop`` select the n-gram at ``position``.
    """

    owner: np.ndarray
    position: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def winnow(
    ngrams: np.ndarray, offsets: np.ndarray, window_size: int, num_candidates: int
) -> Anchors:
    """Select the minimum hash among the first ``num_candidates`` n-grams of each sliding window.

    Ties go to the leftmost n-gram. Selection depends only on window content, so identical windows
    select the same relative position. Windows never cross sequence boundaries. Returned positions
    index into the flat array.
    """
    num_windows = int(offsets[-1]) - window_size + 1
    if num_windows <= 0:
        return Anchors(*np.zeros((4, 0), np.int64))
    minimizers = (ngrams & ~_LOW_32_BITS_MASK) | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    sequence_bounds = np.concatenate((offsets, offsets - window_size + 1)).clip(
        0, num_windows
    )
    bounds = np.sort(
        np.concatenate((run_offsets(minimizers[:num_windows]), sequence_bounds)),
        kind="stable",
    )
    starts, stops = bounds[:-1], bounds[1:]
    sequence_ids = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (starts < stops) & (starts + window_size <= offsets[sequence_ids + 1])
    positions = (minimizers[starts[is_valid]] & _LOW_32_BITS_MASK).astype(np.int64)
    return Anchors(sequence_ids[is_valid], positions, starts[is_valid], stops[is_valid])


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, treating nulls as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Gather byte spans into an Arrow binary array."""
    offsets = lengths_to_offsets(lengths)
    gathered = np.empty(offsets[-1], np.uint8)
    # The indices need 16x the memory of the bytes they select, so build them in chunks.
    for chunk in slice_by_budget(lengths, _GATHER_BYTES):
        indices = concat_ranges(starts[chunk], lengths[chunk])
        gathered[offsets[chunk.start] : offsets[chunk.stop]] = data[indices]
    return to_binary_array(gathered, offsets)


def unpack_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of an Arrow list array, treating nulls as empty lists."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(elements: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from elements and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

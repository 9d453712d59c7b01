"""Multikey quicksort of byte strings, partitioning all unsorted ranges in one vectorised step.

See Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings" (SODA 1997).
"""

import numpy as np

from landfall.llm.arrays import concat_ranges


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix.

    Each range is partitioned three ways on an eight-byte symbol. Only the partition equal to the
    pivot advances to the next symbol, so a known common prefix is never compared again.
    """
    symbols = np.pad(keys, ((0, 0), (0, -keys.shape[1] % 8))).view(">u8")
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start, size, depth = np.array([[0], [len(keys)], [0]])
    while (unsorted := (size > 1) & (depth < symbols.shape[1])).any():
        start, size, depth = start[unsorted], size[unsorted], depth[unsorted]
        rows, range_ids = order[concat_ranges(start, size)], np.repeat(
            np.arange(len(size)), size
        )
        symbol = symbols[rows, depth[range_ids]]
        pivot = symbols[order[start + rng.integers(size)], depth][range_ids]
        masks = symbol < pivot, symbol == pivot, symbol > pivot
        n_less, n_equal, n_greater = (
            np.bincount(range_ids[mask], minlength=len(size)) for mask in masks
        )
        start = np.concatenate((start, start + n_less, start + n_less + n_equal))
        size = np.concatenate((n_less, n_equal, n_greater))
        depth = np.concatenate((depth, depth + 1, depth))
        order[concat_ranges(start, size)] = np.concatenate(
            [rows[mask] for mask in masks]
        )
    return order


def common_prefix_lengths(sorted_keys: np.ndarray) -> np.ndarray:
    """Return how many leading bytes each row shares with the previous one (zero for the first)."""
    mismatches = np.ones((len(sorted_keys), sorted_keys.shape[1] + 1), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)

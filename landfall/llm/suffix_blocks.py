"""Block-wise suffix sorting, where one entry represents many adjacent positions.

A block holds up to ``band`` consecutive windows of a text. Each window contains the block's *core*:
the first ``window - band + 1`` bytes of its representative suffix. Block boundaries are
content-defined, so identical windows always fall in blocks with identical cores, which are adjacent
in sort order.

After sorting, if a block equals an adjacent block, all of its windows are duplicates. If its core
is unique, none are. Any other block is split into narrower blocks with longer cores and sorted
again. When ``band`` is 1, the core is the entire window and every block is resolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from landfall.llm.multikey_sort import multikey_quicksort, common_prefix_lengths

# Windows start in ``first:stop`` and the suffix starts at ``core``. These are buffer offsets; add
# ``shift`` to get document offsets. ``known`` marks blocks already reported as duplicates.
BLOCK_DTYPE = np.dtype(
    [
        *((name, np.int64) for name in ("doc_id", "shift", "first", "stop", "core")),
        ("known", bool),
    ]
)


class BlockComparison(NamedTuple):
    """The result of :meth:`Blocks.compare`.

    Attributes:
        found: Newly detected duplicate blocks.
        distinct: The deduplicated blocks.
        group: Group ID of each distinct block. Blocks with the same core share an ID.
    """

    found: "Blocks"
    distinct: "Blocks"
    group: np.ndarray

    def undecided(self) -> np.ndarray:
        """Return a mask of distinct blocks whose group has several blocks, not all ``known``."""
        has_unresolved = np.bincount(self.group, ~self.distinct.rows["known"]) > 0
        return (has_unresolved & (np.bincount(self.group) > 1))[self.group]


@dataclass(frozen=True)
class Blocks:
    """Blocks with the same ``band``, backed by a shared byte buffer."""

    data: np.ndarray
    rows: np.ndarray
    window: int
    band: int

    @classmethod
    def over(
        cls, data: np.ndarray, window: int, band: int, **fields: np.ndarray
    ) -> Self:
        """Create blocks over ``data`` from the given :data:`BLOCK_DTYPE` ``fields``."""
        rows = np.zeros(len(fields["first"]), BLOCK_DTYPE)
        for name, values in fields.items():
            rows[name] = values
        return cls(np.pad(data, (0, window)), rows, window, band)

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, index: np.ndarray | slice) -> Self:
        return replace(self, rows=self.rows[index])

    def narrowed(self, band: int) -> Iterator[Self]:
        """Yield batches of sub-blocks of width ``band``. Identical windows share a batch."""
        for offset in range(0, self.band, band):
            rows = self.rows.copy()
            rows["core"] -= offset
            rows["first"] = np.maximum(rows["first"], rows["core"] - band + 1)
            rows["stop"] = np.minimum(rows["stop"], rows["core"] + 1)
            yield replace(self, rows=rows[rows["first"] < rows["stop"]], band=band)

    def compare(self) -> BlockComparison:
        """Sort blocks by suffix, then by the preceding bytes, and compare adjacent blocks."""
        first = self.rows["first"]
        stop = self.rows["stop"]
        core = self.rows["core"]
        keys = np.hstack(
            (
                self._padded(core, stop - 1 + self.window, self.window),
                self._padded(first, core, self.band),
                np.column_stack((stop - first, core - first))
                .astype(">u4")
                .view(np.uint8),
            )
        )
        order = multikey_quicksort(keys)
        prefix_lengths = common_prefix_lengths(keys[order])
        sorted_blocks = self[order]
        matches_previous = prefix_lengths == keys.shape[1]
        is_duplicate = matches_previous | np.roll(matches_previous, -1)
        new_duplicates = sorted_blocks[is_duplicate & ~sorted_blocks.rows["known"]]
        sorted_blocks.rows["known"] |= is_duplicate
        group_ids = np.cumsum(prefix_lengths <= self.window - self.band)
        return BlockComparison(
            new_duplicates,
            sorted_blocks[~matches_previous],
            group_ids[~matches_previous],
        )

    def refine(self, capacity: int) -> Iterator[Self]:
        """Halve unresolved blocks until all are resolved, yielding the duplicate sub-blocks.

        Every block that shares a core with a block in this collection must also be in it.
        """
        pending = [self]
        while pending:
            blocks = pending.pop()
            if blocks.band == 1 or not len(blocks):
                continue
            halves = list(blocks.narrowed(blocks.band // 2))
            if sum(map(len, halves)) <= capacity:
                halves = [
                    replace(
                        halves[0], rows=np.concatenate([half.rows for half in halves])
                    )
                ]
            for half in halves:
                comparison = half.compare()
                yield comparison.found
                pending.append(comparison.distinct[comparison.undecided()])

    def _padded(self, start: np.ndarray, stop: np.ndarray, width: int) -> np.ndarray:
        spans = sliding_window_view(self.data, width)[start]
        spans *= (
            np.arange(width, dtype=np.int32) < (stop - start).astype(np.int32)[:, None]
        )
        return spans

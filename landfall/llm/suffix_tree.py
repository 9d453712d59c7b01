"""Top-down NumPy construction of the suffix tree for one group of suffixes."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from landfall.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets


@dataclass(frozen=True)
class SuffixTree:
    """A compact trie of suffixes truncated to a fixed length.

    ``leaves`` lists the suffixes in tree order. Internal node ``n`` has string depth ``depth[n]``
    and parent ``parent[n]`` (-1 for the root). Its subtree contains the ``size[n]`` leaves starting
    at ``start[n]``. There is an internal node wherever suffixes diverge or identical suffixes end.
    """

    leaves: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> Self:
        """Build the tree from a matrix with one suffix per row. Symbols must be below 2**31."""
        num_suffixes, max_depth = suffixes.shape
        leaves = np.arange(num_suffixes)
        nodes = []
        num_nodes = 0
        # Track the active edges and the range of leaves under each one.
        parent, start, size = np.array([[-1], [0], [num_suffixes]])[
            :, [num_suffixes > 1]
        ]
        for depth in range(max_depth):
            positions = concat_ranges(start, size)
            edge_ids = np.repeat(np.arange(len(size)), size)
            keys = edge_ids << 32 | suffixes[leaves[positions], depth]
            order = np.argsort(keys, kind="stable")
            leaves[positions] = leaves[positions[order]]
            child_offsets = run_offsets(keys[order])
            parent_edges = edge_ids[child_offsets[:-1]]

            is_branching = np.bincount(parent_edges, minlength=len(size)) > 1
            nodes.append(
                np.stack((parent, np.full(len(size), depth), start, size))[
                    :, is_branching
                ]
            )
            parent = np.where(
                is_branching, num_nodes + np.cumsum(is_branching) - 1, parent
            )
            num_nodes += is_branching.sum()
            child_edges = np.stack(
                (
                    parent[parent_edges],
                    positions[child_offsets[:-1]],
                    np.diff(child_offsets),
                )
            )
            parent, start, size = child_edges[:, child_edges[2] > 1]
        nodes.append(np.stack((parent, np.full(len(size), max_depth), start, size)))
        return cls(leaves, *np.hstack(nodes))

    def repeats(self, min_depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves and offsets for each topmost internal node of depth >= ``min_depth``."""
        meets_min_depth = self.depth >= min_depth
        is_topmost = meets_min_depth & (
            (self.parent < 0) | ~meets_min_depth[self.parent]
        )
        start = self.start[is_topmost]
        size = self.size[is_topmost]
        return self.leaves[concat_ranges(start, size)], lengths_to_offsets(size)

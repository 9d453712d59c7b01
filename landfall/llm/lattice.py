"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from numpy.typing import ArrayLike

from landfall.llm.arrays import (
    lengths_to_offsets,
    owners,
    slice_by_budget,
    concat_ranges,
)

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]

_LATTICE_VALUES = 2**20


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of vocabulary pieces. Each single byte is a piece, so any word can be segmented.

    Bit ``256 * node + byte`` of ``bits`` is set if that child exists. Nodes are numbered in
    breadth-first order, so a child's id is the count of set bits up to and including its own.
    """

    pieces: list[bytes]
    bits: np.ndarray
    bits_before: np.ndarray
    piece_at: np.ndarray
    longest: int

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> Self:
        """Build a trie from ``pieces`` plus all single bytes."""
        pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        bfs_order = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(bfs_order)}
        keys = np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in bfs_order[1:]]
        )
        bits = np.zeros(4 * len(bfs_order), np.uint64)
        np.bitwise_or.at(bits, keys >> 6, np.uint64(1) << (keys & 63).astype(np.uint64))
        piece_at = np.full(len(bfs_order), -1, np.int64)
        piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        bits_before = lengths_to_offsets(np.bitwise_count(bits))[:-1]
        return cls(pieces, bits, bits_before, piece_at, len(bfs_order[-1]))

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of ``nodes`` with a child for their next byte, and the child ids."""
        slots = 4 * nodes + (next_bytes >> 6)
        prefix_bits = self.bits[slots] << (63 - (next_bytes & 63))
        matched = np.flatnonzero(prefix_bits.view(np.int64) < 0)
        return matched, self.bits_before[slots[matched]] + np.bitwise_count(
            prefix_bits[matched]
        )


class Lattice:
    """Segmentation graphs for a batch of words, with a cell per byte boundary and an edge per piece.

    Cells are ordered by byte position, then by descending word length, so one NumPy operation
    advances every word at once. Sums are computed in log space to avoid underflow on long words.

    Pieces may end, but not start, in the last ``overhangs`` bytes of a word. An *exit* is the
    offset into this overhang at which a segmentation ends.
    """

    def __init__(
        self,
        trie: PieceTrie,
        data: np.ndarray,
        offsets: np.ndarray,
        overhangs: ArrayLike = 0,
    ):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        widths = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        level_offsets = lengths_to_offsets(widths)
        self._words = len(lengths)
        self._cells = level_offsets[-1]
        self._depth = len(widths) - 1
        self._levels = level_offsets
        self._lengths = lengths
        self._stops = lengths - overhangs
        self._ranks = np.argsort(longest_first)
        self._ends = level_offsets[lengths] + self._ranks

        level = owners(level_offsets)
        rank = concat_ranges(0, widths)
        next_cell = level_offsets[level + 1] + rank
        next_cell[self._ends] = -1
        next_byte = np.append(data, np.uint8(0))[offsets[longest_first][rank] + level]

        self._edges: list[tuple[Edges, np.ndarray]] = []
        source = target = np.flatnonzero(level < self._stops[longest_first][rank])
        nodes = np.zeros(len(source), np.int64)
        while len(source):
            matched, nodes = trie.step(nodes, next_byte[target])
            source = source[matched]
            target = next_cell[target[matched]]
            piece = trie.piece_at[nodes]
            terminal = np.flatnonzero(piece >= 0)
            edges = source[terminal], target[terminal], piece[terminal]
            self._edges.append((edges, np.searchsorted(edges[0], level_offsets)))
            active = np.flatnonzero(next_cell[target] >= 0)
            source = source[active]
            target = target[active]
            nodes = nodes[active]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log likelihood for each column of ``log_probs``."""
        return self._forward(log_probs)[self._ends]

    def exit_likelihoods(self, log_probs: np.ndarray, num_exits: int) -> np.ndarray:
        """Return the log probability of ending at each exit, indexed by word, exit and column."""
        exit_level = self._stops[:, None] + np.arange(num_exits)
        level = np.minimum(exit_level, self._lengths[:, None])
        scores = self._forward(log_probs)[self._levels[level] + self._ranks[:, None]]
        scores[level < exit_level] = -np.inf
        return scores

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece when word ``w`` occurs ``weights[w]`` times."""
        forward = self._forward(log_probs)
        backward = np.full(self._cells, -np.inf)
        backward[self._ends] = np.log(weights) - forward[self._ends]
        return self._counts(log_probs, forward, backward)

    def exit_counts(self, log_probs: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """Return piece counts, weighting each segmentation by its probability and exit weight."""
        level = self._stops[:, None] + np.arange(log_weights.shape[1])
        valid = np.nonzero(level <= self._lengths[:, None])
        backward = np.full(self._cells, -np.inf)
        backward[self._levels[level[valid]] + self._ranks[valid[0]]] = log_weights[
            valid
        ]
        return self._counts(log_probs, self._forward(log_probs), backward)

    def _counts(
        self, log_probs: np.ndarray, forward: np.ndarray, backward: np.ndarray
    ) -> np.ndarray:
        for source, target, piece in self._steps(reversed(range(self._depth))):
            backward[source] = np.logaddexp(
                backward[source], backward[target] + log_probs[piece]
            )
        counts = np.zeros(len(log_probs))
        for (source, target, piece), _ in self._edges:
            np.add.at(
                counts,
                piece,
                np.exp(forward[source] + log_probs[piece] + backward[target]),
            )
        return counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._cells, *log_probs.shape[1:]), -np.inf)
        forward[: self._words] = 0
        for source, target, piece in self._steps(range(self._depth)):
            incoming = forward.take(source, 0) + log_probs.take(piece, 0)
            forward[target] = np.logaddexp(forward.take(target, 0), incoming)
        return forward

    def _steps(self, levels: Iterable[int]) -> Iterator[Edges]:
        """Yield each level's outgoing edges, grouped by piece length so that no two share a cell."""
        for level in levels:
            for (source, target, piece), bounds in self._edges:
                start, stop = bounds[level], bounds[level + 1]
                if start < stop:
                    yield source[start:stop], target[start:stop], piece[start:stop]


def build_lattices(
    trie: PieceTrie,
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    num_columns: int,
    overhangs: ArrayLike = 0,
) -> Iterator[tuple[slice, Lattice]]:
    """Yield lattices of bounded size over spans of ``data``, each extended by its overhang."""
    lengths, overhangs = np.broadcast_arrays(stops - starts + overhangs, overhangs)
    for batch in slice_by_budget(lengths, _LATTICE_VALUES // (num_columns + 4)):
        batch_data = data[concat_ranges(starts[batch], lengths[batch])]
        yield batch, Lattice(
            trie, batch_data, lengths_to_offsets(lengths[batch]), overhangs[batch]
        )


def word_log_likelihoods(
    trie: PieceTrie,
    data: np.ndarray,
    offsets: np.ndarray,
    log_probs: np.ndarray,
    chunk_size: int = 256,
) -> np.ndarray:
    """Return each word's log likelihood, marginalised over segmentations, per ``log_probs`` column.

    Lattice depth is limited to about ``chunk_size`` bytes, which affects only performance.
    """
    starts = offsets[:-1]
    stops = offsets[1:]
    chunk_size = max(chunk_size, trie.longest)
    scores = np.empty((len(starts), log_probs.shape[1]))
    is_long = stops - starts > chunk_size
    short_idx = np.flatnonzero(~is_long)
    for batch, lattice in build_lattices(
        trie, data, starts[short_idx], stops[short_idx], log_probs.shape[1]
    ):
        scores[short_idx[batch]] = lattice.log_likelihoods(log_probs)
    if is_long.any():
        chunks = _WordChunks(trie, data, starts[is_long], stops[is_long], chunk_size)
        scores[is_long] = list(chunks.log_likelihoods(log_probs))
    return scores


def expected_piece_counts(
    trie: PieceTrie,
    data: np.ndarray,
    offsets: np.ndarray,
    log_probs: np.ndarray,
    weights: np.ndarray,
    chunk_size: int = 256,
) -> np.ndarray:
    """Return the expected count of each piece when word ``w`` occurs ``weights[w]`` times.

    Lattice depth is limited to about ``chunk_size`` bytes, which affects only performance.
    """
    starts = offsets[:-1]
    stops = offsets[1:]
    chunk_size = max(chunk_size, trie.longest)
    counts = np.zeros(len(log_probs))
    is_long = stops - starts > chunk_size
    short_idx = np.flatnonzero(~is_long)
    for batch, lattice in build_lattices(
        trie, data, starts[short_idx], stops[short_idx], 1
    ):
        counts += lattice.expected_counts(log_probs, weights[short_idx[batch]])
    if is_long.any():
        chunks = _WordChunks(trie, data, starts[is_long], stops[is_long], chunk_size)
        counts += chunks.expected_counts(log_probs, weights[is_long])
    return counts


class _WordChunks:
    """Long words split into chunks that are scored together and then combined in order.

    A piece may cross a chunk boundary, so each chunk is scored from every entry offset at which
    such a piece can end. This keeps the combined sums exact.
    """

    def __init__(
        self,
        trie: PieceTrie,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        chunk_size: int,
    ):
        counts = -((starts - stops) // chunk_size)
        start = np.repeat(starts, counts) + chunk_size * concat_ranges(0, counts)
        word_end = np.repeat(stops, counts)
        stop = np.minimum(start + chunk_size, word_end)
        self._trie = trie
        self._data = data
        self._first = start
        self._stop = stop
        self._overhang = np.minimum(word_end - stop, trie.longest - 1)
        self._is_last = stop == word_end
        exits = self._exits(np.arange(len(start)), 0, np.zeros((len(trie.pieces), 1)))
        self._is_entry = np.roll(
            np.isfinite(np.concatenate(list(exits))[:, :, 0]), 1, axis=0
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each word's marginal log likelihood for each column of ``log_probs``."""
        transitions = chain.from_iterable(
            self._exits(*np.nonzero(self._is_entry), log_probs)
        )
        forward = initial = np.zeros((self._trie.longest, log_probs.shape[1]))
        for entries, is_last in zip(self._is_entry, self._is_last):
            forward = np.logaddexp.reduce(
                [alpha + next(transitions) for alpha in forward[entries]]
            )
            if is_last:
                yield forward[0]
                forward = initial

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, using a forward-backward pass over the chunks."""
        chunk_ids, entries = np.nonzero(self._is_entry)
        transitions = np.concatenate(
            list(self._exits(chunk_ids, entries, log_probs[:, None]))
        )[:, :, 0]
        bounds = lengths_to_offsets(self._is_entry.sum(axis=1))
        chunks = list(zip(map(slice, bounds[:-1], bounds[1:]), self._is_last))
        initial = np.where(np.arange(self._trie.longest) == 0, 0, -np.inf)

        alpha = np.empty((len(transitions), 1))
        forward = initial
        word_scores = []
        for chunk, is_last in chunks:
            alpha[chunk, 0] = forward[entries[chunk]]
            forward = np.logaddexp.reduce(alpha[chunk] + transitions[chunk])
            if is_last:
                word_scores.append(forward[0])
                forward = initial

        beta = np.empty_like(transitions)
        log_scales = list(np.log(weights) - word_scores)
        for chunk, is_last in reversed(chunks):
            if is_last:
                backward = initial + log_scales.pop()
            beta[chunk] = backward
            backward = np.full_like(initial, -np.inf)
            backward[entries[chunk]] = np.logaddexp.reduce(
                transitions[chunk] + beta[chunk], axis=1
            )
        return sum(
            lattice.exit_counts(log_probs, alpha[batch] + beta[batch])
            for batch, lattice in self._lattices(chunk_ids, entries, 1)
        )

    def _exits(
        self, chunk_ids: np.ndarray, entries: ArrayLike, log_probs: np.ndarray
    ) -> Iterator[np.ndarray]:
        for _, lattice in self._lattices(chunk_ids, entries, log_probs.shape[1]):
            yield lattice.exit_likelihoods(log_probs, self._trie.longest)

    def _lattices(
        self, chunk_ids: np.ndarray, entries: ArrayLike, num_columns: int
    ) -> Iterator[tuple[slice, Lattice]]:
        spans = self._first[chunk_ids] + entries, self._stop[chunk_ids]
        return build_lattices(
            self._trie, self._data, *spans, num_columns, self._overhang[chunk_ids]
        )

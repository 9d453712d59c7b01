"""Hierarchical maximum-entropy model that predicts a word given its symbol.

Each symbol's words are recursively split into halves of equal mass until every leaf is one word.
The number of classes grows with the vocabulary, while a word's path length is roughly its
information content in bits.
See Morin and Bengio, "Hierarchical Probabilistic Neural Network Language Model" (2005).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
)
from landfall.llm.maxent import (
    BATCH_TOKENS,
    SCORING_TOKENS,
    FEATURE_TEMPLATES,
    history_hashes,
)

# A weight's step size is _LEARNING_RATE / (_LEARNING_RATE_DAMPING + its accumulated curvature).
_LEARNING_RATE = 1.0
_LEARNING_RATE_DAMPING = 8.0


@dataclass(frozen=True)
class WordTree:
    """Implicit binary tree over word IDs, which are ordered by symbol and then descending count.

    A word's mass is its add-one smoothed count. Symbol ``s`` has the IDs
    ``bounds[s]:bounds[s + 1]``; the last is reserved for out-of-vocabulary words. Counts are
    run-length encoded: only ``run_starts`` and the cumulative ``mass_before`` each run are stored.
    """

    bounds: np.ndarray
    run_starts: np.ndarray
    mass_before: np.ndarray

    @classmethod
    def of(
        cls,
        num_symbols: int,
        symbol: np.ndarray,
        count: np.ndarray,
        run_lengths: np.ndarray,
    ) -> Self:
        """Build a tree where ``run_lengths[i]`` words of ``symbol[i]`` each occur ``count[i]`` times."""
        oov_runs = (
            np.arange(num_symbols),
            np.zeros(num_symbols, np.int64),
            np.ones(num_symbols, np.int64),
        )
        runs = np.hstack(((symbol, count, run_lengths), oov_runs))
        symbol, count, run_lengths = runs[:, np.lexsort((-runs[1], runs[0]))]
        starts = lengths_to_offsets(run_lengths)
        bounds = starts[np.searchsorted(symbol, np.arange(num_symbols + 1))]
        return cls(bounds, starts, lengths_to_offsets(run_lengths * (count + 1)))

    def symbols(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the symbol of each word."""
        return np.searchsorted(self.bounds, word_ids, "right") - 1

    def counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's count in the training data."""
        run_counts = np.diff(self.mass_before) // np.diff(self.run_starts) - 1
        return run_counts[np.searchsorted(self.run_starts, word_ids, "right") - 1]

    def mass_below(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the cumulative mass of all words with lower IDs."""
        return np.interp(word_ids, self.run_starts, self.mass_before)

    def paths(self, word_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return root-to-leaf paths for sorted ``word_ids`` as (offsets, branches, nodes, priors).

        Branch ``2 * n`` is the lower half of node ``n`` and ``2 * n + 1`` the upper. A node is
        identified by the first word ID of its upper half, and its prior is that half's log odds.
        """
        # Each class covers a range of word IDs, of cumulative mass, and of indices in ``word_ids``.
        edges = (
            self.bounds,
            self.mass_below(self.bounds),
            np.searchsorted(word_ids, self.bounds),
        )
        (start, stop), (low, high), (first, end) = (
            (edge[:-1], edge[1:]) for edge in edges
        )
        nodes = [np.zeros(0, np.int64)]
        priors = [np.zeros(0, np.float32)]
        levels = []
        depth_deltas = np.zeros(len(word_ids) + 1, np.int64)
        while len(active := np.flatnonzero((stop - start > 1) & (first < end))):
            spans = start, stop, low, high, first, end
            start, stop, low, high, first, end = (
                values.take(active) for values in spans
            )
            node = np.rint(
                np.interp((low + high) / 2, self.mass_before, self.run_starts)
            )
            node = node.astype(np.int64).clip(start + 1, stop - 1)
            middle = self.mass_below(node)
            split = np.searchsorted(word_ids, node)
            nodes.append(node)
            priors.append(np.log((high - middle) / (middle - low)).astype(np.float32))
            np.add.at(depth_deltas, first, 1)
            np.add.at(depth_deltas, end, -1)
            start, stop = _split_spans(start, node, stop)
            low, high = _split_spans(low, middle, high)
            first, end = _split_spans(first, split, end)
            levels.append((first[::2].copy(), end - first))
        offsets = lengths_to_offsets(np.cumsum(depth_deltas[:-1]))
        num_branches = 0
        branches = np.empty(offsets[-1], np.min_scalar_type(2 * offsets[-1]))
        for depth, (first, sizes) in enumerate(levels):
            path_starts = offsets.take(concat_ranges(first, sizes[::2] + sizes[1::2]))
            branch_ids = np.arange(
                num_branches, num_branches + len(sizes), dtype=branches.dtype
            )
            branches[depth:][path_starts] = branch_ids.repeat(sizes)
            num_branches += len(sizes)
        return offsets, branches, np.concatenate(nodes), np.concatenate(priors)


def _split_spans(
    start: np.ndarray, split: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the two halves of each span, in order."""
    return (
        np.column_stack((start, split)).ravel(),
        np.column_stack((split, stop)).ravel(),
    )


class DistinctWords(NamedTuple):
    """Sorted distinct word IDs (``numbers``) and each input word's index into them (``places``)."""

    numbers: np.ndarray
    places: np.ndarray


def distinct_words(words: np.ndarray) -> DistinctWords:
    """Deduplicate words by hashing, so that only the distinct values need sorting."""
    encoded = pa.array(words, pa.int64()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    rank = np.empty(len(distinct), np.int64)
    rank[order] = np.arange(len(order))
    return DistinctWords(distinct.take(order), rank.take(encoded.indices.to_numpy()))


@dataclass(frozen=True)
class WordTreeModel:
    """Model whose ``cells`` hold a weight and accumulated curvature per hashed (history, node)."""

    tree: WordTree
    cells: np.ndarray

    @classmethod
    def untrained(cls, tree: WordTree, hash_bits: int) -> Self:
        """Create a zero-weight model, which predicts from word mass and ignores the history."""
        return cls(
            tree, np.zeros((len(FEATURE_TEMPLATES) * 2**hash_bits, 2), np.float32)
        )

    @property
    def learned(self) -> tuple[np.ndarray, ...]:
        """The arrays updated during training."""
        return (self.cells,)

    def copy(self) -> Self:
        """Return a trainable copy."""
        return type(self)(self.tree, self.cells.copy().view(np.float32))

    def for_scoring(self) -> Self:
        """Return the model without its curvatures, which are only needed for training."""
        return type(self)(self.tree, np.ascontiguousarray(self.cells[:, :1]))

    def log_probabilities(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        distinct: DistinctWords | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each word, given its symbol and preceding words.

        ``distinct`` is an optional precomputed result of :func:`distinct_words`.
        """
        result = np.zeros(len(words))
        scorer = self.for_scoring()
        tables = scorer.cells.reshape(len(FEATURE_TEMPLATES), -1)
        batches = scorer._batches(
            words, offsets, distinct or distinct_words(words), SCORING_TOKENS
        )
        for batch, depths, indices, priors, is_upper in batches:
            odds = _upper_branch_odds(priors, tables, indices)
            result[batch] = -segment_sums(
                np.log1p(np.where(is_upper, 1 / odds, odds)), lengths_to_offsets(depths)
            )
        return result

    def learn(self, words: np.ndarray, offsets: np.ndarray) -> None:
        """Run one epoch of minibatch gradient descent over the sequences, in place."""
        tables = self.cells.reshape(len(FEATURE_TEMPLATES), -1)
        batches = self._batches(words, offsets, distinct_words(words), BATCH_TOKENS)
        for _, _, indices, priors, is_upper in batches:
            indices = list(indices)
            odds = _upper_branch_odds(priors, tables, indices)
            prob = odds / (1 + odds)
            curvature = prob * (1 - prob)
            step = _LEARNING_RATE * (is_upper - prob)
            # Iterate in reverse: the most recently read cells are the most likely to be cached.
            for table, feature in zip(tables[::-1], indices[::-1]):
                np.add.at(table[1:], feature, curvature)
                total_curvature = table[1:].take(feature[::-1], mode="wrap")[::-1]
                np.add.at(
                    table, feature, step / (_LEARNING_RATE_DAMPING + total_curvature)
                )

    def _batches(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        distinct: DistinctWords,
        batch_size: int,
    ) -> Iterator[tuple]:
        """Yield each batch's token slice, path depths, and per-decision indices, priors and labels."""
        path_offsets, records = self._decisions(distinct.numbers)
        path_starts = path_offsets.take(distinct.places)
        depths = np.diff(path_offsets).take(distinct.places)
        contexts = self._to_places(history_hashes(words, offsets))
        for start in range(0, len(words), batch_size):
            batch = slice(start, start + batch_size)
            batch_offsets = lengths_to_offsets(depths[batch])
            token_indices = owners(batch_offsets)
            record_indices = (path_starts[batch] - batch_offsets[:-1]).take(
                token_indices
            )
            record_indices += np.arange(len(token_indices))
            decisions = records.take(record_indices, mode="wrap")
            branches = decisions["turn"].astype(np.int64)
            indices = _weight_indices(contexts[:, batch], token_indices, branches >> 1)
            yield batch, depths[batch], indices, decisions["prior"], (
                branches & 1
            ).astype(bool)

    def _decisions(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return path offsets and one record per decision, so each path is one contiguous read.

        A record holds the node's ``prior`` and a ``turn``: twice its weight index plus the label.
        """
        offsets, branches, nodes, priors = self.tree.paths(word_ids)
        indices = self._to_places(mix64(nodes))
        index_dtype = np.promote_types(np.uint32, np.min_scalar_type(self.cells.size))
        records = np.empty(
            (len(nodes), 2), [("turn", index_dtype), ("prior", np.float32)]
        )
        for is_upper, branch in enumerate(records.T):
            branch["turn"], branch["prior"] = 2 * indices + is_upper, priors
        return offsets, records.take(branches)

    def _to_places(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes, in place, to weight indices in one template's flattened table."""
        hashes >>= 1
        hashes &= len(self.cells) // len(FEATURE_TEMPLATES) - 1
        hashes *= self.cells.shape[1]
        return hashes.view(np.int64)


def _weight_indices(
    contexts: np.ndarray, token_indices: np.ndarray, nodes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the weight index of each decision, one array per feature template."""
    for context in contexts:
        indices = context.take(token_indices)
        indices ^= nodes
        yield indices


def _upper_branch_odds(
    priors: np.ndarray, tables: np.ndarray, indices: Iterable[np.ndarray]
) -> np.ndarray:
    """Return each decision's upper-branch odds from its prior and per-template weights."""
    logits, *other_weights = (
        table.take(idx, mode="wrap") for table, idx in zip(tables, indices)
    )
    for term in *other_weights, priors:
        logits += term
    return np.exp(logits.clip(-40, 40, out=logits), out=logits)

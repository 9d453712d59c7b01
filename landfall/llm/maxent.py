"""A maximum-entropy next-symbol model over hashed word n-grams and skip-grams.

Symbols are arranged in a square matrix of classes by members, and the softmax is factored as
``P(symbol | history) = P(class | history) * P(member | class, history)``. Each feature hashes to
one weight row per factor, so a token accesses only a few short rows.
See Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np

from landfall.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges

# Lookback distances for each feature: the bigram, the trigram, and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

BATCH_TOKENS = 2048
# Scoring is read-only, so larger batches can reuse one template's weights while they are cached.
SCORING_TOKENS = 2**16
# A weight row used n times has a step size of _LEARNING_RATE / (_LEARNING_RATE_DAMPING + n).
_LEARNING_RATE = 6.0
_LEARNING_RATE_DAMPING = 150.0
_CACHE_LINE_BYTES = 64


def history_hashes(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the ids of the preceding context tokens, for each feature template and token."""
    lengths = np.diff(offsets)

    def lag(values: np.ndarray, distance: int, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, distance)
        shifted[concat_ranges(offsets[:-1], np.minimum(lengths, distance))] = fill_value
        return shifted

    one_based_ids = (token_ids + 1).astype(np.uint64)
    unigram_hashes, (padding_hash,) = mix64(one_based_ids + GOLDEN_RATIO_64), mix64(
        np.array([GOLDEN_RATIO_64])
    )
    hashes = np.empty((len(FEATURE_TEMPLATES), len(token_ids)), np.uint64)
    for template_hashes, (first_distance, *other_distances) in zip(
        hashes, FEATURE_TEMPLATES
    ):
        template_hashes[:] = lag(unigram_hashes, first_distance, padding_hash)
        for distance in other_distances:
            template_hashes[:] = mix64(
                template_hashes + lag(one_based_ids, distance, 0)
            )
    return hashes


def _gather_rows(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a copy of the given ``rows`` of ``weights``."""
    # Prefetch the rows into the CPU cache by reading one value from each, as these loads overlap.
    weights.reshape(-1).take(rows * weights.shape[1], mode="wrap")
    return weights.take(rows, 0)


def _last_occurrence_indices(rows: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Return the index of each row's last occurrence. ``scratch`` needs a slot per possible row.

    Training updates a gathered copy of a minibatch's rows, because accessing the full table is
    slow. A row's updates accumulate in its last occurrence, which overwrites the others when the
    copy is written back.
    """
    scratch[rows] = np.arange(len(rows), dtype=scratch.dtype)
    return scratch.take(rows).astype(np.intp)


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that a row of that size does not straddle two lines."""
    buffer = np.empty(weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        weights.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = weights
    return aligned


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    """Convert logits to unnormalised probabilities in place, and return the row sums."""
    return np.einsum("ij->i", np.exp(logits.clip(-40, 40, out=logits), out=logits))


@dataclass(frozen=True)
class MaxEntModel:
    """Fixed log priors, the feature weights added to them, and per-row usage counts (``used``).

    Row 0 of ``log_priors`` is for the classes, and row ``1 + c`` for the members of class ``c``.
    """

    log_priors: np.ndarray
    weights: np.ndarray
    used: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> Self:
        """Create a model with zero weights and priors from the square matrix ``masses``."""
        if len(masses) % 2:
            raise ValueError("the number of classes must be even")
        factor_masses = np.vstack((masses.sum(axis=1), masses))
        log_priors = np.log(
            factor_masses / factor_masses.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        weights = np.zeros(
            (2 * len(FEATURE_TEMPLATES) * 2**hash_bits, len(masses)), np.float32
        )
        return cls(log_priors, weights, np.zeros(len(weights), np.float32))

    @property
    def learned(self) -> tuple[np.ndarray, ...]:
        """The arrays updated during training."""
        return self.weights, self.used

    def copy(self) -> Self:
        """Return a trainable copy."""
        # An unpickled array has its own dtype object, which puts ``add.at`` on its slow path.
        usage_counts = self.used.copy().view(np.float32)
        return type(self)(self.log_priors, _aligned_copy(self.weights), usage_counts)

    def log_probabilities(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        token_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each symbol, given the preceding ``token_ids``.

        If ``token_ids`` is omitted, the symbols themselves are used as context.
        """
        log_probs = np.zeros(len(symbols))
        batches = self._batches(symbols, offsets, token_ids, SCORING_TOKENS)
        for batch, features, prior, target in batches:
            logits = self.log_priors.take(prior, 0)
            chunks = [
                slice(start, start + BATCH_TOKENS)
                for start in range(0, len(logits), BATCH_TOKENS)
            ]
            for (weights, _, rows), chunk in product(features, chunks):
                logits[chunk] += weights.take(rows[chunk], 0)
            row_sums = np.concatenate(
                [_exponentiate(logits[chunk]) for chunk in chunks]
            )
            log_probs[batch] += np.log(logits.take(target) / row_sums)
        return log_probs

    def learn(
        self, symbols: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Run one epoch of minibatch gradient descent over the sequences, updating in place."""
        row_dtype = np.dtype((np.void, self.weights[0].nbytes))
        scratch = np.empty(
            len(self.used) // (2 * len(FEATURE_TEMPLATES)),
            np.min_scalar_type(BATCH_TOKENS),
        )
        positions = np.arange(BATCH_TOKENS)
        # Scatter-add is expensive, so view the weights as complex numbers to update two at once.
        pair_indices = np.arange(BATCH_TOKENS * self.weights.shape[1] // 2).reshape(
            BATCH_TOKENS, -1
        )
        for _, features, prior, target in self._batches(
            symbols, offsets, token_ids, BATCH_TOKENS
        ):
            gradient = self.log_priors.take(prior, 0)
            gathered = []
            for weights, _, rows in features:
                gathered.append(_gather_rows(weights, rows))
                gradient += gathered[-1]
            gradient /= _exponentiate(gradient)[:, None]
            gradient.reshape(-1)[target] -= 1
            for (weights, usage_counts, rows), batch_weights in zip(features, gathered):
                last_indices = _last_occurrence_indices(rows, scratch)
                batch_counts = usage_counts.take(rows)
                np.add.at(batch_counts, last_indices, np.float32(1))
                usage_counts[rows] = batch_counts
                step = (
                    gradient
                    * (
                        -_LEARNING_RATE
                        / (_LEARNING_RATE_DAMPING + batch_counts.take(last_indices))
                    )[:, None]
                )
                (duplicate_indices,) = (
                    last_indices != positions[: len(last_indices)]
                ).nonzero()
                np.add.at(
                    batch_weights.view(np.complex64).ravel(),
                    pair_indices.take(last_indices.take(duplicate_indices), 0).ravel(),
                    step.take(duplicate_indices, 0).view(np.complex64).ravel(),
                )
                batch_weights += step
                weights.view(row_dtype).put(rows, batch_weights.view(row_dtype))

    def _batches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        token_ids: np.ndarray | None,
        batch_size: int,
    ) -> Iterator[tuple]:
        """Yield the token slice, features, prior rows and flat target indices per batch and factor.

        A feature is a tuple of one template's weights, usage counts and row index for each token.
        """
        n_classes = self.weights.shape[1]
        n_buckets = len(self.weights) // (2 * len(FEATURE_TEMPLATES))
        context_hashes = history_hashes(
            symbols if token_ids is None else token_ids, offsets
        )
        context_hashes *= GOLDEN_RATIO_64

        class_ids = symbols // n_classes
        factors = (np.zeros_like(class_ids), class_ids), (
            1 + class_ids,
            symbols - n_classes * class_ids,
        )
        tables = self.weights.reshape(2, -1, n_buckets, n_classes), self.used.reshape(
            2, -1, n_buckets
        )
        for start in range(0, len(symbols), batch_size):
            batch = slice(start, start + batch_size)
            for (prior, target), weights, usage_counts in zip(factors, *tables):
                keys = (
                    context_hashes[:, batch]
                    + prior[batch].astype(np.uint64) * GOLDEN_RATIO_64
                )
                keys >>= 65 - n_buckets.bit_length()
                target_indices = (
                    np.arange(0, n_classes * keys.shape[1], n_classes) + target[batch]
                )
                yield batch, list(
                    zip(weights, usage_counts, keys.view(np.int64))
                ), prior[batch], target_indices

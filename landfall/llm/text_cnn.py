"""A NumPy CNN text classifier with hashed embeddings, max pooling and a single output logit.

See Kim, "Convolutional Neural Networks for Sentence Classification" (EMNLP 2014). Each word vector
is the sum of the hashed embeddings of the word and its stems, so inflected forms share learned
weights.

Each filter is max-pooled over each quarter of the text, and the four maxima are sorted. The largest
is the usual global maximum. The others distinguish recurring patterns from isolated matches.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import (
    hash_bucket,
    ngram_hashes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    owners,
    slice_by_budget,
    concat_ranges,
)
from landfall.llm.words import ASCII_NON_ALPHANUMERIC, Words

BUCKETS = 2**19
DIMENSIONS = 8
STEM_BYTES = (5, 6, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
SECTIONS = 4

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TEXT_PADDING = max(_MAX_FILTER_WIDTH - 1, SECTIONS)
_BATCH_TEXTS = 32
_CHUNK_WORDS = 2**15
_DENSE_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.02

# Positive rate among texts containing a strong indicator, and among occurrences of a weak one.
_STRONG_INDICATOR_PURITY = 0.97
_WEAK_INDICATOR_PURITY = 0.8
# Prior probability that a bucket is a strong indicator, and likewise a weak one.
_INDICATOR_PRIOR = 1e-4


@dataclass(frozen=True)
class HashedTexts:
    """Hash buckets for each word and its stems, with the word offsets of each text."""

    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Lowercase the texts, split on ASCII whitespace and punctuation, and hash the words."""
        words = Words.split(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
        starts, lengths = words.starts[:-1], words.lengths
        feature_lengths = [lengths, *(np.minimum(lengths, size) for size in STEM_BYTES)]
        buckets = np.empty((len(words), len(feature_lengths)), np.int32)
        for feature_idx, span_lengths in enumerate(feature_lengths):
            buckets[:, feature_idx] = hash_bucket(
                hash_spans(words.data, starts, span_lengths) + feature_idx, BUCKETS
            )
        return cls(buckets, words.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: np.ndarray | slice) -> Self:
        starts = self.offsets[:-1][index]
        counts = np.diff(self.offsets)[index]
        return type(self)(
            self.buckets.take(concat_ranges(starts, counts), 0),
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class TextCnn:
    """A CNN binary text classifier and its weights.

    ``kernels`` has shape (taps, filters, dimensions), with narrower filters zero-padded. ``output``
    has shape (sections, filters), with rows ordered by the rank of the pooled activation.
    """

    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: HashedTexts, labels: np.ndarray, epochs: int = 3, seed: int = 0
    ) -> Self:
        """Minimise log loss using AdaGrad for the dense weights and sparse SGD for embeddings."""
        rng = np.random.default_rng(seed)
        network = cls._initial(*_estimate_indicator_probs(texts, labels), rng)
        dense_params = (
            network.kernels,
            network.kernel_biases,
            network.output,
            network.output_bias,
        )
        accumulators = [np.full_like(weights, 0.1) for weights in dense_params]
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(texts), _BATCH_TEXTS):
                batch = order[start : start + _BATCH_TEXTS]
                dense_grads, buckets, word_grads = network.gradients(
                    texts[batch], labels[batch]
                )
                for weights, accumulator, grad in zip(
                    dense_params, accumulators, dense_grads
                ):
                    accumulator += grad**2
                    weights -= _DENSE_LEARNING_RATE * grad / np.sqrt(accumulator)
                step = (
                    -_EMBEDDING_LEARNING_RATE / buckets.shape[1] * word_grads[:, None]
                )
                np.add.at(network.embeddings, buckets, step)
        return network

    def logits(self, texts: HashedTexts) -> np.ndarray:
        """Return the log odds of the positive class for each text."""
        logits = np.zeros(len(texts))
        for chunk in slice_by_budget(
            np.diff(texts.offsets) + _TEXT_PADDING, _CHUNK_WORDS
        ):
            inputs, _, bounds = self._embed(texts[chunk])
            maxima = np.maximum.reduceat(self._convolve(inputs), bounds[:-1], axis=1).T
            sorted_maxima = -np.sort(-_reshape_by_section(maxima), axis=1)
            logits[chunk] = np.tensordot(
                np.maximum(sorted_maxima + self.kernel_biases, 0), self.output
            )
        return logits + self.output_bias

    def gradients(self, texts: HashedTexts, labels: np.ndarray) -> tuple:
        """Compute the gradients of the summed loss.

        Returns the dense weight gradients, then the buckets and vector gradients of the words
        selected by max pooling.
        """
        inputs, row_to_word, bounds = self._embed(texts)
        activations = self._convolve(inputs)
        filter_idx = np.arange(len(activations))
        max_idx = np.array(
            [
                start + activations[:, start:stop].argmax(1)
                for start, stop in pairwise(bounds)
            ]
        )
        max_idx = _reshape_by_section(max_idx)
        max_idx = np.take_along_axis(
            max_idx, np.argsort(-activations[filter_idx, max_idx], 1), 1
        )
        pooled = np.maximum(activations[filter_idx, max_idx] + self.kernel_biases, 0)
        logits = np.tensordot(pooled, self.output) + self.output_bias
        logit_grads = (sigmoid(logits) - labels).astype(np.float32)
        pool_grads = (logit_grads[:, None, None] * self.output * (pooled > 0)).reshape(
            -1, len(filter_idx)
        )

        tap_idx = (
            max_idx.reshape(-1, 1, len(filter_idx))
            + np.arange(_MAX_FILTER_WIDTH)[:, None]
        )
        kernel_grads = (
            np.einsum("tf,twfd->wfd", pool_grads, inputs[tap_idx]) * _tap_mask()
        )
        input_grads = pool_grads[:, None, :, None] * self.kernels
        output_grads = np.tensordot(logit_grads, pooled, 1)
        dense_grads = (
            kernel_grads,
            pool_grads.sum(axis=0),
            output_grads,
            logit_grads.sum(keepdims=True),
        )
        word_idx = row_to_word[tap_idx]
        return (
            dense_grads,
            texts.buckets[word_idx[word_idx >= 0]],
            input_grads[word_idx >= 0],
        )

    def _embed(self, texts: HashedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word vectors zero-padded between texts, per-row word indices and section bounds."""
        counts = np.diff(texts.offsets)
        bounds = lengths_to_offsets(
            (
                (counts[:, None] + _TEXT_PADDING + np.arange(SECTIONS)) // SECTIONS
            ).ravel()
        )
        row_to_word = np.full(bounds[-1] + _MAX_FILTER_WIDTH - 1, -1)
        row_to_word[concat_ranges(bounds[:-1:SECTIONS] + _TEXT_PADDING, counts)] = (
            np.arange(len(texts.buckets))
        )
        vectors = np.zeros((len(texts.buckets) + 1, DIMENSIONS), np.float32)
        for buckets in texts.buckets.T:
            vectors[:-1] += self.embeddings.take(buckets, 0)
        return vectors.take(row_to_word, 0), row_to_word, bounds

    def _convolve(self, inputs: np.ndarray) -> np.ndarray:
        """Return the activation of each filter at each position."""
        num_positions = len(inputs) - _MAX_FILTER_WIDTH + 1
        return sum(
            kernel @ inputs[tap : tap + num_positions].T
            for tap, kernel in enumerate(self.kernels)
        )

    @classmethod
    def _initial(
        cls, strong_probs: np.ndarray, weak_probs: np.ndarray, rng: np.random.Generator
    ) -> Self:
        """Initialise random filters, presetting two to detect strong and recurring weak indicators.

        Max pooling backpropagates to only a few positions per filter, so with purely random weights
        the network would need far more texts to find a few predictive words among thousands.
        """
        embeddings = np.zeros((BUCKETS, DIMENSIONS))
        embeddings[:, 0], embeddings[:, 1] = strong_probs, weak_probs
        num_filters = FILTERS_PER_WIDTH * len(FILTER_WIDTHS)
        kernels = (
            rng.normal(0, 0.3, (_MAX_FILTER_WIDTH, num_filters, DIMENSIONS))
            * _tap_mask()
        )
        output = rng.normal(0, 0.1, (SECTIONS, num_filters))
        kernels[0, :2, :2] = 1.5 * np.eye(2)
        output[0, 0], output[1:, 1] = 3, 1.5
        weights = (
            embeddings,
            kernels,
            np.full(num_filters, 0.01),
            output,
            np.array([-3]),
        )
        return cls(*(array.astype(np.float32) for array in weights))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _reshape_by_section(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, SECTIONS, values.shape[-1])


def _tap_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (np.arange(_MAX_FILTER_WIDTH)[:, None] < widths)[:, :, None]


def _estimate_indicator_probs(
    texts: HashedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each bucket's probabilities of being a strong and a weak indicator of label 1.

    A single strong indicator is enough to classify a text. Weak indicators also appear in negative
    texts, so their occurrences are counted using sublinear term frequency. Each word counts once per
    distinct context, so duplicate and near-duplicate texts add little evidence.
    """
    text_idx = owners(texts.offsets)
    word_hashes = mix64(texts.buckets[:, 0])
    context_hashes = ngram_hashes(np.pad(word_hashes, 1), 3) + labels[text_idx].astype(
        np.uint64
    )
    unique_idx = np.unique(context_hashes, return_index=True)[1]
    doc_freqs, term_freqs = np.zeros((2, 2, BUCKETS))
    for buckets in texts.buckets[unique_idx].T:
        pairs, counts = np.unique(
            text_idx[unique_idx] * BUCKETS + buckets, return_counts=True
        )
        pair_text_idx, pair_buckets = np.divmod(pairs, BUCKETS)
        np.add.at(doc_freqs, (labels[pair_text_idx], pair_buckets), 1)
        np.add.at(term_freqs, (labels[pair_text_idx], pair_buckets), 1 + np.log(counts))
    return _posterior(doc_freqs, _STRONG_INDICATOR_PURITY), _posterior(
        term_freqs, _WEAK_INDICATOR_PURITY
    )


def _posterior(counts: np.ndarray, purity: float) -> np.ndarray:
    """Return each bucket's posterior that its label counts follow ``purity``, not the base rate."""
    base_rate = min((counts[1].sum() + 1) / (counts.sum() + 2), purity)
    log_likelihood_ratio = counts[1] * np.log(purity / base_rate) + counts[0] * np.log(
        (1 - purity) / (1 - base_rate)
    )
    return sigmoid(np.log(_INDICATOR_PRIOR) + log_likelihood_ratio).round(3)

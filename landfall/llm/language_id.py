"""Language identification using unigram models marginalised over segmentations.

Each language has its own distribution over the pieces of one fixed public vocabulary. The
likelihood of a text is the sum over all its segmentations, computed with the forward algorithm.
Pieces never span whitespace, so the sum factorises over words and each distinct word is scored only
once per batch. The probabilities are fitted by expectation-maximisation (EM) on Spark.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from landfall.llm.arrays import unpack_strings, segment_sums
from landfall.llm.lattice import PieceTrie, expected_piece_counts, word_log_likelihoods
from landfall.llm.sampling import sample_by_label
from landfall.llm.tasks import MIB, Columns, select_id_and_text, map_slices, iter_slices
from landfall.llm.vocabularies import PIECE_VOCABULARY, vocabulary_path
from landfall.llm.words import Words
from landfall.storage.scratch import ScratchTables

UNDETERMINED = "und"

# Interpolation weight of the distribution pooled across all languages. It stops text that fits no
# language, such as a name or a line of code, from favouring any of them.
_POOLED_SHARE = 0.01
_SLICE_BYTES = 8 * MIB


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model of log probabilities per piece and language, whose size is independent of the corpus."""

    trie: PieceTrie
    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each full text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = _split_lowercase_words(texts)
        distinct, word_ids = words.distinct()
        word_scores = word_log_likelihoods(
            self.trie, *_prepend_spaces(distinct), self.log_probs
        )
        log_joint = np.column_stack(
            [segment_sums(column[word_ids], words.offsets) for column in word_scores.T]
        )
        log_joint += self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = _has_letter(texts)
        best_idx = np.where(has_letter, log_joint.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            posterior * has_letter,
        )


def load_pieces(path: str | None = None) -> PieceTrie:
    """Load the SentencePiece pieces that can occur in a lowercase word with a leading space."""
    model = sentencepiece.SentencePieceProcessor(
        path or vocabulary_path(PIECE_VOCABULARY)
    )
    pieces = (
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    )
    return PieceTrie.of(
        piece.encode()
        for piece in pieces
        if piece == piece.lower() and " " not in piece[1:]
    )


def fit_language_identifier(
    labelled_df: DataFrame,
    pieces: PieceTrie | None = None,
    sample_bytes: int = 8 * MIB,
    iterations: int = 3,
) -> LanguageIdentifier:
    """Fit a language identifier on the rows that have both ``text`` and ``lang``.

    Each language is fitted on a hash-based sample of about ``sample_bytes`` of whole texts, or on
    all its texts if it has less. Sampled texts are deduplicated, and words of any length are used.
    Priors are computed from all rows. Without training data, the model has no languages.
    """
    trie = pieces or load_pieces()
    sample_df, strata = sample_by_label(labelled_df, "lang", sample_bytes)
    if not strata:
        return LanguageIdentifier(
            trie, [], np.zeros((len(trie.pieces), 0)), np.zeros(0)
        )
    languages, doc_counts, _ = map(list, zip(*strata))
    uniform = _estimate_log_probs(np.zeros((len(trie.pieces), len(languages))))
    model = LanguageIdentifier(
        trie, languages, uniform, np.log(doc_counts) - np.log(sum(doc_counts))
    )
    with ScratchTables() as tables:
        partial_counts = map_slices(
            sample_df, _count_words, "lang string, word binary, n long"
        )
        word_counts = tables.write(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            model = replace(
                model,
                log_probs=_estimate_log_probs(
                    _estimate_piece_counts(word_counts, model)
                ),
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and its probability ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. ``doc_id`` is passed through, so it may be
    null or duplicated.
    """

    def predict_batch(rows: pa.RecordBatch) -> Iterator[Columns]:
        language, score = model.predict(rows["text"])
        yield {"doc_id": rows["doc_id"], "lang_pred": language, "score": score}

    schema = "doc_id long, lang_pred string, score double"
    return map_slices(
        select_id_and_text(docs), predict_batch, schema, size=_SLICE_BYTES
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: any) with at least ``min_score``.

    Texts without letters are always dropped. A model with no languages cannot classify the
    remaining texts, so it keeps them all. Does not shuffle.
    """
    allowed = pa.array(
        model.languages if languages is None else list(languages), pa.string()
    )

    def passes_filter(texts: pa.Array) -> np.ndarray:
        if not model.languages:
            return _has_letter(texts)
        language, score = model.predict(texts)
        return (
            np.asarray(pc.is_in(language, allowed)) & (score > 0) & (score >= min_score)
        )

    @arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        batches = iter_slices(pa.record_batch({"text": texts}), "text", _SLICE_BYTES)
        return pa.array(
            np.concatenate([passes_filter(batch["text"]) for batch in batches])
        )

    return docs.filter(is_identified(col("text").cast("string")))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts))


def _prepend_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a space to each word and return the resulting bytes and offsets."""
    data, offsets = unpack_strings(words)
    return np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))


def _group_by_language(rows: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in rows["lang"].unique().to_pylist():
        yield language, rows.filter(pc.equal(rows["lang"], language))


def _count_words(rows: pa.RecordBatch) -> Iterator[Columns]:
    for language, group in _group_by_language(rows):
        words, word_ids = _split_lowercase_words(group["text"]).distinct()
        yield {
            "lang": pa.repeat(language, len(words)),
            "word": words,
            "n": np.bincount(word_ids),
        }


def _estimate_piece_counts(
    word_counts: DataFrame, model: LanguageIdentifier
) -> np.ndarray:
    """Compute the expected count of each piece per language under ``model`` (E-step)."""
    schema = "piece int, language int, n double"
    expected = (
        map_slices(
            word_counts, partial(_estimate_batch_piece_counts, model), schema, "word"
        )
        .groupBy("piece", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros_like(model.log_probs)
    counts[expected["piece"].to_numpy(), expected["language"].to_numpy()] = expected[
        "n"
    ].to_numpy()
    return counts


def _estimate_batch_piece_counts(
    model: LanguageIdentifier, rows: pa.RecordBatch
) -> Iterator[Columns]:
    for language, group in _group_by_language(rows):
        lang_idx = model.languages.index(language)
        weights = group["n"].to_numpy()
        log_probs = np.ascontiguousarray(model.log_probs[:, lang_idx])
        counts = expected_piece_counts(
            model.trie, *_prepend_spaces(group["word"]), log_probs, weights
        )
        piece_ids = np.flatnonzero(counts)
        yield {
            "piece": piece_ids,
            "language": np.full(len(piece_ids), lang_idx),
            "n": counts[piece_ids],
        }


def _estimate_log_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate log probabilities from counts (M-step), smoothed so that no probability is zero."""
    pooled = counts.sum(axis=1, keepdims=True) + 1
    pooled /= pooled.sum()
    language_probs = (counts + pooled) / (counts.sum(axis=0) + 1)
    return np.log((1 - _POOLED_SHARE) * language_probs + _POOLED_SHARE * pooled)

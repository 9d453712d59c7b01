"""Test language identification: lattice results against brute force, and held-out accuracy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.arrays import unpack_strings
from landfall.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from landfall.llm.lattice import (
    Lattice,
    PieceTrie,
    expected_piece_counts,
    word_log_likelihoods,
)
from tests.llm.corpora import SYLLABLES, collect_sorted_by_id, documents, generate_text

TRIE = PieceTrie.of([b"ab", b"ba", b"aba", b"abab", b"bbb", "é".encode()])
WORDS = [b"ababab", b"a", b"bbbbab", "éa".encode(), b"abababa", b"ba"]
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2).T)


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 80, language), language)
        for language in SYLLABLES
        for n in range(10)
    ]
    rows += [(None, "en"), ("", "de"), (generate_text(0, 80), None), rows[0]]
    return fit_language_identifier(documents(spark, rows, "text string, lang string"))


def test_forward_algorithm_sums_all_segmentations():
    actual = Lattice(TRIE, *unpack_strings(pa.array(WORDS))).log_likelihoods(LOG_PROBS)
    for word, log_likelihoods in zip(WORDS, actual):
        expected = sum(
            np.exp(LOG_PROBS[piece_ids].sum(axis=0))
            for piece_ids in enumerate_segmentations(word)
        )
        assert log_likelihoods == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    log_probs = LOG_PROBS[:, 0].copy()
    weights = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(log_probs))
    for word, weight in zip(WORDS, weights):
        segmentations = list(enumerate_segmentations(word))
        probs = np.exp([log_probs[piece_ids].sum() for piece_ids in segmentations])
        for piece_ids, prob in zip(segmentations, probs):
            np.add.at(expected, piece_ids, weight * prob / probs.sum())
    lattice = Lattice(TRIE, *unpack_strings(pa.array(WORDS)))
    assert lattice.expected_counts(log_probs, weights) == pytest.approx(expected)


def test_long_word_does_not_underflow():
    actual = Lattice(TRIE, *unpack_strings(pa.array([b"z" * 5000]))).log_likelihoods(
        LOG_PROBS
    )
    assert actual[0] == pytest.approx(5000 * LOG_PROBS[TRIE.pieces.index(b"z")])


@pytest.mark.parametrize("leg", [1, 5, 16, 256])
def test_chunked_log_likelihoods_match_full_lattice(leg):
    rng = random.Random(leg)
    words = [
        bytes(rng.choices(b"aabbbz", k=length)) for length in [*range(1, 40), 257, 1000]
    ]
    spans = unpack_strings(
        pa.array([*words, b"ab" * 300, b"b" * 513, "é".encode() * 200, *WORDS])
    )
    expected = Lattice(TRIE, *spans).log_likelihoods(LOG_PROBS)
    assert word_log_likelihoods(TRIE, *spans, LOG_PROBS, leg) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("leg", [1, 5, 16, 256])
def test_chunked_piece_counts_match_full_lattice(leg):
    rng = random.Random(leg)
    words = [
        bytes(rng.choices(b"aabbbz", k=length)) for length in [*range(1, 40), 257, 1100]
    ]
    words += [b"ab" * 300, b"b" * 513, "é".encode() * 200, *WORDS]
    spans = unpack_strings(pa.array(words))
    weights = np.arange(1, len(words) + 1)
    expected = Lattice(TRIE, *spans).expected_counts(LOG_PROBS[:, 0], weights)
    actual = expected_piece_counts(TRIE, *spans, LOG_PROBS[:, 0], weights, leg)
    assert actual == pytest.approx(expected, rel=1e-9)


def test_languages_without_spaces_are_learned_from_long_paragraphs(spark):
    # Each synthetic paragraph repeats a single phrase with no spaces.
    rows = [("今天天气很好" * 200, "zh"), ("วันนี้อากาศดี" * 200, "th")]
    model = fit_language_identifier(documents(spark, rows, "text string, lang string"))
    language, score = model.predict(pa.array(["天气很好", "อากาศดี"]))
    assert language.to_pylist() == ["zh", "th"]
    assert score.min() > 0.9


def test_unseen_texts_are_identified(spark, model):
    languages = [language for language in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(100 + n, 6, language) for n, language in enumerate(languages)
    ]
    # Prediction uses the whole text, not just its prefix, and is case-insensitive.
    texts += [
        f"{generate_text(1, 5000)} {generate_text(1, 30_000, 'de')}",
        generate_text(1, 9, "ru").upper(),
    ]
    predictions = collect_sorted_by_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert [row["lang_pred"] for row in predictions] == [*languages, "de", "ru"]
    assert all(0.9 < row["score"] <= 1 for row in predictions)
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, [(None, None), (1, ""), (1, ""), (2, "12 ... \U0001f600")])
    assert {
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    } == {("und", 0.0)}
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_ties_are_broken_alphabetically(spark):
    train_df = documents(
        spark, [("same", "b"), ("same", "a")], "text string, lang string"
    )
    language, score = fit_language_identifier(train_df, TRIE, iterations=1).predict(
        pa.array(["x"])
    )
    assert language.to_pylist() == ["a"]
    assert math.isclose(score[0], 0.5)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 20)),
            (2, generate_text(2, 20, "ru")),
            (3, None),
            (4, "404"),
        ],
    )
    assert (
        collect_sorted_by_id(filter_by_language(docs, model))
        == collect_sorted_by_id(docs)[:2]
    )
    assert (
        collect_sorted_by_id(filter_by_language(docs, model, languages=["ru"]))
        == collect_sorted_by_id(docs)[1:2]
    )


def test_model_without_labels_predicts_und_and_keeps_texts_with_letters(spark):
    rows = [(1, "word", None), (2, "1", None)]
    docs = documents(spark, rows, "doc_id long, text string, lang string")
    model = fit_language_identifier(docs, TRIE)
    assert [
        row["lang_pred"]
        for row in collect_sorted_by_id(identify_languages(docs, model))
    ] == ["und", "und"]
    assert (
        collect_sorted_by_id(filter_by_language(docs, model))
        == collect_sorted_by_id(docs)[:1]
    )

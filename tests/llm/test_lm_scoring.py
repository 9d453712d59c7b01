"""Tests for the language model: exact base scores, normalization, and gains on unseen texts."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from landfall.llm import lm_scoring
from landfall.llm.arrays import GOLDEN_RATIO_64
from landfall.llm.lm_scoring import _train_shards, score_texts, train_language_model
from landfall.llm.maxent import BATCH_TOKENS, MaxEntModel, history_hashes
from landfall.llm.word_tree import WordTreeModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import measure_shuffle_bytes

SMALL_MODEL_PARAMS = {
    "classes": 8,
    "hash_bits": 10,
    "listed_tokens": 40,
    "steps": 2,
    "shard_tokens": 5000,
}


def patterned(seed):
    """Generate triples whose first word determines the third, which a bigram model cannot learn."""
    rng = random.Random(seed)
    suffixes = rng.choices(range(6), k=40)
    return " ".join(f"a{suffix} b{rng.randrange(6)} c{suffix}" for suffix in suffixes)


TRAINING_TEXTS = [
    *map(patterned, range(150)),
    *EDGE_CASE_TEXTS,
    generate_text(1, 300),
    generate_text(1, 300),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)), **SMALL_MODEL_PARAMS
    )


def test_base_scores_use_full_vocabulary_counts(spark, model):
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_words(text, lower=True), None]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300).upper(),
        generate_text(2, 30_000),
        patterned(0),
    ]
    rows = [
        (None, generate_text(3, 50)),
        *enumerate(texts),
        (99, generate_text(4, 50)),
        (99, generate_text(4, 50)),
    ]
    actual = collect_sorted_by_id(score_texts(documents(spark, rows), model))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for (_, text), row in zip(rows, actual, strict=True):
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        expected_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(expected_score, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_unseen_text_scores_above_baseline_and_shuffled_text(spark, model):
    words = patterned(1000).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    original, shuffled = collect_sorted_by_id(
        score_texts(documents(spark, enumerate(texts)), model)
    )
    # A bigram model cannot do better than a probability of 1/6 per word.
    assert original["score"] > len(words) * math.log10(1 / 6) > original["base_score"]
    assert (
        shuffled["score"]
        < original["base_score"]
        == pytest.approx(shuffled["base_score"])
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained = train_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)).repartition(5), **SMALL_MODEL_PARAMS
    )
    np.testing.assert_allclose(
        retrained.predictor.weights, model.predictor.weights, atol=1e-4
    )


def test_scoring_training_corpus_reuses_encoding(spark):
    docs = documents(spark, enumerate(TRAINING_TEXTS))
    actual = []
    model = train_language_model(docs, **SMALL_MODEL_PARAMS)
    assert (
        measure_shuffle_bytes(
            spark, lambda: actual.extend(score_texts(docs, model).collect())
        )
        == 0
    )
    assert sorted(actual) == sorted(score_texts(docs.select("*"), model).collect())


def test_held_out_rows_and_lookup_group_size_do_not_affect_scores(
    spark, model, monkeypatch
):
    docs = documents(
        spark,
        enumerate(
            [*TRAINING_TEXTS, generate_text(1, 300), generate_text(7, 900), None]
        ),
    )
    expected = collect_sorted_by_id(score_texts(docs, model))
    monkeypatch.setattr(lm_scoring, "_GROUP_TOKENS", 50)
    retrained = train_language_model(
        docs, **SMALL_MODEL_PARAMS, held_out=col("doc_id") >= len(TRAINING_TEXTS)
    )
    assert retrained.train_tokens == model.train_tokens
    for row, expected_row in zip(
        collect_sorted_by_id(score_texts(docs, retrained)), expected, strict=True
    ):
        assert row == pytest.approx(expected_row, rel=1e-6)


def test_minibatch_accumulates_gradients_per_weight_row():
    symbols = np.random.default_rng(0).integers(16, size=BATCH_TOKENS)
    offsets = np.array([0, len(symbols)])
    predictor = MaxEntModel.untrained(np.ones((4, 4)), 6)
    predictor.learn(symbols, offsets, symbols)
    usage_counts = np.zeros((2, 4, 64))
    gradient = np.zeros((2, 4, 64, 4))
    factors = (0 * symbols, symbols // 4), (1 + symbols // 4, symbols % 4)
    for factor, (prior, target) in enumerate(factors):
        keys = history_hashes(symbols, offsets) + prior.astype(np.uint64)
        for template, rows in enumerate(keys * GOLDEN_RATIO_64 >> 58):
            np.add.at(usage_counts[factor, template], rows, 1)
            np.add.at(gradient[factor, template], rows, 1 / 4 - np.eye(4)[target])
    assert predictor.used.tolist() == usage_counts.ravel().tolist()
    expected = -6 / (150 + usage_counts[..., None]) * gradient
    np.testing.assert_allclose(predictor.weights, expected.reshape(-1, 4), atol=1e-5)


def test_shuffle_size_does_not_grow_when_shards_exceed_cores(spark):
    num_shards = 2 * spark.sparkContext.defaultParallelism
    docs = documents(
        spark, ((seed, generate_text(seed, 99)) for seed in range(40 * num_shards))
    )

    def measure_training_shuffle(shard_tokens):
        options = SMALL_MODEL_PARAMS | {
            "listed_tokens": 2**18,
            "steps": 1,
            "shard_tokens": shard_tokens,
        }
        return measure_shuffle_bytes(
            spark, lambda: train_language_model(docs, **options)
        )

    assert measure_training_shuffle(1000) < 1.2 * measure_training_shuffle(4000)


def test_task_averages_shards_with_peak_memory_below_twice_model_size(model):
    tree = model.chooser.tree
    rng = np.random.default_rng(0)
    symbol_model = MaxEntModel.untrained(model.symbol_masses.reshape(8, 8), 15)
    word_model = WordTreeModel.untrained(tree, 18)
    texts = [rng.integers(tree.bounds[-1], size=size) for size in (100, 300, 600)]
    expected = 0
    for words in texts:
        shard_symbol_model = symbol_model.copy()
        shard_word_model = word_model.copy()
        offsets = np.array([0, len(words)])
        shard_symbol_model.learn(tree.symbols(words), offsets, words)
        shard_word_model.learn(words, offsets)
        shard_params = np.concatenate(
            (
                shard_symbol_model.weights,
                shard_symbol_model.used,
                shard_word_model.cells,
            ),
            axis=None,
        )
        expected += shard_params * (len(words) / 1000)

    rare_tokens = pa.nulls(
        3, pa.list_(pa.struct({"position": pa.int32(), "number": pa.int64()}))
    )
    batch = pa.record_batch(
        {"doc_id": [0, 1, 2], "words": [words.tobytes() for words in texts]}
    )
    batch = batch.append_column("rare", rare_tokens).append_column(
        "shard", batch["doc_id"]
    )
    tracemalloc.start()
    try:
        update = pa.Table.from_batches(
            _train_shards((symbol_model, word_model), iter([batch]))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    actual = np.frombuffer(b"".join(update["change"].to_pylist()), np.float32)
    np.testing.assert_allclose(actual, expected, rtol=1e-5, atol=1e-6)
    assert (
        set(update["tokens"].to_pylist()) == {1000}
        and peak_bytes < 1.8 * expected.nbytes
    )


def test_probabilities_sum_to_one_after_any_history(model):
    assert model.symbol_masses.sum() == model.train_tokens + model.distinct_tokens + 64
    for history in ([], [3], [5, 60, 2, 9]):
        length = len(history) + 1
        symbols = np.array([[*history, symbol] for symbol in range(64)]).ravel()
        log_probs = model.predictor.log_probabilities(symbols, length * np.arange(65))
        assert np.exp(log_probs[length - 1 :: length]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_word_ids_are_contiguous_and_word_probabilities_sum_to_one(model):
    tree = model.chooser.tree
    table = model.lexicon.table.join(model.token_counts, "token").toArrow()
    vocab_size = tree.bounds[-1]
    word_ids = table["number"].to_numpy()
    assert sorted([*word_ids, *model.lexicon.unseen]) == list(range(vocab_size))
    assert tree.counts(word_ids).tolist() == table["n"].to_pylist()
    for history in ([], [2], [4, vocab_size - 2, 0, 6]):
        length = len(history) + 1
        words = np.array([[*history, word] for word in range(vocab_size)]).ravel()
        offsets = length * np.arange(vocab_size + 1)
        log_probs = model.predictor.log_probabilities(
            tree.symbols(words), offsets, words
        )
        log_probs += model.chooser.log_probabilities(words, offsets)
        assert np.exp(log_probs[length - 1 :: length]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_distinguishes_rare_words_with_same_suffix_as_history_and_target(spark):
    common_text = " ".join(f"w{n}" for n in range(50))
    texts = [common_text] * 60 + [f"{n}opening {n}closing" for n in range(4)] * 40
    model = train_language_model(
        documents(spark, enumerate(texts)), **SMALL_MODEL_PARAMS
    )
    assert not any(token.endswith(b"ing") for token in model.lexicon.tokens.to_pylist())
    pairs = ["0opening 0closing", "1opening 0closing", "0opening 1closing"]
    seen, *swapped = collect_sorted_by_id(
        score_texts(documents(spark, enumerate(pairs)), model)
    )
    for row in swapped:
        assert row["base_score"] == pytest.approx(seen["base_score"])
        assert row["score"] < seen["score"] - 0.3


def test_untrained_predictor_returns_prior_distribution():
    masses = np.arange(1.0, 17).reshape(4, 4)
    log_probs = MaxEntModel.untrained(masses, 4).log_probabilities(
        np.arange(16), np.array([0, 16])
    )
    assert np.exp(log_probs) == pytest.approx(masses.ravel() / masses.sum(), rel=1e-5)


def test_empty_training_corpus_yields_no_known_tokens(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df, **SMALL_MODEL_PARAMS)
    (row,) = collect_sorted_by_id(score_texts(documents(spark, [(1, "a b")]), model))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(3 * math.log10(1 / 64))
    assert score_texts(empty_df, model).isEmpty()

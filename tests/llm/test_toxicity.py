"""Tests for the CNN toxicity classifier: gradients, calibration, and accuracy on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from landfall.llm.language_id import fit_language_identifier
from landfall.llm.lattice import PieceTrie
from landfall.llm.text_cnn import HashedTexts, TextCnn
from landfall.llm.toxicity import (
    calibrate_threshold,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import measure_shuffle_bytes

# Synthetic insults, one stem per synthetic language.
INSULTS = {"en": "grobnax", "de": "zwurbal", "ru": "хрымз"}
LABELLED_SCHEMA = "text string, lang string, toxic int"


def generate_examples(seeds):
    for seed in seeds:
        for language, stem in INSULTS.items():
            insult = f"{stem}{seed}!" * (seed % 4 == 0)
            text = f"{generate_text(seed, 30, language)} {insult} {generate_text(-seed - 1, 30, language)}"
            yield text, language, int(bool(insult))


@pytest.fixture(scope="module")
def identifier(spark):
    labelled_df = documents(spark, generate_examples(range(8)), LABELLED_SCHEMA)
    return fit_language_identifier(labelled_df, PieceTrie.of([]), iterations=1)


@pytest.fixture(scope="module")
def model(spark, identifier):
    rows = [
        *generate_examples(range(80)),
        (None, None, 1),
        ("unlabelled", "en", None),
        ("", "en", 0),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows + rows[:1] * 100)]
    docs = documents(
        spark,
        [*rows, rows[0], (None, "no id", "en", 1)],
        f"doc_id long, {LABELLED_SCHEMA}",
    )
    return fit_toxicity_model(docs, docs, identifier)


def test_classifies_unseen_texts(spark, model):
    rows = list(generate_examples(range(100, 140)))
    rows += [
        (f"{generate_text(1, 40_000)} GROBNAX", "en", 1),
        (generate_text(1, 40_000), "en", 0),
    ]
    texts, languages, labels = zip(*rows)
    actual = collect_sorted_by_id(
        score_toxicity(documents(spark, enumerate(texts)), model)
    )
    assert tuple(row["predicted"] for row in actual) == labels
    assert tuple(row["lang_pred"] for row in actual) == languages
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in actual)


def test_edge_case_rows_get_low_scores(spark, model):
    docs = documents(spark, [(None, None), (0, ""), *enumerate(EDGE_CASE_TEXTS)])
    scores = [row["score"] for row in collect_sorted_by_id(score_toxicity(docs, model))]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS) + 2
        and 0 < min(scores)
        and max(scores) < 0.5
    )
    assert scores[:4] == pytest.approx([scores[0]] * 4)
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark, identifier):
    empty_df = documents(spark, [], f"doc_id long, {LABELLED_SCHEMA}")
    model = fit_toxicity_model(empty_df, empty_df, identifier)
    assert (
        score_toxicity(documents(spark, [(1, "grobnax")]), model).first().predicted == 0
    )


def test_out_of_sample_labels_calibrate_language_thresholds(spark, identifier):
    ids = [row.id for row in spark.range(400).orderBy(xxhash64("id")).collect()]
    # Sampling takes the lowest hashes, so the network trains only on English and misses the Russian insult.
    rows = [row for row in generate_examples(range(160)) if row[1] == "en"]
    rows += [row for row in generate_examples(range(0, 480, 4)) if row[1] == "ru"]
    rows += [row for row in generate_examples(range(1, 480, 4)) if row[1] == "de"]
    docs = documents(
        spark,
        [(doc_id, *row) for doc_id, row in zip(ids, rows)],
        f"doc_id long, {LABELLED_SCHEMA}",
    )
    model = fit_toxicity_model(docs, docs, identifier, sample_docs=40)
    assert model.thresholds["ru"] < model.thresholds["de"]
    positive_rates_df = (
        score_toxicity(docs, model).groupBy("lang_pred").avg("predicted")
    )
    positive_rates = dict(positive_rates_df.collect())
    assert positive_rates["ru"] > 0.9 and positive_rates["de"] < 0.1


def test_label_join_does_not_shuffle_texts(spark, identifier, session_options):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Use random hex digits so that shuffle compression cannot shrink the texts.
    texts = [np.random.default_rng(seed).bytes(2000).hex(" ", 8) for seed in range(400)]
    rows = [(doc_id, text, "en", doc_id % 2) for doc_id, text in enumerate(texts)]
    docs = documents(spark, rows, f"doc_id long, {LABELLED_SCHEMA}")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: fit_toxicity_model(docs, docs, identifier, sample_docs=5)
    )
    assert 0 < shuffle_bytes < sum(map(len, texts)) / 4


def test_distinguishes_repeated_toxic_word_from_single_occurrence():
    def build_dataset(seeds):
        insult_counts = [5 if seed % 8 == 0 else int(seed % 8 == 1) for seed in seeds]
        texts = [
            " ".join(
                f"{generate_text(5 * seed + n, 20)} {INSULTS['en'] * (n < count)}"
                for n in range(5)
            )
            for seed, count in zip(seeds, insult_counts)
        ]
        return HashedTexts.of(pa.array(texts)), (np.array(insult_counts) > 1).astype(
            int
        )

    network = TextCnn.fit(*build_dataset(range(160)))
    held_out_texts, labels = build_dataset(range(200, 280))
    assert (network.logits(held_out_texts) >= 0).tolist() == labels.tolist()


def test_logits_are_independent_of_batching(model):
    texts = HashedTexts.of(
        pa.array(
            [*EDGE_CASE_TEXTS, *(text for text, _, _ in generate_examples(range(5)))]
        )
    )
    unbatched_logits = [
        model.network.logits(texts[n : n + 1])[0] for n in range(len(texts))
    ]
    assert model.network.logits(texts) == pytest.approx(unbatched_logits, abs=1e-4)


def test_calibration_picks_optimal_threshold_closest_to_prior():
    logits = np.repeat([-4.0, -1.95], 50)
    labels = np.repeat([0, 1], 50)
    assert calibrate_threshold(logits, labels, np.ones(100), prior=0) == pytest.approx(
        -2
    )
    assert calibrate_threshold(logits, labels, np.ones(100), prior=-3) == -3
    assert calibrate_threshold(logits, labels, np.zeros(100), prior=1) == 1


def test_gradients_match_finite_differences():
    texts = HashedTexts.of(
        pa.array([generate_text(seed, 9) for seed in range(4)] + [None])
    )
    labels = np.array([0, 1, 0, 1, 0])
    rng = np.random.default_rng(0)
    fitted_params = vars(TextCnn.fit(texts, labels))
    network = TextCnn(
        **{name: weights.astype(float) for name, weights in fitted_params.items()}
    )
    network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)

    dense_grads, buckets, word_grads = network.gradients(texts, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, buckets, word_grads[:, None])
    for weights, gradient in zip(
        vars(network).values(), [embedding_grads, *dense_grads]
    ):
        perturbation = rng.normal(0, 1e-4, weights.shape) * (weights != 0)
        losses = []
        for step in (perturbation, -2 * perturbation, perturbation):
            weights += step
            losses.append(
                np.logaddexp(0, network.logits(texts) * (1 - 2 * labels)).sum()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=0.02
        )

"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The :mod:`landfall.llm.text_cnn` network is trained on a size-bounded sample. Thresholds are
calibrated on out-of-sample predictions for all labelled texts. The language is also predicted from
the text, so scores depend only on the text. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from landfall.llm.arrays import unpack_lists, to_list_array
from landfall.llm.hash_filter import HashFilter
from landfall.llm.language_id import UNDETERMINED, LanguageIdentifier
from landfall.llm.sampling import sample_by_label
from landfall.llm.tasks import (
    MIB,
    Columns,
    select_id_and_text,
    map_batches,
    map_slices,
    iter_slices,
)
from landfall.llm.text_cnn import STEM_BYTES, HashedTexts, TextCnn, sigmoid
from landfall.storage.scratch import ScratchTables

_FOLDS = 3
# Shifting a threshold by one unit of log odds must remove this many classification errors.
_THRESHOLD_REGULARIZATION = 0.5
# Thresholds shift by whole logit bins, so per-bin counts give exact error counts.
_BINS_PER_UNIT = 10
_LARGEST_SHIFT_BINS = 80


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity network with a language identifier and per-language logit thresholds."""

    network: TextCnn
    identifier: LanguageIdentifier
    thresholds: dict[str, float]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identifier: LanguageIdentifier,
    sample_docs: int = 4000,
    sample_bytes: int = 8 * MIB,
) -> ToxicityModel:
    """Fit a model on documents with non-null text and a ``toxic`` value of 0 or 1 in ``labels``.

    For each label, up to ``sample_docs`` documents are sampled by hash, and about ``sample_bytes``
    of their untruncated texts are used for training. Thresholds are calibrated on all labelled
    texts. Duplicate texts count once. Languages with few labels stay close to the global threshold.
    If there are no toxic labels, every text gets a low score.
    """
    valid_labels_df = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    label_counts = dict(valid_labels_df.groupBy("toxic").count().collect())
    non_toxic_df, toxic_df = (
        valid_labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_docs)
        for label in (0, 1)
    )
    with ScratchTables() as tables:
        labelled_df = tables.write(
            select_id_and_text(docs).join(
                broadcast(non_toxic_df.union(toxic_df)), "doc_id"
            )
        )
        sample_df, _ = sample_by_label(labelled_df, "toxic", sample_bytes)
        texts, targets, languages = _collect_sample(sample_df, identifier)
        network = TextCnn.fit(texts, targets)
        holdout_counts = _count_out_of_sample(
            select_id_and_text(docs), valid_labels_df, sample_df, network, identifier
        )
    logits = np.append(_out_of_fold_logits(texts, targets), holdout_counts["logit"])
    targets = np.append(targets, holdout_counts["toxic"])
    languages = np.append(languages, holdout_counts["language"])
    counts = np.append(np.ones(len(texts)), holdout_counts["count"])
    # Texts were deduplicated, so reweight to restore the original label distribution.
    class_weights = (
        np.array([label_counts[label] for label in targets])
        / np.bincount(targets, counts)[targets]
    )
    weights = counts * class_weights / class_weights.min(initial=np.inf)

    global_threshold = calibrate_threshold(logits, targets, weights, 0.0)
    thresholds = {
        language: calibrate_threshold(
            logits, targets, weights * (languages == language), global_threshold
        )
        for language in [*identifier.languages, UNDETERMINED]
    }
    return ToxicityModel(network, identifier, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and the language ``lang_pred`` for each row.

    Scores range from 0 to 1 and are shifted so that 0.5 is the threshold in every language. Texts
    are never truncated, and null text is treated as empty. IDs are passed through, so they may be
    null or duplicated.
    """

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        languages, _ = model.identifier.predict(batch["text"])
        thresholds = [model.thresholds[language] for language in languages.to_pylist()]
        scores = sigmoid(_predict_logits(model.network, batch) - thresholds)
        yield {"doc_id": batch["doc_id"], "score": scores, "lang_pred": languages}

    schema = "doc_id long, score double, lang_pred string"
    return map_slices(
        select_id_and_text(docs), score_batch, schema, size=8 * MIB
    ).select(
        "doc_id",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "lang_pred",
    )


def calibrate_threshold(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
) -> float:
    """Return the threshold that minimises weighted errors, regularised towards ``prior``."""
    shifts = np.arange(-_LARGEST_SHIFT_BINS, _LARGEST_SHIFT_BINS + 1) / _BINS_PER_UNIT
    weighted_errors = ((logits >= prior + shifts[:, None]) != labels) @ weights
    return float(
        prior
        + shifts[np.argmin(weighted_errors + _THRESHOLD_REGULARIZATION * shifts**2)]
    )


def _predict_logits(network: TextCnn, batch: pa.RecordBatch) -> np.ndarray:
    hashed_chunks = (
        HashedTexts.of(chunk["text"]) for chunk in iter_slices(batch, "text", MIB // 4)
    )
    return np.concatenate([network.logits(chunk) for chunk in hashed_chunks])


def _out_of_fold_logits(texts: HashedTexts, labels: np.ndarray) -> np.ndarray:
    fold_ids = np.arange(len(texts)) % _FOLDS
    logits = np.zeros(len(texts))
    for holdout_mask in (fold_ids == fold for fold in range(_FOLDS)):
        network = TextCnn.fit(texts[~holdout_mask], labels[~holdout_mask])
        logits[holdout_mask] = network.logits(texts[holdout_mask])
    return logits


def _count_out_of_sample(
    texts_df: DataFrame,
    labels_df: DataFrame,
    sample_df: DataFrame,
    network: TextCnn,
    identifier: LanguageIdentifier,
) -> pa.Table:
    """Count distinct texts not in ``sample_df`` by ``language``, ``toxic`` and ``logit`` bin.

    Texts are scored map-side, so only the predictions are shuffled for the join with ``labels_df``.
    Prefiltering on the labelled IDs avoids scoring most unlabelled texts.
    """
    # Allow for two shifts: from zero to the global threshold, then to the per-language threshold.
    max_bin = 2 * _LARGEST_SHIFT_BINS
    id_hash = xxhash64(col("doc_id").cast("long")).alias("key")
    text_hash = xxhash64("text")
    labelled_id_filter = HashFilter.of(labels_df.select(id_hash), "key")

    def predict_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        candidates = batch.filter(
            labelled_id_filter.may_hold(batch["key"].to_numpy().view(np.uint64))
        )
        for chunk in iter_slices(candidates, "text", 8 * MIB):
            bins = np.floor(
                _predict_logits(network, chunk).astype(float) * _BINS_PER_UNIT
            )
            yield {
                "doc_id": chunk["doc_id"],
                "digest": chunk["digest"],
                "language": identifier.predict(chunk["text"])[0],
                "logit": (bins.clip(-max_bin - 1, max_bin) + 0.5) / _BINS_PER_UNIT,
            }

    holdout_df = texts_df.dropna().select("*", id_hash, text_hash.alias("digest"))
    holdout_df = holdout_df.join(
        broadcast(sample_df.select(text_hash.alias("digest"))), "digest", "left_anti"
    )
    predictions_df = map_batches(
        holdout_df,
        predict_batch,
        "doc_id long, digest long, language string, logit double",
    )
    labelled_predictions_df = (
        predictions_df.join(labels_df, "doc_id").drop("doc_id").distinct()
    )
    return (
        labelled_predictions_df.groupBy("language", "toxic", "logit").count().toArrow()
    )


def _collect_sample(
    sample_df: DataFrame, identifier: LanguageIdentifier
) -> tuple[HashedTexts, np.ndarray, np.ndarray]:
    """Hash the sample on the executors and collect it to the driver in a deterministic order."""
    features_per_word = 1 + len(STEM_BYTES)

    def extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = HashedTexts.of(batch["text"])
        yield {
            "draw": batch["draw"],
            "toxic": batch["toxic"],
            "language": identifier.predict(batch["text"])[0],
            "buckets": to_list_array(
                texts.buckets.ravel(), features_per_word * texts.offsets
            ),
        }

    keyed_df = sample_df.withColumn("draw", xxhash64("toxic", "text"))
    schema = "draw long, toxic int, language string, buckets array<int>"
    table = map_slices(keyed_df, extract_features, schema).toArrow().sort_by("draw")
    buckets, offsets = unpack_lists(table["buckets"].combine_chunks())
    texts = HashedTexts(
        buckets.to_numpy().reshape(-1, features_per_word), offsets // features_per_word
    )
    return texts, table["toxic"].to_numpy(), table["language"].to_numpy()

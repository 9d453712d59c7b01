"""Detect benchmark contamination in training documents by winnowing.

In both documents and benchmark items, each window of words is fingerprinted by its minimum k-gram
hash, so a shared window always yields a shared fingerprint. The two sides are joined on
fingerprints, and each match is extended word by word in both directions, which makes the result
exact. See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).

Texts are read once and never shuffled. A Bloom filter of bounded size prunes nearly all document
fingerprints before the join; the benchmark itself may be of any size.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    inline,
    monotonically_increasing_id,
    reverse,
    sort_array,
    zip_with,
)

from landfall.llm.arrays import (
    ngram_hashes,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    winnow,
)
from landfall.llm.hash_filter import HashFilter
from landfall.llm.spans import merge_spans, total_length, with_spans
from landfall.llm.tasks import MIB, Columns, select_id_and_text, map_slices
from landfall.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from landfall.operators.joins import salted_join
from landfall.storage.scratch import ScratchTables, materialize

_FINGERPRINTS_DDL = "array<struct<fingerprint: long, window: int, position: long, before: binary, after: binary>>"


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, max_percent: int = 5
) -> DataFrame:
    """Measure each document's overlap with word windows of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.

    Returns one row per input row with ``doc_id``, ``n_words``, the ``spans`` and count ``n_hit`` of
    matched words, the sorted ``item_ids`` of matching items, and ``contaminated``, which is true if
    there is a match and at least ``max_percent`` of the words are matched.

    Null texts have no words and match nothing. Rows are evaluated independently, so ids may be null
    or duplicated. Duplicate items are listed once. Items with a null id count towards matches but
    are omitted from ``item_ids``.
    """
    with ScratchTables() as tables:
        item_fingerprints = tables.write(
            _fingerprint_benchmark(benchmark, window_words)
        )
        windows = sorted(
            row.window
            for row in item_fingerprints.select("window").distinct().collect()
        )
        task = partial(
            _fingerprint_documents,
            windows,
            HashFilter.of(item_fingerprints, "fingerprint"),
        )
        schema = f"doc_id long, n_words long, marks {_FINGERPRINTS_DDL}"
        fingerprinted = map_slices(select_id_and_text(docs), task, schema, size=MIB)
        fingerprinted = materialize(
            fingerprinted.withColumn("row", monotonically_increasing_id())
        )
        matches = materialize(
            _extend_matches(
                fingerprinted.select("row", inline("marks")), item_fingerprints
            )
        )

    matched_items = matches.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    n_hit = col("n_hit")
    return (
        with_spans(
            fingerprinted, merge_spans(matches, "row").join(matched_items, "row"), "row"
        )
        .withColumn("n_hit", total_length("spans"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            "spans",
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= max_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, max_percent: int = 5
) -> DataFrame:
    """Drop contaminated documents and all rows that share their ``doc_id``, including null ids."""
    overlap = compute_benchmark_overlap(docs, benchmark, window_words, max_percent)
    contaminated_ids = materialize(
        overlap.filter("contaminated").select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _fingerprint_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_batch(rows: pa.RecordBatch) -> Iterator[Columns]:
        windows = np.minimum(_split_words(rows["text"]).counts, window_words)
        for window in np.unique(windows[windows > 0]).tolist():
            group = rows.filter(windows == window)
            yield {
                "item_id": group["item_id"],
                "marks": _build_fingerprints(_split_words(group["text"]), [window]),
            }

    items = benchmark.select("item_id", col("text").cast("string"))
    schema = (
        f"item_id {items.schema[0].dataType.simpleString()}, marks {_FINGERPRINTS_DDL}"
    )
    fingerprints = map_slices(items, fingerprint_batch, schema, size=MIB).select(
        "item_id", inline("marks")
    )
    return fingerprints.drop("position").distinct()


def _fingerprint_documents(
    windows: Sequence[int], wanted: HashFilter, rows: pa.RecordBatch
) -> Iterator[Columns]:
    words = _split_words(rows["text"])
    fingerprints = (
        _build_fingerprints(words, windows, wanted) if windows else [[]] * rows.num_rows
    )
    yield {"doc_id": rows["doc_id"], "n_words": words.counts, "marks": fingerprints}


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _build_fingerprints(
    words: Words, windows: Sequence[int], wanted: HashFilter | None = None
) -> pa.Array:
    """Return each text's fingerprints, with enough context to cover any window containing them."""
    hashes = words.hashes()
    text_indices, fingerprints = [], []
    for window in windows:
        gram_size = max(min(window, 5), 2 * window // 3)
        gram_hashes = ngram_hashes(hashes, gram_size)
        text_idx, starts, _, _ = winnow(
            gram_hashes, words.offsets, window, window - gram_size + 1
        )
        if wanted:
            is_candidate = wanted.may_hold(gram_hashes[starts])
            text_idx = text_idx[is_candidate]
            starts = starts[is_candidate]
        text_indices.append(text_idx)
        fingerprints.append(
            to_struct_array(
                fingerprint=gram_hashes[starts].view(np.int64),
                window=np.full(len(starts), window, np.int32),
                position=starts - words.offsets[text_idx],
                before=words.phrases(
                    np.maximum(starts - (window - gram_size), words.offsets[text_idx]),
                    starts,
                ),
                after=words.phrases(
                    starts, np.minimum(starts + window, words.offsets[text_idx + 1])
                ),
            )
        )
    text_idx = np.concatenate(text_indices)
    sorted_fingerprints = pa.concat_arrays(fingerprints).take(
        np.argsort(text_idx, kind="stable")
    )
    return to_list_array(
        sorted_fingerprints,
        lengths_to_offsets(np.bincount(text_idx, minlength=len(words.counts))),
    )


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Extend fingerprint matches into shared word spans, keeping those at least one window long."""

    def to_words(col_name: str) -> Column:
        return split_words(col(col_name).cast("string"))

    items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    n_before = _common_prefix_length(
        reverse(to_words("before")), reverse(to_words("item_before"))
    )
    n_after = _common_prefix_length(to_words("after"), to_words("item_after"))
    return (
        salted_join(doc_fingerprints, items, ["fingerprint", "window"], "row")
        .withColumns(
            {"start": col("position") - n_before, "stop": col("position") + n_after}
        )
        .filter(col("stop") - col("start") >= col("window"))
        .select("row", "item_id", "start", "stop")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1

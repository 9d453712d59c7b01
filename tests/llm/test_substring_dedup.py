"""Tests for partitioned suffix tree deduplication against a brute-force word n-gram index."""

import pytest

from landfall.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_overlapping_texts,
    generate_text,
    positions_to_spans,
    split_words,
)


def brute_force_dedup(rows, size):
    """Remove word n-grams that occur in an earlier document. ``rows`` must be sorted by ID."""
    first_doc_by_ngram = {}
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for pos in range(0 if doc_id is None else len(words) - size + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[pos : pos + size]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(pos, pos + size))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "spans": positions_to_spans(removed_positions),
            "kept": deduped_text,
        }


@pytest.mark.parametrize("size, vocabulary, group_size", [(13, 3, 150), (4, 30, 1000)])
def test_removes_repeated_ngrams_across_many_groups(
    spark, size, vocabulary, group_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(
            size, 80, [f"wö{n}" for n in range(vocabulary)], " \n", 2 * size
        ),
        *(f"page {n} {generate_text(1, 20)} end {n}" for n in range(150)),
        "la " * 40,
    ]
    rows = list(enumerate(texts, start=-20))
    deduped_df = remove_repeated_words(
        documents(spark, reversed(rows)), size, group_size, waves=2
    )
    assert collect_sorted_by_id(deduped_df) == list(brute_force_dedup(rows, size))


def test_removes_only_ngrams_seen_in_earlier_documents(spark):
    self_repeating_text = f"{generate_text(1, 20)} {generate_text(1, 20)}"
    passage = generate_text(2, 13)
    texts = [
        self_repeating_text,
        passage,
        generate_text(2, 12),
        passage.upper(),
        generate_text(2, 30_000),
    ]
    rows = [
        (None, passage),
        *enumerate(texts),
        (99, generate_text(3, 20)),
        (99, generate_text(3, 20)),
    ]
    actual = collect_sorted_by_id(remove_repeated_words(documents(spark, rows)))
    assert actual == list(brute_force_dedup(rows, 13))
    assert [row["doc_id"] for row in actual if row["spans"]] == [4]


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_words(documents(spark, [])).isEmpty()

"""Tests for suffix array deduplication against a brute-force count of sliding byte windows."""

from collections import Counter

import pytest

from landfall.llm.suffix_array import BucketConfig, remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_overlapping_texts,
    generate_text,
    positions_to_spans,
)


def brute_force_dedup(rows, size):
    def get_windows(doc_id, data):
        starts = range(0 if doc_id is None else len(data) - size + 1)
        return [data[start : start + size] for start in starts]

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(window for row in rows for window in get_windows(*row))
    for doc_id, data in rows:
        removed_positions = set()
        for pos, window in enumerate(get_windows(doc_id, data)):
            if counts[window] > 1:
                removed_positions.update(range(pos, pos + size))
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": positions_to_spans(removed_positions),
            "kept": deduped_bytes,
        }


@pytest.mark.parametrize(
    "size, letters, buckets",
    [
        (400, "abcé", BucketConfig(20_000)),
        (400, "ab", BucketConfig(3_000, max_ranges=3)),
        (24, "ab", BucketConfig(500, max_ranges=2)),
        (2, "aé語xyz\0", BucketConfig(30_000)),
    ],
)
def test_removes_repeated_bytes_across_many_buckets(spark, size, letters, buckets):
    passage = generate_text(1, size)[: size + 9]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(size, 60, list(letters), "", 3 * size // 2),
        *(f"{n}{passage[n % 13 : size + n % 11]}{n}" for n in range(60)),
        *[generate_text(2, size // 2)] * 30,
    ]
    rows = list(enumerate(texts))
    deduped_df = remove_repeated_bytes(documents(spark, rows), size, buckets)
    assert collect_sorted_by_id(deduped_df) == list(brute_force_dedup(rows, size))


def test_matches_respect_min_length_and_document_boundaries(spark):
    at_min_length = generate_text(1, 99)[:400]
    too_short = generate_text(2, 99)[:399]
    split_text = generate_text(3, 200)[:600]
    texts = [
        f"1{at_min_length}2",
        f"3{at_min_length}4",
        f"1{too_short}2",
        f"3{too_short}4",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        generate_text(4, 30_000),
        generate_text(4, 29_000)[777:],
    ]
    rows = [
        (None, at_min_length),
        *enumerate(texts),
        (99, generate_text(5, 99)),
        (99, generate_text(5, 99)),
    ]
    actual = collect_sorted_by_id(remove_repeated_bytes(documents(spark, rows)))
    assert actual == list(brute_force_dedup(rows, 400))
    assert [row["doc_id"] for row in actual if row["spans"]] == [0, 1, 8, 9, 10, 99, 99]


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()

"""Test winnowing-based decontamination against a brute-force n-gram comparison."""

import re

import pytest

from landfall.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_overlapping_texts,
    generate_text,
    positions_to_spans,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "spans": positions_to_spans(hit_positions),
            "item_ids": sorted(matched_ids - {None}),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(words),
        }


@pytest.mark.parametrize("vocabulary", [3, 40])
def test_benchmark_overlap_matches_brute_force(spark, vocabulary):
    texts = generate_overlapping_texts(
        vocabulary, 140, [f"w{n}" for n in range(vocabulary)], " ", 30
    )
    edge_cases = [None, "", "?!", "ÇÖDÉ", "la " * 20, "w0, W1; w2"]
    items = [
        *enumerate([*texts[:30], *edge_cases]),
        (0, texts[0]),
        (None, generate_text(1, 15)),
    ]
    docs = [
        *texts[30:],
        *EDGE_CASE_TEXTS,
        *[texts[1].upper().replace(" ", ",\n")] * 50,
        generate_text(1, 30_000),
    ]
    rows = [(None, texts[2]), *enumerate(docs), (999, texts[3]), (999, texts[3])]
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_by_id(overlap_df) == list(
        brute_force_decontaminate(rows, items)
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text(1, 13)
    texts = [
        None,
        generate_text(1, 12),
        f"{item} {generate_text(2, 248)}",
        f"{item} {generate_text(2, 247)}",
    ]
    docs = documents(spark, enumerate(texts))
    assert (
        collect_sorted_by_id(
            drop_contaminated(docs, documents(spark, [(1, item)], ITEMS_SCHEMA))
        )
        == collect_sorted_by_id(docs)[:3]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "some words")]
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), documents(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_by_id(overlap_df) == list(brute_force_decontaminate(rows, []))
    assert compute_benchmark_overlap(
        documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()

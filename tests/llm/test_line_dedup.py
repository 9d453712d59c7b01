"""Test winnowing-based line deduplication against a brute-force comparison of line sequences."""

import pytest

from landfall.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_overlapping_texts,
    positions_to_spans,
    split_words,
)


def brute_force_dedup(texts, min_lines):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        non_blank, removed = [
            n for n, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(non_blank) - min_lines + 1):
            line_numbers = non_blank[start : start + min_lines]
            window = tuple(lines[n] for n in line_numbers)
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        yield {
            "doc_id": doc_id,
            "n_lines": len(lines),
            "n_removed": len(removed),
            "spans": positions_to_spans(removed),
            "text": text
            and "\n".join(line for n, line in enumerate(lines) if n not in removed),
        }


@pytest.mark.parametrize("min_lines, gram_lines", [(3, 2), (1, 1), (6, 2)])
def test_dedup_lines_matches_brute_force(spark, min_lines, gram_lines):
    line_pool = ["", " ", "same", "same ", *(f"line {n}" for n in range(25))]
    footer = "\n".join("abcdefg")
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(min_lines, 60, line_pool, "\n", 12),
        *(f"page {n}\n{footer}" for n in range(40)),
        "again\n" * 3000,
    ]
    deduped_df = dedup_lines(documents(spark, enumerate(texts)), min_lines, gram_lines)
    assert collect_sorted_by_id(deduped_df) == list(brute_force_dedup(texts, min_lines))


def test_removes_one_and_two_line_duplicates_by_default(spark):
    texts = [
        "alone",
        "alone",
        "a\nb",
        "a\nb",
        "own\nalone\nmore\na\nb\nend",
        "x\n\ny\n\nx",
    ]
    docs = documents(spark, enumerate(texts))
    actual = collect_sorted_by_id(dedup_lines(docs))
    assert [row["n_removed"] for row in actual] == [0, 1, 0, 2, 3, 1]
    assert actual == list(brute_force_dedup(texts, 1))
    text_by_id = {
        row["doc_id"]: row["text"]
        for row in collect_sorted_by_id(drop_repeated_lines(docs))
    }
    assert text_by_id == {0: "alone", 2: "a\nb", 4: "own\nmore\nend", 5: "x\n\ny\n"}


@pytest.mark.parametrize("min_lines, gram_lines", [(3, 2), (6, 2)])
def test_removes_both_single_line_and_multiline_duplicates(
    spark, min_lines, gram_lines
):
    line_pool = ["", " ", "same", *(f"line {n}" for n in range(25))]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(min_lines, 60, line_pool, "\n", 12),
        "again\n\n" * 300,
    ]
    deduped_df = dedup_lines(
        documents(spark, enumerate(texts)), min_lines, gram_lines, lone_lines=True
    )
    expected = zip(brute_force_dedup(texts, min_lines), brute_force_dedup(texts, 1))
    for row, (multiline, single_line) in zip(
        collect_sorted_by_id(deduped_df), expected, strict=True
    ):
        spans = multiline["spans"] + single_line["spans"]
        removed = {n for span in spans for n in range(span["start"], span["stop"])}
        assert (row["spans"], row["n_removed"]) == (
            positions_to_spans(removed),
            len(removed),
        )


def test_filter_removes_lines_and_drops_only_documents_emptied_by_dedup(spark):
    block = "a\nb\nc"
    rows = [
        (None, block),
        (1, block),
        (1, block),
        (2, f"own\n{block}"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, [*rows, (5, f"{block}\n")])
    expected = collect_sorted_by_id(docs)[:-1]
    expected[3]["text"] = "own"
    assert collect_sorted_by_id(drop_repeated_lines(docs)) == expected


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()

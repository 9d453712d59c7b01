"""Test the NumPy primitives against pure-Python reference implementations."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.arrays import mix64, lengths_to_offsets, winnow
from landfall.llm.hash_filter import HashFilter
from landfall.llm.multikey_sort import multikey_quicksort, common_prefix_lengths
from landfall.llm.suffix_tree import SuffixTree
from landfall.llm.words import Words
from tests.llm.corpora import split_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.none() | st.text("aB é\n\x00", max_size=40), max_size=6))
def test_words_are_split_and_hashed_by_content(texts):
    words = Words.split(pa.array(["unused", *texts], pa.string())[1:], lower=True)
    expected = [split_words(text, lower=True) for text in texts]
    flat = [word.encode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat
    assert (
        len(set(zip(flat, words.hashes())))
        == len(set(flat))
        == len(set(words.hashes()))
    )


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 4), max_size=20), max_size=4), st.integers(1, 7)
)
def test_winnow_selects_leftmost_minimum_per_window(sequences, n_candidates):
    window = n_candidates + 1
    offsets = lengths_to_offsets(np.array(list(map(len, sequences)), int))
    hashes = mix64(np.array(sum(sequences, []), int))
    selected = [
        (seq_idx, start, position)
        for seq_idx, position, first, stop in zip(
            *winnow(hashes, offsets, window, n_candidates)
        )
        for start in range(first, stop)
    ]
    assert selected == [
        (seq_idx, start, start + np.argmin(hashes[start : start + n_candidates]))
        for seq_idx in range(len(sequences))
        for start in range(offsets[seq_idx], offsets[seq_idx + 1] - window + 1)
    ]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4), max_size=60
    )
)
def test_multikey_quicksort_and_common_prefix_lengths_match_reference(rows):
    keys = np.repeat(np.array(rows, np.uint8).reshape(-1, 4), 5, axis=1)
    sorted_keys = keys[multikey_quicksort(keys)]
    expected = sorted(map(bytes, keys))
    assert list(map(bytes, sorted_keys)) == expected
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert common_prefix_lengths(sorted_keys).tolist() == prefix_lengths


@deterministic_settings
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), max_size=30), st.integers(0, 4))
def test_suffix_tree_finds_repeated_prefixes(suffixes, depth):
    tree = SuffixTree.of(np.array(suffixes, int).reshape(-1, 4))
    leaves, offsets = tree.repeats(depth)
    ids_by_prefix = {}
    for suffix_id, suffix in enumerate(suffixes):
        ids_by_prefix.setdefault(suffix[:depth], []).append(suffix_id)
    actual = [sorted(leaves[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    assert sorted(actual) == sorted(
        group for group in ids_by_prefix.values() if len(group) > 1
    )
    assert (tree.depth[tree.parent] < tree.depth)[tree.parent >= 0].all()


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(50_000))
    members_df = spark.createDataFrame(pa.table({"key": hashes[:500].view(np.int64)}))
    matches = HashFilter.of(members_df, "key").may_hold(hashes)
    assert matches[:500].all()
    assert matches[500:].mean() < 0.002
    assert not HashFilter.of(members_df.limit(0), "key").may_hold(hashes).any()

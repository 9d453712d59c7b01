"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from landfall.llm.covering_code import CODE_BITS, AnchorCover, compute_syndromes
from landfall.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def is_near_duplicate(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 4


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def flip_random_bits(rng, bits, count):
    return to_signed_int64(bits ^ sum(1 << bit for bit in rng.sample(range(64), count)))


@pytest.mark.parametrize("distance", range(7))
def test_fingerprints_within_hamming_distance_collide_at_a_home_anchor(distance):
    cover = AnchorCover(distance)
    rng = random.Random(distance)
    for _ in range(200):
        bits = rng.getrandbits(64)
        pair = np.array([to_signed_int64(bits), flip_random_bits(rng, bits, distance)])
        shares_anchor = False
        for indices, anchors, is_home in cover.visits(pair):
            assert indices[is_home].tolist() == [0, 1]
            assert not compute_syndromes(anchors % 2**CODE_BITS).any()
            shares_anchor |= anchors[is_home][0] in anchors[indices == 1]
        assert shares_anchor


def test_tiling_skewed_anchors_preserves_connected_components(spark):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    values = sorted(
        {flip_random_bits(rng, bits, rng.randint(1, 6)) for bits in centres * 120}
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_fingerprint_edges(fingerprints_df, tile_size=8).collect()
    near_duplicate_pairs = (
        pair for pair in combinations(values, 2) if is_near_duplicate(*pair)
    )
    expected = brute_force_components(values, near_duplicate_pairs)
    assert brute_force_components(values, edges) == expected
    assert 5 < len(set(expected)) < len(values) / 2


def test_groups_match_brute_force(spark):
    base_words = generate_text(0, 400).split()
    edited_texts = [
        " ".join(base_words[:n] + ["edit"] * (n % 7) + base_words[n:])
        for n in range(0, 400, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *[generate_text(1, 50)] * 30,
        generate_text(1, 50).upper(),
        generate_text(2, 20_000),
    ]
    fingerprints = list(map(fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    actual = collect_sorted_by_id(
        near_duplicate_groups(documents(spark, enumerate(texts)))
    )
    assert [row["fingerprint"] for row in actual] == fingerprints
    assert [row["component_id"] for row in actual] == brute_force_components(ids, edges)


def test_dedup_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    rows = [
        (None, text_a),
        (2, text_a),
        (2, text_a),
        (3, text_b),
        (4, None),
        (5, ""),
        (7, text_a),
    ]
    docs = documents(spark, rows)
    assert (
        collect_sorted_by_id(drop_near_duplicates(docs))
        == collect_sorted_by_id(docs)[2:5]
    )


def test_dedup_preserves_groups_with_null_or_duplicate_ids(spark):
    rows = [
        (None, generate_text(1, 60)),
        (None, generate_text(2, 60)),
        (1, generate_text(3, 60)),
        (1, generate_text(4, 60)),
    ]
    actual = (
        drop_near_duplicates(documents(spark, rows * 2))
        .select("doc_id", "text")
        .collect()
    )
    assert len(actual) == len(rows) and set(actual) == set(rows)


def test_dedup_shuffles_each_join_side_once(spark, session_options):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(documents(spark, [(1, "one"), (2, "two")]))
    assert get_physical_plan(deduped_df).count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

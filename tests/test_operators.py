"""Test the generic operators against brute-force results on random data with one hot key."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, zeroifnull

from landfall.operators import ordered, similarity
from landfall.operators.asof import asof_join
from landfall.operators.components import connected_components
from landfall.operators.intervals import find_overlapping_pairs
from landfall.operators.joins import lookup_join, salted_join
from landfall.operators.packing import pack_in_order
from tests.support import sort_rows, get_physical_plan, collect_sorted


@pytest.fixture
def chance():
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"])


def build_scans():
    value = col("value")
    return {
        "number": ordered.row_number(),
        "size": ordered.group_size(),
        "total": ordered.running_total(zeroifnull(value)),
        "previous": ordered.previous(value),
        "greatest": ordered.preceding_max(value),
    }


def brute_force_scans(rows, key_func):
    group_sizes = Counter(map(key_func, rows))
    values_by_group = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        values = values_by_group[key_func(row)]
        prior_non_null = [value for value in values if value is not None]
        values.append(row[3])
        previous = prior_non_null[-1] if prior_non_null else None
        total = sum(prior_non_null) + (row[3] or 0)
        yield *row, len(values), group_sizes[key_func(row)], total, previous, max(
            prior_non_null, default=None
        )


@pytest.mark.parametrize("scan", [ordered.running, ordered.running_by_sequence])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_scans(spark, chance, scan, keys):
    rows = [
        (
            random_skewed_key(chance),
            chance.choice([0, chance.randrange(-200_000, 200_000)]),
            tiebreaker,
            chance.randrange(-50, 50) if chance.random() < 0.03 else None,
        )
        for tiebreaker in range(3000)
    ]
    df = spark.createDataFrame(rows, "key string, place int, tie int, value int")
    expected = brute_force_scans(rows, lambda row: row[0] if keys else None)
    assert collect_sorted(
        scan(df, keys, ["place", "tie"], **build_scans())
    ) == sort_rows(expected)


def test_global_row_number_scans_and_shuffles_input_once(spark):
    df = spark.range(5000).selectExpr("id", "string(id) AS payload")
    numbered_df = ordered.with_global_row_number(df, [-col("id")], "number")
    assert sorted(numbered_df.collect()) == [(n, str(n), 5000 - n) for n in range(5000)]
    assert "ReusedExchange" in get_physical_plan(numbered_df)


def test_row_number_splits_hot_key_with_tied_timestamps_across_partitions(
    spark, session_options
):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40_000).select(lit("hot").alias("key"), lit(0).alias("time"), "id")
    numbered_df = ordered.running(
        df, ["key"], ["time", "id"], number=ordered.row_number()
    )
    rows = collect_sorted(numbered_df.select("id", "number", spark_partition_id()))
    assert all(row_number == row_id + 1 for row_id, row_number, _ in rows)
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )


def test_lookup_join_allows_aqe_skew_handling(spark, session_options):
    session_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 100 == 0, col("id")).alias("key")
    df = spark.range(100_000, numPartitions=8).select("id", join_key)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        99_000: 99_000,
        1: 1000,
    }
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join(spark, chance, direction):
    left_rows = [
        (random_skewed_key(chance), chance.randrange(-60, 60), n) for n in range(1500)
    ]
    right_rows = [
        (random_skewed_key(chance), chance.randrange(-50, 50), n) for n in range(200)
    ]

    def find_nearest(key, time):
        candidates = [
            (right_time, tiebreaker)
            for right_key, right_time, tiebreaker in right_rows
            if right_key == key
        ]
        if direction == "backward":
            return max(
                (row for row in candidates if row[0] <= time), default=(None, None)
            )[1]
        return min((row for row in candidates if row[0] >= time), default=(None, None))[
            1
        ]

    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key string, time int, n int"),
        spark.createDataFrame(right_rows, "key string, time int, tie int"),
        ["key"],
        at=col("time"),
        candidate_at=col("time"),
        direction=direction,
        tie_break=col("tie"),
        into="match",
    )
    assert collect_sorted(joined_df, "n", "match.tie") == [
        (n, find_nearest(k, time)) for k, time, n in left_rows
    ]


def test_overlapping_pairs(spark, chance):
    starts = [chance.randrange(2000) for _ in range(1500)]
    rows = [
        ("hot", n, start, start + chance.randrange(-1, 4))
        for n, start in enumerate(starts)
    ]
    rows += [("hot", -1, 0, None), ("hot", -2, 0, None), ("other", -3, 0, None)]
    expected = {
        frozenset((a[1], b[1]))
        for a, b in itertools.combinations(rows, 2)
        if a[0] == b[0]
        and all(end is None or max(a[2], b[2]) < end for end in (a[3], b[3]))
    }
    intervals_df = spark.createDataFrame(rows, "key string, n int, start int, end int")
    pairs_df = find_overlapping_pairs(
        intervals_df, ["key"], identity="n", start="start", end="end"
    )
    assert Counter(
        map(frozenset, collect_sorted(pairs_df, "earlier.n", "later.n"))
    ) == Counter(expected)


def test_connected_components(spark, chance):
    chain = chance.sample(range(600), 600)
    edges = [*itertools.pairwise(chain), *((2000, leaf) for leaf in range(1000, 1500))]
    edges += [(5001, 5000), (5000, 5001), (7000, 7000)]
    expected = [(node, 0) for node in range(1, 600)] + [
        (node, 1000) for node in range(1001, 1500)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted(components_df) == [*expected, (2000, 1000), (5001, 5000)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, chance, how):
    df = spark.createDataFrame(
        [(random_skewed_key(chance), n) for n in range(600)], "key string, n int"
    )
    key_counts_df = df.groupBy("key").count().filter("count % 2 = 0 OR count > 100")
    salted_df = salted_join(df, key_counts_df, ["key"], "n", how)
    assert collect_sorted(salted_df) == collect_sorted(
        df.join(key_counts_df, "key", how)
    )


def find_actual_and_expected_pairs(spark, rng, threshold):
    """Return the similar pairs found by the operator and by brute force among perturbed sets."""
    base_sets = [rng.sample(range(150), rng.randrange(1, 25)) for _ in range(25)]
    sets = [
        {-1, *(e for e in rng.choice(base_sets) if rng.random() < 0.93)}
        for _ in range(250)
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in [*elements, -1, None]
    ]
    members_df = spark.createDataFrame(rows, "file long, item int")
    return (
        collect_sorted(
            similarity.find_similar_sets(members_df, "file", "item", threshold)
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_sets(spark, chance, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "_COPIES_PER_BUCKET", 3)
    actual, expected = find_actual_and_expected_pairs(spark, chance, threshold)
    false_negatives = set(expected) - set(actual)
    assert actual == [pair for pair in expected if pair not in false_negatives]
    assert all(pair[-1] < 1 for pair in false_negatives)
    assert len(false_negatives) <= 0.01 * len(expected)


@pytest.mark.parametrize(("budget", "page_rows"), [(100, 1000), (100, 16), (5000, 7)])
def test_pack_in_order(spark, chance, budget, page_rows):
    sizes = [0, 0, 1, 10, 40, 50, 60, 100, 101]
    rows = [(random_skewed_key(chance), n, chance.choice(sizes)) for n in range(800)]
    expected, state_by_key = [], {}
    for key, n, size in rows:
        batch_no, batch_size = state_by_key.get(key, (-1, None))
        if batch_size is None or batch_size + size > budget:
            batch_no, batch_size = batch_no + 1, 0
        state_by_key[key] = batch_no, batch_size + size
        expected.append((n, batch_no))
    items_df = spark.createDataFrame(rows, "key string, n int, size long")
    packed_df = pack_in_order(items_df, ["key"], ["n"], "size", budget, page_rows)
    assert collect_sorted(packed_df, "n", "batch_no") == expected

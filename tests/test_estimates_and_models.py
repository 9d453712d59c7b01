"""Test approximate aggregates against exact results, and models on held-out data."""

import bisect
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from landfall.models import memory_risk
from landfall.models.anomalies import attempt_signals, score_attempts
from landfall.models.log_templates import learn_templates, mine_templates
from landfall.models.volume_forecast import forecast_hourly_volume
from landfall.plans import feed as feed_plans
from landfall.plans import models as model_plans
from landfall.reports import sketches
from landfall.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    at,
    number_lines,
    collect_sorted,
    run_sql,
    table,
)

START, HOUR = at("2026-01-01"), timedelta(hours=1)


@pytest.fixture
def large_tables(data_root):
    return data_root / "sf0.1"


def compute_roc_auc(labelled_scores):
    positive, negative = (
        np.array([score for label, score in labelled_scores if label is target_label])
        for target_label in (True, False)
    )
    return np.mean((np.sign(positive[:, None] - negative) + 1) / 2)


def make_attempt(attempt_id, exit_code, hours=1):
    started_at = START + 2 * attempt_id * HOUR
    return (
        attempt_id,
        1,
        "pod",
        0,
        started_at,
        started_at + hours * HOUR,
        exit_code,
        None,
        None,
        None,
        None,
    )


def test_distinct_id_estimates_are_within_five_percent(
    spark, large_tables, awkward_tables
):
    for data_dir in (large_tables, awkward_tables):
        estimates = collect_sorted(feed_plans.approx_distinct_ids(spark, data_dir))
        _, exact = run_sql(feed_plans.EXACT_DISTINCT_IDS_SQL, data_dir)
        assert [row[:2] for row in estimates] == [row[:2] for row in exact]
        for estimate, expected in zip(estimates, exact):
            assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_merges_sketches_from_separate_loads(spark):
    feed_rows = [(1, n, START, f"id{n}", None, None, START) for n in range(30)]
    first_df, second_df = (
        sketches.build_daily_id_sketches(table(spark, "feed_records", rows))
        for rows in (feed_rows[:20], feed_rows[10:])
    )
    assert collect_sorted(sketches.distinct_ids(first_df.union(second_df))) == [
        (START.date(), 40, 30, 30)
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, large_tables):
    values_by_name = defaultdict(list)
    sql = "SELECT name, value FROM feed_records WHERE value IS NOT NULL"
    for name, value in run_sql(sql, large_tables)[1]:
        values_by_name[name].append(value)
    estimates = collect_sorted(feed_plans.approx_value_quantiles(spark, large_tables))
    assert len(estimates) == len(values_by_name)
    for name, count, min_value, *quantiles, max_value in estimates:
        values = values_by_name[name]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(
    spark, large_tables
):
    frequent_ids_df = feed_plans.frequent_ids(spark, large_tables)
    assert not frequent_ids_df.isEmpty()
    assert_matches_sql(frequent_ids_df, feed_plans.FREQUENT_IDS_SQL, large_tables)


def test_memory_risk_model_ranks_held_out_oom_kills(spark, large_tables):
    labelled_scores = collect_sorted(
        model_plans.oom_risk_model(spark, large_tables), "killed", "risk"
    )
    assert all(0 <= risk <= 1 for _, risk in labelled_scores)
    assert compute_roc_auc(labelled_scores) >= 0.8


def test_launch_features_do_not_leak_outcome_or_future_files(spark):
    deployments_df = table(spark, "deployments", [(1, "job", "s3a://in", *[None] * 7)])
    backlog_object = ("s3a://in/a", 2**30, START + 2 * HOUR)

    def get_second_attempt_features(attempts, objects):
        features_df = memory_risk.build_launch_features(
            table(spark, "job_attempts", attempts),
            deployments_df,
            table(spark, "store_objects", objects),
        )
        return (
            features_df.filter("attempt_id = 1").select(*memory_risk.FEATURES).first()
        )

    baseline = get_second_attempt_features(
        [make_attempt(0, 137), make_attempt(1, 0)], [backlog_object]
    )
    with_future_data = get_second_attempt_features(
        [make_attempt(0, 137), make_attempt(1, 137, hours=0), make_attempt(2, 137)],
        [backlog_object, ("s3a://in/b", 2**40, START + 3 * HOUR)],
    )
    assert baseline == with_future_data
    assert baseline.after_kill == 1
    assert baseline.backlog_load == pytest.approx(np.log(1025 / 512))


@pytest.mark.parametrize(("exit_code", "risk"), [(137, 1.0), (0, 0.0), (None, 0.0)])
def test_single_class_training_predicts_constant_risk(spark, tmp_path, exit_code, risk):
    features_df = memory_risk.build_launch_features(
        table(
            spark, "job_attempts", [make_attempt(0, exit_code), make_attempt(5, 137)]
        ),
        table(spark, "deployments", []),
        table(spark, "store_objects", []),
    )
    memory_risk.train(features_df, START + 3 * HOUR, f"{tmp_path}/model")
    assert (
        collect_sorted(memory_risk.score(features_df, f"{tmp_path}/model"), "risk")
        == [(risk,)] * 2
    )


def test_forecast_outperforms_mean_baseline_on_held_out_week(spark, large_tables):
    forecast_df = model_plans.hourly_volume_forecast(spark, large_tables)
    actual, baseline, forecast = np.array(
        collect_sorted(forecast_df, "actual", "baseline", "forecast")
    ).T
    assert len(actual) == 168
    assert np.corrcoef(actual, forecast)[0, 1] >= 0.2
    assert np.sum((forecast - actual) ** 2) < np.sum((baseline - actual) ** 2)


def test_forecast_zero_fills_empty_hours_and_ignores_future_data(spark):
    past_rows = [(1, n, START - 3.5 * HOUR, *[None] * 4) for n in range(6)]
    future_rows = [(2, n, START, *[None] * 4) for n in range(9)]
    without_future, with_future = (
        collect_sorted(
            forecast_hourly_volume(table(spark, "feed_records", rows), START, hours=2)
        )
        for rows in (past_rows, past_rows + future_rows)
    )
    assert [row[1:3] for row in with_future] == [(9, 1.5), (0, 1.5)]
    assert [row[2:] for row in without_future] == [row[2:] for row in with_future]


def test_template_mining_masks_variable_tokens_and_flags_unknown_failures(spark):
    # These log lines are synthetic.
    disks = ["alpha", "beta", "gamma"]
    failures = [
        f"S3QuotaError: disk {disk} is full after {n} ms"
        for n, disk in enumerate(disks)
    ]
    last_lines = [*failures, "java.lang.OutOfMemoryError: Java heap space", "  "]
    tagged_line = "2026-01-01 00:00:00 - m - f - INFO - APP_START | a=1"
    lines = [
        row
        for n, last in enumerate(last_lines)
        for row in number_lines(n, [f"up {n}", tagged_line, last])
    ]
    attempts = [
        make_attempt(n, exit_code) for n, exit_code in enumerate([1, 1, 1, 1, 0])
    ]
    templates_df = mine_templates(
        table(spark, "run_log_lines", lines * 2), table(spark, "job_attempts", attempts)
    )
    assert collect_sorted(
        templates_df, "template", "lines", "known_class", "new_failure_kind"
    ) == [
        ("S3QuotaError: disk <*> is full after <*> ms", 3, None, True),
        ("java.lang.OutOfMemoryError: Java heap space", 1, "memory", False),
        ("up <*>", 5, None, False),
    ]


def test_template_learning_does_not_truncate_long_messages(spark):
    shapes = [("word " * 50_000 + last_token,) for last_token in "abc"]
    templates_df = learn_templates(spark.createDataFrame(shapes, "shape string"))
    assert set(collect_sorted(templates_df, "template")) == {
        ("word " * 50_000 + "<*>",)
    }


def test_flags_memory_leak_in_running_attempt(spark):
    def make_memory_log(mb_per_minute):
        line_format = (
            "2026-01-01 00:{:02d}:00 - m - f - INFO - MEMORY_USAGE | memory_rss={}MB"
        )
        return [
            line_format.format(minute, 80 + minute * mb_per_minute)
            for minute in range(5)
        ]

    growth_rates = [0, 1, 2, 1, 0, 2, 1, 30]
    lines = [
        row
        for n, rate in enumerate(growth_rates)
        for row in number_lines(n, make_memory_log(rate))
    ]
    signals_df = attempt_signals(
        table(spark, "job_attempts", [make_attempt(n, None) for n in range(9)]),
        table(spark, "run_log_lines", lines),
        table(spark, "listener_events", []),
    )
    anomalies_df = score_attempts(signals_df).filter("is_anomaly")
    assert collect_sorted(anomalies_df, "attempt_id", "top_signal", "direction") == [
        (7, "rss_mb_per_minute", "high")
    ]


def test_anomaly_scores_rank_oom_kills_without_using_exit_codes(spark, large_tables):
    scores_df = model_plans.attempt_anomaly_scores(spark, large_tables)
    labelled_df = scores_df.join(
        load_table(spark, large_tables, "job_attempts"), "attempt_id"
    )
    assert (
        compute_roc_auc(
            collect_sorted(labelled_df.select(col("exit_code") == 137, "score"))
        )
        >= 0.85
    )

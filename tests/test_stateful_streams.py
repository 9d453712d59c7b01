"""Tests for stateful streaming jobs with late data, duplicate input and replayed batches."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landfall.plans import streams
from landfall.sinks.versioned import KeyedTable
from landfall.sources.tables import TABLE_SCHEMAS, load_table
from landfall.streaming import aggregates, log_watch
from landfall.streaming.bursts import upload_bursts
from landfall.streaming.dedup import deduplicated_ingest
from landfall.streaming.replay import replay
from landfall.streaming.runner import StreamJob
from landfall.streaming.sequence import numbered_ingest
from tests.support import assert_matches_sql, at, collect_sorted, run_sql, table

START_TIME = at("2026-01-01")


def run_batches(spark, folder, table_name, job_factory, *batches):
    stream = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(str(folder))
    job = job_factory(stream, f"{folder}/_output", f"{folder}/_checkpoint")
    for batch in batches:
        table(spark, table_name, batch).write.mode("append").parquet(str(folder))
        job.drain()
    return job.read()


@pytest.mark.parametrize(
    ("name", "job", "statement"),
    [
        ("feed_records", aggregates.hourly_totals, streams.STREAM_HOURLY_TOTALS_SQL),
        ("feed_records", aggregates.sliding_load, streams.STREAM_SLIDING_LOAD_SQL),
        ("feed_records", aggregates.name_state, streams.STREAM_NAME_STATE_SQL),
        ("listener_events", aggregates.run_pairing, streams.STREAM_RUN_PAIRING_SQL),
        ("uploads", upload_bursts, streams.STREAM_UPLOAD_BURSTS_SQL),
    ],
    ids=["hourly_totals", "sliding_load", "name_state", "run_pairing", "upload_bursts"],
)
def test_result_is_independent_of_arrival_order(
    spark, generated_tables, name, job, statement
):
    df = load_table(spark, generated_tables, name)
    result = replay(df, F.hash(*df.columns), job, waves=4)
    assert_matches_sql(result, statement, generated_tables)


@pytest.mark.parametrize(
    ("name", "arrival", "job", "statement"),
    [
        (
            "feed_records",
            "file_id",
            aggregates.name_state,
            streams.STREAM_NAME_STATE_SQL,
        ),
        (
            "feed_records",
            "unix_micros(landed_at)",
            numbered_ingest,
            streams.STREAM_ROW_NUMBER_SQL,
        ),
        ("uploads", "upload_id", upload_bursts, streams.STREAM_UPLOAD_BURSTS_SQL),
        (
            "run_log_lines",
            "line_no",
            log_watch.memory_alerts,
            streams.STREAM_MEMORY_ALERTS_SQL,
        ),
    ],
    ids=["name_state", "numbered_ingest", "upload_bursts", "memory_alerts"],
)
def test_batch_retry_after_post_write_crash_is_idempotent(
    spark, generated_tables, monkeypatch, name, arrival, job, statement
):
    original_upsert = KeyedTable.upsert
    original_drain = StreamJob.drain
    crashed_versions = set()

    def upsert_then_crash_once(self, changes, version):
        original_upsert(self, changes, version)
        if version not in crashed_versions:
            crashed_versions.add(version)
            raise OSError("made-up crash before the batch is committed")

    def drain_with_retry(self):
        with pytest.raises(StreamingQueryException):
            original_drain(self)
        original_drain(self)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_crash_once)
    monkeypatch.setattr(StreamJob, "drain", drain_with_retry)
    result = replay(load_table(spark, generated_tables, name), expr(arrival), job)
    columns, expected = run_sql(statement, generated_tables)
    assert crashed_versions == {0, 1, 2}
    assert collect_sorted(result, *columns) == expected


def test_late_upload_merges_two_existing_bursts(spark, tmp_path):
    def make_upload(minute):
        return minute, "path", None, START_TIME + timedelta(minutes=minute)

    batches = [make_upload(0), make_upload(10), make_upload(16)], [make_upload(5)]
    bursts = run_batches(
        spark, tmp_path, "uploads", partial(upload_bursts, large_from=3), *batches
    )
    assert collect_sorted(bursts, "burst_end", "uploads", "large") == [
        (make_upload(10)[-1], 3, True),
        (make_upload(16)[-1], 1, False),
    ]


def test_redelivered_log_line_does_not_duplicate_alert(spark, tmp_path):
    def make_sample(line_no, used_pct):
        header = "2026-01-01 00:00:00 - m - f - INFO"
        return 1, line_no, f"{header} - MEMORY_USAGE | sys_used_pct={used_pct}%"

    batches = (
        [make_sample(1, 50), make_sample(2, 95)],
        [make_sample(1, 50), make_sample(3, 96)],
        [make_sample(2, 95), make_sample(4, 10), make_sample(5, 90)],
    )
    alerts = run_batches(
        spark, tmp_path, "run_log_lines", log_watch.memory_alerts, *batches
    )
    assert collect_sorted(alerts, "line_no", "previous_pct") == [(2, 50.0), (5, 10.0)]


def test_deduplicates_across_restarts_except_for_null_ids(spark, tmp_path):
    batch = [
        (1, 1, START_TIME, "a", None, None, None),
        (1, 2, START_TIME, None, "n", 1, START_TIME),
    ]
    sink = run_batches(
        spark, tmp_path, "feed_records", deduplicated_ingest, batch * 2, batch
    )
    assert collect_sorted(sink, "id") == [(None,), (None,), (None,), ("a",)]

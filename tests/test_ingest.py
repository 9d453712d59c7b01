"""Test the ingest job and its monitor on real files. Injected failures are simulated."""

import json
import logging
import os
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, count_distinct

from landfall.operators.enrich import enrich
from landfall.reports.deployments import audit_checkpoints
from landfall.reports.events import build_lifecycle_table, build_progress_table
from landfall.reports.logs import launch_diagnosis
from landfall.run_log import log_event, logging_failure, logging_to
from landfall.settings import IngestSettings
from landfall.sinks.partitioned import read_sink, build_sink_writer, summarize_sink
from landfall.sources.listing import list_objects
from landfall.sources.text_files import read_numbered_lines
from landfall.streaming import service
from landfall.streaming.ingest import (
    CheckpointMismatchError,
    ingest_available,
    build_ingest_job,
    running_ingest,
)
from landfall.streaming.lineage import build_lineage_ingest_job
from landfall.streaming.monitor import read_events, record_events
from landfall.streaming.runner import await_termination, run_with_restarts
from tests.support import get_physical_plan, collect_sorted, table


def make_settings(base_dir: Path) -> IngestSettings:
    (base_dir / "in").mkdir(parents=True)
    return IngestSettings(*(str(base_dir / name) for name in ("in", "out", "state")))


@pytest.fixture
def settings(tmp_path):
    return make_settings(tmp_path)


def put(settings, name, value, timestamp="2024-03-05T06:07:08.123999Z"):
    path = Path(settings.source, name)
    path.parent.mkdir(exist_ok=True)
    staging_path = path.with_name(".unfinished")
    staging_path.write_text(json.dumps({"value": value, "timestamp": timestamp}) + "\n")
    staging_path.replace(path)


def values(spark, settings):
    return [
        value
        for (value,) in collect_sorted(read_sink(spark, settings.destination), "value")
    ]


def read_data_files(settings):
    return {
        path: path.read_text()
        for path in Path(settings.destination).glob("year=*/*/*/*.json")
    }


def make_failing_transform(failing_value):
    return lambda df: df.filter(assert_true(col("value") != failing_value).isNull())


def test_writes_record_to_date_partition_with_audit_columns(spark, settings):
    put(settings, "a.json", 1)
    started_at = datetime.now(UTC) - timedelta(milliseconds=1)
    ingest_available(spark, settings)
    ((path, text),) = read_data_files(settings).items()
    record = json.loads(text)
    assert path.parent == Path(settings.destination, "year=2024/month=03/day=05")
    assert (
        started_at
        <= datetime.fromisoformat(record.pop("processed_at"))
        <= datetime.now(UTC)
    )
    assert record == {
        "value": 1,
        "timestamp": "2024-03-05T06:07:08.123Z",
        "processing_status": "processed",
    }


def test_partition_date_uses_configured_time_zone(spark, settings):
    put(settings, "a.json", 1)
    ingest_available(spark, replace(settings, zone="America/Los_Angeles"))
    assert collect_sorted(read_sink(spark, settings.destination), "day") == [("04",)]


@pytest.mark.parametrize(("lenient", "day"), [(False, None), (True, "05")])
def test_lenient_timestamp_parsing_is_opt_in(spark, settings, lenient, day):
    put(settings, "a.json", 1, "2024-3-5 10:00:00 UTC")
    ingest_available(spark, replace(settings, lenient_times=lenient))
    assert collect_sorted(read_sink(spark, settings.destination), "day") == [(day,)]


def test_ingest_preserves_session_config(spark, settings):
    original_conf = spark.conf.getAll
    ingest_available(spark, settings)
    assert spark.conf.getAll == original_conf


def test_parquet_sink_clustered_by_date_writes_one_file_per_date(spark, settings):
    for value in range(4):
        put(settings, f"{value}.json", value)
    job = build_ingest_job(
        spark, replace(settings, sink_format="parquet", cluster_by_date=True)
    )
    job.drain()
    assert collect_sorted(job.read(), "value", "month") == [
        (value, "03") for value in range(4)
    ]
    assert len(list(Path(settings.destination).rglob("*.parquet"))) == 1


def test_restart_reads_only_new_paths(spark, settings):
    put(settings, "a.json", 1)
    ingest_available(spark, settings)
    put(settings, "a.json", 2)
    put(settings, "copy.json", 1)
    ingest_available(spark, settings)
    ingest_available(spark, settings)
    assert values(spark, settings) == [1, 1]


@pytest.mark.parametrize(("recursive", "read"), [(False, [1, 2]), (True, [1, 2, 3, 4])])
def test_special_characters_in_paths_do_not_duplicate_or_hide_other_files(
    spark, tmp_path, recursive, read
):
    settings = replace(make_settings(tmp_path / "a b é"), recursive=recursive)
    names = [
        "a.json",
        "report[1].json",
        "sub/b.json",
        "retry=1/c.json",
        "_d.json",
        ".e.json",
    ]
    for value, name in enumerate(names, start=1):
        put(settings, name, value)
    ingest_available(spark, settings)
    assert values(spark, settings) == read


def test_ingests_each_file_once_regardless_of_age(spark, settings):
    def put_backdated_file(name, value, age_days):
        put(settings, name, value)
        os.utime(Path(settings.source, name), (0, time.time() - age_days * 86_400))

    for name, value, age_days in [
        ("a", 1, 60),
        ("b", 2, 0),
        ("old", 3, 30),
        ("a", 4, 0),
    ]:
        put_backdated_file(f"{name}.json", value, age_days)
        ingest_available(spark, settings)
    assert values(spark, settings) == [1, 2, 3]


def test_recursive_ingest_rejects_checkpoint_that_skipped_subfolders(spark, settings):
    put(settings, "sub/a.json", 1)
    ingest_available(spark, settings)
    with pytest.raises(CheckpointMismatchError, match="subfolders"):
        ingest_available(spark, replace(settings, recursive=True))


def test_source_accepts_glob_pattern(spark, settings):
    put(settings, "a.json", 1)
    put(settings, "b.csv", 2)
    ingest_available(spark, replace(settings, source=f"{settings.source}/*.json"))
    assert values(spark, settings) == [1]


@pytest.mark.parametrize("cap", [{"max_files": 2}, {"max_bytes": 120}])
def test_batch_size_limit_defers_files_without_data_loss(spark, settings, cap):
    for value in range(5):
        put(settings, f"{value}.json", value)
    job = build_lineage_ingest_job(spark, replace(settings, **cap))
    job.drain()
    batches_df = (
        job.read().groupBy("batch_id").agg(count("*"), count_distinct("processed_at"))
    )
    assert collect_sorted(batches_df) == [(0, 2, 1), (1, 2, 1), (2, 1, 1)]
    assert collect_sorted(job.read(), "source_file", "value") == [
        (f"{n}.json", n) for n in range(5)
    ]


def test_running_job_appends_late_rows_without_rewriting_existing_files(
    spark, settings
):
    with running_ingest(spark, replace(settings, interval="100 milliseconds")) as query:
        put(settings, "first.json", 1)
        put(settings, "newer.json", 2, "2026-01-01")
        query.processAllAvailable()
        initial_files = read_data_files(settings)
        put(settings, "late.json", 3)
        query.processAllAvailable()
    assert not query.isActive
    assert initial_files.items() < read_data_files(settings).items()
    summary_df = summarize_sink(spark, settings.destination)
    assert collect_sorted(summary_df, "year", "files", "row_count") == [
        ("2024", 2, 2),
        ("2026", 1, 1),
    ]
    written_bytes = sum(map(len, read_data_files(settings).values()))
    assert summary_df.agg(F.sum("size_bytes")).first()[0] == written_bytes


def test_failed_batch_raises_and_is_reprocessed_exactly_once(spark, settings, caplog):
    put(settings, "a.json", 1)
    ingest_available(spark, settings)
    put(settings, "b.json", 2)
    put(settings, "c.json", 3)
    with pytest.raises(StreamingQueryException):
        ingest_available(spark, settings, make_failing_transform(3))
    assert "STREAMING_QUERY_FAILED" in caplog.text
    next(iter(read_data_files(settings))).with_name("left-by-a-kill.json").write_text(
        '{"value":2}'
    )
    assert values(spark, settings) == [1]
    ingest_available(spark, settings)
    assert values(spark, settings) == [1, 2, 3]


def test_restarts_are_counted_and_limited(spark, settings):
    put(settings, "a.json", 1)
    failing_transforms = iter([make_failing_transform(1)] * 3)

    def run_ingest():
        ingest_available(spark, settings, next(failing_transforms, None))

    with pytest.raises(StreamingQueryException):
        run_with_restarts(run_ingest, max_restarts=1)
    assert len(run_with_restarts(run_ingest, max_restarts=1)) == 1
    assert values(spark, settings) == [1]


def test_resumes_from_native_spark_file_stream_checkpoint(spark, settings):
    put(settings, "a.json", 1)
    native_stream_df = enrich(
        spark.readStream.schema(settings.schema).json(settings.source)
    )
    writer = build_sink_writer(
        native_stream_df, settings.destination, settings.checkpoint
    )
    await_termination(writer.trigger(availableNow=True).start())
    put(settings, "b.json", 2)
    ingest_available(spark, settings)
    assert values(spark, settings) == [1, 2]


def test_missing_checkpoint_for_existing_sink_raises(spark, settings):
    put(settings, "a.json", 1)
    ingest_available(spark, settings)
    with pytest.raises(CheckpointMismatchError):
        ingest_available(
            spark, replace(settings, checkpoint=f"{settings.checkpoint}-new")
        )


def test_checkpoint_audit_classifies_real_checkpoint_folders(spark, settings, tmp_path):
    put(settings, "a.json", 1)
    ingest_available(spark, settings)
    checkpoints = enumerate([settings.checkpoint, f"{settings.checkpoint}-lost"])
    rows = [
        (n, "job", None, settings.destination, checkpoint, *[None] * 5)
        for n, checkpoint in checkpoints
    ]
    audit_df = audit_checkpoints(
        table(spark, "deployments", rows), list_objects(spark, str(tmp_path))
    )
    assert collect_sorted(audit_df) == [
        (0, 0, 0, 0, "ok"),
        (1, None, None, 0, "sink_ahead"),
    ]


def test_date_filter_prunes_partitions(spark, settings):
    put(settings, "a.json", 1)
    ingest_available(spark, settings)
    plan = get_physical_plan(
        read_sink(spark, settings.destination).filter("month = '03'")
    )
    assert "PartitionFilters: [isnotnull(month" in plan


def test_launch_records_source_listing_and_batch_progress(spark, settings, tmp_path):
    for value in range(3):
        put(settings, f"{value}.json", value)
    run = service.launch_ingest(
        spark, replace(settings, max_files=2), f"{tmp_path}/events", bounded=True
    )
    source_bytes = sum(path.stat().st_size for path in Path(settings.source).iterdir())
    report_df = service.build_launch_report(spark, run)
    assert collect_sorted(report_df) == [(3, source_bytes, 1, 1, "normal", 2, 3, 3)]
    listing_df = service.read_listing(spark, run.events_folder, run.attempt_id)
    assert collect_sorted(listing_df, "path") == [("0.json",), ("1.json",), ("2.json",)]
    progress_df = build_progress_table(read_events(spark, run.events_folder))
    assert collect_sorted(progress_df, "batch_id", "end_offset", "input_rows") == [
        (0, '{"logOffset":0}', 2),
        (1, '{"logOffset":1}', 1),
    ]


def test_launch_continues_after_listing_failure(
    spark, settings, tmp_path, monkeypatch, caplog
):
    def raise_permission_error(*_):
        raise PermissionError("listing refused")

    monkeypatch.setattr(service, "list_files", raise_permission_error)
    put(settings, "a.json", 1)
    run = service.launch_ingest(spark, settings, f"{tmp_path}/events", bounded=True)
    assert run.source_files is None
    assert "S3_LISTING_ERROR" in caplog.text
    assert values(spark, settings) == [1]


def test_diagnoses_launches_from_run_logs(spark, settings, tmp_path):
    events_dir = f"{tmp_path}/events"

    def launch_with_logging(value):
        Path(settings.source, f"{value}.json").write_text(
            json.dumps([{"value": value}] * 3)
        )
        with logging_to(spark, f"{tmp_path}/logs/{value}.log"), logging_failure():
            # These are dummy credentials, used to check log redaction.
            log_event("NOTE", path="s3a://made-up-key:made-up-secret@bucket/in")
            service.launch_ingest(
                spark,
                settings,
                events_dir,
                bounded=True,
                transform=make_failing_transform(2),
            )

    launch_with_logging(1)
    with pytest.raises(StreamingQueryException):
        launch_with_logging(2)
    diagnosis_df = launch_diagnosis(
        read_numbered_lines(spark, f"{tmp_path}/logs", "attempt_id")
    )
    failed_run, successful_run = collect_sorted(diagnosis_df.drop("attempt_id"))
    assert successful_run == (3, 0, False, "normal", None, None, None, None)
    assert failed_run[:4] == (0, 0, False, "failed")
    assert all("is not true" in error for error in failed_run[4:7])
    assert "made-up" not in (tmp_path / "logs/1.log").read_text()


def test_launch_accepts_object_store_inventory(spark, settings, tmp_path):
    inventory_df = spark.createDataFrame([(5,), (7,)], "size_bytes long")
    run = service.launch_ingest(
        spark, settings, f"{tmp_path}/events", bounded=True, inventory=inventory_df
    )
    assert (run.source_files, run.source_bytes) == (2, 12)


def test_event_recording_ignores_other_queries_and_stops_after_failure(
    spark, settings, tmp_path
):
    other_settings = make_settings(tmp_path / "other")
    events_dir = f"{tmp_path}/events"
    put(settings, "a.json", 1)
    put(other_settings, "a.json", 1)
    with pytest.raises(StreamingQueryException), record_events(
        spark, "watched", events_dir, 5
    ):
        ingest_available(spark, other_settings)
        await_termination(
            build_ingest_job(spark, settings, make_failing_transform(1)).start(
                interval=None, name="watched"
            )
        )
    await_termination(
        build_ingest_job(spark, settings).start(interval=None, name="watched")
    )
    events_df = read_events(spark, events_dir)
    assert events_df.count() == 2
    assert collect_sorted(
        build_lifecycle_table(events_df), "event", "name", "status"
    ) == [
        ("started", "watched", None),
        ("terminated", "watched", "failed"),
    ]


def test_idle_events_are_recorded(spark, settings, tmp_path, session_options, caplog):
    session_options({"spark.sql.streaming.noDataProgressEventInterval": "100ms"})
    caplog.set_level(logging.INFO, "landfall")
    events_dir = f"{tmp_path}/events"
    deadline = time.monotonic() + 60
    with record_events(spark, "idler", events_dir, 1):
        query = build_ingest_job(spark, settings).start(
            "100 milliseconds", name="idler"
        )
        while "QUERY_IDLE" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.05)
        query.stop()
    assert ("idle",) in collect_sorted(read_events(spark, events_dir), "kind")


def test_small_input_files_are_coalesced_into_few_sink_files(spark, settings):
    parallelism = spark.sparkContext.defaultParallelism
    for value in range(100 * parallelism):
        put(settings, f"{value}.json", value)
    ingest_available(spark, settings)
    assert values(spark, settings) == list(range(100 * parallelism))
    assert len(read_data_files(settings)) <= parallelism + 1

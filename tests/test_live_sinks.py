"""Test maintenance of a sink written by the ingest job. Data loss and orphan files are simulated."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from landfall.schema import RECORD_SCHEMA
from landfall.settings import IngestSettings
from landfall.sinks.backfill import backfill
from landfall.sinks.partitioned import read_sink
from landfall.sinks.upkeep import build_maintenance_report
from landfall.sources.landing import write_records
from landfall.streaming.columnar import build_parquet_replication_job
from landfall.streaming.healing import replay_missing_records, build_replay_report
from landfall.streaming.ingest import ingest_available
from tests.support import at, collect_sorted


def records(spark, *days):
    rows = [
        ("a", "n", day, day and at(f"2025-12-{day:02d}T10:00:00.123456"))
        for day in days
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1)


def ingest(spark, settings, *days):
    write_records(records(spark, *days), settings.source)
    ingest_available(spark, settings)


@pytest.fixture
def settings(spark, tmp_path):
    """Return settings for a sink with two committed batches and one uncommitted file."""
    ingest_settings = IngestSettings(
        *(f"{tmp_path}/{name}" for name in ("in", "the sink", "state"))
    )
    ingest(spark, ingest_settings, 1, 4, None)
    ingest(spark, ingest_settings, 1, 5)
    Path(
        ingest_settings.destination, "year=2025/month=12/day=04/stray.json"
    ).write_text('{"value":99}\n')
    return ingest_settings


def test_maintenance_audits_reconciles_and_compacts(spark, settings, tmp_path):
    source_df = records(spark, 1, 1, 4, 5, 5, None)
    report_df = build_maintenance_report(
        source_df, settings.destination, f"{tmp_path}/compacted"
    )
    assert collect_sorted(report_df.drop("committed_bytes")) == [
        (None, 1, 0, 1, None, 0, None, 1, 1),
        (date(2025, 12, 1), 2, 0, 2, 2, 0, None, 2, 1),
        (date(2025, 12, 4), 1, 1, 1, 4, 0, 2, 1, 1),
        (date(2025, 12, 5), 1, 0, 1, 5, 1, 0, 1, 1),
    ]
    ingest(spark, settings, 6)
    assert read_sink(spark, settings.destination).count() == 6


def test_ingests_gzip_input_and_compresses_compacted_output(spark, tmp_path):
    settings = IngestSettings(
        *(f"{tmp_path}/{name}" for name in ("in", "out", "state"))
    )
    source_df = records(spark, *[1, 2] * 500)
    write_records(source_df, settings.source, compress=True)
    assert [path.suffix for path in Path(settings.source).iterdir()] == [".gz"]
    ingest_available(spark, settings)
    report_df = build_maintenance_report(
        source_df, settings.destination, f"{tmp_path}/compacted"
    )
    assert (
        collect_sorted(report_df, "records", "unmatched", "compacted_records")
        == [(500, 0, 500)] * 2
    )
    original_bytes, compacted_bytes = (
        b"".join(
            path.read_bytes() for path in sorted((tmp_path / name).rglob("part-*"))
        )
        for name in ("out", "compacted")
    )
    assert (
        gzip.decompress(compacted_bytes) == original_bytes
        and len(compacted_bytes) < len(original_bytes) / 4
    )


def test_replay_restores_missing_records_idempotently(spark, settings):
    source_df = records(spark, 1, 4, 4, *[7] * 250, None, None)
    for should_ingest in (False, True, True):
        missing_df = replay_missing_records(source_df, settings, "first")
        if should_ingest:
            ingest_available(spark, settings)
    repaired_df = read_sink(spark, settings.destination)
    assert collect_sorted(repaired_df.groupBy("value").count()) == [
        (None, 2),
        (1, 2),
        (4, 2),
        (5, 1),
        (7, 250),
    ]
    assert collect_sorted(
        build_replay_report(missing_df, repaired_df),
        "copies_before",
        "replayed",
        "event_date",
    ) == [
        (0, 250, date(2025, 12, 7)),
        (1, 1, None),
        (1, 1, date(2025, 12, 4)),
    ]


def test_parquet_replication_reads_each_committed_file_once(spark, settings, tmp_path):
    def replicate():
        replica_dirs = f"{tmp_path}/columns", f"{tmp_path}/follower"
        job = build_parquet_replication_job(
            spark, settings.destination, *replica_dirs, max_files=3
        )
        job.drain()
        return collect_sorted(job.read())

    assert len(replicate()) == 5
    ingest(spark, settings, 4)
    assert replicate() == collect_sorted(read_sink(spark, settings.destination))
    with pytest.raises(ValueError, match="no commit log"):
        build_parquet_replication_job(
            spark, settings.source, f"{tmp_path}/a", f"{tmp_path}/b"
        )


def test_stream_continues_appending_to_backfilled_partitions(spark, settings):
    backfill(
        records(spark, 2, 5), settings.destination, date(2025, 12, 1), date(2025, 12, 4)
    )
    ingest(spark, settings, 1)
    assert collect_sorted(read_sink(spark, settings.destination), "value") == [
        (None,),
        (1,),
        (2,),
        (5,),
    ]

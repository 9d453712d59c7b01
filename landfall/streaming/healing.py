"""Backfill a sink by replaying its missing records through its ingest job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    format_string,
    least,
    lit,
    pmod,
    repeat,
    sequence,
    xxhash64,
    zeroifnull,
)

from landfall.functions import json_text
from landfall.functions.dates import partition_date
from landfall.functions.numbers import floor_div
from landfall.operators.joins import lookup_join
from landfall.reports.sink import find_count_mismatches
from landfall.schema import RECORD_COLUMNS
from landfall.settings import IngestSettings
from landfall.sinks.partitioned import read_sink
from landfall.sinks.versioned import KeyedTable
from landfall.sources.json_files import source_file_name
from landfall.sources.landing import write_named_files
from landfall.storage import hadoop

_REPLAY_FILE_PREFIX = "replay_"
_COPIES_PER_PART = 100
_RECORDS_PER_FILE = 500_000


def replay_missing_records(
    expected: DataFrame, settings: IngestSettings, name: str
) -> DataFrame:
    """Write only the copies of ``expected`` records missing from the sink to the source folder.

    Safe to call while the ingest job is running. Returns each missing record with its
    ``source_copies`` and ``sink_copies``. That result is snapshotted in the checkpoint the first
    time ``name`` is used, and the replay files are derived only from the snapshot. Because the job
    reads each path once, rerunning a replay or resuming it after a crash is idempotent, whether or
    not its files were ingested. Wait for them to be ingested before replaying under another name.
    """
    spark = expected.sparkSession
    folder = f"{settings.checkpoint.rstrip('/')}/replays/{name}"
    actual = read_sink(spark, settings.destination, file_format=settings.sink_format)
    mismatches = (
        find_count_mismatches(expected, actual)
        .filter(col("problem") == "lost")
        .drop("problem")
    )
    snapshot = KeyedTable(spark, folder, mismatches.schema, RECORD_COLUMNS)
    if snapshot.next_version() == 0:
        snapshot.upsert(mismatches, 0)
    missing = snapshot.read()
    if not hadoop.is_file(spark, f"{folder}/landed"):
        write_named_files(_build_file_parts(missing, name), settings.source)
        hadoop.write_text(spark, f"{folder}/landed", "")
    return missing


def build_replay_report(missing: DataFrame, sink: DataFrame) -> DataFrame:
    """Report each ``missing`` record's partition date and sink counts before and after replay."""
    sink_counts = sink.groupBy(*RECORD_COLUMNS).agg(
        count("*").alias("copies"), F.max(partition_date()).alias("event_date")
    )
    copies_before = col("sink_copies")
    copies_after = zeroifnull("copies")
    return lookup_join(missing, sink_counts, RECORD_COLUMNS, "left").select(
        *RECORD_COLUMNS,
        "source_copies",
        copies_before.alias("copies_before"),
        (copies_after - copies_before).alias("replayed"),
        copies_after.alias("copies_after"),
        "event_date",
    )


def is_replayed() -> Column:
    """Return whether a source record came from a replay file rather than from a producer."""
    return source_file_name().startswith(_REPLAY_FILE_PREFIX)


def _build_file_parts(missing: DataFrame, name: str) -> DataFrame:
    """Hash-partition the missing JSON lines into files, splitting large copy counts into parts."""
    missing_copies = col("source_copies") - col("sink_copies")
    part = col("part")
    num_files = (
        missing.agg(F.sum(missing_copies)).first()[0] or 0
    ) // _RECORDS_PER_FILE + 1
    parts = sequence(lit(0), floor_div(missing_copies - 1, _COPIES_PER_PART))
    copies = least(missing_copies - part * _COPIES_PER_PART, lit(_COPIES_PER_PART))
    line = concat(json_text.encode(*RECORD_COLUMNS), lit("\n"))
    part_hash = xxhash64(line, part)
    return missing.withColumn("part", explode(parts)).select(
        format_string(
            "%s_%06d.json", lit(_REPLAY_FILE_PREFIX + name), pmod(part_hash, num_files)
        ).alias("path"),
        part_hash.alias("part_no"),
        repeat(line, copies.cast("int")).cast("binary").alias("content"),
    )

"""Tests for the on-disk output of table maintenance jobs. The malformed JSON is synthetic."""

import uuid
import zlib
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from landfall.operators.enrich import enrich
from landfall.schema import RECORD_SCHEMA
from landfall.sinks.array_split import split_arrays
from landfall.sinks.backfill import backfill
from landfall.sinks.compaction import compact
from landfall.sinks.latest import LatestRecordsTable
from landfall.sinks.partitioned import append_partitioned, read_sink, summarize_sink
from landfall.sinks.quarantine import route_records
from landfall.sinks.repair import repair_timestamps
from landfall.sinks.versioned import AppendTable, KeyedTable
from tests.awkward_tables import feed_records
from tests.support import (
    at,
    sort_rows,
    number_lines,
    get_physical_plan,
    collect_sorted,
    table,
)

KEY_VALUE_SCHEMA = "key string, value int"


def make_landed_lines(spark, *lines):
    return table(spark, "landed_lines", number_lines(1, lines))


def test_every_record_is_routed_to_table_or_quarantine(spark, tmp_path):
    lines = make_landed_lines(
        spark,
        '[{"id":"good"}, {"id": "bad", "value": "7"}]',
        ' {"timestamp":"soon","value":null}',
        '{"timestamp":1709618828000}',
        "a,b",
    )
    quarantine = route_records(lines, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    assert collect_sorted(read_sink(spark, f"{tmp_path}/table"), "id") == [("good",)]
    assert collect_sorted(quarantine, "line_no", "pos", "reason", "raw_text") == [
        (1, 1, "bad_value", '{"id": "bad", "value": "7"}'),
        (2, 0, "bad_timestamp", ' {"timestamp":"soon","value":null}'),
        (3, 0, "time_out_of_range", '{"timestamp":1709618828000}'),
        (4, 0, "malformed_line", "a,b"),
    ]


def test_timestamp_repair_rerun_adds_only_new_records(spark, tmp_path):
    line = '{"timestamp":1709618828123}'
    repair_timestamps(make_landed_lines(spark, line), str(tmp_path))
    repaired = repair_timestamps(make_landed_lines(spark, line, line), str(tmp_path))
    expected_time = at("2024-03-05T06:07:08.123")
    assert collect_sorted(repaired, "line_no", "timestamp") == [
        (1, expected_time),
        (2, expected_time),
    ]
    assert (tmp_path / "year=2024/month=03/day=05").is_dir()


def test_array_chunks_span_lines_and_preserve_unknown_fields(spark, tmp_path):
    lines = make_landed_lines(
        spark, '[{"x": 1.10}, {"value":"7"}, {}]', '{"id":"no array"}', '[{"id":4}]'
    )
    assert split_arrays(lines, str(tmp_path), piece_records=2) == 2
    assert [path.read_text() for path in sorted(tmp_path.iterdir())] == [
        '{"x": 1.10}\n{"value":"7"}\n',
        '{}\n{"id":4}\n',
    ]


def test_compaction_preserves_lines_and_splits_large_partition(
    spark, tmp_path, session_options
):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_path = "s3a://out/t/year=2025/month=03/day=01/"
    texts = [f"é{n % 300:07d}" for n in range(400)]
    lines = table(
        spark,
        "sink_lines",
        ((f"{partition_path}{n % 50}", n, t) for n, t in enumerate(texts)),
    )
    (report,) = compact(lines, lines.select("path"), f"{tmp_path}/new", 1000).collect()
    files = list(tmp_path.glob("new/*/year=2025/month=03/day=01/part-*"))
    assert sorted(
        line for path in files for line in path.read_text().splitlines()
    ) == sorted(texts)
    assert 1 < len(files) <= 4
    crc_sum = sum(zlib.crc32(text.encode()) for text in texts)
    assert report == (partition_path, 50, 400, 4000, crc_sum, len(files))


def test_backfill_replaces_date_range_without_modifying_existing_files(spark, tmp_path):
    def make_records(values_by_day):
        rows = [
            ("a", "n", value, at(f"2025-12-0{day}")) for day, value in values_by_day
        ]
        return spark.createDataFrame(rows, RECORD_SCHEMA)

    root = f"{tmp_path}/a table"
    append_partitioned(enrich(make_records([(1, 1), (2, 2), (3, 3)])), root)
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.json")}
    for _ in range(2):
        feed = make_records([(1, 10), (2, 20), (2, 20), (4, 40), (5, 50)])
        backfill(feed, root, date(2025, 12, 2), date(2025, 12, 4))
        backfilled = read_sink(spark.newSession(), root)
        assert collect_sorted(backfilled, "day", "value", "processing_status") == [
            (day, value, "processed")
            for day, value in [("01", 1), ("02", 20), ("02", 20), ("04", 40)]
        ]
    summary = summarize_sink(spark, root)
    assert collect_sorted(summary, "day", "row_count") == [
        ("01", 1),
        ("02", 2),
        ("04", 1),
    ]
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert [path.name for path in tmp_path.iterdir()] == ["a table"]


def test_append_table_ignores_duplicate_and_uncommitted_versions(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_sorted(append_table.read()) == []
    for version in (0, 1, 1):
        append_table.append(
            spark.createDataFrame([("a", version)], KEY_VALUE_SCHEMA), version
        )
    uncommitted_dir = tmp_path / f"{2:012d}-{uuid.uuid4().hex}"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert collect_sorted(append_table.read()) == [("a", 0), ("a", 1)]


def test_keyed_table_preserves_history_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    expected_states = [{}]
    for version, key in enumerate(["a", None, "b", "a", None, "c", "c"]):
        assert keyed_table.next_version() == version
        keyed_table.upsert(
            spark.createDataFrame([(key, version)], KEY_VALUE_SCHEMA), version
        )
        expected_states.append(expected_states[-1] | {key: version})
    for version, state in enumerate(expected_states):
        assert collect_sorted(keyed_table.read(before=version)) == sort_rows(
            state.items()
        )
    assert collect_sorted(keyed_table.read()) == sort_rows(expected_states[-1].items())
    with pytest.raises(LookupError, match="lacks version 8"):
        keyed_table.upsert(keyed_table.read(), 9)
    with pytest.raises(LookupError, match="lacks version 6"):
        replace(keyed_table, snapshot_every=32).upsert(keyed_table.read(), 7)


def test_small_batch_does_not_shuffle_or_rewrite_large_state(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    state = spark.range(200_000).selectExpr(
        "string(nullif(id, 0)) AS key", "int(id) AS value"
    )
    keyed_table.upsert(state, 0)
    batch = spark.createDataFrame(
        [(str(n) if n else None, -n) for n in range(10)], KEY_VALUE_SCHEMA
    )
    keyed_table.upsert(batch.filter("value < -4"), 1)

    result = keyed_table.read_keys(batch)
    assert dict(collect_sorted(result)) == {
        str(n) if n else None: n if n < 5 else -n for n in range(10)
    }
    assert "PushedFilters: [Or(In(_bucket" in get_physical_plan(result)
    (delta_dir,) = tmp_path.glob(f"*/{1:012d}-*")
    assert spark.read.parquet(str(delta_dir)).count() == 5


def test_merge_is_commutative_idempotent_and_atomic(spark, tmp_path):
    feed = table(spark, "feed_records", feed_records())
    first_batch = feed.filter("file_id < 3")
    second_batch = feed.filter("file_id >= 3")
    full_table, incremental_table = (
        LatestRecordsTable(spark, f"{tmp_path}/{n}", feed.schema) for n in "ab"
    )
    full_table.merge(feed)
    for batch in (second_batch, first_batch, second_batch):
        incremental_table.merge(batch)
    with pytest.raises(Exception, match="made-up failure"):
        failing_expr = when(
            col("id").isNotNull(), raise_error("made-up failure").cast("int")
        )
        incremental_table.merge(first_batch.withColumn("value", failing_expr))
    assert collect_sorted(incremental_table.read()) == collect_sorted(full_table.read())
    assert collect_sorted(incremental_table.read_set_aside()) == collect_sorted(
        feed.filter("id IS NULL")
    )

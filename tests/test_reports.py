"""Boundary and tie-breaking tests for reports, using synthetic rows and hand-computed results."""

import json
from datetime import date, timedelta

from landfall.reports.attempts import find_crash_loops, classify_failures
from landfall.reports.batches import (
    find_batch_discontinuities,
    compute_daily_throughput,
    compute_pickup_delays,
    compute_recovery_times,
)
from landfall.reports.delivery import find_expirable_objects, get_file_delivery_status
from landfall.reports.deployments import get_readable_files, summarize_source_inventory
from landfall.reports.events import find_idle_periods, build_progress_table
from landfall.reports.feed import compute_watermark_loss
from landfall.reports.sink import (
    audit_commits,
    find_partition_gaps,
    summarize_partitions,
    reconcile,
)
from landfall.reports.store import small_files
from tests.support import at, number_lines, collect_sorted, table

PARTITION_PATH = "out/year=2025/month=03/day=01"


def timestamp_at_second(number):
    return at("2025-03-01") + timedelta(seconds=number)


def deployments(spark, *folders):
    rows = [
        (n, "job", *paths, *[None] * (8 - len(paths)))
        for n, paths in enumerate(folders)
    ]
    return table(spark, "deployments", rows)


def attempt(number, exit_code, reason=None, finished=True, deployment=1):
    finished_at = timestamp_at_second(10 * number + 5) if finished else None
    return (
        number,
        deployment,
        "pod",
        0,
        timestamp_at_second(10 * number),
        finished_at,
        exit_code,
        reason,
        None,
        1,
        1,
    )


def batches(spark, *specs):
    """Build progress events from (attempt ID, start second, overrides) tuples, duplicating each."""
    rows = []
    for event_no, (attempt_id, start, overrides) in enumerate(specs, start=1):
        defaults = {
            "id": "q",
            "batchId": 0,
            "numInputRows": 1,
            "timestamp": timestamp_at_second(start).isoformat(),
        }
        rows.append(
            (
                attempt_id,
                event_no,
                "progress",
                timestamp_at_second(0),
                json.dumps(defaults | overrides),
            )
        )
    return table(spark, "listener_events", rows * 2)


def test_source_inventory(spark):
    sizes = {"in/a": 2**17, "in/sub/_b": 2**18, "in/sub/": 9, "in-old/c": 0, "bare/": 0}
    objects = table(
        spark,
        "store_objects",
        [(*item, timestamp_at_second(0)) for item in sizes.items()],
    )
    sources = deployments(
        spark, *([uri] for uri in ("in", "in/sub/", "in-old", "bare", "IN", ""))
    )
    assert collect_sorted(summarize_source_inventory(sources, objects)) == [
        (0, "ok", 2, 393_216, 0.38, 0.0, 262_144),
        (1, "ok", 1, 262_144, 0.25, 0.0, 262_144),
        (2, "empty", 1, 0, 0.0, 0.0, 0),
        (3, "empty", 0, 0, 0.0, 0.0, None),
        (4, "missing", 0, 0, 0.0, 0.0, None),
        (5, "unset", 0, 0, 0.0, 0.0, None),
    ]


def test_partition_summary(spark):
    default_partition = "out/" + "/".join(
        f"{c}=__HIVE_DEFAULT_PARTITION__" for c in ("year", "month", "day")
    )
    line_counts = {
        f"{PARTITION_PATH}/a": 2,
        f"{PARTITION_PATH}/b": 1,
        f"{default_partition}/c": 4,
        "out/loose": 8,
        f"{PARTITION_PATH}/stray": 16,
    }
    lines = [
        row
        for path, count in line_counts.items()
        for row in number_lines(path, [""] * count)
    ]
    committed_paths = [*list(line_counts)[:4], f"{PARTITION_PATH}/no lines"]
    commits = [
        (path, "out/", n, 10**n, timestamp_at_second(n))
        for n, path in enumerate(committed_paths)
    ] * 2
    result = summarize_partitions(
        table(spark, "sink_lines", lines), table(spark, "sink_commits", commits)
    )
    assert collect_sorted(result) == [
        ("out/", None, None, None, 2, 1100, 12, timestamp_at_second(3)),
        ("out/", "2025", "03", "01", 2, 11, 3, timestamp_at_second(1)),
    ]


def test_commit_audit_and_partition_gaps(spark):
    earlier_path = "out/year=2025/month=02/day=26/a"
    invalid_date_path = "out/year=2025/month=02/day=30/a"
    commits = [
        (path, "out/", 7, 5, timestamp_at_second(0))
        for path in (f"{PARTITION_PATH}/a", earlier_path, invalid_date_path)
    ]
    sizes = {
        f"{PARTITION_PATH}/a": 5,
        earlier_path: 4,
        f"{PARTITION_PATH}/stray": 1,
        f"{PARTITION_PATH}/": 0,
        "out/other": 1,
    }
    commits = table(spark, "sink_commits", commits * 2)
    objects = table(
        spark,
        "store_objects",
        [(*item, timestamp_at_second(0)) for item in sizes.items()],
    )
    assert collect_sorted(audit_commits(objects, commits)) == [
        (earlier_path, "size_differs", 4, 5, 7),
        (invalid_date_path, "missing", None, 5, 7),
        (f"{PARTITION_PATH}/stray", "uncommitted", 1, None, None),
    ]
    assert collect_sorted(find_partition_gaps(commits)) == [
        ("out/", date(2025, 2, 27), date(2025, 2, 28), 2)
    ]


def test_reconciliation_counts_source_records_up_to_last_processing_time(spark):
    def make_sink_line(record_id):
        timestamps = {
            "timestamp": timestamp_at_second(0.001).isoformat(),
            "processed_at": timestamp_at_second(60).isoformat(),
        }
        return json.dumps({"id": record_id, **timestamps})

    arrivals = [
        ("even", 0),
        ("even", 0),
        ("lost", 0),
        ("lost", 60),
        ("later", 60.000001),
    ]
    feed = [
        (
            file_id,
            1,
            timestamp_at_second(arrival_second),
            record_id,
            None,
            None,
            timestamp_at_second(0.001999),
        )
        for file_id, (record_id, arrival_second) in enumerate(arrivals)
    ]
    lines = number_lines(
        f"{PARTITION_PATH}/a", map(make_sink_line, ["even", "even", "lost", "later"])
    )
    result = reconcile(
        table(spark, "feed_records", feed),
        table(spark, "sink_lines", lines),
        table(
            spark,
            "sink_commits",
            [(f"{PARTITION_PATH}/a", "out/", 0, 1, timestamp_at_second(0))] * 2,
        ),
    )
    assert collect_sorted(result.drop("name", "value")) == [
        ("later", timestamp_at_second(0.001), 0, 1, "surplus"),
        ("lost", timestamp_at_second(0.001), 2, 1, "lost"),
    ]


def test_failure_classification(spark):
    attempts = [
        attempt(1, 137),
        attempt(2, 1, "ImagePullBackOff"),
        attempt(3, None, "ImagePullBackOff"),
        attempt(4, 1, "oomkilled"),
        attempt(5, 1, deployment=2),
        attempt(6, 143, "OOMKilled"),
        attempt(7, 0),
        attempt(8, None, "OOMKilled", finished=False),
    ]
    lines = number_lines(1, ["403 Forbidden"]) + number_lines(
        2, ["fine", "403 Forbidden", "403 Forbidden"]
    )
    lines += number_lines(5, ["ClassNotFoundException", "\tat OutOfMemoryError"]) * 2
    result = classify_failures(
        table(spark, "job_attempts", attempts), table(spark, "run_log_lines", lines)
    )
    assert collect_sorted(result) == [
        (1, 1, "memory", None, 2),
        (2, 1, "access_denied", 2, 1),
        (3, 1, "image_pull", None, 1),
        (4, 1, "other", None, 1),
        (5, 2, "memory", 2, 2),
    ]


def test_crash_loop_requires_three_consecutive_failures(spark):
    exit_codes = [1, 1, 143, 1, 137, None, 0, 1, 1]
    attempts = [
        *(attempt(n, code) for n, code in enumerate(exit_codes)),
        attempt(9, 1, deployment=2),
    ]
    loops = find_crash_loops(table(spark, "job_attempts", attempts))
    assert collect_sorted(loops) == [
        (1, 3, 5, timestamp_at_second(30), timestamp_at_second(55), 3, 1, 1, False)
    ]


def test_batch_continuity(spark):
    attempts = table(spark, "job_attempts", [attempt(1, 1), attempt(2, 0)])
    events = batches(
        spark,
        (1, 0, {"batchId": 5}),
        (1, 1, {"batchId": 6}),
        (2, 1, {"batchId": 6}),
        (2, 2, {"batchId": 7, "numInputRows": 0}),
        (2, 3, {"batchId": 8}),
        (2, 4, {"batchId": 9, "id": "other"}),
        (9, 5, {"batchId": 0}),
    )
    assert collect_sorted(find_batch_discontinuities(attempts, events)) == [
        (2, 3, 1, "replay", 6, 6, True),
        (2, 5, 1, "gap", 8, 6, False),
        (2, 6, 1, "new_checkpoint", 9, 8, False),
    ]


def test_recovery_time_ends_at_first_batch_of_another_attempt(spark):
    attempts = [
        *map(attempt, [1, 2, 3, 4], [1, 137, 0, 1]),
        attempt(5, 0, deployment=2),
    ]
    starts = [(3, 14.999), (1, 15), (3, 15), (2, 15), (2, 25), (3, 26.0019), (5, 50)]
    events = batches(spark, *((*start, {}) for start in starts))
    assert collect_sorted(
        compute_recovery_times(table(spark, "job_attempts", attempts), events)
    ) == [
        (1, 1, timestamp_at_second(15), 2, timestamp_at_second(15), 0),
        (2, 1, timestamp_at_second(25), 3, timestamp_at_second(26.0019), 1001),
        (4, 1, timestamp_at_second(45), None, None, None),
    ]


def test_pickup_within_ten_seconds_is_on_time(spark):
    arrival_seconds = {
        "in/a": 9,
        "in/b": 10,
        "in/c": 20,
        "in/d": 21,
        "in/_e": 0,
        "in/sub/f": 0,
    }
    objects = table(
        spark,
        "store_objects",
        [(path, 1, timestamp_at_second(s)) for path, s in arrival_seconds.items()],
    )
    files = get_readable_files(deployments(spark, ["in"]), objects)
    attempts = table(spark, "job_attempts", [attempt(1, 0, deployment=0)])
    events = batches(spark, (1, 20, {}), (1, 30, {"numInputRows": 0}))
    assert collect_sorted(
        compute_pickup_delays(files, attempts, events), "path", "delay_ms", "on_time"
    ) == [
        ("in/a", 11_000, False),
        ("in/b", 10_000, True),
        ("in/c", 0, True),
        ("in/d", None, False),
    ]


def test_daily_throughput(spark):
    durations = {-1: 0, 0: 10_000, 1: 10_001, 2: 9_999}
    batch_specs = (
        (1, s, {"durationMs": {"triggerExecution": ms}}) for s, ms in durations.items()
    )
    attempts = table(spark, "job_attempts", [attempt(1, 0)])
    assert collect_sorted(
        compute_daily_throughput(attempts, batches(spark, *batch_specs, (1, 3, {})))
    ) == [
        (1, date(2025, 2, 28), 1, 1, 0, None, 0, 0),
        (1, date(2025, 3, 1), 3, 3, 30_000, 0.1, 10_001, 1),
    ]


def test_watermark_from_earlier_arrivals_drops_only_strictly_older_rows(spark):
    # (arrival time, event time) for each row, in seconds.
    times = [
        (0, 0),
        (0, -90_000),
        (1, -3600),
        (1, -3600.000001),
        (1, -21_601),
        (1, 999_999),
    ]
    rows = [
        (
            n,
            1,
            timestamp_at_second(arrival),
            None,
            None,
            None,
            timestamp_at_second(event),
        )
        for n, (arrival, event) in enumerate(times)
    ]
    feed = table(
        spark,
        "feed_records",
        [*rows, (9, 1, timestamp_at_second(1), None, None, None, None)],
    )
    assert collect_sorted(
        compute_watermark_loss(feed), "delay_hours", "records", "dropped"
    ) == [
        (1, 6, 2),
        (6, 6, 1),
        (24, 6, 0),
        (168, 6, 0),
    ]


def test_idle_periods_span_missing_event_numbers(spark):
    kinds = {1: "idle", 5: "idle", 6: "progress", 7: "idle"}
    events = [
        (1, number, kind, timestamp_at_second(-number), None)
        for number, kind in kinds.items()
    ]
    assert collect_sorted(
        find_idle_periods(table(spark, "listener_events", events * 2))
    ) == [
        (1, 1, 5, 2, timestamp_at_second(-5), timestamp_at_second(-1), "progress"),
        (1, 7, 7, 1, timestamp_at_second(-7), timestamp_at_second(-7), None),
    ]


def test_small_files(spark):
    large_partition = "out/year=2025/month=03/day=02"
    sizes = {
        f"{PARTITION_PATH}/a": 2**20 - 1,
        f"{PARTITION_PATH}/b": 2**20,
        f"{large_partition}/a": 2**27,
        f"{large_partition}/b": 1,
    }
    objects = table(
        spark,
        "store_objects",
        [(*item, timestamp_at_second(0)) for item in sizes.items()],
    )
    assert collect_sorted(small_files(objects)) == [
        (f"{PARTITION_PATH}/", 2, 2**21 - 1, 1, 2**20 - 1, 1)
    ]


def test_offsets_are_preserved_as_json(spark):
    offsets = [("abc", {"z": 1, "a": [1, "x"]}), (None, 7), ("7", 'say "hi"')]
    sources = [{"startOffset": start, "endOffset": end} for start, end in offsets]
    event = (1, 1, "progress", timestamp_at_second(0), json.dumps({"sources": sources}))
    result = build_progress_table(table(spark, "listener_events", [event]))
    assert collect_sorted(result, "source_no", "start_offset", "end_offset") == [
        (1, '"abc"', '{"z":1,"a":[1,"x"]}'),
        (2, None, "7"),
        (3, '"7"', r'"say \"hi\""'),
    ]


def test_delivery_status_and_expirable_objects(spark):
    # Source file -> (modification time in seconds, ID of the batch that read it at second 10).
    sources = {
        "a": (10, 0),
        "b": (11, 0),
        "c": (0, 1),
        "d": (0, 2),
        "e": (0, 13),
        "f": (0, None),
    }
    objects = [
        (f"in/{name}", 1, timestamp_at_second(modified))
        for name, (modified, _) in sources.items()
    ]
    checkpoint_paths = ["state/commits/12", "state/commits/3", "state/offsets/2"]
    objects += [
        (path, 1, timestamp_at_second(0))
        for path in (
            *checkpoint_paths,
            f"{PARTITION_PATH}/0",
            f"{PARTITION_PATH}/1",
            "shared/a",
        )
    ]
    objects += [
        (f"{PARTITION_PATH}/x", 1, timestamp_at_second(11)),
        (f"{PARTITION_PATH}/y", 1, timestamp_at_second(12)),
    ]
    checkpoint_files = [
        ("state/", f"in/{name}", sources[name][1], timestamp_at_second(10))
        for name in "abcde"
    ]
    # Batch 0 lost a file from an earlier run, batch 1 has a size mismatch, batch 2 was skipped.
    outputs = [(0, 0, 1, 10), ("gone", 0, 1, 9), (1, 1, 2, 12), (2, 2, 1, 9)]
    commits = [
        (f"{PARTITION_PATH}/{name}", "out/", batch_id, size, timestamp_at_second(s))
        for name, batch_id, size, s in outputs
    ]
    tables = (
        deployments(
            spark,
            ("in", "out", "state"),
            ("shared", "out", "state/"),
            ("shared", "", ""),
        ),
        table(spark, "store_objects", objects),
        table(spark, "sink_commits", commits),
        table(
            spark,
            "checkpoint_files",
            [
                *checkpoint_files,
                *checkpoint_files,
                ("state/", "shared/a", 0, timestamp_at_second(10)),
            ],
        ),
    )
    assert collect_sorted(
        get_file_delivery_status(*tables), "deployment_id", "path", "status"
    ) == [
        (0, "in/a", "delivered"),
        (0, "in/b", "overwritten"),
        (0, "in/c", "damaged"),
        (0, "in/d", "no_output"),
        (0, "in/e", "unfinished"),
        (0, "in/f", "unread"),
        (1, "shared/a", "delivered"),
        (2, "shared/a", "unread"),
    ]
    checkpoint_entry = ("state/offsets/2", "checkpoint")
    assert collect_sorted(
        find_expirable_objects(*tables, timestamp_at_second(10)), "path", "kind"
    ) == [checkpoint_entry]
    assert collect_sorted(
        find_expirable_objects(*tables, timestamp_at_second(99)), "path", "kind"
    ) == [
        ("in/a", "source"),
        (f"{PARTITION_PATH}/x", "stray"),
        checkpoint_entry,
    ]

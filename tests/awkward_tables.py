"""Small operational tables covering edge cases. All rows, including corrupt ones, are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import at, number_lines, table

JSON_LINES = [
    '{"id":"a","name":"n","value":1,"timestamp":"2025-12-05T06:07:08Z"}',
    '  {"id":"padded"}\t',
    "",
    " \t ",
    "[]",
    "{}",
    '[{"id":"a","value":1},{"id":"b","value":"x"} , {"id":"c","value":3}]',
    '{"ID":"upper","VALUE":2,"extra":{"deep":[1,{"a":null}]},"a.b":1,"":true,"odd `key":[]}',
    '{"id":"text","value":"7"}',
    '{"id":"fraction","value":7.0}',
    '{"id":"exponent","value":1e2}',
    '{"id":"boolean","value":true}',
    '{"id":"empty","value":"","timestamp":""}',
    '{"id":"nested","value":[1],"timestamp":{"at":1}}',
    '[{"value":2147483647},{"value":2147483648},{"value":-2147483648},{"value":-2147483649}]',
    '{"id":null,"name":null,"value":null,"timestamp":null,"always_null":null}',
    '{"id":12,"name":{"b": 1, "a": [true, null]}}',
    '{"id":false,"name":1.5,"huge":123456789012345678901234567890123456789012}',
    r'{"id":"é\n\"q\"\\","name":"é 🔥 },{ ]"}',
    '{"timestamp":"2025-12-31T23:30:00-02:00"}',
    '{"timestamp":"2025-12-31T23:30:00+0530"}',
    '{"timestamp":"2025-12-31T23:30:00.123456789"}',
    '{"timestamp":"2025-12-31T23:30Z"}',
    '{"timestamp":"2025-12-31T23:30"}',
    '{"timestamp":"1969-12-31T23:59:59.999500Z"}',
    '{"timestamp":"0001-01-01T00:00:00Z"}',
    '{"timestamp":"9999-12-31T23:59:59-01:00"}',
    '{"timestamp":"2024-02-29"}',
    '{"timestamp":"2025-02-29"}',
    '{"timestamp":"2025-12-01T25:00:00Z"}',
    '[{"timestamp":"12:30"},{"timestamp":"2025"},{"timestamp":"2025-1-2"},{"timestamp":"now"}]',
    '[{"timestamp":0},{"timestamp":-1},{"timestamp":1764655328},{"timestamp":1764655328.5}]',
    '[{"id":"ms","timestamp": 1764655328123},{"timestamp":"1764655328123"}]',
    '{"timestamp":-1764655328123}',
    '{"id":"beyond 64 bits","timestamp":1764655328123456789}',
    '{"id":"cut","value":"x","na',
    '[{"id":"a"},{"id":"cut',
    '{"id":"a","value":tru}',
    '{"id":"a","value":NaN}',
    "{'id':'single quotes'}",
    '{"id":"trailing comma",}',
    r'{"id":"a","name":"bad \q escape","value":1}',
    '{"id":"a","name":"raw \t tab","value":1}',
    '[{"id":"a","name":{"a":1,}},{"id":"b"}]',
    '[{"id":"a"},2]',
    '[{"id":"a"},null]',
    '[[{"id":"a"}]]',
    '["{}"]',
    "null",
    "404",
    '"text"',
    "a,b,1,2025-12-01",
]

DOCUMENTS = [
    ["{", '  "id": "pretty",', "", '  "value": 1', "}"],
    [
        "[ {",
        '  "id": "}{", "name": {"a": [1]}',
        "}, {",
        '  "id": "b"',
        '}, {"id": "c"} ]',
        " ",
    ],
    ["[", '{"id": "one per line"}', ",", '{"id": "last"}', "]"],
    ["[", "]"],
    ["[", '{"id": "cut off"', "},", "{"],
    ["[", '{"id": "a"}', '{"id": "no comma"}', "]"],
    ["[", '{"id": "trailing comma"', "},", "]"],
    ["[", '{"id": "a"', "}, 2", "]"],
    ["[", '2, {"id": "a"}', "]"],
    ["[", '[{"id": "nested"}]', "]"],
    ["[", '{"id": "a"}', "] junk"],
    ["[", '{"id": "a"}', "]", '[{"id": "second array"}]'],
    ["{", '"id": "first"', "}", "{", '"id": "second"', "}"],
    ["{", '"id": "a"', "} junk"],
    ["junk {", '"id": "a"', "}"],
    ["{", '"id": "split', 'string"', "}"],
    ["{", '"value": 1', "2}"],
    ['{"id": "one line"}', ""],
]

EARLY = at("2025-12-31T23:55:00")
LATE = at("2026-01-01T00:00:00")
MINUTE = timedelta(minutes=1)
MICRO = timedelta(microseconds=1)
NULL_PARTITION_PATH = "/".join(
    f"{c}=__HIVE_DEFAULT_PARTITION__" for c in ("year", "month", "day")
)


def make_uploads_and_lines() -> tuple[list, list]:
    long_array = json.dumps([{"id": f"e{n}"} if n % 499 else {} for n in range(700)])
    files = [
        ("cases.json", "p", EARLY, JSON_LINES),
        ("Copy of a+b 100%25.json", "p", LATE, JSON_LINES),
        ("again.json", "p", LATE + 5 * MINUTE + MICRO, ['{"value":1}']),
        ("again.json", "P", EARLY, ['{"value":20}']),
        ("again.json", "P", EARLY, ['{"value":300}']),
        ("_hidden.json", None, EARLY, ['{"value":1}']),
        ("deep/.er/é[1]*.json", None, EARLY, ["a", "b"]),
        ("deep/swapped.gz", "", LATE, ["b", "a"]),
        ("retry=1/again.json", "", EARLY, ['{"value":4000}']),
        ("_batch=1.json", "", EARLY, ['{"value":50000}']),
        ("empty.json", "quiet", LATE, []),
        (
            "arrays {x}.json",
            "p",
            at("1969-12-31T23:59:59.5"),
            [long_array, "{}", long_array],
        ),
        *((f"doc{n}.json", "pretty", LATE, lines) for n, lines in enumerate(DOCUMENTS)),
    ]
    uploads = [(n, *file[:3]) for n, file in enumerate(files)]
    lines = [row for n, file in enumerate(files) for row in number_lines(n, file[3])]
    uploads.append((-5, "gaps.json", "p", EARLY))
    lines += [(-5, 7, "a"), (-5, 2**31 - 1, "b"), (999, 1, '{"id":"no upload"}')]
    return uploads, lines


def feed_records() -> list[tuple]:
    noon = at("2025-12-08T12:00:00.123456")
    shared = [(f"s{n}", "pump", n, noon + n * MINUTE) for n in range(10)]
    edge_cases = [
        (None, None, None, None),
        (None, None, None, None),
        ("", "", 0, at("1969-12-31T23:59:59.999999")),
        ("a", 'q"\\\t\n\x01\x1f/é', 2**31 - 1, at("2025-03-09T10:00:00.5")),
        ("a", "pump", 2**31 - 1, None),
        ("A", "Pump", -(2**31), at("2025-12-21T23:59:59.999999")),
        ("a ", "pump ", None, at("2025-12-22T00:00:00")),
        ("link", None, None, noon),
        ("link", None, None, noon),
    ]
    files = [
        (noon, shared),
        (noon, shared),
        (EARLY, shared[:8]),
        (EARLY, shared[:7]),
        (LATE, shared[5:] + edge_cases),
        (LATE + MICRO, edge_cases[-1:]),
        (
            at("2026-01-12T03:00:00"),
            [("s0", "pump", 99, noon), ("x", "valueless", None, LATE)],
        ),
        (
            at("2025-12-01T00:00:00"),
            [("early", "pump", 5, noon + 60 * MINUTE), edge_cases[0]],
        ),
    ]
    return [
        (file_id, row_no, landed_at, *record)
        for file_id, (landed_at, records) in enumerate(files, start=-1)
        for row_no, record in enumerate(records, start=1)
    ]


def make_sink_lines_and_commits() -> tuple[list, list]:
    line = (
        '{"id":"s0","name":"pump","value":0,"timestamp":"2025-12-08T12:00:00.123Z",'
        '"processed_at":"2025-12-31T23:55:00.000Z","processing_status":"processed"}'
    )
    corrupt = [
        "",
        f"[{line}]",
        line[:30],
        '{"timestamp":"+57889-01-01T00:00:00.000Z","name":"é"}',
    ]
    files = {
        "s3a://out/t/year=2025/month=12/day=08/a": [line] * 6,
        "s3a://out/t/year=2025/month=12/day=08/b": corrupt,
        "s3a://out/t/year=2025/month=12/day=03/a": corrupt,
        "s3a://out/t/year=2025/month=12/day=02/a": [line],
        "s3a://out/t/year=2025/month=12/day=10/only old rows": ['{"value":5}'],
        "s3a://out/t/year=2025/month=02/day=30/a": ["{}"],
        "s3a://out/t/year=2025/month=12/day=4/a": ["{}"],
        "s3a://out/t/year=+579/month=3-/day=1-/a": ["{}"],
        f"s3a://out/t/{NULL_PARTITION_PATH}/a": ["{}"],
        "s3a://out/t/loose": ["{}"],
        "s3a://out/other/year=2025/month=12/day=08/a": ["{}"],
        "no folder": [""],
    }
    lines = [row for path, texts in files.items() for row in number_lines(path, texts)]
    lines.append(("s3a://out/t/year=2025/month=12/day=08/uncommitted", 1, line))
    commits = [(path, "s3a://out/t/", n, 100 + n, LATE) for n, path in enumerate(files)]
    commits.append(
        ("s3a://out/t/year=2026/month=01/day=02/gone", "s3a://out/t/", 50, 1, LATE)
    )
    return lines, commits + commits[:3]


def deployments() -> list[tuple]:
    configs = [
        ("s3a://in/drop", "s3a://out/t", "s3a://state/a/", None),
        ("s3a://in/drop/", "s3a://out/t/", "s3a://state/a", " 002 "),
        ("s3a://in/", "s3a://out/t/", "s3a://state/lost", "2147483647"),
        ("s3a://in/marker", "s3a://out/new", "s3a://state/a", "2147483648"),
        ("s3a://in/dro", "s3a://out/unused", "s3a://state/unused", "0"),
        ("s3a://in/drop", "", "", "+5"),
        ("", None, None, ""),
        (None, "s3a://out/b", "s3a://state/b", "5\n"),
        ("s3a://IN/drop", None, "", "５"),
    ]
    access = [
        (None, None, None, None),
        ("", "", True, True),
        ("https://store", "xa", True, None),
    ]
    return [(n, "job", *config, *access[n % 3]) for n, config in enumerate(configs)]


def store_objects() -> list[tuple]:
    max_bytes = 250 * 2**20
    sizes = {
        **{
            f"s3a://in/drop/f{n}": s
            for n, s in enumerate([max_bytes, 0, 1, 3 * 2**30, 0, 0, 131072])
        },
        **dict.fromkeys(
            ["s3a://in/drop/_x", "s3a://in/drop/.x", "s3a://in/drop/sub//x"], 5
        ),
        **dict.fromkeys(
            ["s3a://in/drop/", "s3a://in/marker/", "s3a://in/drop-old/é"], 0
        ),
        **dict.fromkeys(
            ["relative/a/b", "/absolute", "bare", "s3a://in/u/http://x"], 1
        ),
        **{
            f"s3a://state/a/offsets/{n}": 1
            for n in ("9", "10", ".11.tmp", "12.compact", "9" * 19)
        },
        **{
            f"s3a://state/{name}": 1
            for name in ("a/commits/9", "b/offsets/0", "b/commits/0")
        },
        **{
            f"s3a://out/{n}": 1
            for n in ("t/_spark_metadata/9.compact", "b/_spark_metadata/0")
        },
        "s3a://out/t/year=2025/month=12/day=08/a": 100,
        "s3a://out/t/year=2025/month=12/day=08/b": 2**20,
        "s3a://out/t/year=2025/month=12/day=08/uncommitted": 0,
        "s3a://out/t/year=2025/month=12/day=08/": 0,
    }
    return [(path, size, LATE) for path, size in sizes.items()] + [
        ("s3a://in/drop/z", 7, EARLY)
    ]


def checkpoint_files() -> list[tuple]:
    batches = {"f0": (0, LATE), "f1": (1, LATE), "f2": (0, EARLY), "f3": (10, LATE)}
    batches |= {"z": (0, EARLY), "f4": (0, LATE + MINUTE), "gone": (0, LATE)}
    rows = [
        ("s3a://state/a/", f"s3a://in/drop/{name}", *entry)
        for name, entry in batches.items()
    ]
    return rows + rows[:2]


def job_attempts() -> list[tuple]:
    runs = [
        (0, 0, 1, 137, "Error", None),
        (0, 1, 2, 1, None, "403 Forbidden"),
        (0, 1, 3, None, "ImagePullBackOff", None),
        (0, 4, None, None, None, None),
        (0, 5, 5, 1, "Error", None),
        (0, 6, None, 1, "memory", "pressure"),
        (0, 8, 7, 2, None, None),
        (1, 2, 9, 143, "OOMKilled", None),
        (2, 0, None, 0, None, None),
        (3, 0, 9, 0, None, None),
        (5, 0, 9, 1, None, None),
        (6, 0, 9, 1, None, None),
        (77, -9, -8, 137, None, None),
    ]
    return [
        (
            n,
            deployment_id,
            f"pod{n // 2}",
            n,
            LATE + start * MINUTE,
            end and LATE + end * MINUTE,
            *status,
        )
        + [(None, None), (1024, 512), (4096, 3000)][n % 3]
        for n, (deployment_id, start, end, *status) in enumerate(runs)
    ]


def run_log_lines() -> list[tuple]:
    def log_line(second: int, message: str, level: str = "INFO") -> str:
        timestamp = LATE + timedelta(seconds=second)
        return f"{timestamp:%Y-%m-%d %H:%M:%S} - m - f.py - {level} - {message}"

    def memory_line(second: int, used_pct: str, rss: str = "10.5MB") -> str:
        return log_line(
            second, f"MEMORY_USAGE | memory_rss={rss} | sys_used_pct={used_pct}"
        )

    first_log = [
        "orphan traceback line",
        log_line(0, "S3_FILE | size_bytes=1,204,311"),
        log_line(0, "S3_FILE | size_bytes=1,2x"),
        log_line(0, "S3_LISTING_SUMMARY | total_files=2"),
        memory_line(0, "90%", "MB"),
        memory_line(0, "95.5%", "20MB"),
        memory_line(15, "89.99%", "1e3MB"),
        memory_line(31, "-1%"),
        memory_line(31, "91.%"),
        memory_line(20, "90.00%", "9" * 400 + "MB"),
        log_line(60, "MEMORY_USAGE"),
        log_line(61, "MEMORY_USAGE_X | sys_used_pct=1%"),
        log_line(
            62,
            "TAG | a=1=2 | a=3 | A= x - y | no value | =empty | | b=1 | sys_available=2GB",
        ),
        log_line(63, "not a tag=1 | k=v   more"),
        log_line(63, ""),
        log_line(64, "APP_ERROR | error=a.b$C_Error: x", "ERROR"),
        "",
        "2026-02-30 00:00:00 - m - f.py - ERROR - no such day",
        "2026-01-01 24:00:00 - m - f.py - INFO - no such hour",
        " " + log_line(65, "INDENTED"),
        "java.lang.ClassNotFoundException: x ErrorCode: y NotError z",
        log_line(66, "untagged Exception", "ERROR"),
        "2026-01-01 00:01:07 - - - - - - - dashes",
        "2026-01-01 00:01:08 - m - f.py - INF",
    ]
    progress = "QUERY_PROGRESS | batch_id={} | input_rate={} | process_rate=1 rows/sec | {}".format
    second_log = [
        log_line(
            0,
            progress(
                7, "2.50 rows/sec", "desc=a | input_rows=1 | desc=b | input_rows=2"
            ),
        ),
        log_line(
            1,
            progress("9" * 30, "nan rows/sec", "input_rate=3 rows/sec | input_rows=-1"),
        ),
        log_line(2, progress("+1", "2.50", f"input_rows={2**63 - 1} | input_rows=1")),
        log_line(3, "S3_LISTING_SUMMARY | total_files=1"),
        log_line(3, "S3_LISTING_SUMMARY | total_files="),
        "AccessDeniedException",
        log_line(4, "APP_ERROR | error=Error: InvalidAccessKeyId", "ERROR"),
    ]
    rows = (
        number_lines(0, first_log)
        + number_lines(1, second_log)
        + [(1, 900_000, "after a long gap")]
    )
    rows += [(88, n * 10_000, memory_line(n * 16, f"{88 + n}%")) for n in range(1, 5)]
    tags = ["S3_PATH_NOT_EXISTS", "S3_LISTING_ERROR", "S3_", "S3_LISTING_SUMMARY"]
    rows += [
        (n, 1, log_line(0, f"{tag} | total_files=3"))
        for n, tag in enumerate(tags, start=4)
    ]
    return rows + rows[::3]


def listener_events() -> list[tuple]:
    def progress_event(
        second: int, batch_id: object, input_rows: object, duration: object, **overrides
    ) -> tuple:
        payload = {
            "id": "q",
            "runId": "r",
            "timestamp": (LATE + timedelta(seconds=second)).isoformat(),
            "batchId": batch_id,
            "numInputRows": input_rows,
            "durationMs": {"triggerExecution": duration},
        }
        return "progress", json.dumps(payload | overrides)

    sources = [
        {"description": "a", "startOffset": None, "endOffset": {"z": 1, "a": 2}},
        {"numInputRows": 1.0},
        None,
        {"numInputRows": 4, "inputRowsPerSecond": 2},
    ]
    attempts = {
        0: [
            ("started", '{"id":"q","runId":"r","name":null}'),
            ("started", '{"id":"q","runId":"r","name":"second"}'),
            progress_event(
                0,
                0,
                1,
                5,
                sources=sources,
                sink={"description": "out"},
                inputRowsPerSecond=1,
            ),
            ("idle", None),
            ("idle", '{"runId":"r"'),
            progress_event(
                10,
                2,
                2,
                7,
                sources=[],
                inputRowsPerSecond="NaN",
                processedRowsPerSecond=1e-3,
            ),
            progress_event(61, 3, 3, 5, sources={}, sink="text"),
            progress_event(70, 4, 0, 1),
            progress_event(71, 5, "4", 1),
            progress_event(72, 1.5, 2, None),
            ("IDLE", "{}"),
            ("idle", "[{}]"),
        ],
        1: [
            ("terminated", '{"runId":"backwards","exception":""}'),
            ("started", '{"runId":"backwards","name":"named"}'),
            progress_event(200, 3, 2, None, runId=None),
            progress_event(201, 0, 2, None, id="new"),
            ("terminated", '{"runId":"only end","exception":"boom"}'),
            ("terminated", '{"runId":"cut'),
        ],
        2: [
            progress_event(200, 3, 2, None),
            progress_event(0, 9, 2, None, timestamp="soon"),
        ],
        7: [
            progress_event(n, n, 10 * n, duration)
            for n, duration in enumerate([1, 100, 10_000, 10_001])
        ],
        8: [progress_event(n, n, 5, 0) for n in range(3)],
        99: [progress_event(0, 0, 1, 1)],
    }
    rows = [
        (attempt_id, n * 5000, event_type, LATE + n * 1500 * MICRO, payload)
        for attempt_id, events in attempts.items()
        for n, (event_type, payload) in enumerate(events, start=1)
    ]
    return rows + rows[::2]


def write_tables(spark, output_dir: Path, *, empty: bool = False) -> Path:
    """Write each table to ``output_dir`` as Parquet. If ``empty``, write only the schemas."""
    rows_by_table = {
        builder.__name__: builder()
        for builder in (
            feed_records,
            deployments,
            store_objects,
            job_attempts,
            run_log_lines,
            listener_events,
            checkpoint_files,
        )
    }
    rows_by_table["uploads"], rows_by_table["landed_lines"] = make_uploads_and_lines()
    rows_by_table["sink_lines"], rows_by_table["sink_commits"] = (
        make_sink_lines_and_commits()
    )
    dfs = {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    base_ts = EARLY.replace(tzinfo=None)
    dfs["events"] = spark.createDataFrame(
        [
            (1, base_ts, 1, "view", 1.5, "{}"),
            (1, base_ts, 1, "view", float("nan"), None),
            (2, base_ts + 5 * MINUTE - MICRO, None, None, float("-inf"), "\n"),
            (3, None, 2, "view", None, ""),
        ],
        "event_id long, ts timestamp_ntz, user_id long,"
        " event_type string, value double, props string",
    )
    for name, df in dfs.items():
        pq.write_table(
            df.toArrow()[: 0 if empty else None], f"{output_dir}/{name}.parquet"
        )
    return output_dir

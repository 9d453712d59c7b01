"""Tests for JSON decoding against hand-written expected records. The malformed JSON is synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from landfall.functions import json_text
from landfall.operators.decode import decode_lines
from landfall.operators.documents import decode_documents
from landfall.schema import RECORD_COLUMNS, RECORD_SCHEMA
from landfall.settings import IngestSettings
from landfall.sources import inference
from landfall.sources.json_files import read_json
from landfall.streaming.aggregates import build_upsert_job
from landfall.streaming.ingest import build_ingest_job
from tests.support import at, sort_rows, number_lines, collect_sorted, table

NULL_RECORD = (None, None, None, None)

CASES = [
    ('{"id":"a","name":"n","value":1}', [("a", "n", 1, None)]),
    ("  ", []),
    ("[]", []),
    (
        '[{"id":"a","value":"x"},{"value":3}]',
        [("a", None, None, None), (None, None, 3, None)],
    ),
    ('{"ID":"a","extra":1}', [NULL_RECORD]),
    ('{"id":"a","value":7.0}', [("a", None, None, None)]),
    ('{"id":"a","value":2147483648}', [("a", None, None, None)]),
    ('{"id":12,"name":{"z": 1, "a": 2}}', [("12", '{"z":1,"a":2}', None, None)]),
    ('{"id":"a","na', [NULL_RECORD]),
    ('[{"id":"a"},1]', [NULL_RECORD]),
    (
        '{"timestamp":"2023-12-31T23:30:00-02:00"}',
        [(None, None, None, at("2024-01-01T01:30"))],
    ),
    (
        '{"timestamp":"2023-12-31 23:30:00"}',
        [(None, None, None, at("2023-12-31T23:30"))],
    ),
    ('{"timestamp":"2024-02-29"}', [(None, None, None, at("2024-02-29"))]),
    ('{"timestamp":1709618828}', [(None, None, None, at("2024-03-05T06:07:08"))]),
    ('{"id":"a","timestamp":"12:30"}', [("a", None, None, None)]),
    ('{"timestamp":"2024-01-01T05:45+0545"}', [(None, None, None, at("2024-01-01"))]),
    ('{"id":"a"},', [NULL_RECORD]),
    ('{"id":"a"}, 2', [NULL_RECORD]),
    ('{"id":"a","name":{"b":1,},"value":1}', [NULL_RECORD]),
    ('{"id":"a",\r"value":1}\r', [("a", None, 1, None)]),
    ("\f", []),
]


def decode_from_column(spark, line):
    return collect_sorted(
        decode_lines(spark.createDataFrame([(line,)], "line string")), *RECORD_COLUMNS
    )


def decode_from_file(spark, line, input_dir):
    (input_dir / "input.json").write_text(line + "\n")
    return collect_sorted(read_json(spark, str(input_dir)))


@pytest.mark.parametrize(("line", "records"), CASES)
def test_column_and_file_decoding_return_expected_records(
    spark, tmp_path, line, records
):
    assert decode_from_column(spark, line) == sort_rows(records)
    assert decode_from_file(spark, line, tmp_path) == sort_rows(records)


def test_ingest_job_decodes_expected_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/all.json").write_text("".join(f"{line}\n" for line, _ in CASES))
    settings = IngestSettings(
        *(f"{tmp_path}/{name}" for name in ("in", "out", "state"))
    )
    job = build_ingest_job(spark, settings)
    job.drain()
    expected = sort_rows(record for _, records in CASES for record in records)
    assert collect_sorted(job.read(), *RECORD_COLUMNS) == expected


def test_encode_decode_round_trip(spark):
    records = [
        ('"\\\t\n\r\x00/é🔥', "", -(2**31), at("1969-12-31T23:59:59.999")),
        ("null", "{}", 2**31 - 1, at("9999-12-31T23:59:59")),
        NULL_RECORD,
    ]
    encoded = json_text.encode(*RECORD_COLUMNS).alias("line")
    lines_df = spark.createDataFrame(records, RECORD_SCHEMA).select(encoded)
    assert collect_sorted(decode_lines(lines_df), *RECORD_COLUMNS) == sort_rows(records)


@pytest.mark.parametrize(
    "elements",
    [
        [
            '{ "a": 0.12345678901234567890123, "b": 1e400 }',
            r'{"a":"},{\"","b":[{"c":{}}]}',
            "{}",
        ],
        [
            '{"a":' * 40 + "1" + "}" * 40,
            '{"n": 12345678901234567890.1234567891, "e": 1e400}',
        ],
        ['{"a":"' + r"x\"" * 200_000 + '"}'],
    ],
    ids=["verbatim", "deep", "long"],
)
def test_split_json_array_preserves_element_text(spark, elements):
    line_df = spark.createDataFrame([(f" [ {' , '.join(elements)} ] ",)], "line string")
    assert (
        line_df.select(json_text.split_json_array(col("line"))).first()[0] == elements
    )


def test_multi_block_document_preserves_record_order(spark):
    num_records = 7000
    body = [text for n in range(num_records) for text in ("{", f'"value": {n}', "},")]
    lines_df = table(spark, "landed_lines", number_lines(1, ["[", *body[:-1], "}]"]))
    records_df = decode_documents(lines_df, "upload_id")
    assert collect_sorted(records_df, "pos", "value") == [
        (n, n) for n in range(num_records)
    ]


def test_schema_inference_excludes_nested_keys_and_is_case_sensitive(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"id":1,"site":{"hall":1,"VOID":null},"tags":[]}\n{"cut":1,'
    )
    (tmp_path / "b.json").write_text(
        '[{"id":1.5,"ID":true,"site":{"a b":"x"},"tags":["t"]}]'
    )
    assert inference.infer_schema(spark, str(tmp_path)).simpleString() == (
        "struct<ID:boolean,id:double,site:map<string,variant>,tags:array<variant>>"
    )


def test_schema_inference_widens_numbers_and_uses_string_for_mixed_types(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text(
        '{"big":9223372036854775808,"edge":-9223372036854775808,"mixed":1,"point":7.0}\n'
        '{"big":1,"edge":null,"mixed":"1","point":7,"power":1e3,"shapes":[1]}\n'
        '{"shapes":{"a":1},"void":null}'
    )
    assert inference.infer_schema(spark, str(tmp_path)).simpleString() == (
        "struct<big:double,edge:bigint,mixed:string,point:double,power:double,shapes:string,"
        "void:string>"
    )


def test_type_mismatch_after_inference_nulls_only_that_field(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"a":1,"b":1}')
    records_df = inference.read_inferred_stream(spark, str(tmp_path))
    (tmp_path / "b.json").write_text('{"a":"x","b":2}\n[{"a":"x","b":3},{"a":4,"b":4}]')
    field_counts_df = inference.count_populated_fields(records_df)
    job = build_upsert_job(
        field_counts_df, ["field"], f"{tmp_path}/_output", f"{tmp_path}/_checkpoint"
    )
    job.drain()
    assert collect_sorted(job.read()) == [("a", 2), ("b", 4)]


def test_schema_inference_handles_very_wide_records(spark, tmp_path):
    fields = {f"k{n:05d}": n or None for n in range(10_001)}
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(json.dumps(fields))
    records_df = inference.read_inferred_stream(spark, f"{tmp_path}/in")
    field_counts_df = inference.count_populated_fields(records_df)
    job = build_upsert_job(
        field_counts_df, ["field"], f"{tmp_path}/output", f"{tmp_path}/checkpoint"
    )
    job.drain()
    assert collect_sorted(
        inference.describe_fields(records_df.schema["record"].dataType, job.read())
    ) == [
        (name, "bigint", 1) if value else (name, "string", 0)
        for name, value in fields.items()
    ]

"""Plans that decode, validate, repair and rewrite raw JSON from producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from landfall.functions import json_text
from landfall.operators.decode import decode_lines, parse_raw_records, cast_fields
from landfall.operators.documents import decode_documents
from landfall.plans import shared_sql as sql
from landfall.schema import DATE_COLUMNS, RECORD_COLUMNS
from landfall.sinks.array_split import RECORDS_PER_CHUNK, summarize_chunks, split_arrays
from landfall.sinks.quarantine import route_records
from landfall.sinks.repair import repair_timestamps
from landfall.sources.inference import (
    describe_fields,
    count_populated_fields,
    read_inferred_stream,
)
from landfall.sources.json_files import read_json
from landfall.sources.landing import write_lines
from landfall.sources.tables import load_table
from landfall.storage.scratch import create_scratch_folder
from landfall.streaming.aggregates import build_upsert_job

_LINEAGE_COLUMNS = ("upload_id", "line_no", "pos")


def json_typed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all landed records, including malformed ones, to the declared schema with lineage columns."""
    return _with_epoch_micros(
        decode_lines(load_table(spark, data_dir, "landed_lines")), *_LINEAGE_COLUMNS
    )


JSON_TYPED_DECODE_SQL = f"""
WITH {sql.RECORDS}
SELECT upload_id, line_no, pos, id, name, value, epoch_us(timestamp) AS event_us FROM records
"""


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and read landed lines starting with ``[``: one row per element, or one per malformed line."""
    lines = load_table(spark, data_dir, "landed_lines")
    source_dir = create_scratch_folder(spark, "source")
    write_lines(lines.filter(json_text.first_character(col("line")) == "["), source_dir)
    return _with_epoch_micros(read_json(spark, source_dir))


JSON_ARRAY_SCAN_SQL = rf"""
WITH {sql.RECORDS}
SELECT id, name, value, epoch_us(timestamp) AS event_us
FROM records SEMI JOIN (SELECT * FROM landed_lines WHERE regexp_matches(line, '^\s*\['))
    USING (upload_id, line_no)
"""


def json_permissive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all landed records; malformed lines get null fields and their raw text in ``corrupt_record``."""
    raw = col("raw")
    corrupt_record = when(raw.isNull(), col("raw_text")).alias("corrupt_record")
    records = parse_raw_records(
        load_table(spark, data_dir, "landed_lines"), keep_text=True
    ).select(*_LINEAGE_COLUMNS, corrupt_record, *cast_fields(raw))
    return _with_epoch_micros(records, *_LINEAGE_COLUMNS, "corrupt_record")


JSON_PERMISSIVE_SCAN_SQL = f"""
WITH {sql.RECORDS},
corrupt AS (
    SELECT upload_id, line_no, line AS corrupt_record FROM documents
    WHERE {sql.extract_objects("document")} IS NULL)
SELECT upload_id, line_no, pos, corrupt_record, id, name, value, epoch_us(timestamp) AS event_us
FROM records LEFT JOIN corrupt USING (upload_id, line_no)
"""


def json_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``timestamp`` with its parsed value in epoch microseconds."""
    raw_timestamp = col("raw.timestamp")
    records = parse_raw_records(load_table(spark, data_dir, "landed_lines"))
    return records.filter(json_text.is_present(raw_timestamp)).select(
        *_LINEAGE_COLUMNS,
        raw_timestamp.cast("string").alias("sent"),
        unix_micros(json_text.parse_timestamp(raw_timestamp)).alias("event_us"),
    )


JSON_TIMESTAMP_PARSE_SQL = f"""
WITH {sql.RECORDS}
SELECT upload_id, line_no, pos, object ->> '$.timestamp' AS sent, epoch_us(timestamp) AS event_us
FROM records WHERE sent IS NOT NULL
"""


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each landed record to the output table or quarantine, and return the quarantined records."""
    lines = load_table(spark, data_dir, "landed_lines")
    output_dirs = create_scratch_folder(spark, "table"), create_scratch_folder(
        spark, "quarantine"
    )
    return route_records(lines, *output_dirs).select(
        *_LINEAGE_COLUMNS, "reason", "raw_text"
    )


# Omits ``raw_text``, which DuckDB cannot extract verbatim from an array.
DAMAGE_REASONS_SQL = f"""
WITH {sql.RECORDS}
SELECT upload_id, line_no, pos, CASE
    WHEN object IS NULL THEN 'malformed_line'
    WHEN json_type(object, '$.value') <> 'NULL' AND value IS NULL THEN 'bad_value'
    WHEN json_type(object, '$.timestamp') <> 'NULL' AND timestamp IS NULL THEN 'bad_timestamp'
    WHEN year(timestamp) NOT BETWEEN 1 AND 9999 THEN 'time_out_of_range' END AS reason
FROM records WHERE reason IS NOT NULL
"""


def json_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines with an inferred schema and return each field's type and non-null count."""
    source_dir = create_scratch_folder(spark, "source")
    job_dir = create_scratch_folder(spark, "job")
    write_lines(load_table(spark, data_dir, "landed_lines"), source_dir)
    records = read_inferred_stream(spark, source_dir)
    job = build_upsert_job(
        count_populated_fields(records),
        ["field"],
        f"{job_dir}/output",
        f"{job_dir}/checkpoint",
    )
    job.drain()
    return describe_fields(records.schema["record"].dataType, job.read())


JSON_INFERRED_SCAN_SQL = f"""
WITH {sql.FIELDS},
kinds AS (SELECT *, nullif(json_type, 'null') AS kind FROM fields)
SELECT field, CASE
        WHEN bool_and(kind = 'integer') AND count(try_cast(text AS BIGINT)) = count(kind)
            THEN 'bigint'
        WHEN bool_and(kind IN ('integer', 'float')) THEN 'double'
        WHEN bool_and(kind = 'boolean') THEN 'boolean'
        WHEN bool_and(kind = 'object') THEN 'struct'
        WHEN bool_and(kind = 'array') THEN 'array'
        ELSE 'string' END AS inferred_type,
    count(kind) AS filled_records
FROM kinds GROUP BY field
"""


def json_whole_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode multiline (pretty-printed) JSON uploads, which yield nulls when parsed line by line."""
    records = decode_documents(load_table(spark, data_dir, "landed_lines"), "upload_id")
    return _with_epoch_micros(records, "upload_id", "pos")


JSON_WHOLE_FILE_SCAN_SQL = rf"""
WITH files AS (
    SELECT upload_id, string_agg(line, chr(10) ORDER BY line_no) AS text
    FROM landed_lines GROUP BY ALL HAVING count(*) FILTER (regexp_matches(line, '\S')) >= 2),
documents AS (SELECT upload_id, {sql.parse_strict_json("text")} AS document FROM files),
listed AS (SELECT upload_id, {sql.extract_objects("document")} AS objects FROM documents),
elements AS (
    SELECT upload_id, generate_subscripts(objects, 1) - 1 AS pos, unnest(objects) AS object
    FROM listed)
SELECT upload_id, pos::INTEGER AS pos, id, name, value, epoch_us(timestamp) AS event_us
FROM (SELECT *, {sql.extract_record_fields("object")} FROM elements)
"""


def json_array_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landed arrays as JSON Lines files of bounded size, and return a summary of each file."""
    output_dir = create_scratch_folder(spark, "pieces")
    split_arrays(load_table(spark, data_dir, "landed_lines"), output_dir)
    return summarize_chunks(spark, output_dir)


JSON_ARRAY_SPLIT_SQL = f"""
WITH {sql.RECORDS},
numbered AS (
    SELECT upload_id, id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no, pos) - 1 AS n
    FROM records WHERE in_array AND object IS NOT NULL)
SELECT upload_id, (n // {RECORDS_PER_CHUNK})::INTEGER AS piece_no, count(*) AS records,
    first(id ORDER BY n) AS first_id, last(id ORDER BY n) AS last_id
FROM numbered GROUP BY ALL
"""


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each feed record to the JSON Lines format written by the sink and read by the source."""
    feed = load_table(spark, data_dir, "feed_records")
    return feed.select(
        "file_id", "row_no", json_text.encode(*RECORD_COLUMNS).alias("json_text")
    )


JSON_ENCODE_SQL = (
    f"SELECT file_id, row_no, {sql.RECORD_JSON} AS json_text FROM feed_records"
)


def timestamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records with epoch-millisecond timestamps to the correct date partitions, and return them."""
    lines = load_table(spark, data_dir, "landed_lines")
    repaired = repair_timestamps(lines, create_scratch_folder(spark, "repaired"))
    return repaired.select(*_LINEAGE_COLUMNS, *RECORD_COLUMNS, *DATE_COLUMNS)


TIMESTAMP_REPAIR_SQL = f"""
WITH {sql.RECORDS},
repaired AS (
    SELECT upload_id, line_no, pos, id, name, value,
        epoch_ms({sql.extract_integer("object", "timestamp")}) AS timestamp
    FROM records
    WHERE {sql.extract_integer("object", "timestamp")} BETWEEN 1000000000000 AND 9999999999999)
SELECT *, {sql.date_parts("timestamp")} FROM repaired
"""


def _with_epoch_micros(records: DataFrame, *leading_columns: str) -> DataFrame:
    """Select record fields with timestamps as epoch microseconds, since some exceed Python's datetime range."""
    event_us = unix_micros("timestamp").alias("event_us")
    return records.select(*leading_columns, "id", "name", "value", event_us)

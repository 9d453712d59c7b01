"""Query plans that add audit columns, date columns and row numbers to the full feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from landfall.functions.dates import to_local_date, format_local_timestamp, utc_date
from landfall.operators.enrich import (
    enrich,
    with_date_parts,
    with_processed_at,
    with_status,
)
from landfall.plans import shared_sql as sql
from landfall.reports.feed import number_per_name, number_records
from landfall.schema import DATE_COLUMNS, RECORD_COLUMNS
from landfall.sources.tables import load_table

CLOCK = datetime(2026, 2, 1, tzinfo=UTC)
LOCAL_ZONE = "America/Los_Angeles"

_KEY_COLUMNS = ("file_id", "row_no")
_RECORD_SQL = "file_id, row_no, id, name, value, timestamp::TIMESTAMP AS timestamp"
_CLOCK_SQL = f"TIMESTAMP '{CLOCK:%Y-%m-%d %H:%M:%S}' AS processed_at"
_STATUS_SQL = "'processed' AS processing_status"
_DATED_SQL = f"(SELECT *, {sql.date_parts('timestamp')} FROM feed_records)"


def stamp_processed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a fixed ``processed_at`` timestamp to every record."""
    return with_processed_at(_load_records(spark, data_dir), CLOCK)


STAMP_PROCESSED_AT_SQL = f"SELECT {_RECORD_SQL}, {_CLOCK_SQL} FROM feed_records"


def tag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set every record's status to ``processed``, even if all its fields are null."""
    return with_status(_load_records(spark, data_dir))


TAG_STATUS_SQL = f"SELECT {_RECORD_SQL}, {_STATUS_SQL} FROM feed_records"


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's four-digit ``year`` partition value."""
    return with_date_parts(_load_records(spark, data_dir)).select(*_KEY_COLUMNS, "year")


DERIVE_YEAR_SQL = f"SELECT file_id, row_no, year FROM {_DATED_SQL}"


def derive_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's two-digit ``month`` partition value."""
    return with_date_parts(_load_records(spark, data_dir)).select(
        *_KEY_COLUMNS, "month"
    )


DERIVE_MONTH_SQL = f"SELECT file_id, row_no, month FROM {_DATED_SQL}"


def derive_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's two-digit ``day`` partition value."""
    return with_date_parts(_load_records(spark, data_dir)).select(*_KEY_COLUMNS, "day")


DERIVE_DAY_SQL = f"SELECT file_id, row_no, day FROM {_DATED_SQL}"


def enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the audit and UTC date partition columns that the ingest job writes."""
    return enrich(_load_records(spark, data_dir), clock=CLOCK)


ENRICH_RECORDS_SQL = f"""
SELECT {_RECORD_SQL}, {_CLOCK_SQL}, {_STATUS_SQL}, year, month, day FROM {_DATED_SQL}
"""


def enrich_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich records in a local time zone, flagging partition dates that differ from UTC."""
    event_time = col("timestamp")
    return enrich(_load_records(spark, data_dir), zone=LOCAL_ZONE, clock=CLOCK).select(
        *_KEY_COLUMNS,
        *RECORD_COLUMNS,
        "processed_at",
        "processing_status",
        format_local_timestamp(event_time, LOCAL_ZONE).alias("local_text"),
        *DATE_COLUMNS,
        (to_local_date(event_time, LOCAL_ZONE) != utc_date(event_time)).alias(
            "date_shifted"
        ),
    )


ENRICH_IN_ZONE_SQL = f"""
WITH zoned AS (SELECT *, timezone('{LOCAL_ZONE}', timestamp) AS shown FROM feed_records)
SELECT {_RECORD_SQL}, {_CLOCK_SQL}, {_STATUS_SQL},
    {sql.valid_timestamp_or_null("shown")}::VARCHAR AS local_text, {sql.date_parts("shown")},
    {sql.valid_timestamp_or_null("shown")}::DATE <> timestamp::DATE AS date_shifted
FROM zoned
"""


def timestamp_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event time as a UTC string, omitting fractional seconds when zero."""
    timestamp_str = format_local_timestamp(col("timestamp"))
    return _load_records(spark, data_dir).select(
        *_KEY_COLUMNS, timestamp_str.alias("time_text")
    )


TIMESTAMP_TO_STRING_SQL = f"""
SELECT file_id, row_no, {sql.valid_timestamp_or_null("timestamp")}::TIMESTAMP::VARCHAR AS time_text
FROM feed_records
"""


def substring_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date and time-of-day substrings from each formatted UTC event time."""
    timestamp_str = format_local_timestamp(col("timestamp"))
    return _load_records(spark, data_dir).select(
        *_KEY_COLUMNS,
        substring(timestamp_str, 1, 10).alias("date_text"),
        substring(timestamp_str, 12, 8).alias("time_of_day"),
    )


SUBSTRING_SLICE_SQL = f"""
SELECT file_id, row_no, time_text[1:10] AS date_text, time_text[12:19] AS time_of_day
FROM ({TIMESTAMP_TO_STRING_SQL})
"""


def row_number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers in event-time order without shuffling to a single partition."""
    return number_records(
        _load_records(spark, data_dir).select(*_KEY_COLUMNS, "timestamp")
    )


ROW_NUMBER_RECORDS_SQL = """
SELECT file_id, row_no, timestamp::TIMESTAMP AS timestamp,
    row_number() OVER (ORDER BY timestamp NULLS LAST, file_id, row_no) AS row_num
FROM feed_records
"""


def row_number_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers per name in event-time order, with the time since the previous record."""
    return number_per_name(_load_records(spark, data_dir)).select(
        *_KEY_COLUMNS, "name", "row_num", "gap_us"
    )


ROW_NUMBER_PER_NAME_SQL = """
SELECT file_id, row_no, name, row_number() OVER by_time AS row_num,
    epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER by_time AS gap_us
FROM feed_records
WINDOW by_time AS (PARTITION BY name ORDER BY timestamp NULLS LAST, file_id, row_no)
"""


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_records").select(
        *_KEY_COLUMNS, *RECORD_COLUMNS
    )

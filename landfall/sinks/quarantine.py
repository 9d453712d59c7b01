"""Validate records and quarantine invalid ones instead of marking them as processed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from landfall.functions.dates import is_in_calendar_range
from landfall.functions.json_text import is_present
from landfall.functions.labels import first_label
from landfall.operators.decode import parse_raw_records, cast_fields
from landfall.operators.enrich import enrich
from landfall.schema import RECORD_COLUMNS
from landfall.sinks.partitioned import append_partitioned
from landfall.storage.scratch import materialize


def validate_records(lines: DataFrame) -> DataFrame:
    """Decode ``line`` and populate ``reason`` and ``raw_text`` for each invalid record.

    Missing, null and extra keys are allowed. An invalid element does not invalidate its array.
    """
    raw = col("raw")
    reason = first_label(
        {
            "malformed_line": raw.isNull(),
            "bad_value": is_present(raw["value"]) & col("value").isNull(),
            "bad_timestamp": is_present(raw["timestamp"]) & col("timestamp").isNull(),
            "time_out_of_range": ~is_in_calendar_range(col("timestamp")),
        }
    )
    return (
        parse_raw_records(lines, keep_text=True)
        .select("*", *cast_fields(raw))
        .withColumn("reason", reason)
        .withColumn("raw_text", when(col("reason").isNotNull(), col("raw_text")))
        .drop("raw")
    )


def route_records(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append valid records to the partitioned table and invalid ones to the Parquet quarantine.

    Validation runs once, so each record goes to exactly one output. Returns the quarantine table.
    """
    validated = materialize(validate_records(lines))
    is_invalid = col("reason").isNotNull()
    append_partitioned(
        enrich(validated.filter(~is_invalid).drop("reason", "raw_text")), table_path
    )
    invalid_records = validated.filter(is_invalid).drop(*RECORD_COLUMNS)
    invalid_records.write.mode("append").parquet(quarantine_path)
    return lines.sparkSession.read.schema(invalid_records.schema).parquet(
        quarantine_path
    )

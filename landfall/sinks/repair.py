"""Repair records whose producer sent epoch milliseconds, which ingestion parses as seconds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis

from landfall.functions.json_text import parse_integer_literal
from landfall.operators.decode import parse_raw_records, cast_fields
from landfall.operators.enrich import enrich
from landfall.sinks.partitioned import append_partitioned, read_sink
from landfall.storage import hadoop


def decode_millisecond_records(lines: DataFrame) -> DataFrame:
    """Return the records with a 13-digit integer ``timestamp``, parsed as epoch milliseconds."""
    raw = col("raw")
    millis = parse_integer_literal(raw["timestamp"])
    candidates = parse_raw_records(lines.filter(col("line").rlike(r":\s*\d{13}")))
    return (
        candidates.filter(millis.between(10**12, 10**13 - 1))
        .select("*", *cast_fields(raw))
        .withColumn("timestamp", timestamp_millis(millis))
        .drop("raw")
    )


def repair_timestamps(lines: DataFrame, table_path: str) -> DataFrame:
    """Append the repaired records to their correct date partitions and return the table.

    Records are keyed by ``pos`` and every column of ``lines`` except ``line``. Those already in
    the table are skipped, so the job is idempotent.
    """
    spark = lines.sparkSession
    repaired = new_records = decode_millisecond_records(lines)
    if hadoop.glob(spark, f"{table_path}/year=*"):
        join_keys = [*lines.drop("line").columns, "pos"]
        new_records = repaired.join(
            read_sink(spark, table_path, repaired.schema), join_keys, "left_anti"
        )
    append_partitioned(enrich(new_records), table_path)
    return read_sink(spark, table_path, repaired.schema)

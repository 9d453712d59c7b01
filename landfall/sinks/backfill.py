"""Backfill a date range of a date-partitioned JSON table."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.operators.enrich import enrich
from landfall.sinks.partitioned import overwrite_date_range


def backfill(records: DataFrame, root: str, start_date: date, end_date: date) -> None:
    """Rebuild the partitions from ``start_date`` through ``end_date`` from ``records``.

    Records get the same audit and date columns as in the stream. The whole range is overwritten
    atomically, and dates without records become empty. Other partitions are unchanged, the job is
    idempotent, and a stream can keep appending to the table.
    """
    if end_date < start_date:
        raise ValueError("the range ends before it starts")
    start = datetime.combine(start_date, time(), UTC)
    end = datetime.combine(end_date + timedelta(days=1), time(), UTC)
    in_range = records.filter((col("timestamp") >= start) & (col("timestamp") < end))
    overwrite_date_range(enrich(in_range), root, start_date, end_date)

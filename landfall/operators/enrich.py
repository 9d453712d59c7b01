"""Add audit and date columns, using plain projections that work for both batch and streaming."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import TimestampNTZType

from landfall.functions import dates
from landfall.schema import STATUS_PROCESSED


def with_processed_at(records: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add ``processed_at``: ``clock`` if given, otherwise the query or micro-batch timestamp."""
    return records.withColumn(
        "processed_at", current_timestamp() if clock is None else lit(clock)
    )


def with_status(records: DataFrame, status: str = STATUS_PROCESSED) -> DataFrame:
    """Add a constant ``processing_status`` column."""
    return records.withColumn("processing_status", lit(status))


def with_date_parts(
    records: DataFrame, time_column: str = "timestamp", zone: str = "UTC"
) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` string columns from ``time_column`` in ``zone``.

    They are null for a null timestamp or a year outside 1 to 9999. Timestamps without a time zone
    are treated as UTC.
    """
    timestamp = col(time_column)
    if isinstance(records.schema[time_column].dataType, TimestampNTZType):
        timestamp = dates.from_utc_timestamp_ntz(timestamp)
    with_date = records.withColumn("_date", dates.to_local_date(timestamp, zone))
    return with_date.withColumns(dates.date_parts(col("_date"))).drop("_date")


def enrich(
    records: DataFrame,
    time_column: str = "timestamp",
    zone: str = "UTC",
    clock: datetime | None = None,
) -> DataFrame:
    """Append the audit columns and then the date columns, preserving all input rows and columns."""
    return with_date_parts(
        with_status(with_processed_at(records, clock)), time_column, zone
    )

"""The record schema and the audit and partition columns added during ingestion."""

from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("value", IntegerType()),
        StructField("timestamp", TimestampType()),
    ]
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)
DATE_COLUMNS = ("year", "month", "day")
STATUS_PROCESSED = "processed"

_AUDIT_FIELDS = [
    StructField("processed_at", TimestampType()),
    StructField("processing_status", StringType()),
]


def with_audit_fields(schema: StructType) -> StructType:
    """Return ``schema`` plus the audit fields written to the sink."""
    return StructType([*schema.fields, *_AUDIT_FIELDS])


def with_date_fields(schema: StructType) -> StructType:
    """Return ``schema`` plus the partition columns, as strings to preserve leading zeros."""
    return StructType(
        [*schema.fields, *(StructField(name, StringType()) for name in DATE_COLUMNS)]
    )

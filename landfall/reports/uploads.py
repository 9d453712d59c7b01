"""Reports on the files that producers upload to a source folder.

``uploads`` has one row per file and ``lines`` holds the files' text. Lines are always aggregated to
a few rows per upload before joining ``uploads``, to avoid skew from large files or busy producers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    try_divide,
    unhex,
    zeroifnull,
)

from landfall.functions.dates import is_in_calendar_range
from landfall.functions.fingerprints import set_fingerprint
from landfall.functions.labels import first_label
from landfall.functions.paths import is_hidden
from landfall.operators.decode import decode_lines, explode_object_fields
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import row_number, running_by_sequence
from landfall.schema import RECORD_COLUMNS
from landfall.storage.scratch import materialize


def find_skipped_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find uploads that ingestion skips: hidden files, nested files and overwrites of a path."""
    path = col("path")
    first_uploads = uploads.groupBy(path).agg(
        _earliest_upload_id().alias("first_upload_id")
    )
    skip_conditions = {
        "hidden": is_hidden(path),
        "nested": path.contains("/"),
        "overwrite": col("upload_id") != col("first_upload_id"),
    }
    line_counts = lines.groupBy("upload_id").agg(count("*").alias("unread_lines"))
    return (
        lookup_join(uploads, first_uploads, ["path"])
        .select("upload_id", path, first_label(skip_conditions).alias("reason"))
        .filter(col("reason").isNotNull())
        .join(line_counts, "upload_id", "left")
        .fillna({"unread_lines": 0})
    )


def find_duplicate_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find uploads that duplicate an earlier one line for line, and so are ingested again.

    Contents are compared by a fingerprint of each line's position and SHA-256, so files never need
    to be reassembled.
    """
    digests = lines.select(
        "upload_id", "line_no", unhex(sha2("line", 256)).alias("digest")
    )
    numbered = running_by_sequence(
        digests, ["upload_id"], ["line_no"], position=row_number()
    )
    fingerprints = materialize(
        numbered.groupBy("upload_id")
        .agg(set_fingerprint("position", "digest").alias("content"))
        .join(uploads.select("upload_id", "landed_at"), "upload_id")
    )
    duplicate_groups = (
        fingerprints.groupBy("content")
        .agg(
            _earliest_upload_id().alias("original_upload_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return (
        lookup_join(fingerprints, duplicate_groups, ["content"])
        .filter(col("upload_id") != col("original_upload_id"))
        .withColumn("line_count", col("content.size"))
        .select("upload_id", "original_upload_id", "copies", "line_count")
    )


def summarize_upload_quality(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count complete records, malformed lines and null or invalid fields per producer."""
    has_valid_timestamp = coalesce(is_in_calendar_range(col("timestamp")), lit(False))
    has_id, has_name, has_value = (
        col(name).isNotNull() for name in ("id", "name", "value")
    )
    metric_conditions = {
        "records": lit(True),
        "malformed_lines": col("malformed"),
        "null_ids": ~has_id,
        "null_values": ~has_value,
        "undated": ~has_valid_timestamp,
        "complete": has_id & has_name & has_value & has_valid_timestamp,
    }
    per_upload = (
        decode_lines(lines.select("upload_id", "line"))
        .groupBy("upload_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    return (
        uploads.join(per_upload, "upload_id", "left")
        .groupBy("producer")
        .agg(
            count("*").alias("uploads"),
            count_if(col("records").isNull()).alias("empty_uploads"),
            *(zeroifnull(F.sum(name)).alias(name) for name in metric_conditions),
        )
        .withColumn("complete_share", try_divide("complete", "records"))
        .drop("complete")
    )


def summarize_schema_drift(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """List each producer's fields and JSON types, when they were seen and if they are declared."""
    per_upload = (
        explode_object_fields(lines).groupBy("upload_id", "field", "json_type").count()
    )
    return (
        per_upload.join(uploads, "upload_id")
        .groupBy("producer", "field", "json_type")
        .agg(
            F.sum("count").alias("occurrences"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*RECORD_COLUMNS))
    )


def _earliest_upload_id() -> Column:
    return F.min(struct("landed_at", "upload_id"))["upload_id"]

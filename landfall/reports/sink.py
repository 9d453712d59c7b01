"""Read and audit sinks using their commit records.

``lines`` holds the text of sink files (``path``, ``line_no``, ``line``) and ``commits`` lists the
committed files, possibly with duplicates. Files without a commit are left over from failed batches
and are not part of the table.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    when,
)

from landfall.functions import paths
from landfall.functions.dates import (
    floor_to_millis,
    is_in_calendar_range,
    partition_date,
)
from landfall.functions.labels import first_label
from landfall.operators.decode import decode_object
from landfall.operators.joins import lookup_join
from landfall.schema import (
    DATE_COLUMNS,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    with_audit_fields,
)
from landfall.storage.scratch import materialize

_SINK_SCHEMA = with_audit_fields(RECORD_SCHEMA)


def get_committed_records(
    lines: DataFrame, commits: DataFrame, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Return the committed lines as typed rows, with their date partition values as strings.

    ``date_range`` prunes partitions to an inclusive range before any line is parsed. A line that
    is not a complete JSON object yields a row with null fields.
    """
    if date_range:
        in_range = paths.parse_partition_date(col("path")).between(*date_range)
        lines = lines.filter(in_range)
        commits = commits.filter(in_range)
    files = _with_partition_values(commits.select("path").distinct())
    decoded = decode_sink_lines(lookup_join(lines, files, ["path"]))
    return decoded.select("path", "line_no", *_SINK_SCHEMA.names, *DATE_COLUMNS)


def decode_sink_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the six sink fields, nulling timestamps outside the calendar range."""
    timestamps = {
        c: when(is_in_calendar_range(col(c)), col(c))
        for c in ("timestamp", "processed_at")
    }
    return (
        decode_object(lines, "line", _SINK_SCHEMA)
        .withColumns(timestamps)
        .drop("is_object")
    )


def summarize_partitions(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Count committed files, bytes and rows per date partition, for files present in ``lines``."""
    files = commits.distinct().join(lines.groupBy("path").count(), "path")
    return (
        _with_partition_values(files)
        .groupBy("sink_uri", *DATE_COLUMNS)
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.sum("count").alias("row_count"),
            F.max("committed_at").alias("last_committed_at"),
        )
    )


def audit_commits(objects: DataFrame, commits: DataFrame) -> DataFrame:
    """Find uncommitted data files, and committed files that are missing or differ in size."""
    stored = objects.select("path", col("size_bytes").alias("stored_bytes"))
    committed = commits.select(
        "path", col("size_bytes").alias("committed_bytes"), "batch_id"
    )
    problem_conditions = {
        "uncommitted": col("committed_bytes").isNull()
        & paths.is_data_file(col("path")),
        "missing": col("stored_bytes").isNull(),
        "size_differs": col("stored_bytes") != col("committed_bytes"),
    }
    return (
        stored.join(committed.distinct(), "path", "full")
        .withColumn("problem", first_label(problem_conditions))
        .filter(col("problem").isNotNull())
        .select("path", "problem", "stored_bytes", "committed_bytes", "batch_id")
    )


def find_partition_gaps(commits: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each sink's committed partitions."""
    dates = (
        _with_partition_values(commits)
        .select("sink_uri", partition_date().alias("date"))
        .distinct()
    )
    # After deduplication a sink has at most one row per day, so window partitions are bounded.
    next_date = lead("date").over(Window.partitionBy("sink_uri").orderBy("date"))
    return dates.select(
        "sink_uri",
        date_add("date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "date") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def reconcile(feed: DataFrame, lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Find records whose counts differ between the source and the sink.

    Source records that arrived after the sink's latest processing time are excluded.
    """
    return find_count_mismatches(*get_reconciliation_inputs(feed, lines, commits))


def get_reconciliation_inputs(
    feed: DataFrame, lines: DataFrame, commits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the source records up to the sink's latest processing time, and the sink records."""
    sink_records = materialize(
        get_committed_records(lines, commits).select(*RECORD_COLUMNS, "processed_at")
    )
    cutoff = sink_records.agg(F.max("processed_at")).scalar()
    source_records = feed.filter(coalesce(col("landed_at") <= cutoff, lit(True)))
    return source_records.select(*RECORD_COLUMNS), sink_records.select(*RECORD_COLUMNS)


def find_count_mismatches(
    source_records: DataFrame, sink_records: DataFrame
) -> DataFrame:
    """Find distinct records whose counts differ between ``source_records`` and ``sink_records``.

    Timestamps are compared at the sink's millisecond precision.
    """
    combined = source_records.select(
        *RECORD_COLUMNS, lit(False).alias("in_sink")
    ).unionByName(sink_records.select(*RECORD_COLUMNS, lit(True).alias("in_sink")))
    source_copies = col("source_copies")
    sink_copies = col("sink_copies")
    return (
        combined.withColumn("timestamp", floor_to_millis(col("timestamp")))
        .groupBy(*RECORD_COLUMNS)
        .agg(
            count_if(~col("in_sink")).alias("source_copies"),
            count_if("in_sink").alias("sink_copies"),
        )
        .filter(source_copies != sink_copies)
        .withColumn(
            "problem", first_label({"lost": sink_copies < source_copies}, "surplus")
        )
    )


def _with_partition_values(files: DataFrame) -> DataFrame:
    return files.withColumns(paths.partition_values(col("path")))

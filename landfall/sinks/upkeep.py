"""Routine maintenance of a live JSON sink: auditing, reconciliation and compaction."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, lit, when

from landfall.functions.dates import to_local_date, partition_date
from landfall.functions.paths import parse_partition_date, is_hidden
from landfall.reports.sink import (
    audit_commits,
    find_partition_gaps,
    find_count_mismatches,
)
from landfall.sinks.compaction import compact
from landfall.sinks.partitioned import (
    list_committed_files,
    read_committed_lines,
    read_sink,
)
from landfall.sources.listing import list_files
from landfall.storage import hadoop
from landfall.storage.scratch import materialize


def build_maintenance_report(
    expected_df: DataFrame, root: str, compacted_root: str
) -> DataFrame:
    """Audit the sink at ``root``, reconcile it against ``expected_df`` and write a compacted copy.

    Returns one row per UTC date with counts of committed and uncommitted files, records, distinct
    records with mismatched counts (``unmatched``), missing days before that date, and compacted
    records and files. The copy is gzipped and written to the new folder ``compacted_root``. All
    sink state is derived from the sink itself, which is never modified.
    """
    spark = expected_df.sparkSession
    path = col("path")
    commits = materialize(list_committed_files(spark, root))
    records = read_sink(spark, root)
    prefix = lit(f"{hadoop.qualify_uri(spark, root)}/")
    visible_files = list_files(spark, root).filter(~is_hidden(path))
    audit = audit_commits(
        visible_files.withColumn("path", concat(prefix, path)), commits
    )
    # A live sink's file holds at most one task's share of a batch, so compaction need not split it.
    lines = read_committed_lines(spark, root).select(
        path, "line", lit(0).alias("line_no")
    )
    compaction_stats = compact(lines, commits, compacted_root, compress=True)

    def aggregate_by_date(df: DataFrame, date: Column, **metrics: Column) -> DataFrame:
        agg_exprs = (metric.alias(name) for name, metric in metrics.items())
        return df.groupBy(date.alias("event_date")).agg(*agg_exprs)

    count = F.count("*")
    total_bytes = F.sum("size_bytes")
    metric_dfs = [
        aggregate_by_date(
            commits,
            parse_partition_date(path),
            committed_files=count,
            committed_bytes=total_bytes,
        ),
        aggregate_by_date(
            audit.filter("problem = 'uncommitted'"),
            parse_partition_date(path),
            stray_files=count,
        ),
        aggregate_by_date(
            records, partition_date(), records=count, value_sum=F.sum("value")
        ),
        aggregate_by_date(
            find_count_mismatches(expected_df, records),
            to_local_date(col("timestamp")),
            unmatched=count,
        ),
        aggregate_by_date(
            find_partition_gaps(commits),
            date_add("gap_end", 1),
            gap_days=F.max("missing_days"),
        ),
        aggregate_by_date(
            compaction_stats,
            parse_partition_date(concat("folder", lit("part"))),
            compacted_records=F.sum("row_count"),
            compacted_files=F.sum("files_after"),
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    metric_names = combined_df.columns[1:]
    first_date = commits.agg(F.min(parse_partition_date(path))).scalar()
    return (
        aggregate_by_date(
            combined_df,
            col("event_date"),
            **{name: F.max(name) for name in metric_names},
        )
        .fillna(0, [name for name in metric_names if name != "value_sum"])
        .withColumn("gap_days", when(col("event_date") > first_date, col("gap_days")))
    )

"""Reports over the text logs of many attempts (``attempt_id``, ``line_no``, ``line``).

A log collector may deliver duplicate lines, so every report deduplicates them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_add,
    try_element_at,
    when,
    zeroifnull,
)

from landfall.functions import log_lines
from landfall.functions.labels import first_label
from landfall.functions.log_lines import field_value, field_values
from landfall.functions.numbers import is_digits, parse_digits, parse_quantity
from landfall.operators.ordered import previous, running_by_sequence
from landfall.reports.attempts import match_failure_signatures

_EXCEPTION_CLASS_PATTERN = r"(?<![\w$.])([\w$.]++)(?<=Error|Exception):"


def log_events(lines: DataFrame) -> DataFrame:
    """Parse header lines into timestamp, logger, file, level, tag (``event``) and ``fields`` map."""
    line, tokens = col("line"), col("pieces")
    header = log_lines.parse_header(line)
    return _with_parsed_header(
        lines.filter(log_lines.logged_at(line).isNotNull()).distinct()
    ).select(
        "attempt_id",
        "line_no",
        "logged_at",
        *(header[name].alias(name) for name in ("logger", "file", "level")),
        log_lines.extract_tag(tokens).alias("event"),
        log_lines.field_map(tokens).alias("fields"),
    )


def log_errors(lines: DataFrame) -> DataFrame:
    """Extract each logged error with its continuation lines and exception class."""
    line = col("line")
    full_text = col("full_text")
    is_header = log_lines.logged_at(line).isNotNull()
    # Non-error headers only mark the end of a traceback, so drop their text before the shuffle.
    needs_text = ~col("is_header") | (log_lines.parse_header(line)["level"] == "ERROR")
    flagged = lines.withColumn("is_header", is_header).withColumn(
        "line", when(needs_text, line)
    )
    header = when(
        col("is_header"), struct("line_no", line.isNotNull().alias("is_error"))
    )
    with_header = running_by_sequence(
        flagged.distinct(), ["attempt_id"], ["line_no"], header=previous(header)
    ).withColumn("header", coalesce(header, "header"))
    errors = (
        with_header.filter("header.is_error")
        .groupBy("attempt_id", col("header.line_no").alias("error_line_no"))
        .agg(sort_array(collect_list(struct("line_no", "line")))["line"].alias("texts"))
        .withColumns({"line": col("texts")[0], "full_text": array_join("texts", "\n")})
    )
    exception_classes = regexp_extract_all(full_text, lit(_EXCEPTION_CLASS_PATTERN))
    return _with_parsed_header(errors).select(
        "attempt_id",
        col("error_line_no").alias("line_no"),
        "logged_at",
        log_lines.extract_tag(col("pieces")).alias("event"),
        (size("texts") - 1).cast("bigint").alias("continuation_lines"),
        full_text,
        try_element_at(exception_classes, lit(-1)).alias("exception_class"),
    )


def parse_progress_lines(lines: DataFrame) -> DataFrame:
    """Parse typed batch metrics from progress lines, summing input rows across sources."""
    tokens = col("pieces")
    row_counts = F.filter(field_values(tokens, "input_rows"), is_digits)
    total_rows = aggregate(
        row_counts, lit(0).cast("bigint"), lambda acc, x: try_add(acc, parse_digits(x))
    )
    metrics = _filter_by_tag(lines, "QUERY_PROGRESS").select(
        "attempt_id",
        "line_no",
        "logged_at",
        parse_digits(field_value(tokens, "batch_id")).alias("batch_id"),
        _extract_quantity("input_rate", " rows/sec").alias("input_rate"),
        _extract_quantity("process_rate", " rows/sec").alias("process_rate"),
        _extract_quantity("memory_rss", "MB").alias("rss_mb"),
        size(field_values(tokens, "desc")).alias("sources"),
        when(size(row_counts) > 0, total_rows).alias("input_rows"),
    )
    return metrics.distinct()


def audit_logged_inventory(lines: DataFrame) -> DataFrame:
    """Reconcile the files each attempt logged at startup against its logged listing summary."""
    tokens, tag = col("pieces"), col("tag")
    listing = _filter_by_tag(lines, "S3_", suffix="[A-Z0-9_]*").select(
        "attempt_id",
        "line_no",
        tokens[0].alias("tag"),
        parse_digits(translate(field_value(tokens, "size_bytes"), ",", "")).alias(
            "size_bytes"
        ),
        parse_digits(field_value(tokens, "total_files")).alias("total_files"),
    )
    is_file = tag == "S3_FILE"
    listed_count = count_if(is_file)
    reported_count = max_by(
        "total_files", when(tag == "S3_LISTING_SUMMARY", col("line_no"))
    )
    status_conditions = {
        "missing_path": bool_or(tag == "S3_PATH_NOT_EXISTS"),
        "partial": bool_or(tag == "S3_LISTING_ERROR"),
        "no_summary": reported_count.isNull(),
        "mismatch": reported_count != listed_count,
    }
    return (
        listing.distinct()
        .groupBy("attempt_id")
        .agg(
            listed_count.alias("listed_files"),
            zeroifnull(F.sum(when(is_file, col("size_bytes")))).alias("listed_bytes"),
            reported_count.alias("reported_files"),
            first_label(status_conditions, otherwise="ok").alias("status"),
        )
    )


def launch_diagnosis(lines: DataFrame) -> DataFrame:
    """Summarize each attempt's input rows, end status and failure cause using only its log.

    ``sources_without_rate`` and ``listing_flagged`` indicate whether that log is complete.
    """
    tokens = col("pieces")

    def get_last_value(tag: str, key: str) -> Column:
        return max_by(col("fields")[key], when(col("event") == tag, col("line_no")))

    def aggregate_by_attempt(df: DataFrame, **aggs: Column) -> DataFrame:
        return df.groupBy("attempt_id").agg(
            *(c.alias(name) for name, c in aggs.items())
        )

    signatures = {
        name: bool_or(c) for name, c in match_failure_signatures(col("line")).items()
    }
    # A source's input rate appears between its description and the next source's description.
    source_tokens = F.filter(tokens, lambda token: token.rlike("^(?:desc|input_rate)="))
    key_initials = array_join(
        transform(source_tokens, lambda token: F.left(token, lit(1))), ""
    )
    missing_rate_count = regexp_count(key_initials, lit("d(?!i)"))
    progress = _filter_by_tag(lines, "QUERY_PROGRESS").distinct()
    summaries = [
        aggregate_by_attempt(
            parse_progress_lines(lines), input_rows=F.sum("input_rows")
        ),
        aggregate_by_attempt(progress, sources_without_rate=F.sum(missing_rate_count)),
        aggregate_by_attempt(
            audit_logged_inventory(lines),
            listing_flagged=bool_or(col("status") != "ok"),
        ),
        aggregate_by_attempt(
            log_events(lines),
            end_status=get_last_value("QUERY_TERMINATED", "status"),
            exception=get_last_value("QUERY_TERMINATED", "exception"),
            query_error=get_last_value("STREAMING_QUERY_FAILED", "error"),
            app_error=get_last_value("APP_ERROR", "error"),
        ),
        aggregate_by_attempt(lines, failure_class=first_label(signatures)),
    ]
    joined = reduce(
        lambda left, right: left.join(right, "attempt_id", "full"), summaries
    )
    has_error = coalesce("exception", "query_error", "app_error").isNotNull()
    with_status = joined.withColumn(
        "end_status", coalesce("end_status", when(has_error, "failed"))
    )
    return with_status.fillna(
        {"input_rows": 0, "sources_without_rate": 0, "listing_flagged": False}
    )


def parse_memory_lines(lines: DataFrame) -> DataFrame:
    """Parse the periodic memory usage lines, keeping duplicates. Unparseable metrics are null."""
    return _filter_by_tag(lines, "MEMORY_USAGE").select(
        "attempt_id",
        "line_no",
        "logged_at",
        _extract_quantity("memory_rss", "MB").alias("rss_mb"),
        _extract_quantity("sys_available", "GB").alias("available_gb"),
        _extract_quantity("sys_used_pct", "%").alias("used_pct"),
    )


def profile_memory(attempts: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize each attempt's memory samples, along with its memory limit and exit code."""
    rss_line_no = when(col("rss_mb").isNotNull(), col("line_no"))
    rss_growth = max_by("rss_mb", rss_line_no) - min_by("rss_mb", rss_line_no)
    profiles = (
        parse_memory_lines(lines)
        .distinct()
        .groupBy("attempt_id")
        .agg(
            count("*").alias("samples"),
            F.max("rss_mb").alias("peak_rss_mb"),
            avg("rss_mb").alias("mean_rss_mb"),
            rss_growth.alias("rss_growth_mb"),
            F.min("available_gb").alias("min_available_gb"),
            F.max("used_pct").alias("peak_used_pct"),
        )
    )
    limits = attempts.select("attempt_id", "exit_code", "memory_limit_mb")
    return limits.join(profiles, "attempt_id", "left").fillna({"samples": 0})


def _filter_by_tag(lines: DataFrame, tag: str, suffix: str = "") -> DataFrame:
    """Select and parse the lines whose tag is ``tag`` followed by the regex ``suffix``."""
    line = col("line")
    return _with_parsed_header(
        lines.filter(line.contains(tag) & log_lines.has_tag(line, tag + suffix))
    )


def _with_parsed_header(header_lines: DataFrame) -> DataFrame:
    line = col("line")
    return header_lines.withColumns(
        {
            "logged_at": log_lines.logged_at(line),
            "pieces": log_lines.split_message(line),
        }
    )


def _extract_quantity(key: str, unit: str) -> Column:
    return parse_quantity(field_value(col("pieces"), key), unit)

"""Reports that compare each deployment's settings with the object store listing.

Objects are matched to folders using an extracted path prefix as the join key, so every join here
is an ordinary equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    max_by,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from landfall.functions import paths
from landfall.functions.labels import all_labels, first_label
from landfall.functions.numbers import GIB, MIB, bytes_to_unit
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import row_number, running
from landfall.operators.packing import pack_in_order
from landfall.reports.store import summarize_by_parent_folder
from landfall.settings import (
    MAX_FILES_PATTERN,
    DEFAULT_MAX_FILES_PER_TRIGGER,
    DEFAULT_REGION,
)
from landfall.storage.scratch import materialize

BATCH_BYTE_BUDGET = 250 * MIB

_BATCH_FILE_PATTERN = (
    r"/(?:(?:offsets|commits)/\d{1,18}|_spark_metadata/\d{1,18}(?:\.compact)?)\z"
)


def file_cap() -> Column:
    """Parse ``max_files`` as the per-trigger file limit: the default if unset, null if invalid."""
    raw_value = col("max_files")
    parsed_value = regexp_extract(raw_value, rf"^{MAX_FILES_PATTERN}\z", 1).try_cast(
        "int"
    )
    return when(raw_value.isNull(), DEFAULT_MAX_FILES_PER_TRIGGER).otherwise(
        parsed_value
    )


def resolve_settings(deployments: DataFrame) -> DataFrame:
    """Resolve each deployment's effective settings using the rules in :mod:`landfall.settings`."""
    problem_conditions = {
        "no_source": _folder("source_uri").isNull(),
        "no_dest": _folder("dest_uri").isNull(),
        "no_checkpoint": _folder("checkpoint_uri").isNull(),
        "bad_cap": file_cap().isNull(),
    }
    has_keys = col("access_key_set") & col("secret_key_set")
    return deployments.select(
        "deployment_id",
        file_cap().alias("file_cap"),
        nullif("endpoint", lit("")).alias("endpoint"),
        coalesce("store_region", lit(DEFAULT_REGION)).alias("store_region"),
        lit(True).alias("path_style"),
        first_label({"access_keys": has_keys}, otherwise="instance_profile").alias(
            "auth_method"
        ),
        all_labels(problem_conditions).alias("problems"),
    )


def summarize_source_inventory(deployments: DataFrame, objects: DataFrame) -> DataFrame:
    """Count each source's files and bytes recursively, distinguishing missing and empty folders."""
    totals = (
        summarize_by_parent_folder(objects)
        .withColumn("folder", explode(paths.ancestor_folders(col("parent"))))
        .groupBy("folder")
        .agg(
            F.sum("files").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("largest_bytes").alias("largest_bytes"),
        )
    )
    total_bytes = zeroifnull("size_bytes")
    status_conditions = {
        "unset": col("folder").isNull(),
        "missing": col("files").isNull(),
        "empty": total_bytes == 0,
    }
    sources = deployments.select("deployment_id", _folder("source_uri").alias("folder"))
    return lookup_join(sources, totals, ["folder"], "left").select(
        "deployment_id",
        first_label(status_conditions, otherwise="ok").alias("status"),
        zeroifnull("files").alias("total_files"),
        total_bytes.alias("total_bytes"),
        bytes_to_unit(total_bytes, MIB).alias("total_size_mb"),
        bytes_to_unit(total_bytes, GIB).alias("total_size_gb"),
        "largest_bytes",
    )


def audit_checkpoints(deployments: DataFrame, objects: DataFrame) -> DataFrame:
    """Check each checkpoint for consistency with its sink; a sink that is ahead drops batches."""
    path = col("path")
    batch_id = substring_index(paths.file_name(path), ".", 1).cast("bigint")
    last_batches = (
        objects.filter(path.rlike(_BATCH_FILE_PATTERN))
        .groupBy(paths.parent_folder(path).alias("log"))
        .agg(F.max(batch_id).alias("last_batch"))
    )
    checkpoint = _folder("checkpoint_uri")
    dest = _folder("dest_uri")
    log_folders = {
        "last_planned": concat(checkpoint, lit("offsets/")),
        "last_committed": concat(checkpoint, lit("commits/")),
        "last_in_sink": concat(dest, lit("_spark_metadata/")),
    }
    expected_logs = (
        deployments.filter(checkpoint.isNotNull() & dest.isNotNull())
        .withColumns(log_folders)
        .unpivot("deployment_id", list(log_folders), "figure", "log")
    )
    pivot_aggs = (
        F.max(when(col("figure") == name, col("last_batch"))).alias(name)
        for name in log_folders
    )
    pivoted = (
        lookup_join(expected_logs, last_batches, ["log"], "left")
        .groupBy("deployment_id")
        .agg(*pivot_aggs)
    )
    last_planned, last_committed, last_in_sink = (
        coalesce(name, lit(-1)) for name in log_folders
    )
    status_conditions = {
        "unused": coalesce(*log_folders).isNull(),
        "sink_ahead": last_in_sink > last_planned,
        "sink_behind": last_in_sink < last_committed,
        "unfinished_batch": last_planned > last_committed,
    }
    return pivoted.withColumn("status", first_label(status_conditions, otherwise="ok"))


def get_readable_files(deployments: DataFrame, objects: DataFrame) -> DataFrame:
    """Join each deployment to the files it would read: non-hidden files directly in its source."""
    path = col("path")
    visible_files = objects.filter(
        ~paths.is_folder_marker(path) & ~paths.is_hidden(paths.file_name(path))
    )
    return visible_files.join(
        deployments, paths.parent_folder(path) == _folder("source_uri")
    )


def plan_backlog_batches(
    deployments: DataFrame, objects: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Plan batches by file limit from an empty checkpoint, flagging those larger than the heap."""
    file_limits = deployments.select(
        "deployment_id", "source_uri", file_cap().alias("cap")
    ).dropna()
    files = materialize(get_readable_files(file_limits, objects).drop("source_uri"))
    numbered = running(
        files, ["deployment_id"], ["modified_at", "path"], position=row_number()
    )
    batch_no = call_function("div", col("position") - 1, col("cap"))
    batches = numbered.groupBy("deployment_id", batch_no.alias("batch_no")).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
    )
    latest_heap_sizes = (
        attempts.filter(col("heap_mb").isNotNull())
        .groupBy("deployment_id")
        .agg(max_by("heap_mb", struct("started_at", "attempt_id")).alias("heap_mb"))
    )
    exceeds_heap = col("size_bytes") > col("heap_mb").cast("bigint") * MIB
    return lookup_join(batches, latest_heap_sizes, ["deployment_id"], "left").select(
        *batches.columns, exceeds_heap.alias("over_heap")
    )


def plan_byte_budget_batches(
    deployments: DataFrame, objects: DataFrame, max_bytes: int = BATCH_BYTE_BUDGET
) -> DataFrame:
    """Pack source files, oldest first, into batches of up to ``max_bytes``; flag larger files."""
    files = get_readable_files(deployments, objects).select(
        "deployment_id", *objects.columns
    )
    packed = materialize(
        pack_in_order(
            files, ["deployment_id"], ["modified_at", "path"], "size_bytes", max_bytes
        )
    )
    batch_keys = ["deployment_id", "batch_no"]
    totals = packed.groupBy(*batch_keys).agg(F.sum("size_bytes").alias("batch_bytes"))
    return lookup_join(packed, totals, batch_keys).select(
        "deployment_id",
        "path",
        "batch_no",
        "batch_bytes",
        (col("size_bytes") > max_bytes).alias("oversized"),
    )


def _folder(uri_col: str) -> Column:
    return paths.ensure_trailing_slash(col(uri_col))

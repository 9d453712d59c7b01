"""Command-line interface: ``python -m landfall`` or ``spark-submit landfall/__main__.py``."""

import argparse
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.catalog import discover_plans
from landfall.reports.events import build_progress_table
from landfall.reports.logs import launch_diagnosis, log_errors
from landfall.run_log import configure_logging, log_event, logging_failure
from landfall.session import build_session
from landfall.settings import (
    DEFAULT_TRIGGER_INTERVAL,
    IngestSettings,
    ObjectStoreSettings,
    SettingsError,
)
from landfall.sinks.array_split import split_arrays
from landfall.sinks.partitioned import summarize_sink
from landfall.sinks.upkeep import build_maintenance_report
from landfall.sources.json_files import read_json
from landfall.sources.landing import upload_files
from landfall.sources.listing import build_file_inventory
from landfall.sources.synthetic import RECORDS_PER_FILE, write_workload
from landfall.sources.text_files import read_numbered_lines
from landfall.streaming.columnar import build_parquet_replication_job
from landfall.streaming.healing import is_replayed, replay_missing_records
from landfall.streaming.monitor import read_events
from landfall.streaming.runner import (
    await_termination,
    run_with_restarts,
    stop_on_signals,
)
from landfall.streaming.service import launch_ingest


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> None:
    """Run one command in its own Spark session. Failures are logged and re-raised."""
    arguments = parse_arguments(argv, environment)
    configure_logging(environment.get("LOG_FILE"))
    store_settings = ObjectStoreSettings.from_environment(environment)
    log_event("APP_START", command=arguments.command)
    log_event(
        "AWS_AUTH", method=store_settings.auth_method, region=store_settings.region
    )
    spark = build_session(store_settings)
    try:
        with logging_failure():
            arguments.execute(spark, arguments)
    finally:
        spark.stop()
        log_event("SPARK_SESSION_STOPPED")


def parse_arguments(
    argv: Sequence[str] | None, environment: Mapping[str, str]
) -> argparse.Namespace:
    """Parse the command-line arguments and set ``execute`` to the subcommand's handler."""
    parser = argparse.ArgumentParser(prog="landfall")
    subparsers = parser.add_subparsers(dest="command", required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(execute=handler)
        return subparser

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument("--once", action="store_true", help="drain the source and end")
    ingest.add_argument(
        "--max-restarts", type=int, default=0, help="restarts after failed batches"
    )

    upload = add_command("upload", _run_upload)
    upload.add_argument("origin", help="a file or folder that the executors can read")
    upload.add_argument("folder")

    generate = add_command("generate", _run_generate)
    generate.add_argument("folder")
    generate.add_argument("--records", type=int, required=True)
    generate.add_argument("--copies", type=int, default=1)
    generate.add_argument("--layout", choices=("lines", "array"), default="lines")
    generate.add_argument("--records-per-file", type=int, default=RECORDS_PER_FILE)

    add_command("inventory", _run_inventory, output_parser).add_argument("folder")
    add_command("summary", _run_summary, output_parser).add_argument("table")
    add_command("errors", _run_errors, output_parser).add_argument(
        "folder", help="one log file per attempt"
    )
    add_command("progress", _run_progress, output_parser).add_argument(
        "folder", help="the recorded query events"
    )
    add_command("diagnose", _run_diagnose, output_parser).add_argument(
        "folder", help="one log file per attempt"
    )

    maintenance = add_command("upkeep", _run_maintenance, output_parser)
    maintenance.add_argument(
        "source", help="the JSON files that the table was ingested from"
    )
    maintenance.add_argument("table")
    maintenance.add_argument("compacted", help="a new folder for the compacted copy")

    add_command("heal", _run_backfill).add_argument(
        "name", help="a replay of the same name lands only once"
    )

    follow = add_command("follow", _run_follow)
    follow.add_argument("table")
    follow.add_argument("columnar_table")
    follow.add_argument("checkpoint")
    follow.add_argument("--once", action="store_true", help="catch up and end")

    split = add_command("split-arrays", _run_split_arrays)
    split.add_argument("origin")
    split.add_argument("folder")

    run = add_command("run", _run_plan, output_parser)
    run.add_argument(
        "plan", choices=sorted(discover_plans()), metavar="plan", help="%(choices)s"
    )
    run.add_argument("data_dir")

    arguments = parser.parse_args(argv)
    if arguments.command in ("ingest", "heal"):
        try:
            arguments.settings = IngestSettings.from_environment(environment)
        except SettingsError as error:
            parser.error(str(error))
        default_events_folder = f"{arguments.settings.checkpoint.rstrip('/')}/events"
        arguments.events_folder = (
            environment.get("EVENTS_LOCATION") or default_events_folder
        )
    return arguments


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the ingest service, configured from environment variables."""
    settings = arguments.settings
    events_folder = arguments.events_folder
    with stop_on_signals() as stop_event:
        run_with_restarts(
            lambda: launch_ingest(
                spark, settings, events_folder, bounded=arguments.once, stop=stop_event
            ),
            arguments.max_restarts,
        )


def _run_upload(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy files into a source folder under new timestamped names."""
    file_count = upload_files(spark, arguments.origin, arguments.folder).count()
    log_event("FILES_UPLOADED", files=file_count, path=arguments.folder)


def _run_generate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write numbered synthetic records to a source folder for load testing."""
    write_workload(
        spark,
        arguments.folder,
        arguments.records,
        arguments.copies,
        arguments.layout,
        arguments.records_per_file,
    )


def _run_inventory(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List every file under a folder with its size."""
    _write_or_show(build_file_inventory(spark, arguments.folder), arguments.output)


def _run_summary(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the committed files, bytes and rows per date partition of a JSON table."""
    _write_or_show(summarize_sink(spark, arguments.table), arguments.output)


def _run_errors(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show every logged error with its traceback and exception class."""
    _write_or_show(
        _build_log_report(spark, arguments.folder, log_errors), arguments.output
    )


def _run_diagnose(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show each launch's input, outcome and termination cause."""
    _write_or_show(
        _build_log_report(spark, arguments.folder, launch_diagnosis), arguments.output
    )


def _run_maintenance(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Audit a JSON table, reconcile it with its source, and write a compacted copy."""
    source_df = read_json(spark, arguments.source)
    _write_or_show(
        build_maintenance_report(source_df, arguments.table, arguments.compacted),
        arguments.output,
    )


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill source records missing from the sink. Let the ingest service catch up first."""
    settings = arguments.settings
    source_df = read_json(
        spark,
        settings.source,
        recursive=settings.recursive,
        lenient_times=settings.lenient_times,
    )
    missing_df = replay_missing_records(
        source_df.filter(~is_replayed()), settings, arguments.name
    )
    log_event(
        "RECORDS_REPLAYED", distinct_records=missing_df.count(), path=settings.source
    )


def _run_follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally replicate a JSON table to Parquet."""
    job = build_parquet_replication_job(
        spark, arguments.table, arguments.columnar_table, arguments.checkpoint
    )
    with stop_on_signals() as stop_event:
        await_termination(
            job.start(None if arguments.once else DEFAULT_TRIGGER_INTERVAL), stop_event
        )


def _run_progress(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the row counts, rates and offsets of every recorded micro-batch."""
    _write_or_show(
        build_progress_table(read_events(spark, arguments.folder)), arguments.output
    )


def _run_split_arrays(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Split single-line JSON arrays into small JSON Lines files in another folder."""
    lines_df = read_numbered_lines(spark, arguments.origin, "upload_id")
    log_event(
        "ARRAYS_SPLIT",
        files=split_arrays(lines_df, arguments.folder),
        path=arguments.folder,
    )


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named plan over a folder of operational tables."""
    _write_or_show(
        discover_plans()[arguments.plan](spark, arguments.data_dir), arguments.output
    )


def _build_log_report(
    spark: SparkSession, folder: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    lines_df = read_numbered_lines(spark, folder, "attempt_id")
    paths_df = lines_df.select("attempt_id", "path").distinct()
    return report_fn(lines_df.drop("path")).join(paths_df, "attempt_id")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)

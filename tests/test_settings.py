"""Tests for settings and the CLI. All credentials are dummy values."""

import json
import os
import subprocess
import sys
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

import landfall
from landfall.cli import parse_arguments
from landfall.reports.deployments import resolve_settings
from landfall.reports.logs import log_events, parse_progress_lines
from landfall.settings import IngestSettings, ObjectStoreSettings, SettingsError
from landfall.storage.folders import resolve_task_folder
from tests.awkward_tables import deployments as awkward_deployments
from tests.support import number_lines, collect_sorted, table

FOLDERS_ENV = {
    "SOURCE_BUCKET": "s3a://a/",
    "DEST_BUCKET": "s3a://b/",
    "CHECKPOINT_LOCATION": "s3a://c",
}
CREDENTIALS_ENV = {
    "AWS_ACCESS_KEY_ID": "made-up-id",
    "AWS_SECRET_ACCESS_KEY": "made-up-secret",
}


def run_command(spark, *argv, environment=None):
    arguments = parse_arguments([str(arg) for arg in argv], environment or {})
    arguments.execute(spark, arguments)


@contextmanager
def service(folder: Path, *options: str) -> Iterator[subprocess.Popen]:
    folders_env = dict(
        zip(FOLDERS_ENV, (f"file://{folder}/{name}" for name in ("in", "out", "state")))
    )
    process = subprocess.Popen(
        [sys.executable, "-m", "landfall", "ingest", *options],
        cwd=Path(landfall.__file__).parents[1],
        env=os.environ
        | folders_env
        | CREDENTIALS_ENV
        | {"LOG_FILE": f"{folder}/run.log"},
        stdout=subprocess.PIPE,
        stderr=subprocess.STDOUT,
        text=True,
    )
    watchdog = threading.Timer(300, process.kill)
    watchdog.start()
    try:
        yield process
    finally:
        watchdog.cancel()
        process.kill()


def read_log_lines(spark, folder: Path):
    return table(
        spark,
        "run_log_lines",
        number_lines(1, (folder / "run.log").read_text().splitlines()),
    )


def test_defaults():
    settings = IngestSettings.from_environment(FOLDERS_ENV)
    assert (settings.max_files, settings.interval, settings.zone) == (
        20_000,
        "10 seconds",
        "UTC",
    )
    assert ObjectStoreSettings.from_environment({}).spark_options() == {
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.endpoint.region": "us-east-1",
    }


def test_credentials_require_both_keys_and_are_hidden_from_repr():
    store = ObjectStoreSettings.from_environment(
        CREDENTIALS_ENV | {"AWS_SESSION_TOKEN": "made-up-token"}
    )
    assert {"made-up-id", "made-up-secret", "made-up-token"} < set(
        store.spark_options().values()
    )
    assert "made-up" not in repr(store)
    store_without_secret = ObjectStoreSettings.from_environment(
        {"AWS_ACCESS_KEY_ID": "made-up-id"}
    )
    assert "made-up-id" not in store_without_secret.spark_options().values()


def test_tasks_inherit_s3_options_from_session(spark):
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "https://store.example")
    session.conf.set("fs.s3a.secret.key", "made-up-secret")
    folder = resolve_task_folder(session, "s3a://bucket/in/")
    assert folder.s3_options == {
        "endpoint_override": "https://store.example",
        "secret_key": "made-up-secret",
    }
    assert "made-up" not in repr(folder)


def test_service_settings_match_deployment_report(spark):
    deployments = table(spark, "deployments", awkward_deployments())
    report_by_id = {
        row.deployment_id: row for row in resolve_settings(deployments).collect()
    }
    env_names = [
        *FOLDERS_ENV,
        "MAX_FILES_PER_TRIGGER",
        "AWS_S3_ENDPOINT",
        "AWS_REGION",
        *CREDENTIALS_ENV,
    ]
    for deployment_id, _, *env_values in deployments.collect():
        environment = {
            k: str(v) for k, v in zip(env_names, env_values) if v not in (None, False)
        }
        store = ObjectStoreSettings.from_environment(environment)
        expected = report_by_id[deployment_id]
        assert (store.endpoint, store.region) == (
            expected.endpoint,
            expected.store_region,
        )
        assert store.auth_method == expected.auth_method
        if expected.problems:
            with pytest.raises(SettingsError) as exc_info:
                IngestSettings.from_environment(environment)
            assert exc_info.value.problems == expected.problems
        else:
            assert (
                IngestSettings.from_environment(environment).max_files
                == expected.file_cap
            )


def test_invalid_settings_are_rejected_before_session_starts(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(
            ["ingest"], FOLDERS_ENV | {"MAX_BYTES_PER_TRIGGER": "1g", "DEST_BUCKET": ""}
        )
    assert "no_dest, bad_byte_cap" in capsys.readouterr().err


def test_service_runs_until_terminated_and_writes_parseable_log(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(
        '[{"id":"a","timestamp":"2024-01-01T00:00:00Z"},{}]'
    )
    stdout = ""
    with service(tmp_path) as process:
        for line in process.stdout:
            stdout += line
            if "QUERY_PROGRESS" in line:
                process.terminate()
        assert process.wait() == 0, stdout
    (output_file,) = (tmp_path / "out").glob("year=2024/month=01/day=01/*.json")
    assert json.loads(output_file.read_text())["id"] == "a"
    assert "made-up" not in stdout
    lines = read_log_lines(spark, tmp_path)
    assert collect_sorted(
        parse_progress_lines(lines), "batch_id", "sources", "input_rows"
    ) == [(0, 1, 2)]
    fields_by_event = dict(collect_sorted(log_events(lines), "event", "fields"))
    assert fields_by_event["AWS_AUTH"]["method"] == "access_keys"
    assert fields_by_event["LISTING_TOTALS"]["total_files"] == "1"
    assert fields_by_event["QUERY_TERMINATED"]["status"] == "normal"


def test_service_logs_failure_and_exits_with_error(spark, tmp_path):
    with service(tmp_path, "--once") as process:
        process.communicate()
    assert process.returncode == 1
    run_command(spark, "errors", tmp_path, "--output", tmp_path / "errors")
    errors = spark.read.parquet(f"{tmp_path}/errors")
    ((event, exception),) = collect_sorted(errors, "event", "exception_class")
    assert event == "APP_ERROR"
    assert exception.endswith("AnalysisException")


def test_cli_commands_end_to_end(spark, tmp_path):
    staging = tmp_path / "staged"
    source = tmp_path / "in"
    sink = tmp_path / "out"
    run_command(spark, "generate", staging, "--records", 5, "--layout", "array")
    run_command(spark, "upload", staging, source)
    run_command(spark, "upload", staging, source)
    run_command(spark, "split-arrays", staging, source)
    folders_env = dict(zip(FOLDERS_ENV, map(str, (source, sink, tmp_path / "state"))))
    run_command(spark, "ingest", "--once", environment=folders_env)
    run_command(spark, "inventory", source, "--output", tmp_path / "files")
    run_command(spark, "summary", sink, "--output", tmp_path / "dates")
    run_command(
        spark, "progress", tmp_path / "state/events", "--output", tmp_path / "batches"
    )
    run_command(spark, "heal", "nothing-lost", environment=folders_env)
    run_command(
        spark, "follow", sink, tmp_path / "columns", tmp_path / "follower", "--once"
    )
    run_command(
        spark,
        "upkeep",
        source,
        sink,
        tmp_path / "copy",
        "--output",
        tmp_path / "upkeep",
    )
    assert spark.read.parquet(f"{tmp_path}/columns").count() == 15
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/upkeep"), "records", "unmatched"
    ) == [(15, 0)]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/batches"), "input_rows") == [
        (15,)
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/files"), "file_num") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/dates"), "month", "row_count"
    ) == [("01", 15)]


def test_cli_runs_plan_by_name(spark, awkward_tables, capsys):
    run_command(spark, "run", "deployment_settings", awkward_tables)
    assert "instance_profile" in capsys.readouterr().out

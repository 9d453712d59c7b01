"""Test file landing, generation and listing on a real filesystem, and shared scratch storage."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from landfall.sources.landing import upload_files, write_named_files
from landfall.sources.listing import build_file_inventory, list_files, summarize_files
from landfall.sources.synthetic import generate_records, write_workload
from landfall.sources.text_files import read_numbered_lines
from landfall.storage import hadoop, scratch
from landfall.storage.task_files import (
    LISTING_PAGE_ROWS,
    TaskFolder,
    list_task,
    write_task,
)
from tests.support import at, collect_sorted

PARTS_SCHEMA = "path string, part_no int, content binary"


def test_inventory_includes_hidden_empty_and_nested_files(spark, tmp_path):
    (tmp_path / "sub/_deep").mkdir(parents=True)
    (tmp_path / "no files").mkdir()
    for name, size in {
        "a+b c": 131_072,
        ".d": 1,
        "sub/_deep/x": 1_204_311,
        "Z": 0,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
    assert collect_sorted(build_file_inventory(spark, str(tmp_path))) == [
        (".d", 1, 1, 0.0, "1"),
        ("Z", 2, 0, 0.0, "0"),
        ("a+b c", 3, 131_072, 0.12, "131,072"),
        ("sub/_deep/x", 4, 1_204_311, 1.15, "1,204,311"),
    ]


def test_large_flat_folder_listing_paginates_and_fetches_sizes_in_parallel(
    spark, tmp_path
):
    flat_dir = tmp_path / "flat"
    file_count = LISTING_PAGE_ROWS + 10
    flat_dir.mkdir()
    for n in range(file_count):
        (flat_dir / f"{n:05d}").write_bytes(b"x" * (n % 1000 == 0))
    root_batch = pa.RecordBatch.from_pydict({"path": [""]})
    pages = list(list_task(TaskFolder(f"file:{flat_dir}"), iter([root_batch])))
    assert [page["size_bytes"].null_count for page in pages] == [LISTING_PAGE_ROWS, 10]
    files_df = list_files(spark, str(flat_dir))
    expected = [(f"{n:05d}", int(n % 1000 == 0)) for n in range(file_count)]
    assert collect_sorted(files_df, "path", "size_bytes") == expected
    assert len(files_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_missing_folder_logs_warning_and_returns_no_files(spark, tmp_path, caplog):
    assert collect_sorted(summarize_files(list_files(spark, f"{tmp_path}/none"))) == [
        (0, 0, 0.0, 0.0)
    ]
    assert "S3_PATH_NOT_EXISTS" in caplog.text


def test_listing_continues_after_unreadable_folder(tmp_path):
    (tmp_path / "file").write_text("x")
    frontier = pa.RecordBatch.from_pydict({"path": ["file/", ""]})
    listing = pa.Table.from_batches(
        list_task(TaskFolder(f"file:{tmp_path}"), iter([frontier]))
    )
    assert listing["kind"].to_pylist() == ["unreadable", "file"]


def test_file_spanning_multiple_batches_is_written_in_order(spark, tmp_path):
    parts_df = spark.range(25_000).selectExpr(
        "'a/b.gz' AS path", "-id AS part_no", "binary(id || 'é') AS content"
    )
    assert write_named_files(parts_df, str(tmp_path)) == 1
    assert [path.name for path in (tmp_path / "a").iterdir()] == ["b.gz"]
    assert (tmp_path / "a/b.gz").read_text() == "".join(
        f"{n}é" for n in reversed(range(25_000))
    )


def test_failed_write_task_leaves_no_partial_files(spark, tmp_path):
    def yield_batch_then_fail():
        yield pa.RecordBatch.from_pydict(
            {"path": ["a.json"], "content": [b"first half"]}
        )
        raise OSError("made-up loss of an executor")

    with hadoop.TemporaryFolder(
        spark, str(tmp_path), ".stage"
    ) as staging, pytest.raises(OSError):
        list(
            write_task(
                TaskFolder(f"file:{tmp_path}"), yield_batch_then_fail(), staging.name
            )
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("path", ["../escape", "/absolute", "a//b", ""])
def test_write_rejects_path_traversal_and_invalid_paths(spark, tmp_path, path):
    with pytest.raises(PythonException, match="inside the folder"):
        write_named_files(
            spark.createDataFrame([(path, 0, b"x")], PARTS_SCHEMA), f"{tmp_path}/in"
        )


def test_reupload_stores_same_bytes_under_new_name(spark, tmp_path):
    (tmp_path / "a b.json").write_bytes(b"\xff{}\r\n")
    for _ in range(2):
        upload_files(spark, f"{tmp_path}/a b.json", f"{tmp_path}/in")
    stored_files = [
        (path.name[25:], path.read_bytes()) for path in (tmp_path / "in").iterdir()
    ]
    assert stored_files == [("_a b.json", b"\xff{}\r\n")] * 2


def test_folder_upload_stores_every_file_under_unique_name(spark, tmp_path):
    contents = {"empty": b"", "_hidden": b"1", ".dot": b"2", "a/x[1]": b"3"}
    contents["x[1]"] = b"4" * 9_000_000
    (tmp_path / "origin/a").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "origin" / name).write_bytes(content)
    uploads = collect_sorted(
        upload_files(spark, f"{tmp_path}/origin", f"{tmp_path}/in")
    )
    assert {
        path: (tmp_path / "in" / name).read_bytes() for path, name in uploads
    } == contents
    assert len(list((tmp_path / "in").iterdir())) == len(contents)


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_workload_respects_records_per_file_and_writes_all_copies(
    spark, tmp_path, layout
):
    write_workload(
        spark, str(tmp_path), 25, copies=7, layout=layout, records_per_file=10
    )
    file_records = [
        list(map(json.loads, path.read_text().splitlines()))
        for path in tmp_path.iterdir()
    ]
    if layout == "array":
        file_records = [json_array for (json_array,) in file_records]
    assert max(map(len, file_records)) == 10
    actual = sorted(record["value"] for records in file_records for record in records)
    assert actual == sorted(list(range(25)) * 7)


def test_line_numbers_are_continuous_across_file_splits(
    spark, tmp_path, session_options
):
    session_options(
        {
            "spark.sql.files.maxPartitionBytes": "3k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"long.log": 5000, "short.log": 3, "empty.log": 0}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{n + 1}\n" for n in range(line_count)))
    lines_df = read_numbered_lines(spark, str(tmp_path), "attempt_id")
    assert all(
        int(line) == line_no
        for line_no, line in collect_sorted(lines_df, "line_no", "line")
    )
    assert collect_sorted(lines_df.groupBy("attempt_id").count(), "count") == [
        (3,),
        (5000,),
    ]


def test_generated_records_have_expected_values(spark):
    assert collect_sorted(generate_records(spark, 2))[1] == (
        "id_1",
        "name_1",
        1,
        at("2024-01-01"),
    )


def test_cluster_scratch_folder_uses_configured_checkpoint_dir(monkeypatch):
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    monkeypatch.setattr(
        scratch, "TemporaryFolder", lambda _, root, name: SimpleNamespace(uri=root)
    )
    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.create_scratch_folder(configured_session, "x") == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(make_cluster_session({}), "x")


def test_scratch_tables_are_deleted_on_drop_and_context_exit(spark):
    with scratch.ScratchTables() as tables:
        old_file, new_file = (
            tables.write(spark.range(1)).inputFiles()[0] for _ in range(2)
        )
        tables.drop(keep_last=1)
        assert (hadoop.is_file(spark, old_file), hadoop.is_file(spark, new_file)) == (
            False,
            True,
        )
    assert not hadoop.is_file(spark, new_file)

"""Test each plan against its reference SQL on generated, hand-written and empty tables."""

import math
import re
import shutil
import sys

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from landfall.plans import decoding, ingestion, sink, uploads
from landfall.plans.catalog import discover_plans
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted, run_sql

PLANS = discover_plans()
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)

# Plans whose reference SQL omits some columns. Other tests cover those columns.
PARTIAL_REFERENCE_SQL = {
    "stream_etl": (ingestion.INGESTED_RECORDS_SQL, ["processed_at"]),
    "stream_file_cap": (ingestion.RECORDS_PER_UPLOAD_SQL, ["batch_id"]),
    "monitored_ingest_run": (ingestion.LAUNCH_TOTALS_SQL, ["source_files", "batches"]),
    "json_quarantine": (decoding.DAMAGE_REASONS_SQL, ["raw_text"]),
    "sink_compaction": (sink.COMMITTED_FOLDER_TOTALS_SQL, ["crc_sum", "files_after"]),
    "upload_and_confirm": (uploads.CONFIRMED_UPLOADS_SQL, ["stored_name"]),
}
# Approximate aggregates and trained models. Other tests cover their accuracy.
PLANS_WITHOUT_REFERENCE_SQL = {
    "approx_distinct_ids",
    "approx_value_quantiles",
    "attempt_anomaly_scores",
    "hourly_volume_forecast",
    "log_template_mining",
    "oom_risk_model",
}


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(autouse=True)
def guard_inner_steps(monkeypatch, request):
    """Check intermediate writes and each stream's last micro-batch for unscalable operators."""
    if "generated" not in request.node.name:
        return
    original_init = DataFrameWriter.__init__
    original_stop = StreamingQuery.stop

    def check_write_plan(writer, df):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(df))
        original_init(writer, df)

    def check_stream_plan(query):
        original_stop(query)
        assert not UNSCALABLE_OPERATOR_PATTERN.search(query._jsq.explainInternal(False))

    monkeypatch.setattr(DataFrameWriter, "__init__", check_write_plan)
    monkeypatch.setattr(StreamingQuery, "stop", check_stream_plan)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - PLANS_WITHOUT_REFERENCE_SQL))
def test_plan_matches_reference_sql(spark, name, data_dir):
    if name == "upload_and_confirm" and data_dir.name.startswith("awkward"):
        pytest.skip(
            "one awkward file cannot be ingested; the test of awkward uploads covers this"
        )
    plan = PLANS[name]
    module = sys.modules[plan.__module__]
    reference_sql, excluded_columns = PARTIAL_REFERENCE_SQL.get(name) or (
        getattr(module, f"{name.upper()}_SQL"),
        [],
    )
    result_df = plan(spark, str(data_dir))
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
    assert_matches_sql(result_df, reference_sql, data_dir, excluded_columns)


@pytest.mark.parametrize("name", sorted(PLANS_WITHOUT_REFERENCE_SQL))
def test_plan_without_reference_sql_has_unique_first_column(spark, name, data_dir):
    keys = [row[0] for row in PLANS[name](spark, str(data_dir)).collect()]
    assert len(keys) == len(set(keys))


def test_stream_file_cap_processes_backlog_in_four_capped_batches(
    spark, generated_tables
):
    _, [(file_count,)] = run_sql(
        "SELECT count(DISTINCT upload_id) FROM landed_lines", generated_tables
    )
    ingested_df = ingestion.stream_file_cap(spark, generated_tables)
    files_per_batch = dict(collect_sorted(ingested_df.groupBy("batch_id").count()))
    assert list(files_per_batch) == [0, 1, 2, 3]
    assert max(files_per_batch.values()) <= math.ceil(file_count / 4)


def test_each_resumed_run_writes_one_file_per_date(spark, generated_tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    run_date_count = ingestion.stream_checkpoint_resume(
        session, generated_tables
    ).count()
    assert len(list(tmp_path.glob("*/table/year=*/*/*/*.json"))) == run_date_count


def test_awkward_uploads_are_confirmed_but_invalid_gzip_raises(
    spark, awkward_tables, tmp_path
):
    with pytest.raises(StreamingQueryException, match="swapped.gz"):
        uploads.upload_and_confirm(spark, str(awkward_tables))
    is_valid = pc.field("path") != "deep/swapped.gz"
    valid_uploads = pq.read_table(awkward_tables / "uploads.parquet", filters=is_valid)
    pq.write_table(valid_uploads, tmp_path / "uploads.parquet")
    shutil.copy(awkward_tables / "landed_lines.parquet", tmp_path)
    confirmed_df = uploads.upload_and_confirm(spark, str(tmp_path))
    assert_matches_sql(
        confirmed_df, uploads.CONFIRMED_UPLOADS_SQL, tmp_path, ["stored_name"]
    )

"""Tests for the corpus queries and pipeline on the generated tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm import queries
from landfall.llm.vocabularies import WORD_BPE, vocabulary_path
from tests.llm import test_simhash, test_suffix_array
from tests.llm.corpora import collect_sorted_by_id, documents, generate_text
from tests.support import assert_matches_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_column_by_doc_id(data_dir, table_name, column_name):
    table = pq.read_table(data_dir / f"{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


def digest(data):
    return hashlib.sha256(data).hexdigest()


def is_in_fold(row, num_folds, fold):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds == fold


@pytest.fixture(scope="module")
def small_tables(data_root):
    return data_root / "sf0.001"


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_line_report, queries.TEXT_WITHOUT_REPEATED_LINES_SQL),
        (queries.contamination_report, queries.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_word_report, queries.WORDS_WITHOUT_EARLIER_WINDOWS_SQL),
    ],
    ids=["lines", "contamination", "words"],
)
def test_reports_match_reference_sql(spark, generated_tables, query, statement):
    assert_matches_sql(query(spark, str(generated_tables)), statement, generated_tables)


def test_quality_verdicts_match_reference_sql_and_labels(spark, generated_tables):
    verdicts_df = queries.quality_verdicts(spark, str(generated_tables))
    ignored_columns = ["kept", "failed_rules", "policy_version"]
    assert_matches_sql(
        verdicts_df, queries.TEXT_MEASUREMENTS_SQL, generated_tables, ignored_columns
    )
    labels = read_column_by_doc_id(generated_tables, "labels", "quality")
    eval_rows = [
        row
        for row in collect_sorted_by_id(verdicts_df)
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) > 0.98
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_language_id_is_accurate_on_held_out_documents(spark, small_tables):
    labels = read_column_by_doc_id(small_tables, "documents", "lang")
    rows = collect_sorted_by_id(queries.document_languages(spark, str(small_tables)))
    assert [row["held_out"] for row in rows] == [
        is_in_fold({"doc_id": doc_id}, 4, 2) for doc_id in labels
    ]
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.97
    )


def test_language_model_beats_exact_unigram_baseline(spark, generated_tables):
    rows = collect_sorted_by_id(
        queries.language_model_scores(spark, str(generated_tables))
    )
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(str(generated_tables / "documents.parquet")).to_view(
            "documents"
        )
        reference = connection.sql(queries.UNIGRAM_SCORES_SQL).order("doc_id")
        for row, expected in zip(rows, reference.fetchall(), strict=True):
            assert [row[name] for name in reference.columns] == pytest.approx(
                expected, rel=1e-9
            )
    assert all(row["held_out"] == is_in_fold(row, 7, 2) for row in rows)
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


def test_detects_held_out_toxic_documents(spark, data_root):
    labels = read_column_by_doc_id(data_root / "sf0.1", "labels", "toxic")
    rows = collect_sorted_by_id(
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    )
    assert all(row["held_out"] == is_in_fold(row, 5, 0) for row in rows)
    held_out = [
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    ]
    assert np.mean([predicted for label, predicted in held_out if label == 1]) > 0.9
    assert np.mean([predicted for label, predicted in held_out if label == 0]) < 0.01


def test_token_digests_match_reference_tokenizer(spark, small_tables):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_BPE))
    rows = collect_sorted_by_id(queries.bpe_round_trip(spark, str(small_tables)))
    for row, text in zip(
        rows,
        read_column_by_doc_id(small_tables, "documents", "text").values(),
        strict=True,
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == digest(" ".join(map(str, ids)).encode())
        assert row["decoded_sha256"] == digest(tokenizer.decode(ids, False).encode())


def test_fingerprints_are_hex_encoded(spark, small_tables):
    texts = read_column_by_doc_id(small_tables, "documents", "text").values()
    actual = [
        row["fingerprint"]
        for row in collect_sorted_by_id(
            queries.simhash_groups(spark, str(small_tables))
        )
    ]
    assert actual == [
        f"{test_simhash.fingerprint(text) % 2**64:016x}" for text in texts
    ]


def test_repeated_bytes_match_brute_force(spark, small_tables):
    expected = test_suffix_array.brute_force_dedup(
        read_column_by_doc_id(small_tables, "documents", "text").items(), 400
    )
    rows = collect_sorted_by_id(queries.repeated_bytes_report(spark, str(small_tables)))
    for row, expected_row in zip(rows, expected, strict=True):
        assert (
            row["n_bytes"]
            == expected_row["n_bytes"]
            == row["n_removed"] + len(expected_row["kept"])
        )
        assert (row["n_spans"], row["kept_sha256"]) == (
            len(expected_row["spans"]),
            digest(expected_row["kept"]),
        )


def write_corpus(spark, data_dir, texts, benchmark_text):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_line_dedup_removes_whole_passages_and_single_lines(spark, tmp_path):
    passage = "one\n\ntwo\n\nthree\n\nfour"
    write_corpus(
        spark, tmp_path, enumerate([passage, f"a\n{passage}\nb", "c\n\ntwo\nd"]), "item"
    )
    expected = [passage, "a\nb", "c\n\nd"]
    rows = collect_sorted_by_id(queries.repeated_line_report(spark, str(tmp_path)))
    assert [row["text"] for row in rows] == expected
    assert [(row["n_removed"], row["n_spans"]) for row in rows] == [
        (0, 0),
        (7, 1),
        (1, 1),
    ]
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    deduped_df = corpus_pipeline.cut_repeated_lines(spark, docs, str(tmp_path))
    assert [row["text"] for row in collect_sorted_by_id(deduped_df)] == expected


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "\n".join(generate_text(n, 5) for n in range(3))
    benchmark_text = generate_text(9, 20)
    texts = [
        (0, f"{generate_text(10, 60)}\n{footer}"),
        (1, f"{generate_text(11, 60)}\n{footer}"),
        (2, generate_text(12, 20_000)),
        (2, generate_text(12, 20_000)),
        (3, f"{generate_text(13, 60)} {benchmark_text}"),
        (4, f"{generate_text(12, 20_000)} more"),
        (5, footer),
        (6, "404 -- 500"),
        (7, ""),
        (8, None),
    ]
    write_corpus(spark, tmp_path, texts, benchmark_text)
    docs = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == input_df.schema
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = collect_sorted_by_id(docs)
    assert {
        name: [row["doc_id"] for row in rows] for name, rows in results.items()
    } == {
        "language_id": [0, 1, 2, 2, 3, 4, 5],
        "line_dedup": [0, 1, 2, 2, 3, 4],
        "simhash_near_dedup": [0, 1, 2, 3],
        "benchmark_decontamination": [0, 1, 2],
        "bpe_encoding": [0, 1, 2],
    }
    deduped_row = results["benchmark_decontamination"][1]
    assert (deduped_row["text"], deduped_row["n_chars"]) == (
        generate_text(11, 60),
        len(generate_text(11, 60)),
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_BPE))
    assert (
        results["bpe_encoding"][1]["token_ids"]
        == tokenizer.encode(deduped_row["text"]).ids
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], "item")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

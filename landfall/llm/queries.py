"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``benchmark`` (``item_id``,
``text``) and ``labels`` (``doc_id``, ``toxic``). Every query returns one row per document. Long
outputs are reported as SHA-256 digests, so that two runs are cheap to compare. Training excludes a
fixed fold of the documents, flagged ``held_out``, for evaluation. Where a result can be expressed
in DuckDB, the reference SQL follows the query.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from landfall.llm.bpe import BytePairCodec, encode_and_decode
from landfall.llm.decontamination import compute_benchmark_overlap
from landfall.llm.language_id import fit_language_identifier, identify_languages
from landfall.llm.line_dedup import dedup_lines
from landfall.llm.lm_scoring import score_texts, train_language_model
from landfall.llm.quality import BASE_POLICY, apply_policy, build_quality_table
from landfall.llm.simhash import near_duplicate_groups
from landfall.llm.spans import total_length
from landfall.llm.substring_dedup import remove_repeated_words
from landfall.llm.suffix_array import remove_repeated_bytes
from landfall.llm.toxicity import fit_toxicity_model, score_toxicity
from landfall.llm.words import WORD_PATTERN
from landfall.sources.tables import load_table, load_tables

_LOWER_SQL = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``. False if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = load_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each document's ``token_ids``, token count and digests of the ids and decoded text."""
    return encode_and_decode(docs, codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest("text").alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the word-level BPE vocabulary."""
    docs = load_table(spark, data_dir, "documents")
    return token_digests(docs, BytePairCodec.load()).drop("token_ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on six of seven folds."""
    docs = load_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs, held_out=held_out)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


# Covers all columns except ``held_out`` and the model's ``score``. Requires a ``crc32`` function.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 <> 2 AS trains,
        unnest(regexp_extract_all({_LOWER_SQL}, '{WORD_PATTERN}') || ['']) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE trains GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its base and current policy results."""
    return apply_policy(
        build_quality_table(load_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failed_rules"))).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


# Covers all columns except the results of the current policy.
TEXT_MEASUREMENTS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')]
            AS lines
    FROM documents),
windows AS (
    SELECT doc_id, pos, list(word) OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM split)),
repeated AS (
    FROM windows WHERE len(phrase) = 3 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT pos + range) AS n FROM repeated, range(3) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and lines across the corpus, keeping the first occurrence of each.

    A passage has at least three lines. Blank lines are removed only inside a duplicate passage.
    """
    docs = load_table(spark, data_dir, "documents")
    return dedup_lines(docs, min_lines=3, gram_lines=2, lone_lines=True).select(
        "doc_id",
        "n_lines",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        "text",
    )


TEXT_WITHOUT_REPEATED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
runs AS (
    SELECT doc_id, pos AS first, max(pos) OVER ahead AS last, list(line) OVER ahead AS run
    FROM lines WHERE regexp_matches(line, '{WORD_PATTERN}')
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
    FROM runs WHERE len(run) = 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1),
cut AS (
    SELECT doc_id, unnest(range(first, last + 1)) AS pos, true AS goes FROM later
    UNION
    SELECT doc_id, pos, true AS goes FROM lines WHERE regexp_matches(line, '{WORD_PATTERN}')
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, pos) > 1),
marked AS (
    SELECT *, goes AND lag(goes) OVER (PARTITION BY doc_id ORDER BY pos) IS NULL AS opens
    FROM lines LEFT JOIN cut USING (doc_id, pos))
SELECT doc_id, count(pos) AS n_lines, count(goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
    coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (goes IS NULL), min(text[:0])) AS text
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-word windows from benchmark items."""
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return compute_benchmark_overlap(
        *load_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items),
onward AS (
    SELECT doc_id, pos, list(word) OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM docs)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(pos, pos + size)) AS hit
    FROM (SELECT *, ahead[:size] AS phrase FROM onward, (SELECT DISTINCT size FROM items))
    JOIN windows USING (phrase) WHERE len(phrase) = size)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that repeat in the corpus."""
    return remove_repeated_bytes(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _digest("kept").alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four of five folds."""
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    held_out = in_fold(5, 0)
    train_df = docs.filter(~held_out)
    model = fit_toxicity_model(
        train_df, labels.filter(~held_out), fit_language_identifier(train_df)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "lang_pred"
    )


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows found in earlier documents."""
    return remove_repeated_words(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        total_length("spans").alias("n_removed"),
        _digest("kept").alias("kept_sha256"),
    )


WORDS_WITHOUT_EARLIER_WINDOWS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS pos
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS parts FROM documents)),
windows AS (
    SELECT doc_id, pos, list(word) OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM words),
later AS (
    FROM windows WHERE len(phrase) = 13 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
cut AS (SELECT DISTINCT doc_id, pos + range AS pos, true AS goes FROM later, range(13))
SELECT doc_id, count(pos) AS n_words, count(goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (goes IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN cut USING (doc_id, pos) GROUP BY doc_id
"""


def _digest(value: Column | str) -> Column:
    return sha2(value, 256)

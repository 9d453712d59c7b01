"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` schema.
Results are materialized between stages, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.bpe import BytePairCodec
from landfall.llm.decontamination import drop_contaminated
from landfall.llm.language_id import fit_language_identifier, filter_by_language
from landfall.llm.line_dedup import drop_repeated_lines
from landfall.llm.queries import token_digests
from landfall.llm.simhash import drop_near_duplicates
from landfall.sources.tables import load_table
from landfall.storage.scratch import ScratchTables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus languages.

    Documents whose text is null or has no letters are dropped. A ``lang`` label is not required.
    """
    return filter_by_language(docs, fit_language_identifier(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages and lines, keeping the first occurrence.

    Recomputes ``n_chars`` and drops documents that end up empty.
    """
    return drop_repeated_lines(docs, min_lines=3, gram_lines=2, lone_lines=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the lowest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text.

    Null text produces no tokens.
    """
    return token_digests(docs, BytePairCodec.load())


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table gives an empty result."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_tables = ScratchTables()
    for _, stage in STAGES:
        docs = scratch_tables.write(stage(spark, docs, sf_dir))
        scratch_tables.drop(keep_last=1)
    return docs

"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th ing er ed wh sh ly tion and the".split(),
    "de": "sch ung keit ei ü ß ich ge der und".split(),
    "ru": "ов ский ст на по то ен ра ли что".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34 !!",
    "Ünï ÇÖDÉ 日本語 \U0001f600 non breaking a\x00b",
    "w" * 3000,
    "la " * 500,
]

# Column names the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "score spans start stop fingerprint component_id lang_pred row group words lines token kept"
    " n_words _salt"
).split()


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    """Generate random words in the given synthetic language."""
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def generate_overlapping_texts(
    seed: int, n_texts: int, tokens: list[str], separator: str, max_span: int
) -> list[str]:
    """Generate texts mixing random ``tokens`` with shared spans of up to ``max_span`` tokens."""
    rng = random.Random(seed)
    sources = [rng.choices(tokens, k=2 * max_span) for _ in range(4)]
    texts = []
    for _ in range(n_texts):
        parts = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(max_span)
            parts += rng.choices(tokens, k=rng.randrange(max_span // 2))
            parts += rng.choice(sources)[start : start + rng.randint(1, max_span)]
        texts.append(separator.join(parts))
    return texts


def documents(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with an extra column for each conflicting name."""
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    return (
        spark.createDataFrame(list(rows), schema).coalesce(2).withColumns(extra_columns)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    raw = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (raw.lower() if lower else raw).decode())


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive ``positions`` into maximal half-open spans."""
    groups = groupby(enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0])
    runs = ([position for _, position in group] for _, group in groups)
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by ``doc_id``, nulls first."""
    return df.toArrow().sort_by("doc_id", null_placement="at_start").to_pylist()

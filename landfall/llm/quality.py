"""Heuristic quality rules with failures stored in a bitmask, using only native Spark expressions.

The texts are scanned once to compute the metrics and evaluate every rule. The quality table stores
the metrics and one failure bit per rule. Policies and ablations then need only that table: a policy
is two bit tests, and an ablation aggregates the few distinct masks.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.functions.binding import with_value
from landfall.llm.words import WORD_PATTERN, split_words
from landfall.storage.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that is true when a text fails. Its ``bit`` never changes."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbol_heavy", "100 * n_symbols > 25 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 70 * word_chars"),
    Rule(6, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
)


def mask_of(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Keep a text that fails no ``hard`` rule and at most ``tolerance`` of the ``soft`` rules."""

    version: int
    hard: int
    soft: int = 0
    tolerance: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        """Return whether a text with the ``failed_rules`` bitmask passes this policy."""
        soft_failures = bit_count(failed_rules.bitwiseAND(self.soft))
        return (failed_rules.bitwiseAND(self.hard) == 0) & (
            soft_failures <= self.tolerance
        )


BASE_POLICY = Policy(1, hard=mask_of(["too_short", "repetitive"]))
CURRENT_POLICY = Policy(
    2,
    hard=BASE_POLICY.hard | mask_of(["symbol_heavy", "shouting"]),
    soft=mask_of(
        [
            "repeated_lines",
            "odd_word_length",
            "few_letters",
            "bullet_list",
            "trailing_off",
        ]
    ),
    tolerance=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the metrics used by the rules. A null text counts as empty.

    ``word_chars`` counts the code points in words. Lines are split on ``\\n`` and count only if
    they contain a word; ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    word_chars = length(array_join(words, ""))

    def count_chars(character_class: str) -> Column:
        return regexp_count("unusual", lit(f"[{character_class}]"))

    def ends_with_ellipsis(line: Column) -> Column:
        return right(rtrim(line, lit(" \t\r")), lit(3)).rlike(r"(?:\.\.\.|…)\z")

    metrics = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": with_value(words, _find_repeated_words),
        "n_letters": word_chars - count_chars(r"^\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    # Extract the few relevant characters in one pass, so each class count scans only those.
    candidate_chars = regexp_extract_all(text, lit(r"[^a-z\s]+"), 0)
    return (
        docs.select("doc_id", coalesce(text.cast("string"), lit("")).alias("text"))
        .withColumn("words", split_words(text))
        .withColumn("unusual", array_join(candidate_chars, ""))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .select(
            "doc_id",
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )
    )


def build_quality_table(
    docs: DataFrame, path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write and return each row's metrics and ``failed_rules`` bitmask.

    The table is written as Parquet to the new directory ``path``, or to scratch space by default.
    A null or empty text has all-zero metrics and fails ``too_short``. Rows are evaluated
    independently, so ids may be null or duplicated.
    """
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) != len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failed_rules = lit(0).cast("long")
    for rule in rules:
        failed_rules = failed_rules.bitwiseOR(
            when(expr(rule.fails_when), 1 << rule.bit).otherwise(0)
        )
    quality_df = compute_text_metrics(docs).withColumn("failed_rules", failed_rules)
    if path is None:
        return materialize(quality_df)
    quality_df.write.parquet(path)
    return docs.sparkSession.read.schema(quality_df.schema).parquet(path)


def apply_policy(quality_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the quality table."""
    is_kept = policy.keeps(col("failed_rules"))
    return quality_df.withColumns(
        {"kept": is_kept, "policy_version": lit(policy.version)}
    )


def rule_ablations(
    quality_df: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """For each policy and rule, count the texts kept and those recovered by disabling the rule.

    ``n_failed`` counts the texts that fail the rule. ``always_with`` and ``ever_with`` are bitmasks
    of the other rules failed by all and by any of those texts. Empty input returns no rows.
    """
    mask = col("failed_rules")
    n_docs = col("n_docs")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            policy.keeps(mask).alias("kept"),
            (mask.bitwiseAND(1 << rule.bit) != 0).alias("failed"),
            mask.bitwiseAND(~(1 << rule.bit)).alias("others"),
            policy.keeps(mask.bitwiseAND(~(1 << rule.bit))).alias("kept_without"),
        )
        for policy in policies
        for rule in rules
    ]
    fails_rule = col("failed")
    is_recovered = col("kept_without") & ~col("kept")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        quality_df.groupBy(mask)
        .agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))
        .select(n_docs, "n_words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if(col("kept"), n_docs).alias("n_kept"),
            sum_if(fails_rule, n_docs).alias("n_failed"),
            sum_if(is_recovered, n_docs).alias("n_regained"),
            sum_if(is_recovered, col("n_words")).alias("words_regained"),
            bit_and(when(fails_rule, col("others"))).alias("always_with"),
            bit_or(when(fails_rule, col("others"))).alias("ever_with"),
        )
    )


def _find_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, matching by hash first and then by exact text."""

    def encode_trigram(index: Column) -> Column:
        return (
            shiftleft(xxhash64(words[index], words[index + 1], words[index + 2]), 31)
            + index
        )

    def decode_trigram(key: Column) -> Column:
        index = key.bitwiseAND(2**31 - 1).cast("int")
        phrase = concat_ws(" ", words[index], words[index + 1], words[index + 2])
        return struct(phrase.alias("phrase"), index.alias("at"))

    keys = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = _find_duplicates(keys, lambda key: shiftright(key, 31))
    duplicates = _find_duplicates(
        transform(candidates, decode_trigram), lambda trigram: trigram.phrase
    )
    positions = flatten(
        transform(duplicates, lambda trigram: sequence(trigram.at, trigram.at + 2))
    )
    return when(size(words) > 3, size(array_distinct(positions))).otherwise(0)


def _find_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key_fn`` value is not unique. Items must sort by that key first."""

    def has_equal_neighbour(keys: Column, index: Column) -> Column:
        return (keys[index] == get(keys, index - 1)) | (
            keys[index] == get(keys, index + 1)
        )

    def select_duplicates(sorted_items: Column) -> Column:
        return with_value(
            transform(sorted_items, key_fn),
            lambda keys: F.filter(
                sorted_items, lambda _, index: has_equal_neighbour(keys, index)
            ),
        )

    return with_value(sort_array(items), select_duplicates)

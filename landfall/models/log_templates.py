"""Template mining on untagged log lines, to surface unknown failure types.

Obviously variable tokens, such as numbers and paths, are masked first. Messages are then grouped
by token count and first constant token, and any position with many distinct tokens in a group
becomes a wildcard. This relies on counts alone and avoids pairwise message comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    md5,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from landfall.functions import log_lines
from landfall.functions.labels import first_label
from landfall.operators.joins import lookup_join
from landfall.reports.attempts import (
    classify_failures,
    has_failed,
    match_failure_signatures,
)
from landfall.storage.scratch import materialize

WILDCARD = "<*>"
MIN_VARIANTS = 3
SUSPECT_FAILURE_SHARE = 0.9

# Matches a quoted string or a token containing a digit or slash. Exception names are never masked.
_VARIABLE_TOKEN_PATTERN = r"""(?<!\S)(?![\w$.]*(?:Error|Exception):)(?:"[^"]*+"|'[^']*+'|[^\s\d/]*+[\d/])\S*+"""


def mine_templates(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per log template with its frequency and failure statistics.

    ``failure_share`` is the failure rate of its attempts and ``failure_lift`` is that rate divided
    by the fleet's. ``known_class`` is the failure class whose signature its lines match, if any.
    ``unexplained_failures`` counts its failed attempts that match no signature, and
    ``new_failure_kind`` flags templates that are candidates for a new signature.
    """
    line = col("line")
    has_header = log_lines.logged_at(line).isNotNull()
    message = when(has_header, log_lines.parse_header(line)["message"]).otherwise(line)
    occurrences = materialize(
        lines.filter(~log_lines.has_tag(line) & message.rlike(r"\S"))
        .distinct()
        .groupBy(_mask_variables(message).alias("shape"), "attempt_id")
        .agg(
            count("*").alias("lines"),
            F.min(first_label(match_failure_signatures(line))).alias("known_class"),
            F.min(message).alias("example"),
        )
    )
    templated = lookup_join(
        occurrences, learn_templates(occurrences.select("shape").distinct()), ["shape"]
    )
    outcomes = classify_failures(attempts, lines).select("attempt_id", "failure_class")
    common_aggs = [
        F.sum("lines").alias("lines"),
        *(F.min(c).alias(c) for c in ("known_class", "example")),
    ]
    templates = (
        templated.groupBy("template", "attempt_id")
        .agg(*common_aggs)
        .join(outcomes, "attempt_id", "left")
        .groupBy("template")
        .agg(
            *common_aggs,
            count("*").alias("attempts"),
            count("failure_class").alias("failed_attempts"),
            count_if(col("failure_class") == "other").alias("unexplained_failures"),
        )
    )
    failure_rate = col("failed_attempts") / col("attempts")
    fleet_failure_rate = attempts.agg(avg(has_failed().cast("int"))).scalar()
    is_new_failure = col("known_class").isNull() & (
        col("unexplained_failures") >= SUSPECT_FAILURE_SHARE * col("attempts")
    )
    return templates.select(
        xxhash64("template").alias("template_id"),
        "template",
        "example",
        "lines",
        "attempts",
        "failed_attempts",
        failure_rate.alias("failure_share"),
        try_divide(failure_rate, fleet_failure_rate).alias("failure_lift"),
        "known_class",
        "unexplained_failures",
        is_new_failure.alias("new_failure_kind"),
    )


def learn_templates(masked_messages: DataFrame) -> DataFrame:
    """Map each distinct masked message (``shape``) to its ``template``.

    A message is left unchanged if more than half of its tokens would become wildcards.
    """
    tokens = split("shape", " ")
    first_constant_token = get(array_remove(tokens, WILDCARD), 0)
    position_keys = ["length", "anchor", "position"]
    # Project first: columns selected alongside a generator would be recomputed for every token.
    messages = masked_messages.select(
        md5("shape").alias("shape_id"),
        size(tokens).alias("length"),
        xxhash64(first_constant_token).alias("anchor"),
        tokens.alias("words"),
    )
    exploded = messages.select("*", posexplode("words").alias("position", "word")).drop(
        "words"
    )
    variable_positions = (
        exploded.groupBy(*position_keys)
        .agg(count_distinct("word").alias("variants"))
        .filter(col("variants") >= MIN_VARIANTS)
    )
    wildcard_positions = (
        lookup_join(exploded, variable_positions, position_keys)
        .groupBy("shape_id", "length")
        .agg(collect_list("position").alias("positions"))
        .filter(2 * size("positions") <= col("length"))
    )
    template_tokens = transform(
        tokens,
        lambda token, i: when(array_contains("positions", i), WILDCARD).otherwise(
            token
        ),
    )
    return masked_messages.join(
        wildcard_positions, md5("shape") == col("shape_id"), "left"
    ).select("shape", array_join(template_tokens, " ").alias("template"))


def _mask_variables(message: Column) -> Column:
    return trim(
        regexp_replace(
            regexp_replace(message, _VARIABLE_TOKEN_PATTERN, WILDCARD), r"\s+", " "
        )
    )

"""Distributed parsing of multi-line JSON documents.

Spark's ``multiLine`` mode parses a file in one task. A JSON string cannot contain a line break, so
each line can instead be split at its closing brackets independently. A running total gives the
nesting depth at every split, and only the fragments of a single record are ever collected together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from landfall.functions.json_text import STRING_TOKEN, first_character, is_blank
from landfall.operators.decode import decode_object
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import running_by_sequence, running_total
from landfall.schema import RECORD_SCHEMA
from landfall.storage.scratch import materialize

# Text up to and including the next closing bracket outside a string, or the rest of the line.
_FRAGMENT = rf'(?s)(?:{STRING_TOKEN}|[^"\]}}]++)*+[\]}}]|.+'
_WHITESPACE = r"[ \t\r\n]*"


def decode_documents(
    lines: DataFrame, file_col: str, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Decode files that are one multi-line JSON document into typed records, numbered by ``pos``.

    ``lines`` needs ``line_no``, ``line`` and the column named by ``file_col``. A file is included
    if it has at least two non-blank lines and consists of exactly one object or array of objects.
    """
    segments = _split_into_fragments(_filter_candidate_lines(lines, file_col), file_col)
    text = col("text")
    pos = col("pos")
    is_array = col("is_array")
    element_pattern = when(pos == 0, rf"(?s)^{_WHITESPACE}\[(.*)").otherwise(
        rf"(?s)^{_WHITESPACE},(.*)"
    )
    body = when(is_array, call_function("regexp_extract", text, element_pattern)).when(
        pos == 0, text
    )
    is_document_end = when(
        is_array, text.rlike(rf"^{_WHITESPACE}\]{_WHITESPACE}\z")
    ).otherwise(text.rlike(rf"^{_WHITESPACE}\z"))
    stripped = segments.select(
        file_col, "pos", body.alias("body"), is_document_end.alias("is_ending")
    )
    decoded = materialize(decode_object(stripped, "body", schema))
    is_well_formed = bool_and(col("is_object") | col("is_ending")) & bool_or(
        "is_ending"
    )
    valid_files = (
        decoded.groupBy(file_col)
        .agg(is_well_formed.alias("is_whole"))
        .filter("is_whole")
    )
    return lookup_join(decoded.filter("is_object"), valid_files, [file_col]).select(
        file_col, pos.cast("int").alias("pos"), *schema.names
    )


def _bracket_depth_delta(text: Column) -> Column:
    brackets = regexp_replace(text, rf'{STRING_TOKEN}|[^"\[\]{{}}]++|"', "")
    return length(brackets) - 2 * length(translate(brackets, "[{", ""))


def _filter_candidate_lines(lines: DataFrame, file_col: str) -> DataFrame:
    """Keep the lines of files whose brackets are unclosed on the first line but balanced overall.

    JSON Lines files, the common case, are filtered out here without shuffling their lines.
    """
    line = col("line")
    non_blank_lines = lines.select(file_col, "line_no", "line").filter(~is_blank(line))
    file_stats = (
        non_blank_lines.withColumn("change", _bracket_depth_delta(line))
        .groupBy(file_col)
        .agg(
            F.sum("change").alias("balance"),
            min_by("change", "line_no").alias("first_change"),
            min_by(first_character(line) == "[", "line_no").alias("is_array"),
        )
    )
    candidates = file_stats.filter((col("balance") == 0) & (col("first_change") > 0))
    return non_blank_lines.join(
        materialize(candidates.select(file_col, "is_array")), file_col
    )


def _split_into_fragments(lines: DataFrame, file_col: str) -> DataFrame:
    """Split each file's text after every record and after any unexpected text between records."""
    order_cols = ["line_no", "fragment_no"]
    fragment = col("fragment")
    line_fragments = regexp_extract_all(concat("line", lit("\n")), lit(_FRAGMENT), 0)
    fragments = lines.select(
        file_col,
        "is_array",
        "line_no",
        posexplode(line_fragments).alias("fragment_no", "fragment"),
    )
    depth = running_total(_bracket_depth_delta(fragment))
    with_depth = running_by_sequence(fragments, [file_col], order_cols, depth=depth)
    is_outside_records = col("depth") <= col("is_array").cast("int")
    is_record_end = is_outside_records & fragment.rlike(r"[^\s\[\],]")
    with_boundaries = materialize(
        with_depth.withColumn("closes", is_record_end.cast("int"))
    )
    numbered = running_by_sequence(
        with_boundaries, [file_col], order_cols, closed=running_total(col("closes"))
    )
    sorted_fragments = sort_array(collect_list(struct(*order_cols, "fragment")))[
        "fragment"
    ]
    return numbered.groupBy(
        file_col, "is_array", (col("closed") - col("closes")).alias("pos")
    ).agg(array_join(sorted_fragments, "").alias("text"))

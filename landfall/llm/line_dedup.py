"""Deduplicate repeated line sequences by winnowing, using only native Spark expressions.

1. Hash each line, then each n-gram of line hashes. In each window of ``min_lines`` lines, select
   the minimum n-gram hash as a fingerprint. Equal sequences select the same one, so none is missed.
2. Join the positions that share a fingerprint. Most fingerprints are unique and are filtered out.
3. Extend each match to every window of ``min_lines`` lines that contains it, and compare each
   window with its first occurrence. Longer duplicates are covered by overlapping windows.
4. Remove the later occurrences.
5. Optionally deduplicate the remaining lines individually, for duplicates shorter than a window.

Each position is matched only with its first occurrence rather than pairwise, and the joins are
salted against skew. Even a sequence shared by a third of the corpus costs one row per occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from landfall.functions.binding import with_value
from landfall.llm.spans import merge_spans, total_length, with_spans
from landfall.llm.words import WORD_PATTERN
from landfall.operators.joins import salted_join
from landfall.storage.scratch import ScratchTables, materialize


def repeated_line_spans(
    docs: DataFrame,
    min_lines: int = 1,
    gram_lines: int = 1,
    *,
    lone_lines: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the line number ``spans`` to remove for each document with duplicates.

    A line is removed if it is in a sequence of ``min_lines`` lines that also starts earlier, either
    in a document with a lower id or in the same document. Duplicates are detected on the original
    input. Lines are split on ``\\n`` and compared by 64-bit hash, without normalisation. Blank
    lines neither count towards a sequence nor break it, and are removed only from inside one.

    ``gram_lines`` is the number of lines per fingerprint and only affects performance. By default a
    sequence is one line, so every later copy of a line is removed and blank lines are kept. With
    ``lone_lines``, longer sequences are removed whole, as are duplicate lines outside them.

    Rows with the same id are treated as one document and are not duplicates of each other. Rows
    with a null id cannot be ordered and are skipped.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be between 1 and min_lines")
    with ScratchTables() as scratch:
        hashed = scratch.write(_hash_lines(docs))
        positions = scratch.write(_fingerprint_positions(hashed, min_lines, gram_lines))
        duplicate_keys = (
            positions.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .select("fingerprint")
        )
        matches = salted_join(
            positions, duplicate_keys, ["fingerprint"], "doc_id", "left_semi"
        )
        windows = scratch.write(_extend_matches(matches, min_lines))

        join_keys = ["fingerprint", "back", "hashes"]
        position = struct("doc_id", "start")
        earliest = windows.groupBy(*join_keys).agg(F.min(position).alias("earliest"))
        duplicates = salted_join(windows, earliest, join_keys, "doc_id").filter(
            position > col("earliest")
        )
        if lone_lines:
            merged_spans = scratch.write(merge_spans(duplicates, "doc_id"))
            remaining = scratch.write(_get_remaining_lines(hashed, merged_spans))
            duplicates = merged_spans.select("doc_id", inline("spans")).unionByName(
                _find_duplicate_line_spans(remaining)
            )
        return materialize(merge_spans(duplicates, "doc_id"))


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 1,
    gram_lines: int = 1,
    *,
    lone_lines: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_removed``, removed ``spans`` and new ``text``.

    See :func:`repeated_line_spans` for which lines are removed. A null text has zero lines and
    stays null.
    """
    spans = repeated_line_spans(docs, min_lines, gram_lines, lone_lines=lone_lines)
    return with_spans(docs.select("doc_id", "text"), spans).select(
        "doc_id",
        coalesce(array_size(split("text", "\n")), lit(0)).cast("long").alias("n_lines"),
        total_length("spans").alias("n_removed"),
        "spans",
        _remove_lines(col("text"), col("spans")).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    gram_lines: int = 1,
    length_column: str = "n_chars",
    *,
    lone_lines: bool = False,
) -> DataFrame:
    """Remove duplicate line sequences from ``text``, dropping rows that this leaves without words.

    If ``length_column`` exists, it is recomputed for the modified rows.
    """
    spans_df = repeated_line_spans(docs, min_lines, gram_lines, lone_lines=lone_lines)
    is_unchanged = spans_df.spans.isNull()
    deduped_text = _remove_lines(docs["text"], spans_df.spans)
    replacements = {"text": deduped_text, length_column: F.length(deduped_text)}
    columns = []
    for name, data_type in docs.dtypes:
        column = docs[f"`{name.replace('`', '``')}`"]
        if name in replacements:
            column = (
                when(is_unchanged, column)
                .otherwise(replacements[name].cast(data_type))
                .alias(name)
            )
        columns.append(column)
    joined = docs.join(spans_df, docs["doc_id"] == spans_df["doc_id"], "left")
    return joined.filter(is_unchanged | deduped_text.rlike(WORD_PATTERN)).select(
        *columns
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``lines`` as (``number``, ``hash``) structs, null if blank, for rows with an id."""

    def hash_line(line: Column, line_number: Column) -> Column:
        line_struct = struct(line_number.alias("number"), xxhash64(line).alias("hash"))
        return when(line.rlike(WORD_PATTERN), line_struct)

    docs_with_id = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    return docs_with_id.select(
        "doc_id", transform(split("text", "\n"), hash_line).alias("lines")
    )


def _fingerprint_positions(
    hashed: DataFrame, min_lines: int, gram_lines: int
) -> DataFrame:
    """Return each selected fingerprint, its context ``around`` and its offset ``before`` in it."""
    grams_per_window = min_lines - gram_lines + 1

    def winnow(lines: Column, gram_hashes: Column) -> Column:
        def find_min_hash_index(start: Column) -> Column:
            window = F.slice(gram_hashes, start + 1, grams_per_window)
            return start + array_position(window, array_min(window)).cast("int") - 1

        def build_position(index: Column) -> Column:
            lines_before = least(index, lit(grams_per_window - 1))
            return struct(
                gram_hashes[index].alias("fingerprint"),
                lines_before.alias("before"),
                F.slice(
                    lines, index - lines_before + 1, lines_before + min_lines
                ).alias("around"),
            )

        min_indices = array_distinct(
            transform(_window_starts(lines, min_lines), find_min_hash_index)
        )
        return transform(min_indices, build_position)

    def compute_fingerprints(lines: Column) -> Column:
        gram_hashes = transform(
            _window_starts(lines, gram_lines),
            lambda start: xxhash64(F.slice(lines, start + 1, gram_lines)["hash"]),
        )
        selected = with_value(
            gram_hashes, lambda gram_hashes: winnow(lines, gram_hashes)
        )
        return when(size(lines) >= min_lines, selected)

    return hashed.select(
        "doc_id", inline(with_value(array_compact("lines"), compute_fingerprints))
    )


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Return every ``min_lines`` window containing a fingerprint, with its offset as ``back``."""
    window = F.slice("around", col("skip") + 1, min_lines)
    return matches.withColumn(
        "skip", explode(_window_starts(col("around"), min_lines))
    ).select(
        "fingerprint",
        (col("before") - col("skip")).alias("back"),
        window["hash"].alias("hashes"),
        "doc_id",
        window[0]["number"].alias("start"),
        (window[min_lines - 1]["number"] + 1).alias("stop"),
    )


def _get_remaining_lines(hashed: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the lines outside ``spans``.

    A line's first occurrence is never part of a duplicate sequence, so it is always included.
    """
    remaining = array_compact(_lines_outside_spans(col("lines"), col("spans")))
    return with_spans(hashed, spans).select("doc_id", inline(remaining))


def _find_duplicate_line_spans(lines: DataFrame) -> DataFrame:
    """Return a single-line span for each line that duplicates an earlier one."""
    line_number = col("number")
    position = struct("doc_id", "number")
    hash_stats = lines.groupBy("hash").agg(
        F.min(position).alias("earliest"), count("*").alias("n")
    )
    matches = salted_join(lines, hash_stats.filter("n > 1"), ["hash"], "doc_id")
    duplicates = matches.filter(position > col("earliest"))
    return duplicates.select(
        "doc_id", line_number.alias("start"), (line_number + 1).alias("stop")
    )


def _window_starts(items: Column, length: int) -> Column:
    """Return the start index of each window of ``length`` items. Requires at least that many."""
    return sequence(lit(0), size(items) - length)


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], size(lines))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: F.slice(lines, start + 1, greatest(stop - start, lit(0))),
    )
    return flatten(gaps)


def _remove_lines(text: Column, spans: Column) -> Column:
    remaining = with_value(
        split(text, "\n"),
        lambda lines: array_join(_lines_outside_spans(lines, spans), "\n"),
    )
    return when(size(spans) > 0, remaining).otherwise(text)

"""Cross-document deduplication of word sequences using prefix-partitioned suffix trees.

1. Filter out text that cannot be a duplicate. Each word window selects one of its k-grams as a
   seed, so equal windows have equal seeds. Passages with seeds in two documents are candidates.
2. Partition the candidates' suffixes by variable-length prefix, extending a prefix one word at a
   time while too many suffixes share it. The prefixes are assigned to groups that fit in memory.
   See Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (VLDB 2011).
3. Build each group's subtrees to a depth of one window. An internal node at that depth is a repeat,
   and its leaves outside the document with the lowest id are the duplicates.
4. Merge overlapping duplicates within each document into maximal spans, and remove them.

A window that is still a hot key at full length is salted across all groups; each group reports its
lowest document id, and those are compared afterwards. Hashes and samples only affect partitioning;
the trees are built on the words themselves.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from landfall.llm.arrays import (
    hash_bucket,
    unpack_lists,
    ngram_hashes,
    to_list_array,
    mix64,
    owners,
    concat_ranges,
    run_offsets,
    to_struct_array,
    winnow,
)
from landfall.llm.hash_filter import HashFilter
from landfall.llm.spans import SPANS_DDL, in_spans_mask, with_spans
from landfall.llm.suffix_tree import SuffixTree
from landfall.llm.tasks import (
    MIB,
    Columns,
    select_id_and_text,
    map_batches,
    map_packed_groups,
    map_slices,
    pack_by_group,
)
from landfall.llm.words import Words
from landfall.operators.joins import salted_join
from landfall.storage.scratch import ScratchTables, materialize

# Target sample count per group. A key is hot if it alone fills an eighth of a group.
_SAMPLES_PER_GROUP = 128
_HOT_KEY_SAMPLE_THRESHOLD = 16
# Number of seeds that fit in the memory used by one suffix.
_SEEDS_PER_SUFFIX = 8

_PACKED_SPANS_DDL = "group int, doc_id array<long>, start array<int>, length array<int>"
_PACKED_SEEDS_DDL = f"{_PACKED_SPANS_DDL}, seed array<long>, spread array<boolean>"
_PACKED_SUFFIXES_DDL = "group int, doc_id array<long>, start array<int>, suffix array<binary>, spread array<boolean>"


@dataclass(frozen=True)
class _PartitionPlan:
    """The group count for a keyed dataset, and the hot keys too frequent for a single group."""

    groups: int
    crowded: HashFilter

    def group_of(
        self, keys: np.ndarray, is_hot: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Assign each record to a group by its key, or by its salt where ``is_hot`` is set."""
        return hash_bucket(np.where(is_hot, salts, keys), self.groups)


def repeated_word_spans(
    docs: DataFrame, min_words: int = 13, group_size: int = 100_000, waves: int = 4
) -> DataFrame:
    """Return ``doc_id`` and the maximal ``spans`` of repeated words for documents that have any.

    A word is repeated if it is in a window of ``min_words`` that also occurs in a document with a
    lower id. Windows are matched on the original input. Rows with the same id count as one
    document, which is never matched against itself. Rows with a null id are skipped.

    Each task holds the trees of about ``group_size`` suffixes. Groups are processed in ``waves``
    passes, so only one pass's suffixes are on disk at a time. Neither setting affects the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    with ScratchTables() as tables:
        passages = _find_candidate_passages(
            texts, min_words, _SEEDS_PER_SUFFIX * group_size, tables
        )
        plan = _plan_partitions(
            passages, partial(_sample_prefixes, min_words), group_size, min_words
        )
        search_fn, matches = partial(_search_suffix_trees, min_words, plan.groups), []
        for wave in range(min(waves, plan.groups)):
            partition_fn = partial(_partition_suffixes, min_words, plan, wave, waves)
            suffixes = map_slices(
                passages, partition_fn, _PACKED_SUFFIXES_DDL, size=MIB
            )
            schema = f"{_PACKED_SPANS_DDL}, suffix array<binary>"
            matches.append(tables.write(map_packed_groups(suffixes, search_fn, schema)))
        matches = reduce(DataFrame.union, matches)
        duplicates = matches.filter(col("suffix").isNull()).drop("suffix")
        cross_group = _find_cross_group_duplicates(
            matches.filter(col("suffix").isNotNull()), plan.groups
        )
        return materialize(_merge_packed_spans(duplicates.union(cross_group)))


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, group_size: int = 100_000, waves: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, removed ``spans`` and remaining words (``kept``).

    See :func:`repeated_word_spans` for what is removed. The remaining words are joined by single
    spaces. A null text has no words, and a row with a null id keeps all of its words.
    """
    spans = repeated_word_spans(docs, min_words, group_size, waves)
    schema = f"doc_id long, n_words long, spans {SPANS_DDL}, kept binary"
    deduped = map_slices(
        with_spans(select_id_and_text(docs), spans),
        _remove_word_spans,
        schema,
        size=MIB,
    )
    return deduped.withColumn("kept", col("kept").cast("string"))


def _plan_partitions(
    rows: DataFrame, sample_fn: Callable, group_size: int, keys_per_record: int
) -> _PartitionPlan:
    """Plan groups from ``sample_fn(step, rows)``, which yields keys for one in ``step`` records."""
    step = max(group_size // _SAMPLES_PER_GROUP, 1)
    with ScratchTables() as tables:
        keys = map_slices(rows, partial(sample_fn, step), "key long", size=MIB)
        counts = tables.write(keys.groupBy("key").count())
        estimated_records = (
            (counts.agg(F.sum("count")).first()[0] or 0) * step // keys_per_record
        )
        hot_keys = HashFilter.of(
            counts.filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD), "key"
        )
    return _PartitionPlan(estimated_records // group_size + 1, hot_keys)


def _hash_positions(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash each position to a pseudorandom value that is stable across task retries."""
    return mix64(mix64(doc_id) + start.astype(np.uint64))


def _find_candidate_passages(
    texts: DataFrame, window: int, group_size: int, tables: ScratchTables
) -> DataFrame:
    """Return ``doc_id``, word offset ``start`` and ``text`` for each run of candidate windows."""
    plan = _plan_partitions(texts, partial(_sample_seeds, window), group_size, 1)
    seeds = map_slices(
        texts, partial(_partition_seeds, window, plan), _PACKED_SEEDS_DDL
    )
    shared = map_packed_groups(
        seeds, partial(_find_shared_seeds, plan.groups), _PACKED_SPANS_DDL
    )
    candidates = texts.join(
        tables.write(_merge_packed_spans(shared)).hint("shuffle_hash"), "doc_id"
    )
    schema = "doc_id long, start int, text binary"
    return tables.write(
        map_slices(candidates, partial(_extract_passages, window), schema, size=MIB)
    )


def _select_seeds(window: int, rows: pa.RecordBatch) -> Columns:
    """Select seeds by winnowing and return each with the run of windows it represents."""
    words = Words.split(rows["text"])
    ngram_size = (window + 1) // 2
    hashes = ngram_hashes(words.hashes(), ngram_size)
    row_idx, positions, start, stop = winnow(
        hashes, words.offsets, window, window - ngram_size + 1
    )
    return {
        "doc_id": rows["doc_id"].to_numpy()[row_idx],
        "start": start - words.offsets[row_idx],
        "length": stop - start,
        "seed": hashes[positions].view(np.int64),
    }


def _sample_seeds(window: int, step: int, rows: pa.RecordBatch) -> Iterator[Columns]:
    seeds = _select_seeds(window, rows)
    yield {
        "key": seeds["seed"][
            _hash_positions(seeds["doc_id"], seeds["start"]) % step == 0
        ]
    }


def _partition_seeds(
    window: int, plan: _PartitionPlan, rows: pa.RecordBatch
) -> Iterator[Columns]:
    seeds = _select_seeds(window, rows)
    keys = seeds["seed"].view(np.uint64)
    is_hot = plan.crowded.may_hold(keys)
    group = plan.group_of(
        keys, is_hot, _hash_positions(seeds["doc_id"], seeds["start"])
    )
    yield pack_by_group(group, **seeds, spread=is_hot)


def _find_shared_seeds(groups: int, seeds: pa.RecordBatch) -> Iterator[Columns]:
    order = np.argsort(seeds["seed"].to_numpy())
    doc_id = seeds["doc_id"].to_numpy()[order]
    runs = run_offsets(seeds["seed"].to_numpy()[order])
    is_multi_doc = np.minimum.reduceat(doc_id, runs[:-1]) < np.maximum.reduceat(
        doc_id, runs[:-1]
    )
    is_shared = (
        np.repeat(is_multi_doc, np.diff(runs)) | np.asarray(seeds["spread"])[order]
    )
    yield from _pack_spans(groups, seeds.take(order[is_shared]))


def _extract_passages(window: int, rows: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.split(rows["text"])
    spans, span_offsets = unpack_lists(rows["spans"])
    row_idx = owners(span_offsets)
    start, stop = (
        words.offsets[row_idx] + bound.to_numpy() for bound in spans.flatten()
    )
    doc_end = words.offsets[row_idx + 1]
    passages = words.phrases(
        np.minimum(start, doc_end), np.minimum(stop + window - 1, doc_end)
    )
    yield {
        "doc_id": rows["doc_id"].take(row_idx),
        "start": spans.field("start"),
        "text": passages,
    }


def _extract_suffixes(
    window: int, passages: pa.RecordBatch
) -> tuple[Words, np.ndarray, Columns]:
    """Return the words, each suffix's offset into them, and its ``doc_id`` and ``start``."""
    words = Words.split(passages["text"])
    counts = np.maximum(words.counts - window + 1, 0)
    positions = {
        "doc_id": np.repeat(passages["doc_id"].to_numpy(), counts),
        "start": concat_ranges(passages["start"].to_numpy(), counts),
    }
    return words, concat_ranges(words.offsets[:-1], counts), positions


def _sample_prefixes(
    window: int, step: int, passages: pa.RecordBatch
) -> Iterator[Columns]:
    words, offsets, positions = _extract_suffixes(window, passages)
    hashes = words.hashes()
    offsets = offsets[_hash_positions(**positions) % step == 0]
    prefix = np.zeros(len(offsets), np.uint64)
    for depth in range(window):
        prefix = mix64(prefix + hashes[offsets + depth])
        yield {"key": prefix.view(np.int64)}


def _partition_suffixes(
    window: int, plan: _PartitionPlan, wave: int, waves: int, passages: pa.RecordBatch
) -> Iterator[Columns]:
    """Partition suffixes by their shortest prefix that is not a hot key."""
    words, offsets, positions = _extract_suffixes(window, passages)
    hashes = words.hashes()
    prefix = np.zeros(len(offsets), np.uint64)
    is_hot = np.ones(len(offsets), bool)
    for depth in range(window):
        hot_idx = np.flatnonzero(is_hot)
        prefix[hot_idx] = mix64(prefix[hot_idx] + hashes[offsets[hot_idx] + depth])
        is_hot[hot_idx] = plan.crowded.may_hold(prefix[hot_idx])
    group = plan.group_of(prefix, is_hot, _hash_positions(**positions))
    wave_rows = np.flatnonzero(group % waves == wave)
    yield pack_by_group(
        group[wave_rows],
        doc_id=positions["doc_id"][wave_rows],
        start=positions["start"][wave_rows],
        suffix=words.phrases(offsets[wave_rows], offsets[wave_rows] + window),
        spread=is_hot[wave_rows],
    )


def _search_suffix_trees(
    window: int, groups: int, suffixes: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit a group's duplicates, then its first occurrences of salted windows with ``suffix``."""
    symbols = Words.split(suffixes["suffix"]).distinct()[1].reshape(-1, window)
    leaves, nodes = SuffixTree.of(symbols).repeats(window)
    doc_id = suffixes["doc_id"].to_numpy()[leaves]
    is_dup = np.zeros(suffixes.num_rows, bool)
    is_dup[leaves] = doc_id > np.repeat(
        np.minimum.reduceat(doc_id, nodes[:-1]), np.diff(nodes)
    )

    suffixes = suffixes.append_column(
        "length", pa.array(np.full(len(is_dup), window, np.int32))
    )
    for duplicates in _pack_spans(
        groups, suffixes.drop_columns("suffix").filter(is_dup)
    ):
        yield duplicates | {"suffix": pa.nulls(len(duplicates["group"]))}
    first_seen = suffixes.filter(~is_dup & np.asarray(suffixes["spread"]))
    yield pack_by_group(
        np.zeros(first_seen.num_rows, int),
        **dict(zip(first_seen.column_names, first_seen.columns)),
    )


def _find_cross_group_duplicates(first_seen: DataFrame, groups: int) -> DataFrame:
    """Return per-group first occurrences whose window has a lower ``doc_id`` in another group."""
    rows = first_seen.select(inline(arrays_zip("suffix", "doc_id", "start", "length")))
    min_doc_ids = rows.groupBy("suffix").agg(F.min("doc_id").alias("lowest"))
    duplicates = salted_join(rows, min_doc_ids, ["suffix"], "doc_id").filter(
        "doc_id > lowest"
    )
    spans = duplicates.select("doc_id", "start", "length")
    return map_batches(spans, partial(_pack_spans, groups), _PACKED_SPANS_DDL)


def _pack_spans(groups: int, spans: pa.RecordBatch) -> Iterator[Columns]:
    group = hash_bucket(spans["doc_id"].to_numpy(), groups)
    yield pack_by_group(
        group, doc_id=spans["doc_id"], start=spans["start"], length=spans["length"]
    )


def _merge_packed_spans(packed_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document."""

    def merge(spans: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids, doc_idx = np.unique(spans["doc_id"].to_numpy(), return_inverse=True)
        starts = doc_idx << 32 | spans["start"].to_numpy()
        starts, stops = np.sort(starts), np.sort(starts + spans["length"].to_numpy())
        is_new_span = np.append(True, starts[1:] > stops[:-1])
        starts = starts[is_new_span]
        stops = stops[np.roll(is_new_span, -1)]
        merged = to_struct_array(
            start=starts.astype(np.int32), stop=stops.astype(np.int32)
        )
        yield {
            "doc_id": doc_ids,
            "spans": to_list_array(merged, run_offsets(starts >> 32)),
        }

    return map_packed_groups(packed_spans, merge, f"doc_id long, spans {SPANS_DDL}")


def _remove_word_spans(rows: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.split(rows["text"])
    deduped = words.joined(~in_spans_mask(rows["spans"], words.offsets))
    yield {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "spans": rows["spans"],
        "kept": deduped,
    }

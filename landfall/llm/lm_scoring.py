"""Score texts with a language model trained on the whole corpus.

Tokens are the lower-cased words plus one end marker per text, and every training token has a unique
id. A token is predicted in two stages, both using hashed features of the preceding whole words.
:mod:`landfall.llm.maxent` predicts its symbol: the most frequent tokens have one each, and the
others are grouped by suffix. :mod:`landfall.llm.word_tree` then predicts the token within its
symbol. Each symbol reserves one id for out-of-vocabulary (OOV) tokens, and the probabilities sum to
one.

Training runs for one epoch, split into steps. In each step, many shards run gradient descent from
the current weights, and their updates are averaged, first within each task and then across the
cluster. The in-memory list of frequent tokens has a fixed size; all other token ids stay in a table
and are looked up in batches. A corpus is encoded once and reused for training and scoring.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from landfall.llm.arrays import (
    hash_bucket,
    unpack_strings,
    unpack_lists,
    hash_spans,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_struct_array,
    segment_sums,
)
from landfall.llm.maxent import MaxEntModel
from landfall.llm.tasks import (
    MIB,
    Columns,
    select_id_and_text,
    map_batches,
    map_partitions,
    map_packed_groups,
    map_slices,
    cogroup_with_packed,
    pack_by_group,
    iter_slices,
)
from landfall.llm.word_tree import WordTreeModel, WordTree, distinct_words
from landfall.llm.words import Words
from landfall.operators.ordered import with_global_row_number
from landfall.storage.scratch import ScratchTables, materialize

_END = b""
_ENDING_BYTES = 3
_LONGEST_LISTED_BYTES = 64
_NO_TOKENS = pa.array([], pa.large_binary())
_SLICE_BYTES = 8 * MIB
# Approximate number of tokens per lookup group, counting both vocabulary entries and requests.
_GROUP_TOKENS = 2**18
_RARE_DDL = "array<struct<position: int, number: long>>"

# Weight rows per feature template, as a multiple of the square root of the vocabulary size.
_ROWS_PER_ROOT = 32
_FEWEST_ROWS = 2**14
# An internal tree node uses one weight where a symbol uses a row, so nodes get more hash buckets.
_EXTRA_FORK_BITS = 4

# Updates are sent in fixed-size blocks, so that no row or group grows with the model size.
_BLOCK_VALUES = 2**16
_UPDATES_PER_MEAN = 256
_UPDATE_DDL = "block int, shard long, tokens long, change binary"

_Models = tuple[MaxEntModel, WordTreeModel]


@dataclass(frozen=True)
class Lexicon:
    """A ``table`` mapping each training ``token`` to its id (``number``).

    ``tokens`` and ``numbers`` hold the frequent entries in memory. ``unseen`` holds each symbol's
    OOV id, used for tokens that are not in the table.
    """

    table: DataFrame
    tokens: pa.Array
    numbers: np.ndarray
    unseen: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``token_counts`` holds every training ``token`` with its count ``n``.

    ``encoded`` is the materialized encoding of the input ``corpus``, including held-out rows.
    """

    token_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    symbol_masses: np.ndarray
    predictor: MaxEntModel
    chooser: WordTreeModel
    corpus: DataFrame
    encoded: DataFrame


def train_language_model(
    docs: DataFrame,
    classes: int = 16,
    hash_bits: int | None = None,
    listed_tokens: int = 2**18,
    steps: int = 4,
    shard_tokens: int = 2_000_000,
    held_out: Column | None = None,
) -> LanguageModel:
    """Train on every ``text`` in ``docs``. Nulls count as empty, and duplicate rows all count.

    There are ``classes`` squared symbols, each split recursively down to single tokens. Each
    feature template has ``2**hash_bits`` weight rows, which by default scales with the square root
    of the vocabulary size. At most ``listed_tokens`` tokens are sent to tasks, which only affects
    performance. Texts are hash-partitioned into shards of about ``shard_tokens`` tokens, so the
    model does not depend on how ``docs`` is partitioned. With empty input, all symbols are equally
    likely. Rows for which ``held_out`` is true are excluded from training.
    """
    trains = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    texts = select_id_and_text(docs.filter(trains))
    partial_counts = map_slices(
        texts, _count_tokens, "token binary, n long", size=_SLICE_BYTES
    )
    token_counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    )
    # Safe to collect: there are fewer than sqrt(2 * total_tokens) distinct counts.
    histogram = (
        token_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    freqs = histogram["n"].to_numpy()
    tokens_per_freq = histogram["count"].to_numpy()
    total_tokens = int(freqs @ tokens_per_freq)
    vocab_size = int(tokens_per_freq.sum())

    freq_cutoff = int(freqs[np.cumsum(tokens_per_freq) > listed_tokens].max(initial=0))
    lexicon, tree = _build_lexicon(token_counts, classes * classes, freq_cutoff)
    masses = np.diff(tree.mass_below(tree.bounds))
    if hash_bits is None:
        hash_bits = math.ceil(
            math.log2(max(_ROWS_PER_ROOT * math.sqrt(vocab_size), _FEWEST_ROWS))
        )
    symbol_model = MaxEntModel.untrained(masses.reshape(classes, classes), hash_bits)
    word_model = WordTreeModel.untrained(tree, hash_bits + _EXTRA_FORK_BITS)

    n_shards = math.ceil(max(total_tokens, 1) / (steps * shard_tokens))
    bucket = pmod(xxhash64("doc_id", "words"), lit(steps * n_shards))
    shard_columns = {
        "shard": (bucket / steps).cast("int"),
        "step": when(col("trains"), bucket % steps),
    }
    with ScratchTables() as scratch:
        encoded = (
            _encode(docs, trains, lexicon, scratch)
            .withColumns(shard_columns)
            .drop("trains")
        )
        encoded = ScratchTables().write(encoded, partition_by="step")
    for step in range(steps):
        _gradient_step(
            encoded.filter(col("step") == step), n_shards, symbol_model, word_model
        )
    return LanguageModel(
        token_counts,
        total_tokens,
        vocab_size,
        lexicon,
        masses,
        symbol_model,
        word_model,
        docs,
        encoded,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is an add-one
    smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text
    is just the end marker. Rows are scored independently, so ids may be null or duplicated. If
    ``docs`` is the same DataFrame object that the model was trained on, its encoding is reused.
    """
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    broadcast = _broadcast_models(
        docs.sparkSession.sparkContext, model.predictor, model.chooser.for_scoring()
    )
    encoded = model.encoded
    if docs is not model.corpus:
        encoded = _encode(docs, lit(False), model.lexicon, ScratchTables())
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return map_slices(
        encoded,
        lambda rows: _score_batch(*_load_broadcast_models(broadcast), log_total, rows),
        schema,
        "words",
    )


def _tokenize(
    texts: pa.Array, listed: pa.Array = _NO_TOKENS
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary (``listed`` first), each token's index, and the text offsets."""
    words = Words.split(texts, lower=True)
    tokens = pa.concat_arrays([listed, words.strings(), pa.array([_END], listed.type)])
    encoded = tokens.dictionary_encode()
    indices = encoded.indices.to_numpy()[len(listed) :]
    return (
        encoded.dictionary,
        np.insert(indices[:-1], words.offsets[1:], indices[-1]),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(rows: pa.RecordBatch) -> Iterator[Columns]:
    dictionary, indices, _ = _tokenize(rows["text"])
    yield {"token": dictionary, "n": np.bincount(indices)}


def _assign_symbols_by_suffix(tokens: pa.Array, n_symbols: int) -> np.ndarray:
    data, offsets = unpack_strings(tokens)
    suffix_lengths = np.minimum(np.diff(offsets), _ENDING_BYTES)
    n_buckets = n_symbols // 2
    return n_buckets + hash_bucket(
        hash_spans(data, offsets[1:] - suffix_lengths, suffix_lengths), n_buckets
    )


def _build_lexicon(
    token_counts: DataFrame, n_symbols: int, freq_cutoff: int
) -> tuple[Lexicon, WordTree]:
    """Assign each token its id in the tree, and collect those with counts above ``freq_cutoff``."""
    top_tokens = (
        token_counts.orderBy(desc("n"), "token")
        .limit(n_symbols // 2)
        .toArrow()["token"]
    )
    top_tokens = top_tokens.combine_chunks()

    def assign_symbols(rows: pa.RecordBatch) -> Iterator[Columns]:
        rank = pc.index_in(rows["token"], top_tokens).fill_null(-1).to_numpy()
        symbol = np.where(
            rank >= 0, rank, _assign_symbols_by_suffix(rows["token"], n_symbols)
        )
        yield {"token": rows["token"], "n": rows["n"], "symbol": symbol}

    with ScratchTables() as scratch:
        classified = scratch.write(
            map_batches(
                token_counts, assign_symbols, "token binary, n long, symbol int"
            )
        )
        histogram = classified.groupBy("symbol", "n").count().toArrow()
        ranked = with_global_row_number(
            classified, ["symbol", -col("n"), "token"], "rank"
        )
        # Each preceding symbol reserves one extra id for its OOV tokens.
        token_id = col("rank") - 1 + col("symbol")
        table = materialize(ranked.select("token", "n", token_id.alias("number")))
    tree = WordTree.of(n_symbols, *(column.to_numpy() for column in histogram.columns))
    is_short = octet_length("token") <= _LONGEST_LISTED_BYTES
    frequent = table.filter((col("n") > freq_cutoff) & is_short).toArrow()
    tokens = frequent["token"].cast(pa.large_binary()).combine_chunks()
    return (
        Lexicon(
            table.drop("n"), tokens, frequent["number"].to_numpy(), tree.bounds[1:] - 1
        ),
        tree,
    )


def _encode(
    docs: DataFrame, trains: Column, lexicon: Lexicon, scratch: ScratchTables
) -> DataFrame:
    """Encode each row as ``doc_id``, ``trains``, packed token ids ``words`` and ``rare`` overrides.

    Each slice of texts looks up a token missing from the in-memory list only once, which avoids
    hot keys.
    """
    texts = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), trains.alias("trains")
    )
    schema = "doc_id long, trains boolean, codes binary, row int, first int, wanted array<binary>"
    codes_df = map_slices(
        texts, partial(_assign_local_codes, lexicon.tokens), schema, size=_SLICE_BYTES
    )
    # Rows in a slice are consecutive, so the id of the first row identifies the slice.
    codes_df = scratch.write(
        codes_df.withColumn("group", monotonically_increasing_id() - col("row"))
    )
    return cogroup_with_packed(
        codes_df.select("group", "doc_id", "trains", "codes"),
        _lookup_token_ids(codes_df.select("group", "first", "wanted"), lexicon),
        partial(_resolve_token_ids, lexicon.numbers),
        f"doc_id long, trains boolean, words binary, rare {_RARE_DDL}",
    )


def _assign_local_codes(listed: pa.Array, rows: pa.RecordBatch) -> Iterator[Columns]:
    """Assign slice-local token ``codes``, and spread the tokens to look up evenly across the rows.

    A row's ``wanted`` tokens have consecutive codes starting at ``first``.
    """
    dictionary, codes, offsets = _tokenize(rows["text"], listed)
    lookup_tokens = dictionary[len(listed) :]
    lookup_offsets = np.arange(len(offsets)) * len(lookup_tokens) // len(rows)
    yield {
        "doc_id": rows["doc_id"],
        "trains": rows["trains"],
        "codes": to_binary_array(codes.view(np.uint8), codes.itemsize * offsets),
        "row": np.arange(len(rows)),
        "first": len(listed) + lookup_offsets[:-1],
        "wanted": to_list_array(lookup_tokens, lookup_offsets),
    }


def _lookup_token_ids(codes_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Look up the requested tokens and return the results packed by slice.

    Each result has the token's local ``code``, its id ``number`` and its OOV id ``if_unseen``.
    """
    (n_requests,) = codes_df.agg(F.sum(size("wanted"))).first()
    n_groups = ((n_requests or 0) + lexicon.table.count()) // _GROUP_TOKENS + 1
    oov_ids = lexicon.unseen

    def pack_by_token_hash(
        tokens: pa.Array, slice_ids: np.ndarray, values: np.ndarray
    ) -> Columns:
        data, offsets = unpack_strings(tokens)
        group_ids = hash_bucket(
            hash_spans(data, offsets[:-1], np.diff(offsets)), n_groups
        )
        group_ids = group_ids.astype(np.min_scalar_type(n_groups))
        return pack_by_group(group_ids, token=tokens, asker=slice_ids, value=values)

    def emit_requests(rows: pa.RecordBatch) -> Iterator[Columns]:
        tokens, offsets = unpack_lists(rows["wanted"])
        codes = concat_ranges(rows["first"].to_numpy(), np.diff(offsets))
        yield pack_by_token_hash(
            tokens, rows["group"].to_numpy()[owners(offsets)], codes
        )

    def emit_vocab_entries(rows: pa.RecordBatch) -> Iterator[Columns]:
        yield pack_by_token_hash(
            rows["token"], np.full(len(rows), -1), rows["number"].to_numpy()
        )

    def resolve_requests(records: pa.RecordBatch) -> Iterator[Columns]:
        is_request = records["asker"].to_numpy() >= 0
        requests = records.filter(is_request)
        vocab = records.filter(~is_request)
        matched_ids = vocab["value"].take(
            pc.index_in(requests["token"], vocab["token"])
        )
        fallback_ids = oov_ids[
            _assign_symbols_by_suffix(requests["token"], len(oov_ids))
        ]
        id_columns = {
            "number": pc.coalesce(matched_ids, fallback_ids),
            "if_unseen": fallback_ids,
        }
        yield pack_by_group(
            requests["asker"].to_numpy(), code=requests["value"], **id_columns
        )

    schema = "group long, token array<binary>, asker array<long>, value array<long>"
    requests_df = map_slices(codes_df, emit_requests, schema, "wanted", _GROUP_TOKENS)
    records_df = requests_df.union(
        map_partitions(lexicon.table, emit_vocab_entries, schema, _GROUP_TOKENS)
    )
    schema = "group long, code array<int>, number array<long>, if_unseen array<long>"
    return map_packed_groups(records_df, resolve_requests, schema)


def _resolve_token_ids(
    listed: np.ndarray, rows: pa.RecordBatch, answers: pa.RecordBatch
) -> Iterator[Columns]:
    """Map one slice's local codes to token ids. In ``words``, rare tokens get their OOV id."""
    data, offsets = unpack_strings(rows["codes"])
    codes = data.view(np.int32)
    offsets = offsets // codes.itemsize
    answers = answers.take(np.argsort(answers["code"].to_numpy()))
    token_ids = np.concatenate((listed, answers["if_unseen"].to_numpy())).take(codes)
    rare_indices = np.flatnonzero(codes >= len(listed))
    rare_offsets = np.searchsorted(rare_indices, offsets)
    rare_tokens = to_struct_array(
        position=(rare_indices - offsets[owners(rare_offsets)]).astype(np.int32),
        number=answers["number"].take(codes[rare_indices] - len(listed)),
    )
    yield {
        "doc_id": rows["doc_id"],
        "trains": rows["trains"],
        "words": to_binary_array(
            token_ids.view(np.uint8), token_ids.itemsize * offsets
        ),
        "rare": to_list_array(rare_tokens, rare_offsets),
    }


def _words(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows produced by :func:`_encode` into token ids and text offsets."""
    data, offsets = unpack_strings(rows["words"])
    token_ids = data.copy().view(np.int64)
    offsets = offsets // token_ids.itemsize
    rare_tokens, rare_offsets = unpack_lists(rows["rare"])
    rare_indices = (
        offsets[owners(rare_offsets)] + rare_tokens.field("position").to_numpy()
    )
    token_ids[rare_indices] = rare_tokens.field("number").to_numpy()
    return token_ids, offsets


def _broadcast_models(
    sc: SparkContext, symbol_model: MaxEntModel, word_model: WordTreeModel
) -> Broadcast:
    """Broadcast the models as plain arrays, which a worker can load once without this package."""
    return sc.broadcast((vars(symbol_model), vars(word_model.tree), word_model.cells))


def _load_broadcast_models(broadcast: Broadcast) -> _Models:
    maxent_state, tree_state, cells = broadcast.value
    return MaxEntModel(**maxent_state), WordTreeModel(WordTree(**tree_state), cells)


def _get_trainable_params(*models: MaxEntModel | WordTreeModel) -> list[np.ndarray]:
    """Return views of the trainable parameters, one per update block."""
    arrays = (array.reshape(-1) for model in models for array in model.learned)
    return [
        array[start : start + _BLOCK_VALUES]
        for array in arrays
        for start in range(0, len(array), _BLOCK_VALUES)
    ]


def _gradient_step(
    encoded: DataFrame,
    n_shards: int,
    symbol_model: MaxEntModel,
    word_model: WordTreeModel,
) -> None:
    """Train each shard starting from the current models, and apply the mean update in place."""
    sc = encoded.sparkSession.sparkContext
    broadcast = _broadcast_models(sc, symbol_model, word_model)
    # An update is as large as the model, so emit one per core rather than one per shard.
    n_tasks = min(n_shards, sc.defaultParallelism)
    by_shard = encoded.repartitionById(n_tasks, "shard").sortWithinPartitions("shard")
    updates = by_shard.mapInArrow(
        lambda rows: _train_shards(_load_broadcast_models(broadcast), rows), _UPDATE_DDL
    )
    updates = updates.withColumn("shard", col("shard") % n_tasks)
    while n_tasks > 1:
        updates = updates.withColumn("shard", floor(col("shard") / _UPDATES_PER_MEAN))
        updates = updates.groupBy("block", "shard").applyInArrow(
            _average_updates, _UPDATE_DDL
        )
        n_tasks = math.ceil(n_tasks / _UPDATES_PER_MEAN)
    params = _get_trainable_params(symbol_model, word_model)
    with ScratchTables() as scratch:
        mean_update = scratch.write(updates.select("block", "change"))
        broadcast.destroy()
        for block, delta in mean_update.toLocalIterator():
            params[block] += np.frombuffer(delta, np.float32)


def _train_shards(
    models: _Models, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train each of a task's shards from ``models``, and yield the mean update block by block."""
    means = [
        [np.zeros_like(block) for block in _get_trainable_params(model)]
        for model in models
    ]
    tree, total_tokens = models[1].tree, 0

    def train_symbol_model(
        symbol_model: MaxEntModel, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        symbol_model.learn(tree.symbols(token_ids), offsets, token_ids)

    for shard in _iter_shards(batches):
        shard_id = shard["shard"][0].as_py()
        shard_size = pc.sum(pc.binary_length(shard["words"])).as_py()
        shard_size //= np.dtype(np.int64).itemsize
        total_tokens += shard_size
        for model, train_fn, mean in zip(
            models, (train_symbol_model, WordTreeModel.learn), means
        ):
            for block, delta in enumerate(
                _compute_param_deltas(model, train_fn, shard)
            ):
                mean[block] += (delta - mean[block]) * (shard_size / total_tokens)
    if total_tokens:
        for block, delta in enumerate(delta for mean in means for delta in mean):
            yield _build_update_row(block, shard_id, total_tokens, delta)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield consecutive rows with the same ``shard`` as one batch, sorted deterministically."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["shard"].to_numpy()))
    )
    sort_keys = [("doc_id", "ascending"), ("words", "ascending")]
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        shard = pa.concat_batches(list(shard_chunks)).sort_by(sort_keys)
        pa.default_memory_pool().release_unused()
        yield shard


def _compute_param_deltas(
    model: MaxEntModel | WordTreeModel, train_fn: Callable, shard: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Train a copy of ``model`` on ``shard``, and yield the parameter delta for each block."""
    trained = model.copy()
    for rows in iter_slices(shard, "words", 4 * MIB):
        train_fn(trained, *_words(rows))
    for after, before in zip(
        _get_trainable_params(trained), _get_trainable_params(model)
    ):
        yield after - before


def _average_updates(updates: pa.Table) -> pa.Table:
    token_counts = updates["tokens"].to_numpy()
    deltas = (
        np.frombuffer(delta.as_buffer(), np.float32) for delta in updates["change"]
    )
    mean = sum(
        delta * (count / token_counts.sum())
        for delta, count in zip(deltas, token_counts)
    )
    block = updates["block"][0].as_py()
    shard = updates["shard"][0].as_py()
    return pa.Table.from_batches(
        [_build_update_row(block, shard, token_counts.sum(), mean)]
    )


def _build_update_row(
    block: int, shard: int, tokens: int, change: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "shard": [shard],
            "tokens": [tokens],
            "change": [change.astype(np.float32).tobytes()],
        }
    )


def _score_batch(
    symbol_model: MaxEntModel,
    word_model: WordTreeModel,
    log_total: float,
    rows: pa.RecordBatch,
) -> Iterator[Columns]:
    token_ids, offsets = _words(rows)
    unique_ids, inverse = distinct = distinct_words(token_ids)
    counts = word_model.tree.counts(unique_ids)
    log_probs = symbol_model.log_probabilities(
        word_model.tree.symbols(unique_ids)[inverse], offsets, token_ids
    )
    log_probs += word_model.log_probabilities(token_ids, offsets, distinct)
    yield {
        "doc_id": rows["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums((counts > 0)[inverse], offsets),
        "base_score": segment_sums(
            (np.log10(counts + 1) - log_total)[inverse], offsets
        ),
        "score": segment_sums(log_probs, offsets) / math.log(10),
    }

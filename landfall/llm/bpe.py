"""Byte-pair encoding (BPE) and decoding, vectorised over batches.

The symbols of all distinct words in a batch are stored in one flat array. Each round merges the
lowest-ranked pair in every word; ranks are looked up by binary search over the sorted pair keys.
Except for simple lowercase words, text goes through the tokenizer's own normaliser and
pre-tokenizer, so that their Unicode tables apply exactly.

A pair is also merged early if no pair within the maximum token length has a lower rank, since no
other merge can consume its symbols. The number of rounds therefore barely grows with word length.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from landfall.llm.arrays import (
    unpack_strings,
    unpack_lists,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from landfall.llm.tasks import MIB, Columns, select_id_and_text, map_slices, iter_slices
from landfall.llm.vocabularies import WORD_BPE, vocabulary_path

_ENCODED_DDL = "doc_id long, token_ids array<int>"
_DECODED_DDL = f"{_ENCODED_DDL}, text string"
_SLICE_BYTES = 8 * MIB
_SLICE_TOKENS = 2**19
_NO_MERGE = np.iinfo(np.int32).max

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 upwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# After a space, a run of these lowercase letters is a single word that needs no normalisation.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup table: sorted pair keys, their ranks, and the merged token id per rank.

    ``reach`` is the maximum token length in symbols.
    """

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    reach: int

    @classmethod
    def of(cls, vocabulary: dict[str, int], merges: list[list[str]]) -> Self:
        """Build the table from ``merges``, which must be ordered by rank."""
        keys = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if len(token_ranks) < len(merges):
            raise ValueError("each token must be the result of at most one merge")
        if any(
            token_ranks.get(part, -1) > rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError("a merge must rank after those that make its parts")
        ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        max_length = max(map(len, token_ranks), default=1)
        return cls(
            np.array([*sorted(keys), np.iinfo(np.int64).max]),
            ranks,
            results,
            max_length,
        )

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word until none remain, and return the tokens and word offsets."""
        tokens = np.full(len(symbols), -1, np.int32)
        symbols = symbols.astype(np.int32)
        word_ids = owners(offsets).astype(np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks_at(positions, symbols, word_ids)
        while len(symbols):
            bounds = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            tokens[positions[~is_active]] = symbols[~is_active]

            can_merge = (ranks == min_ranks) | (ranks == self._lowest_nearby(ranks))
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(can_merge & (ranks != _NO_MERGE)), ranks
            )
            symbols[merge_idx] = self.results[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(stale_idx, symbols, word_ids)
        return tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank in a window of at least ``reach`` on both sides of each pair."""
        block_mins = np.minimum.reduceat(ranks, np.arange(0, len(ranks), self.reach))
        window_mins = sliding_window_view(
            np.pad(block_mins, 1, "edge"), len(block_mins)
        ).min(axis=0)
        return np.repeat(window_mins, self.reach)[: len(ranks)]

    def _ranks_at(
        self, idx: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in ``idx``."""
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        keys = symbols[idx].astype(np.int64) << 32 | symbols[next_idx]
        slots = np.searchsorted(self.keys, keys)
        has_merge = (
            (self.keys[slots] == keys)
            & (word_ids[idx] == word_ids[next_idx])
            & (idx < next_idx)
        )
        return np.where(has_merge, self.ranks[slots], _NO_MERGE)


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix."""

    normalizer: Normalizer | None
    splitter: PreTokenizer
    keeps_spaces: bool
    added_ids: dict[str, int]
    symbol_ids: np.ndarray
    last_symbol_ids: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` for unsupported tokenizers."""
        tokenizer = Tokenizer.from_file(path or vocabulary_path(WORD_BPE))
        spec = json.loads(tokenizer.to_str())
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        symbol_to_byte = _byte_alphabet()
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

        def get_symbol_ids(suffix: str) -> np.ndarray:
            sorted_symbols = sorted(symbol_to_byte, key=symbol_to_byte.get)
            return np.array(
                [vocabulary[symbol + suffix] for symbol in sorted_symbols], np.int32
            )

        def to_bytes(token: str) -> bytes:
            is_literal = spec["decoder"] is None or token in added_ids
            return (
                token.encode() if is_literal else bytes(map(symbol_to_byte.get, token))
            )

        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | added_ids).items()
        }
        return cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            _preserves_leading_space(tokenizer),
            added_ids,
            get_symbol_ids(""),
            get_symbol_ids(spec["model"]["end_of_word_suffix"] or ""),
            MergeTable.of(vocabulary, spec["model"]["merges"]),
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()),
            b" " if spec["decoder"] is None else b"",
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        chunks, text_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct = chunks.dictionary
        chunk_texts = distinct.view(pa.large_string())
        is_plain = np.asarray(
            pc.match_substring_regex(chunk_texts, f"^ [{_PLAIN_LETTERS}]+$")
        )
        plain_words = pc.binary_replace_slice(
            distinct.filter(is_plain), 0, 1 - self.keeps_spaces, ""
        )
        fallback_tokens = self._encode_chunks(distinct.filter(~is_plain).to_pylist())
        chunk_tokens = pa.concat_arrays(
            [fallback_tokens, self._encode_words(*unpack_strings(plain_words))]
        )
        positions = (
            np.where(
                is_plain,
                len(fallback_tokens) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        tokens, offsets = unpack_lists(
            chunk_tokens.take(positions[chunks.indices.to_numpy()])
        )
        return to_list_array(tokens, offsets[text_offsets])

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids, offsets = unpack_lists(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        parts = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        valid_parts = to_list_array(
            parts.drop_null(), lengths_to_offsets(np.asarray(parts.is_valid()))[offsets]
        )
        joined = pc.binary_join(valid_parts, self.separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        added_pattern = "|".join(
            map(re.escape, sorted(self.added_ids, key=len, reverse=True))
        )
        split_on_added = re.compile(f"({added_pattern or '(?!)'})").split
        # Added tokens get the first ids, keyed by tuple to avoid collisions with ordinary words.
        word_ids = {(token,): word_id for word_id, token in enumerate(self.added_ids)}
        sequence, chunk_offsets = [], [0]
        for chunk in chunks:
            for i, part in enumerate(split_on_added(chunk.decode(errors="replace"))):
                part_words = (
                    [(part,)] if i % 2 else _words(self.normalizer, self.splitter, part)
                )
                sequence += [
                    word_ids.setdefault(word, len(word_ids)) for word in part_words
                ]
            chunk_offsets.append(len(sequence))

        added_tokens = pa.array(
            [[token_id] for token_id in self.added_ids.values()], pa.list_(pa.int32())
        )
        words = list(word_ids)[len(added_tokens) :]
        data = (
            "".join(words).translate(str.maketrans(_byte_alphabet())).encode("latin-1")
        )
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_tokens = self._encode_words(
            np.frombuffer(data, np.uint8), lengths_to_offsets(lengths)
        )
        ordered_tokens = pa.concat_arrays([added_tokens, word_tokens]).take(
            pa.array(sequence, pa.int64())
        )
        tokens, offsets = unpack_lists(ordered_tokens)
        return to_list_array(tokens, offsets[chunk_offsets])

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        symbols = self.symbol_ids[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self.last_symbol_ids[data[last_idx]]
        return to_list_array(*self.merges.merge(symbols, offsets))


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``doc_id`` and ``token_ids``.

    Special tokens are not inserted, but any that appear in the text map to their own ids. Null or
    empty text yields no tokens. ``doc_id`` is passed through, so it may be null or duplicated.
    """
    return map_slices(
        select_id_and_text(docs),
        partial(_encode_batch, codec),
        _ENCODED_DDL,
        size=_SLICE_BYTES,
    )


def decode_tokens(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's tokens, returning ``doc_id``, ``token_ids`` and ``text``.

    Special tokens are kept in the output. If the tokenizer has no decoder, tokens are joined with
    a space. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    tokens_df = encoded_df.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return map_slices(
        tokens_df,
        partial(_decode_batch, codec),
        _DECODED_DDL,
        "token_ids",
        _SLICE_TOKENS,
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_tokens` into one pass in one Python worker."""

    def round_trip(rows: pa.RecordBatch) -> Iterator[Columns]:
        for encoded in _encode_batch(codec, rows):
            for batch in iter_slices(
                pa.record_batch(encoded), "token_ids", _SLICE_TOKENS
            ):
                yield from _decode_batch(codec, batch)

    return map_slices(
        select_id_and_text(docs), round_trip, _DECODED_DDL, size=_SLICE_BYTES
    )


def _encode_batch(codec: BytePairCodec, rows: pa.RecordBatch) -> Iterator[Columns]:
    yield {"doc_id": rows["doc_id"], "token_ids": codec.encode(rows["text"])}


def _decode_batch(codec: BytePairCodec, rows: pa.RecordBatch) -> Iterator[Columns]:
    ids = rows["token_ids"]
    yield {"doc_id": rows["doc_id"], "token_ids": ids, "text": codec.decode(ids)}


def _byte_alphabet() -> dict[str, int]:
    """Map each symbol of a byte-level vocabulary to its byte value."""
    non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    pairs = chain(
        zip(_VISIBLE_BYTES, _VISIBLE_BYTES), enumerate(non_printable, start=256)
    )
    return {chr(code_point): byte for code_point, byte in pairs}


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported += [token["lstrip"], token["rstrip"], token["single_word"]]
        spans_chunks = re.search(rf"\s|[a-z][{_PUNCTUATION}]", token["content"])
        unsupported += [token["normalized"] and spec["normalizer"], spans_chunks]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _words(
    normalizer: Normalizer | None, pre_tokenizer: PreTokenizer, text: str
) -> list[str]:
    """Normalise and pre-tokenize ``text`` into words in the byte-level alphabet."""
    if normalizer is not None:
        text = normalizer.normalize_str(text)
    return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]


def _preserves_leading_space(tokenizer: Tokenizer) -> bool:
    """Return whether words keep their leading space, and validate word and punctuation splits."""
    pre_tokens = _words(
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
        f"a {_PLAIN_LETTERS}{_PUNCTUATION} a",
    )
    words = [bytes(map(_byte_alphabet().get, word)).decode() for word in pre_tokens]
    if [word.lstrip() for word in words] != ["a", _PLAIN_LETTERS, _PUNCTUATION, "a"]:
        raise ValueError(
            "the tokenizer must split at spaces and stops, and keep accents"
        )
    return words[1].startswith(" ")


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries, and return the chunks and per-text offsets.

    Splits fall before a space that does not follow whitespace, and between a lowercase ASCII letter
    and punctuation. Chunks repeat often and are encoded independently.
    """
    data, offsets = unpack_strings(texts)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    after_wide_space = (data[spaces - 1] >= 0x80) & np.isin(
        data[spaces - 2], _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    for punctuation_byte in _PUNCTUATION.encode():
        is_boundary[1:-1] |= data[1:] == punctuation_byte
    is_boundary[1:] &= (data >= ord("a")) & (data <= ord("z"))
    is_boundary[offsets] = is_boundary[
        spaces[(data[spaces - 1] > ord(" ")) & ~after_wide_space]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _drop_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, such as ``aaa``, from the left.

    The leftmost pair determines which are kept, so the run is deferred until it is in ``positions``.
    """
    run_idx = concat_ranges(
        0, np.diff(run_offsets(positions - np.arange(len(positions))))
    )
    return positions[
        (run_idx % 2 == 0) & (ranks[positions - run_idx - 1] != ranks[positions])
    ]

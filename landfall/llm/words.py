"""Word tokenization, as a column expression and for batches of texts within a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from landfall.llm.arrays import (
    unpack_strings,
    hash_spans,
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    extract_substrings,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")


def split_words(text: Column) -> Column:
    """Split text into an array of words on ASCII whitespace. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts in one buffer, with a single space after each word.

    Word ``w`` starts at byte ``starts[w]``. Text ``t`` has the words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> Self:
        """Split on ASCII ``separators``, optionally lowercasing A-Z. Null texts have no words."""
        raw, text_offsets = unpack_strings(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        delimited = np.insert(raw, text_offsets[1:], _SPACE).tobytes()
        data = np.frombuffer(
            delimited.translate(table.lower() if lower else table), np.uint8
        )
        mask = data != _SPACE
        ends = np.flatnonzero(mask[:-1] & ~mask[1:]) + 1
        mask[ends] = True
        data = data[mask]
        starts = np.concatenate(([0], np.flatnonzero(data == _SPACE) + 1))
        return cls(
            data,
            starts,
            np.searchsorted(ends, text_offsets + np.arange(len(text_offsets))),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts[:-1], self.lengths)

    def strings(self) -> pa.Array:
        """Return each word as a binary string."""
        return to_binary_array(
            self.data[self.data != _SPACE], self.starts - np.arange(len(self) + 1)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def phrases(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Join the words of each span with single spaces."""
        starts = self.starts[first]
        return extract_substrings(
            self.data, starts, np.maximum(self.starts[stop] - starts - 1, 0)
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` in each text with single spaces."""
        selected = self.strings().filter(mask).cast(pa.binary())
        return pc.binary_join(
            to_list_array(selected, lengths_to_offsets(mask)[self.offsets]), b" "
        )

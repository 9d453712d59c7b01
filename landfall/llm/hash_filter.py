"""A Bloom filter built with Spark and queried with NumPy."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

_BITS_PER_KEY = 128
_MAX_BITS = 2**27


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter over well-mixed 64-bit hashes, with false positives but no false negatives.

    Its size is capped at 16 MiB, so it is always safe to send to tasks. Beyond a million hashes the
    false positive rate rises, which slows callers down but does not change their results.
    """

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build a filter from a ``long`` column. ``df`` is scanned twice."""
        num_bits = min(_BITS_PER_KEY << df.count().bit_length(), _MAX_BITS)
        halves = array(col(column), shiftrightunsigned(column, 32))
        bits_df = df.select(explode(halves).alias("half")).select(
            col("half").bitwiseAND(num_bits - 1).cast("int").alias("bit")
        )
        nonzero_words = (
            bits_df.groupBy(shiftright("bit", 6).alias("word"))
            .agg(bit_or(expr("shiftleft(1L, bit % 64)")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.uint64)
        words[nonzero_words["word"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that the filter might contain."""
        maybe_present = np.ones(hashes.shape, bool)
        for half in (hashes, hashes >> 32):
            bit = half & np.uint64(64 * len(self.words) - 1)
            maybe_present &= (
                self.words[(bit >> 6).view(np.int64)] >> (bit & 63)
            ) & 1 == 1
        return maybe_present

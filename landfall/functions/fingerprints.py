"""Fingerprints for comparing sets that are too large to collect."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64


def set_fingerprint(*columns: str) -> Column:
    """Aggregate distinct rows into an order-independent fingerprint: a count and a 128-bit hash.

    Hashes are combined with XOR, which allows partial aggregation before the shuffle.
    """
    hashes = (
        bit_xor(xxhash64(lit(seed), *columns)).alias(f"hash_{seed}") for seed in (0, 1)
    )
    return struct(count("*").alias("size"), *hashes)

"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from landfall.session import get_shuffle_partitions


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a per-key ``lookup`` table using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle. A table just aggregated on ``keys`` does not: its partitioning is reused, and
    the hot key goes to one task. A null-safe join partitions on different expressions than the
    aggregation, which forces a shuffle on each side.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a per-key ``lookup`` table, salting the keys with a hash of ``salt_by``.

    Each ``lookup`` row is replicated only for the salts that occur with its key, so hot keys are
    spread across all tasks without needlessly replicating rare ones. ``rows`` is read twice. Null
    keys do not match.
    """
    num_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")

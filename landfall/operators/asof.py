"""As-of join: match each row to the nearest row of another table without a per-key cross join."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, struct, xxhash64

from landfall.operators.ordered import previous, running
from landfall.storage.scratch import materialize


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    *,
    at: Column,
    candidate_at: Column,
    direction: Literal["backward", "forward"],
    tie_break: Column,
    into: str,
) -> DataFrame:
    """Add each row's nearest candidate with the same ``join_keys`` as the struct column ``into``.

    ``at``, ``candidate_at`` and ``tie_break`` must be non-null integers. A backward join picks the
    latest candidate at or before the row, with the highest ``tie_break``. A forward join picks the
    earliest at or after it, with the lowest. The struct is null if there is no match.

    Both sides are unioned into one timeline per key and scanned once, so the cost is that of a
    sort regardless of how many rows and candidates share a key.
    """

    def to_sort_key(value: Column) -> Column:
        value = value.cast("bigint")
        return value if direction == "backward" else bitwise_not(value)

    right = candidates.select(
        *join_keys,
        to_sort_key(candidate_at).alias("_at"),
        lit(False).alias("_asks"),
        to_sort_key(tie_break).alias("_tie"),
        struct(*(name for name in candidates.columns if name not in join_keys)).alias(
            "_candidate"
        ),
    )
    left = df.withColumns(
        {"_at": to_sort_key(at), "_asks": lit(True), "_tie": xxhash64(*df.columns)}
    )
    timeline = materialize(left.unionByName(right, allowMissingColumns=True))
    nearest = {into: previous(col("_candidate"))}
    matched = running(timeline, join_keys, ["_at", "_asks", "_tie"], **nearest)
    return matched.filter("_asks").select(*df.columns, into)

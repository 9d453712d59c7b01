"""Deterministic, size-bounded stratified sampling for classifier training."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)


class Stratum(NamedTuple):
    """A ``label`` with its row count (``rows``) and sampling ``rate``."""

    label: object
    rows: int
    rate: float


def sample_by_label(
    df: DataFrame, label_col: str, target_bytes: int
) -> tuple[DataFrame, list[Stratum]]:
    """Sample up to about ``target_bytes`` of distinct, untruncated texts per label.

    Rows with a null label or text are dropped. Texts are sampled by hash, so the result does not
    depend on ids, row order or partitioning. Returns the sample and the strata, sorted by label.
    """
    df = df.select(label_col, col("text").cast("string")).dropna()
    totals = (
        df.groupBy(label_col)
        .agg(F.count("*"), F.sum(octet_length("text") + 1))
        .collect()
    )
    strata = [
        Stratum(label, count, min(target_bytes / n_bytes, 1.0))
        for label, count, n_bytes in sorted(totals)
    ]
    if not strata:
        return df, strata
    labels, _, rates = map(list, zip(*strata))
    hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    rate = map_from_arrays(lit(labels), lit(rates))[col(label_col)]
    return df.filter(hash_fraction < rate).distinct(), strata

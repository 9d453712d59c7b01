"""Jaccard similarity self-join using MinHash LSH with exact verification.

Identical sets are deduplicated before the search. Distinct sets become candidate pairs when they
collide in an LSH band, and candidates are verified against their full sets. The same algorithm is
used at every input size: the false negative rate is about 0.3% at the threshold and lower above it.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from landfall.functions.fingerprints import set_fingerprint
from landfall.functions.numbers import ceil_div
from landfall.operators.joins import lookup_join
from landfall.session import get_shuffle_partitions
from landfall.storage.scratch import materialize

_COPIES_PER_BUCKET = 256
_BANDS = 32
# Minimum per-band collision probability for a pair at the threshold; determines the hashes per band.
_BAND_AGREEMENT = Fraction(1, 6)


def find_similar_sets(
    rows: DataFrame, owner_col: str, element_col: str, threshold: Fraction
) -> DataFrame:
    """Find owner pairs whose sets of non-null elements have Jaccard similarity of at least ``threshold``.

    Returns ``owner_a < owner_b``, the exact number of ``shared`` elements and the ``similarity``.
    """
    if not _BAND_AGREEMENT <= threshold <= 1:
        raise ValueError(f"the threshold must be between {_BAND_AGREEMENT} and 1")
    memberships = materialize(
        rows.select(col(owner_col).alias("owner"), col(element_col).alias("element"))
        .filter(col("element").isNotNull())
        .distinct()
    )
    owners = materialize(_with_canonical_set(memberships))
    canonical_sets = owners.filter(col("owner") == col("set"))
    elements = memberships.join(canonical_sets, "owner").select(
        "set", "size", "element"
    )
    shared_elements = materialize(_filter_shared_elements(elements))
    identical_pairs = canonical_sets.filter(col("copies") > 1).select(
        col("set").alias("set_a"),
        col("set").alias("set_b"),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    candidates = _find_candidate_pairs(
        materialize(_build_band_tokens(elements, shared_elements, threshold)), threshold
    )
    similar_pairs = _verify_candidates(candidates, shared_elements, threshold)
    return _expand_to_owner_pairs(identical_pairs.unionByName(similar_pairs), owners)


def _with_canonical_set(memberships: DataFrame) -> DataFrame:
    """Return each owner with its set's ``size``, lowest owner (``set``) and owner count (``copies``)."""
    fingerprints = memberships.groupBy("owner").agg(
        set_fingerprint("element").alias("print")
    )
    canonical_sets = fingerprints.groupBy("print").agg(
        F.min("owner").alias("set"), count("*").alias("copies")
    )
    return lookup_join(fingerprints, canonical_sets, ["print"]).select(
        "owner", "set", "print.size", "copies"
    )


def _filter_shared_elements(elements: DataFrame) -> DataFrame:
    """Keep elements that occur in multiple sets, since only those can be in an intersection."""
    repeated = elements.groupBy("element").count().filter("count > 1").select("element")
    return lookup_join(elements, repeated, ["element"])


def _build_band_tokens(
    elements: DataFrame, shared_elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute one ``token`` per LSH band for each set with enough shared elements to meet the threshold."""
    shared_counts = shared_elements.groupBy("set", "size").agg(
        count("*").alias("shareable")
    )
    hashed = elements.select("set", xxhash64("element").alias("hash"))
    hashes_per_band = int(math.log(_BAND_AGREEMENT, min(threshold, 0.9)))
    minhashes = (
        F.min(xxhash64("band", lit(seed), "hash")) for seed in range(hashes_per_band)
    )
    return (
        lookup_join(
            hashed,
            shared_counts.filter(_has_enough_shareable_elements(threshold)),
            ["set"],
        )
        .withColumn("band", explode(sequence(lit(1), lit(_BANDS))))
        .groupBy(*shared_counts.columns, "band")
        .agg(xxhash64(*minhashes).alias("token"))
        .drop("band")
    )


def _has_enough_shareable_elements(min_fraction: Fraction) -> Column:
    """Check whether ``shareable`` elements make up at least ``min_fraction`` of the set."""
    return (
        col("shareable") * min_fraction.denominator
        >= col("size") * min_fraction.numerator
    )


def _meets_threshold(intersection_size: Column, threshold: Fraction) -> Column:
    """Check whether sets of ``size_a`` and ``size_b`` with this intersection meet the Jaccard threshold."""
    union_size = col("size_a") + col("size_b") - intersection_size
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _find_candidate_pairs(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that collide in an LSH band and could meet the threshold, smaller set first."""

    def build_join_side(suffix: str, min_fraction: Fraction) -> DataFrame:
        aliases = {
            column: f"{column}_{suffix}" for column in ("set", "size", "shareable")
        }
        return tokens.filter(
            _has_enough_shareable_elements(min_fraction)
        ).withColumnsRenamed(aliases)

    smaller_first = array("size_a", "set_a") < array("size_b", "set_b")
    return (
        build_join_side("a", 2 * threshold / (1 + threshold))
        .join(build_join_side("b", threshold), "token")
        .filter(
            smaller_first
            & _meets_threshold(least("shareable_a", "shareable_b"), threshold)
        )
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    intersection_size = col("shared")
    return (
        candidates.join(elements.select(col("set").alias("set_a"), "element"), "set_a")
        .join(
            elements.select(col("set").alias("set_b"), "element"), ["set_b", "element"]
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold(intersection_size, threshold))
        .withColumn(
            "similarity",
            intersection_size / (col("size_a") + col("size_b") - intersection_size),
        )
        .drop("size_a", "size_b")
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs to owner pairs, bucketing owners to limit the fan-out per row."""
    num_buckets = ceil_div(col("copies"), _COPIES_PER_BUCKET)
    bucketed = owners.select(
        "set", pmod(xxhash64("owner"), num_buckets).alias("bucket"), "owner"
    )
    owner_buckets = bucketed.groupBy("set", "bucket").agg(
        collect_list("owner").alias("owners")
    )

    def build_join_side(suffix: str) -> DataFrame:
        return owner_buckets.toDF(
            *(f"{column}_{suffix}" for column in owner_buckets.columns)
        )

    # An explicit partition count stops AQE from coalescing these few rows into one task before the explode.
    num_partitions = get_shuffle_partitions(owners.sparkSession)
    return (
        set_pairs.join(build_join_side("a"), "set_a")
        .join(build_join_side("b"), "set_b")
        .repartition(num_partitions, "set_a", "bucket_a", "set_b", "bucket_b")
        .withColumn("one", explode("owners_a"))
        .withColumn("other", explode("owners_b"))
        .filter((col("set_a") != col("set_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("owner_a"),
            greatest("one", "other").alias("owner_b"),
            "shared",
            "similarity",
        )
    )

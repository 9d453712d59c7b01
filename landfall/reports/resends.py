"""Reports that detect fully or partially resent feed files."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from landfall.operators.components import connected_components
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import preceding_min, running
from landfall.operators.similarity import find_similar_sets
from landfall.schema import RECORD_COLUMNS

NEAR_DUPLICATE_SIMILARITY = Fraction(4, 5)


def cluster_resent_files(feed: DataFrame) -> DataFrame:
    """Cluster files that share records into connected components, to replay or purge together.

    Only records with an ID and a timestamp create edges. Each file is linked to the lowest file ID
    with the same record, so a record in ``n`` files creates ``n - 1`` edges rather than all pairs.
    """
    edges = running(
        feed.dropna(subset=["id", "timestamp"]),
        RECORD_COLUMNS,
        ["file_id", "row_no"],
        first_file=preceding_min(col("file_id")),
    )
    components = connected_components(edges, "file_id", "first_file").toDF(
        "file_id", "family_id"
    )
    files = (
        feed.groupBy("file_id")
        .count()
        .join(components, "file_id", "left")
        .withColumn("family_id", coalesce("family_id", "file_id"))
    )
    cluster_totals = files.groupBy("family_id").agg(
        count("*").alias("family_files"), F.sum("count").alias("family_records")
    )
    return lookup_join(files, cluster_totals, ["family_id"]).drop("count")


def find_near_duplicate_files(
    feed: DataFrame, threshold: Fraction = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Find pairs of files whose ID sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(feed, "file_id", "id", threshold)
    return pairs.toDF("file_a", "file_b", "shared_ids", "similarity")

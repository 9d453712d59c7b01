"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long chains shrink
geometrically. Each step is a ``min`` aggregation and a join, so the neighbours of a high-degree
node are never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from landfall.operators.joins import lookup_join
from landfall.storage.scratch import ScratchTables


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node ID connected to it.

    The minimum node of each component is omitted. Edges with a null endpoint are ignored.
    """
    scratch_tables = ScratchTables()
    edges = scratch_tables.write(
        input_edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch_tables.write(_small_star(_large_star(edges)))
        scratch_tables.drop(keep_last=1)
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    is_min_neighbour = col("low") == col("lowest")
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["high"])
        .select(
            when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
            col("lowest").alias("low"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "is_high")
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter(col("is_high") & (col("n") > 1)).isEmpty()

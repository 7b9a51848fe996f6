"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from metricloom.llm.frames import checkpoint
from metricloom.operators.joins import skew_join

LINKS_PER_TASK = 1_000_000


def _summarize_nodes(edges_df: DataFrame) -> DataFrame:
    """Compute each node's minimum neighbour (including itself) and whether it is the centre or a leaf of a star."""
    endpoints_df = edges_df.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("least"),
        ((F.min("low") == col("node")) | (count("*") == 1)).alias("settled"),
    )


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    minima_df = nodes_df.select(col("node").alias("low"), "least")
    return skew_join(edges_df, minima_df, "low").select(
        "high", col("least").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    minima_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        skew_join(edges_df, minima_df, "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def connected_components(
    links_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the minimum reachable node.

    ``links_df`` is an edge list with non-null ``left`` and ``right`` columns. The number of iterations is logarithmic
    in the longest path length, and the edge count never increases. Adjacency lists are never collected in one task.
    """
    ordered_df = links_df.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges_df = checkpoint(ordered_df.filter("high > low").distinct())
    num_partitions = edges_df.count() // links_per_task + 1
    edges_df = edges_df.coalesce(num_partitions)
    while True:
        nodes_df = checkpoint(_summarize_nodes(edges_df).coalesce(num_partitions))
        if nodes_df.filter("NOT settled").isEmpty():
            return nodes_df.select("node", col("least").alias("component"))
        edges_df = checkpoint(_large_star(edges_df, nodes_df).coalesce(num_partitions))
        edges_df = checkpoint(_small_star(edges_df).coalesce(num_partitions))

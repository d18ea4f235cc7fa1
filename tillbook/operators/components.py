"""Connected components by alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never exceeds that of the input, and the number of iterations grows with the logarithm of the
largest component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from tillbook.operators.joins import join_lookup
from tillbook.session import checkpoint_rows


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns each `node` and its `component`, identified by the component's smallest node. Self-loops
    and edges with a null endpoint are ignored.
    """
    a, b = col("a"), col("b")
    edges_df = edge_list_df.toDF("a", "b").filter(a != b)
    edges_df = edges_df.select(
        greatest(a, b).alias("high"), least(a, b).alias("low")
    ).distinct()
    while True:
        edges_df = checkpoint_rows(edges_df)
        node_count, unconverged_count = _convergence_stats(edges_df)
        if not unconverged_count:
            break
        edges_df = _small_star(_large_star(edges_df, node_count), node_count)

    # Every component is now a star centred on its smallest node.
    leaves_df = edges_df.select(
        col("high").alias("node"), col("low").alias("component")
    )
    return leaves_df.union(edges_df.select("low", "low").distinct())


def _convergence_stats(edges_df: DataFrame) -> tuple[int, int]:
    """Return the node count and the number of nodes that are neither a star's centre nor a leaf."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.max("points_down") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return tuple(nodes_df.agg(count("*"), count_if("unsettled")).first())


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame, node_count: int) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = join_lookup(
        edges_df, min_neighbours_df, ["low"], lookup_rows=node_count
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame, node_count: int) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(
        edges_df, _min_neighbours(edges_df), ["high"], lookup_rows=node_count
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()

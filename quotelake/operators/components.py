"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    struct,
)

from quotelake.operators.joins import with_group_aggregate
from quotelake.session import materialize


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its connected component.

    `pairs` must have two non-null columns, with each row representing an undirected edge.
    """
    src, dst = map(col, pairs.columns)
    edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, ["node"], "least", F.min, "neighbour", spread_by="neighbour"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrise_edges(edges))
        .filter("neighbour > node")
        .select(
            col("neighbour").alias("node"), least("node", "least").alias("neighbour")
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src = expr("if(neighbour = least, node, neighbour)")
    return (
        _with_min_neighbour(edges)
        .select(src.alias("node"), col("least").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(expr("neighbour < node")).alias("attached"),
        )
        .filter("attached AND degree > 1")
        .isEmpty()
    )

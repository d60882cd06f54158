"""Distributed connected components.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The edge count never increases, and even a path graph converges in a logarithmic
number of steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.workspace import materialize


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node with its minimum (``least``) and maximum (``greatest``) neighbour."""
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (("high", "low"), ("low", "high"))
    ]
    return (
        edges.select(F.inline(F.array(*directed_edges)))
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes, F.col("low") == F.col("node"))
    return joined.select("high", F.least("low", "least").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(nodes, F.col("high") == F.col("node"))
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` must have two non-null columns of the same orderable type. Both sides of every
    join are materialized first, which truncates the lineage and lets Spark split skewed join keys.
    """
    src, dst = input_edges.columns
    edges = input_edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    for step in cycle((_large_star, _small_star)):
        edges = materialize(edges.distinct())
        nodes = materialize(_aggregate_neighbours(edges))
        non_roots = nodes.filter(F.col("least") < F.col("node"))
        if not non_roots.filter(F.col("least") != F.col("greatest")).count():
            return non_roots.select("node", F.col("least").alias("root"))
        edges = step(edges, nodes)

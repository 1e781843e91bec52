"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic, not linear, in the length of the longest path. Each step
is an aggregation and a join, so the neighbours of a high-degree node never end up in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for edges ``(a, b)``, where root is the component's minimum node.

    Roots and isolated nodes are omitted.
    """
    directed_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    directed_edges = materialize_to_parquet(directed_edges.distinct())
    while not _has_converged(directed_edges):
        directed_edges = materialize_to_parquet(
            _small_star(_large_star(directed_edges))
        )
    return directed_edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = lookup_join(edges, min_neighbours, ["other"], "left")
    return joined.selectExpr("node", "coalesce(lowest, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    new_edges = joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
    return new_edges.distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_upper)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_upper) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()

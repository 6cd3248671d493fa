"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in the length of the longest path. A node's neighbours are
only aggregated or joined, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.skew import join_aggregate
from gridtally.storage.workspace import materialize


def connected_components(input_edges: DataFrame, scope_col: str) -> DataFrame:
    """Return (`scope_col`, `node`, `root`) for undirected edges (`scope_col`, `node`, `other`).

    `root` is the smallest node connected to `node` within its scope. Roots have no output row.
    """
    edges = materialize(_canonicalize_edges(input_edges, scope_col))
    while not _is_star_forest(edges, scope_col):
        edges = materialize(_small_star(_large_star(edges, scope_col), scope_col))
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame, scope_col: str) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    return (
        edges.filter("node != other")
        .selectExpr(
            scope_col, "greatest(node, other) AS node", "least(node, other) AS other"
        )
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, scope_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(scope_col, "node").agg(
        F.min(F.least("node", "other")).alias("smallest")
    )
    return join_aggregate(edges, min_neighbours, [scope_col, "node"])


def _large_star(edges: DataFrame, scope_col: str) -> DataFrame:
    symmetric_edges = edges.union(edges.select(scope_col, "other", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges, scope_col).filter(
        "other > node"
    )
    return _canonicalize_edges(
        larger_neighbours.selectExpr(scope_col, "other AS node", "smallest AS other"),
        scope_col,
    )


def _small_star(edges: DataFrame, scope_col: str) -> DataFrame:
    rewired_edges = _with_min_neighbour(edges, scope_col).selectExpr(
        scope_col, "explode(array(node, other)) AS node", "smallest AS other"
    )
    return _canonicalize_edges(rewired_edges, scope_col)


def _is_star_forest(edges: DataFrame, scope_col: str) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        scope_col, "stack(2, node, true, other, false) AS (id, points)"
    )
    degrees = endpoints.groupBy(scope_col, "id").agg(
        F.expr("any(points) AND count(*) > 1 AS is_unsettled")
    )
    return degrees.filter("is_unsettled").isEmpty()

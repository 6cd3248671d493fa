"""Approximate nearest neighbours by random projection trees (Dasgupta and Freund, 2008).

Each tree recursively splits the points at the median of a random projection until its leaves are
small. Points are compared only within leaves, and each keeps its nearest candidates from all trees.
Median splits keep leaf sizes balanced for any data, even if most points are identical.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.operators.ranking import top_k
from gridtally.operators.skew import prepare_lookup, spread
from gridtally.storage.workspace import materialize

LEAF_SIZE = 1024
# Any split can separate true neighbours, so add this many trees per level of depth.
TREES_PER_LEVEL = 3

_NODE_KEYS = ["scope", "tree", "node"]


def nearest_neighbours(
    points: DataFrame,
    k: int,
    leaf_size: int = LEAF_SIZE,
    trees_per_level: int = TREES_PER_LEVEL,
    seed: int = 0,
) -> DataFrame:
    """Find the `k` nearest same-scope neighbours of each point (`scope` int, `id` string, `vector`).

    Returns `scope`, `id`, `position`, `neighbour_id` and the exact Euclidean `distance`. A scope
    with at most `leaf_size` points fits in a single leaf, so its search is exact.
    """
    if leaf_size < 4 * (k + 1):
        raise ValueError(
            "leaves must be large enough to keep k others after being halved"
        )
    points = materialize(points)
    scope_sizes = points.groupBy("scope", F.size("vector").alias("dimensions")).count()
    max_scope_size, dimensions = scope_sizes.agg(
        F.max("count"), F.max("dimensions")
    ).first()
    depth = math.ceil(math.log2(max(max_scope_size or 0, leaf_size) / leaf_size))

    n_trees = 1 + trees_per_level * depth
    tree_ids = list(range(n_trees))
    nodes = points.withColumn("tree", F.explode(F.lit(tree_ids))).withColumn(
        "node", F.expr("1L")
    )
    for directions in np.random.default_rng(seed).normal(
        size=(depth, n_trees, dimensions or 0)
    ):
        nodes = _split_nodes(
            materialize(nodes.withColumn("height", _projection(directions))), leaf_size
        )

    schema = "scope int, id string, neighbour_id string, distance double"
    candidates = (
        spread(nodes, *_NODE_KEYS)
        .groupBy(*_NODE_KEYS)
        .applyInPandas(lambda leaf: _search_leaf(leaf, k), schema)
    )
    unique_candidates = candidates.groupBy("scope", "id", "neighbour_id").agg(
        F.min("distance").alias("distance")
    )
    return top_k(unique_candidates, ["scope", "id"], ["distance", "neighbour_id"], k)


def _projection(directions: np.ndarray) -> Column:
    """Project each vector onto its tree's direction, adding id-based jitter to break ties."""
    direction = F.lit(directions.tolist())[F.col("tree")]
    products = F.zip_with("vector", direction, lambda x, y: x * y)
    dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    jitter = F.xxhash64("id", "tree", "node") * (1e-8 / 2**63)
    return dot_product + (F.abs(dot_product) + 1) * jitter


def _split_nodes(nodes: DataFrame, leaf_size: int) -> DataFrame:
    """Assign each point to the left or right child of its node. Points in a leaf all go left."""
    thresholds = nodes.groupBy(*_NODE_KEYS).agg(
        F.when(F.count("*") > leaf_size, F.percentile_approx("height", 0.5)).alias(
            "cut"
        )
    )
    child_id = F.expr("2 * node + IF(height > cut, 1, 0)")
    return (
        nodes.join(prepare_lookup(thresholds), _NODE_KEYS)
        .withColumn("node", child_id)
        .drop("height", "cut")
    )


def _search_leaf(leaf: pd.DataFrame, k: int) -> pd.DataFrame:
    leaf = leaf.sort_values("id", ignore_index=True)
    ids = leaf["id"].to_numpy()
    vectors = np.stack(leaf["vector"])
    squared_distances = sum(
        np.subtract.outer(coords, coords) ** 2 for coords in vectors.T
    )
    np.fill_diagonal(squared_distances, -1)
    nearest_indices = np.argsort(squared_distances, axis=1, kind="stable")[:, 1 : k + 1]
    return pd.DataFrame(
        {
            "scope": leaf["scope"][0],
            "id": ids.repeat(nearest_indices.shape[1]),
            "neighbour_id": ids[nearest_indices.ravel()],
            "distance": np.sqrt(
                np.take_along_axis(squared_distances, nearest_indices, axis=1)
            ).ravel(),
        }
    )

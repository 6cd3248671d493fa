"""K-means (Lloyd's algorithm) with caller-supplied initial centroids.

MLlib's k-means chooses its own initial centroids and stops on a tolerance. Published cluster ids
must be stable, which requires the fixed initialisation and exact convergence check provided here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]


def run_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: Centroids,
    max_iterations: int,
) -> DataFrame:
    """Add `cluster` (the nearest centroid's index, the lowest on ties) and its `centre`.

    Each iteration runs one aggregation over the materialized `points`, returning a row per cluster,
    and moves each centroid to the mean of its points. Empty clusters keep their centroid. Iteration
    stops when no assignment changes, or after `max_iterations`.
    """
    assignment = F.lit(-1)
    for _ in range(max_iterations):
        previous = assignment
        assignment = _nearest_centroid(feature_cols, centroids)
        n_moved = F.count_if(assignment != previous).alias("n_moved")
        mean = F.array(*map(F.avg, feature_cols)).alias("mean")
        clusters = (
            points.groupBy(assignment.alias("cluster")).agg(n_moved, mean).collect()
        )
        means = {row.cluster: row.mean for row in clusters}
        centroids = [
            means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)
        ]
        if not any(row.n_moved for row in clusters):
            break
    return points.withColumn("cluster", assignment).withColumn(
        "centre", F.lit(centroids)[F.col("cluster")]
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of the nearest centroid.

    The centroids are passed as one array literal so every iteration reuses the same generated code.
    """

    def build_distance_entry(centroid: Column, index: Column) -> Column:
        squared_distance = sum(
            (F.col(name) - centroid[i]) ** 2 for i, name in enumerate(feature_cols)
        )
        return F.struct(squared_distance.alias("squared"), index.alias("index"))

    return F.array_min(F.transform(F.lit(centroids), build_distance_entry))["index"]

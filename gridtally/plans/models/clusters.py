"""K-means clustering of yearly zone means and daily carbon intensity profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import utc_date, is_on_the_hour
from gridtally.functions.formatting import round_for_report
from gridtally.operators import stats
from gridtally.operators.kmeans import run_kmeans
from gridtally.operators.ranking import with_row_number
from gridtally.operators.readings import current_readings
from gridtally.sources.warehouse import READINGS
from gridtally.storage.table import Table
from gridtally.storage.workspace import materialize, run_folder, stage_to_parquet

# Feature scaling: grams per kWh equivalent to one percentage point of carbon-free energy.
CARBON_SCALE = 10


def cluster_zone_years(
    readings: DataFrame, n_clusters: int = 4, max_passes: int = 50
) -> DataFrame:
    """Cluster zone-years by mean carbon intensity and mean carbon-free energy share.

    Centroids are initialised at evenly spaced carbon intensity ranks, which makes the result
    deterministic and numbers the clusters from lowest to highest intensity.
    """
    yearly_stats = stats.compute_yearly_statistics(readings, "zone_id").selectExpr(
        "zone_id",
        "year",
        *stats.MEAN_COLUMNS,
        f"carbon_mean / {CARBON_SCALE} AS x",
        "cfe_mean AS y",
    )
    points = materialize(
        with_row_number(
            yearly_stats, round_for_report("carbon_mean"), "zone_id", "year"
        )
    )
    n_points = points.count()
    seed_ranks = [(2 * j + 1) * n_points // (2 * n_clusters) for j in range(n_clusters)]
    seeds_by_rank = {
        row.row_no: [row.x, row.y]
        for row in points.filter(F.col("row_no").isin(seed_ranks)).collect()
    }
    initial_centroids = [seeds_by_rank.get(rank, [0.0, 0.0]) for rank in seed_ranks]
    return run_kmeans(points, ["x", "y"], initial_centroids, max_passes).selectExpr(
        "zone_id",
        "year",
        *stats.MEAN_COLUMNS,
        "cluster",
        f"centre[0] * {CARBON_SCALE} AS centre_carbon",
        "centre[1] AS centre_cfe",
    )


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return the 24 hourly carbon intensity z-scores for each zone and complete, non-constant day."""
    profiles = (
        readings.filter(is_on_the_hour("ts"))
        .groupBy("zone_id", utc_date("ts").alias("day"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(ts, ci_direct))).ci_direct AS shape"
            ),
            F.avg("ci_direct").alias("carbon_mean"),
        )
        .filter("size(shape) = 24 AND array_min(shape) < array_max(shape)")
    )
    # Scale each day by its maximum absolute value first to prevent overflow when squaring.
    scaling_steps = {
        "x / by": "greatest(array_max(shape), -array_min(shape))",
        "x - by": "reduce(shape, 0D, (sum, x) -> sum + x) / 24",
        "x / sqrt(by)": "reduce(shape, 0D, (sum, x) -> sum + x * x) / 24",
    }
    for transform_expr, statistic_expr in scaling_steps.items():
        # Using a generator (explode) stops Spark from re-evaluating `by` for every array element.
        profiles = profiles.withColumn(
            "by", F.expr(f"explode(array({statistic_expr}))")
        )
        profiles = profiles.withColumn(
            "shape", F.expr(f"transform(shape, x -> {transform_expr})")
        )
    return profiles.select("zone_id", "day", "carbon_mean", "shape")


def cluster_days(
    readings: DataFrame, centroids_path: str, k: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each daily profile to one of `k` clusters and compute its distance to the centroid.

    Overwrites the table at `centroids_path` with the centroids.
    """
    profiles = stage_to_parquet(compute_daily_profiles(readings)).withColumn(
        "features", array_to_vector(F.col("shape"))
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", F.lit(None).cast("int"))
    else:
        assignments = (
            KMeans(k=k, seed=seed, predictionCol="cluster")
            .fit(profiles)
            .transform(profiles)
        )
    mean_profile = F.array(*(F.avg(F.col("shape")[hour]) for hour in range(24)))
    centroids = Table(readings.sparkSession, centroids_path).replace(
        assignments.groupBy("cluster").agg(
            stats.row_count("n_days"), mean_profile.alias("mean_shape")
        )
    )
    squared_diffs = "zip_with(shape, mean_shape, (x, y) -> (x - y) * (x - y))"
    # Safe to broadcast: at most `k` rows.
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "zone_id",
        "day",
        "carbon_mean",
        "cluster",
        f"sqrt(reduce({squared_diffs}, 0D, (sum, square) -> sum + square)) AS distance",
    )


def zone_year_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone-year to one of four clusters, from low (0) to high (3) carbon intensity.

    Runs k-means on the two yearly means, scaled so that 10 g/kWh is equivalent to one percentage
    point. Each row includes its cluster's centroid.
    """
    return cluster_zone_years(READINGS.read(spark, data_dir))


def daily_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each zone-day to one of eight typical carbon profiles, such as a midday dip.

    Returns one row per non-constant zone-day with all 24 hours. Profiles are standardised, so only
    their shape matters. `distance` is the Euclidean distance to the centroid, which is persisted.
    """
    readings = current_readings(READINGS.read(spark, data_dir))
    return cluster_days(readings, output_dir or run_folder(spark, "daily-shapes"))

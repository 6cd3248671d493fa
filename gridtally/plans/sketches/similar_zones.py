"""Nearest-neighbour search across all zones by daily carbon intensity profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.neighbours import LEAF_SIZE, nearest_neighbours
from gridtally.operators.readings import filter_valid_readings
from gridtally.sources.warehouse import READINGS


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return mean carbon intensity by hour of day for each zone-year that covers all 24 hours."""
    return (
        filter_valid_readings(readings, "zone_id")
        .groupBy(F.year("ts").alias("year"), "zone_id", F.hour("ts").alias("hour"))
        .agg(F.avg("ci_direct").alias("mean"))
        .groupBy("year", "zone_id")
        .agg(F.expr("sort_array(collect_list(struct(hour, mean))).mean AS profile"))
        .filter("size(profile) = 24")
    )


def find_similar_zones(
    readings: DataFrame, k: int = 3, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find up to `k` other zones with similar profiles per year and zone, ranked by distance."""
    points = build_daily_profiles(readings).toDF("scope", "id", "vector")
    return nearest_neighbours(points, k, leaf_size).selectExpr(
        "scope AS year", "id AS zone_id", "position", "neighbour_id", "distance"
    )


def approx_similar_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three similar zones from any country for each zone and year, for benchmarking.

    Zones are compared by mean carbon intensity per hour of day. `distance` is exact, but with over
    a thousand zones in a year the search is approximate and may miss the true nearest neighbours.
    """
    return find_similar_zones(READINGS.read(spark, data_dir))

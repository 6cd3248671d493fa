"""Rankings of the best and worst months, zones and hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_label
from gridtally.functions.formatting import round_for_report
from gridtally.operators import stats
from gridtally.operators.ranking import (
    TOP_K,
    top_and_bottom_months,
    top_and_bottom_k,
    with_row_number,
)
from gridtally.operators.readings import current_readings
from gridtally.operators.skew import join_aggregate
from gridtally.sources.warehouse import READINGS


def rank_zone_months(readings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each zone's top and bottom `k` months for both measures."""
    monthly_stats = stats.compute_monthly_statistics(readings, "zone_id")
    return top_and_bottom_months(monthly_stats, ["zone_id"], k=k).select(
        "zone_id",
        "ranking",
        "position",
        month_label("month").alias("month"),
        *stats.MEAN_COLUMNS
    )


def rank_zones_by_intensity(readings: DataFrame) -> DataFrame:
    """Rank all zones by yearly carbon intensity, lowest first. Ties share a rank.

    A ranking window would sort all zones of a year in one task. Instead, rows are numbered in
    parallel, and the rank is derived from the offset of the first tied row within its year.
    """
    yearly_stats = stats.compute_yearly_statistics(readings, "zone_id").select(
        "year",
        "zone_id",
        "n_rows",
        "carbon_mean",
        round_for_report("carbon_mean").alias("score"),
    )
    numbered_df = with_row_number(yearly_stats, "year", "score", "zone_id")
    tie_offsets = numbered_df.groupBy("year", "score").agg(
        F.min("row_no").alias("tie_start")
    )
    # One row per calendar year, so this is small enough to broadcast.
    year_offsets = numbered_df.groupBy("year").agg(
        F.min("row_no").alias("year_start"), stats.row_count("n_zones")
    )
    ranked_df = (
        join_aggregate(numbered_df, tie_offsets, ["year", "score"])
        .join(F.broadcast(year_offsets), "year")
        .withColumn("place", F.expr("tie_start - year_start + 1"))
    )
    prior_year_window = (
        Window.partitionBy("zone_id").orderBy("year").rangeBetween(-1, -1)
    )
    rank_change = (F.first("place").over(prior_year_window) - F.col("place")).alias(
        "places_gained"
    )
    return ranked_df.select(
        "year", "zone_id", "n_rows", "carbon_mean", "place", "n_zones", rank_change
    )


def top_and_bottom_hours(landed: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top and bottom `k` zone-hours by carbon intensity per country and year."""
    readings = current_readings(landed, "country").withColumn("year", F.year("ts"))
    measures = {"carbon": F.col("ci_direct")}
    return top_and_bottom_k(
        readings, ["country", "year"], measures, ["ts", "zone_id"], k
    ).select(
        "country",
        "year",
        "ranking",
        "position",
        "zone_id",
        "ts",
        "ci_direct",
        "cfe_pct",
    )


def monthly_rankings_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone's best and worst months, as in the monthly report's four top-five lists.

    Returns one row per zone, ranking and position. Means are compared at six decimal places, and
    ties go to the earlier month.
    """
    return rank_zone_months(READINGS.read(spark, data_dir))


def zone_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by yearly mean carbon intensity, with the year-over-year change in rank.

    `place` 1 is the cleanest, and zones equal at six decimal places share a rank. `places_gained`
    is positive if the zone moved up, and null if it was not ranked in the previous year.
    """
    return rank_zones_by_intensity(READINGS.read(spark, data_dir))


def extreme_hours_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone and timestamp of each country's yearly extremes, which the reports omit.

    Returns the five highest (`carbon_desc`) and five lowest (`carbon_asc`) current readings per
    country and year. Ties go to the earlier timestamp, then to the smaller zone ID.
    """
    return top_and_bottom_hours(READINGS.read(spark, data_dir))

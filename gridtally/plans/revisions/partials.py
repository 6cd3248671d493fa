"""Monthly partial aggregates that let coarser reports avoid scanning the hourly readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_label, month_index
from gridtally.operators import stats
from gridtally.operators.readings import filter_valid_readings
from gridtally.sources.warehouse import READINGS
from gridtally.storage.table import Table
from gridtally.storage.workspace import run_folder


def store_monthly_partials(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with partials per country, zone and month, and return it."""
    valid_rows = filter_valid_readings(readings, "zone_id").withColumn(
        "month", month_index("ts")
    )
    partials = stats.compute_country_partials(valid_rows, "zone_id", "month")
    return Table(readings.sparkSession, path).replace(
        partials.withColumn("month", month_label("month"))
    )


def roll_up_country_years(monthly_partials: DataFrame) -> DataFrame:
    """Roll up partials to annual country statistics, matching a direct hourly aggregation."""
    year = F.substring_index("month", "_", 1).cast("int").alias("year")
    totals = monthly_partials.groupBy("country_code", year).agg(
        F.count_distinct("month").cast("int").alias("n_months"),
        F.count_distinct("zone_id").alias("n_zones"),
        *stats.merge_aggregates(stats.PARTIAL_MERGE_FUNCTIONS),
    )
    return stats.finalize_partials(totals)


def monthly_partials_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return monthly partial aggregates that can be rolled up to any coarser grain.

    Returns one row per country code, zone and month, with the row count and the sum, minimum and
    maximum of both measures. Rows from all files are included.
    """
    path = output_dir or run_folder(spark, "monthly-partials")
    return store_monthly_partials(READINGS.read(spark, data_dir), path)


def annual_from_partials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute annual country statistics using only the stored monthly partial aggregates.

    Returns one row per country code and year, with month, zone and row counts. Months are weighted
    by row count, so the means match a direct aggregation of the hourly readings.
    """
    return roll_up_country_years(monthly_partials_store(spark, data_dir, output_dir))

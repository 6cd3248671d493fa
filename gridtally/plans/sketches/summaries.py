"""Mergeable sketches per country, built at the finest time grain and merged for coarser ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    epoch_hours,
    month_index,
    period_label,
    year_of_month,
)
from gridtally.functions.validity import has_fields
from gridtally.operators import stats
from gridtally.operators.readings import filter_valid_readings
from gridtally.sources.warehouse import FEED, READINGS

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a normalised rank error below 0.15%, with 99% confidence.
KLL_SIZE = 2048
# 2**15 HyperLogLog registers give a standard error of 0.6%.
HLL_BITS = 15


def estimate_carbon_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate carbon intensity quantiles per country: by month, by year and overall."""
    monthly_sketches = (
        filter_valid_readings(readings, "country")
        .groupBy("country", month_index("ts").alias("month"))
        .agg(
            stats.row_count(),
            F.kll_sketch_agg_double("ci_direct", KLL_SIZE).alias("sketch"),
        )
        .withColumn("year", year_of_month("month"))
    )
    keys = ["country", "year", "month"]
    merged_sketch = F.kll_merge_agg_double("sketch", KLL_SIZE)
    rollup = monthly_sketches.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.kll_sketch_get_quantile_double(
            merged_sketch, F.lit(list(QUANTILES.values()))
        ).alias("values"),
    )
    return rollup.select(
        "country",
        period_label("year", "month").alias("period"),
        "n_rows",
        *(F.col("values")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_distinct_zone_hours(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct zone-hours per country, by year and overall."""
    zone_hour_hash = F.xxhash64("zone_id", epoch_hours("ts"))
    annual_sketches = (
        readings.filter(has_fields("ts", "country", "zone_id"))
        .groupBy("country", F.year("ts").alias("year"))
        .agg(
            stats.row_count(),
            F.hll_sketch_agg(zone_hour_hash, HLL_BITS).alias("sketch"),
        )
    )
    rollup = annual_sketches.groupingSets(
        [["country"], ["country", "year"]], "country", "year"
    ).agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
    # An unmerged sketch's estimate depends on input order. A self-union keeps only its registers,
    # which makes the estimate independent of duplicates and partitioning.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return rollup.select(
        "country",
        period_label("year").alias("period"),
        "n_rows",
        estimate.alias("approx_zone_hours"),
    )


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate carbon intensity quantiles per country, by month, by year and overall.

    Returns one row per country and period. `n_rows` is exact, and each quantile's rank error is
    well below 0.5% of it.
    """
    return estimate_carbon_quantiles(READINGS.read(spark, data_dir))


def approx_distinct_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct zone-hours across the files and the feed, to monitor duplication.

    Returns one row per country and period (a year, or `all`), with the exact row count and a
    distinct count estimate whose standard error is below 1%.
    """
    file_rows, feed_rows = (
        table.read(spark, data_dir).select("country", "zone_id", "ts")
        for table in (READINGS, FEED)
    )
    return estimate_distinct_zone_hours(file_rows.union(feed_rows))

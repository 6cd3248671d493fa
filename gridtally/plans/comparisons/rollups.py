"""Report statistics aggregated at other grains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_index, period_label, year_of_month
from gridtally.operators import stats
from gridtally.operators.readings import filter_valid_readings, join_country_lookup
from gridtally.sources.warehouse import COUNTRIES, READINGS

_SATURDAY = 5


def compute_rollup(readings: DataFrame) -> DataFrame:
    """Compute global, country and zone statistics for all time, per year and per month.

    The nine grouping sets expand monthly partials rather than hourly rows.
    """
    valid_df = filter_valid_readings(readings, "country", "zone_id")
    partials = stats.compute_partials(
        valid_df, "country", "zone_id", month_index("ts").alias("month")
    )
    areas = ([], ["country"], ["country", "zone_id"])
    periods = ([], ["year"], ["year", "month"])
    grouping_sets = [area + period for area in areas for period in periods]
    totals = (
        partials.withColumn("year", year_of_month("month"))
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(*stats.merge_aggregates(stats.PARTIAL_MERGE_FUNCTIONS))
    )
    area_level = F.when(F.isnotnull("zone_id"), "zone").when(
        F.isnotnull("country"), "country"
    )
    return stats.finalize_partials(totals).select(
        area_level.otherwise("all").alias("area_level"),
        F.expr("coalesce(country, '') AS country"),
        F.expr("coalesce(zone_id, '') AS zone_id"),
        period_label("year", "month").alias("period"),
        "n_rows",
        *stats.STATISTIC_COLUMNS,
    )


def compute_hourly_profile(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute statistics per country and local hour, separately for weekdays and weekends."""
    local_time_df = join_country_lookup(
        filter_valid_readings(readings, "country"), countries
    ).withColumn("local_ts", F.expr("ts + INTERVAL 1 MINUTE * utc_offset_minutes"))
    return stats.compute_statistics(
        local_time_df,
        "country_code",
        (F.weekday("local_ts") >= _SATURDAY).alias("is_weekend"),
        F.hour("local_ts").alias("local_hour"),
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single table of the six statistics for dashboard drill-down.

    Combines three area levels (all, country, zone) with three time grains (`all`, year, month).
    `country` and `zone_id` are empty strings at levels where they do not apply.
    """
    return compute_rollup(READINGS.read(spark, data_dir))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily profile in local time, to align with demand and daylight.

    Returns one row per country code, weekend flag and local hour. Local time uses the fixed UTC
    offset from the country lookup table; countries missing from that table are excluded.
    """
    return compute_hourly_profile(
        READINGS.read(spark, data_dir), COUNTRIES.read(spark, data_dir)
    )

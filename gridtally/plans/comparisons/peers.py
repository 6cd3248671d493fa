"""Compare zones with their peers, and countries with a base country, over the same hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_label, month_index
from gridtally.functions.paths import country_code
from gridtally.operators import stats
from gridtally.operators.readings import (
    DELIVERY_ORDER,
    max_row_per_key_partitioned,
    filter_valid_readings,
)
from gridtally.operators.skew import join_aggregate
from gridtally.plans.reports.monthly import DEFAULT_COUNTRY
from gridtally.sources.warehouse import READINGS

# For values within this factor of each other, subtracting one from the sum loses at most 5 digits.
_MAGNITUDE_STEP = 100_000

# The remaining sort columns only break ties between deliveries with the same carbon intensity.
_CARBON_ORDER = DELIVERY_ORDER[: DELIVERY_ORDER.index("ci_direct") + 1]

_HOUR_KEYS = ["country", "ts"]
_READING_COLUMNS = [*_HOUR_KEYS, "zone_id", "ci_direct", "magnitude"]
_TOTAL_COLUMNS = ["n_zones", "top_magnitude", "top_total", "rest"]


def compare_to_peers(landed: DataFrame) -> DataFrame:
    """Compare each zone with its country's other zones at matching timestamps, per year.

    Avoids a self-join by aggregating once per country and hour. A zone's peer total is that sum
    minus its own value, and it is strictly cleanest if no other zone shares the minimum.
    Values of the hour's highest magnitude are summed separately to avoid catastrophic
    cancellation when an outlier is subtracted from the total.
    """
    # Columns with repeated values compress best in the shuffle when they are adjacent.
    valid_df = filter_valid_readings(landed, "country", "zone_id").select(
        "country", "zone_id", *_CARBON_ORDER, "ts"
    )
    latest_df = max_row_per_key_partitioned(
        valid_df, [*_HOUR_KEYS, "zone_id"], _CARBON_ORDER, together=_HOUR_KEYS
    )
    readings = latest_df.withColumn(
        "magnitude", F.expr(f"floor(log({_MAGNITUDE_STEP}, 1 + abs(ci_direct)))")
    )
    peer_sum_expr = """
        IF(magnitude = top_magnitude, top_total - ci_direct + rest, rest - ci_direct + top_total)
    """
    return (
        _add_peer_totals_by_window(readings.filter("NOT is_crowded"))
        .unionByName(_add_peer_totals_by_join(readings.filter("is_crowded")))
        .groupBy("country", "zone_id", F.year("ts").alias("year"))
        .agg(
            stats.row_count("n_readings"),
            F.expr("avg(ci_direct) AS carbon_mean"),
            F.expr(f"avg({peer_sum_expr} / (n_zones - 1)) AS peer_carbon_mean"),
            F.expr("count_if(is_cleanest) AS n_cleanest"),
            F.expr("count_if(is_dirtiest) AS n_dirtiest"),
        )
    )


def _add_peer_totals_by_window(readings: DataFrame) -> DataFrame:
    """Keep readings with peers and add country-hour totals. Each group must fit in one task."""
    # Sum large values first, so outliers that cancel out do not cost small values their precision.
    magnitude_window = Window.partitionBy(*_HOUR_KEYS).orderBy(F.desc("magnitude"))
    hour_window = magnitude_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary_exprs = {
        "n_zones": "count(*)",
        "top_magnitude": "max(magnitude)",
        "lowest": "min(ci_direct)",
        "highest": "max(ci_direct)",
    }
    total_exprs = {
        "top_total": "sum(IF(magnitude = top_magnitude, ci_direct, 0))",
        "rest": "sum(IF(magnitude < top_magnitude, ci_direct, 0))",
        "n_lowest": "count_if(ci_direct = lowest)",
        "n_highest": "count_if(ci_direct = highest)",
    }
    return (
        readings.withColumns(
            {
                name: F.expr(expr).over(hour_window)
                for name, expr in summary_exprs.items()
            }
        )
        .filter("n_zones > 1")
        .withColumns(
            {name: F.expr(expr).over(hour_window) for name, expr in total_exprs.items()}
        )
        .selectExpr(
            *_READING_COLUMNS,
            *_TOTAL_COLUMNS,
            "ci_direct = lowest AND n_lowest = 1 AS is_cleanest",
            "ci_direct = highest AND n_highest = 1 AS is_dirtiest",
        )
    )


def _add_peer_totals_by_join(readings: DataFrame) -> DataFrame:
    """Like `_add_peer_totals_by_window`, for any group size, at the cost of several shuffles."""
    # The first and last zone ID among those tied for the minimum, and likewise for the maximum.
    extrema = {
        "first_lowest": ("min", "ci_direct"),
        "last_lowest": ("max", "-ci_direct"),
        "first_highest": ("min", "-ci_direct"),
        "last_highest": ("max", "ci_direct"),
    }
    hourly_totals = (
        readings.groupBy(*_HOUR_KEYS, "magnitude")
        .agg(
            stats.row_count("n_zones"),
            F.sum("ci_direct").alias("total"),
            *(
                F.expr(f"{func}(struct({sort_key}, zone_id)) AS {name}")
                for name, (func, sort_key) in extrema.items()
            ),
        )
        .groupBy(*_HOUR_KEYS)
        .agg(
            F.expr("sum(n_zones) AS n_zones"),
            F.expr("sort_array(collect_list(struct(magnitude, total)), false) AS sums"),
            *(
                F.expr(f"{func}({name}).zone_id AS {name}")
                for name, (func, _) in extrema.items()
            ),
        )
        .filter("n_zones > 1")
        .selectExpr(
            *_HOUR_KEYS,
            "n_zones",
            "sums[0].magnitude AS top_magnitude",
            "sums[0].total AS top_total",
            "reduce(slice(sums.total, 2, size(sums)), 0D, (sum, total) -> sum + total) AS rest",
            "IF(first_lowest = last_lowest, first_lowest, NULL) AS cleanest",
            "IF(first_highest = last_highest, first_highest, NULL) AS dirtiest",
        )
    )
    return join_aggregate(readings, hourly_totals, _HOUR_KEYS).selectExpr(
        *_READING_COLUMNS,
        *_TOTAL_COLUMNS,
        "zone_id = cleanest AS is_cleanest",
        "zone_id = dirtiest AS is_dirtiest",
    )


def compare_to_base_country(
    readings: DataFrame, base_country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Compute monthly means for each country and the base country over their shared timestamps.

    The first aggregation leaves one row per timestamp and country, so window partitions stay small.
    """
    timestamp_means = (
        filter_valid_readings(readings)
        .groupBy(country_code(), "ts")
        .agg(*stats.aggregates("mean"))
    )
    is_base = F.col("country_code") == base_country
    base_means = {
        f"base_{mean_col}": F.max(F.when(is_base, F.col(mean_col))).over(
            Window.partitionBy("ts")
        )
        for mean_col in stats.MEAN_COLUMNS
    }
    return (
        timestamp_means.withColumns(base_means)
        .filter(~is_base & F.isnotnull("base_carbon_mean"))
        .groupBy("country_code", month_index("ts").alias("month"))
        .agg(
            stats.row_count("n_times"),
            *(
                F.avg(mean_col).alias(mean_col)
                for mean_col in (*stats.MEAN_COLUMNS, *base_means)
            ),
        )
        .withColumn("month", month_label("month"))
    )


def zone_vs_country_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone, hour by hour, with the other zones in its country.

    Uses only current readings whose timestamp another zone shares. Returns one row per country,
    zone and year: its mean, its peers' mean, and how often it was strictly cleanest or dirtiest.
    """
    return compare_to_peers(READINGS.read(spark, data_dir))


def country_hourly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country with the base country, IT, month by month.

    Uses only shared timestamps, weighted equally regardless of how many zones report them. Returns
    one row per non-base country code and month, with its means and those of the base country.
    """
    return compare_to_base_country(READINGS.read(spark, data_dir))

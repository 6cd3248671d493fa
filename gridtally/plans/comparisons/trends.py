"""Year-over-year trends and seasonality, computed from monthly means.

Windows run over one row per month, so their size is bounded by the date range, not data volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_label, year_of_month
from gridtally.operators import stats
from gridtally.sources.warehouse import READINGS

MIN_DIVISOR = 1e-6


def compare_year_over_year(readings: DataFrame) -> DataFrame:
    """Return monthly means per zone with prior-year values and the year-to-date carbon mean."""
    zone_window = Window.partitionBy("zone_id").orderBy("month")
    last_year_window = zone_window.rangeBetween(-12, -12)
    ytd_window = Window.partitionBy("zone_id", year_of_month("month")).orderBy("month")
    carbon_last_year = F.first("carbon_mean").over(last_year_window)
    ratio = F.when(
        carbon_last_year >= MIN_DIVISOR, F.col("carbon_mean") / carbon_last_year
    )
    carbon_ytd_sum = F.sum(F.col("carbon_mean") * F.col("n_rows")).over(ytd_window)
    return stats.compute_monthly_statistics(readings, "zone_id").select(
        "zone_id",
        month_label("month").alias("month"),
        *stats.MEAN_COLUMNS,
        carbon_last_year.alias("carbon_last_year"),
        F.first("cfe_mean").over(last_year_window).alias("cfe_last_year"),
        ratio.alias("carbon_ratio"),
        (carbon_ytd_sum / F.sum("n_rows").over(ytd_window)).alias(
            "carbon_year_to_date"
        ),
    )


def compute_seasonal_slopes(readings: DataFrame) -> DataFrame:
    """Estimate each zone's annual trend as the median slope over pairs of the same calendar month.

    This is the seasonal form of the Theil-Sen estimator (Hirsch, Slack and Smith, 1982).
    """
    calendar_month_window = Window.partitionBy("zone_id", F.pmod("month", 12)).orderBy(
        "month"
    )
    prior_year_means = F.collect_list(F.struct("month", *stats.MEAN_COLUMNS)).over(
        calendar_month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = (
        stats.compute_monthly_statistics(readings, "zone_id")
        .repartition("zone_id")
        .withColumn("earlier", prior_year_means)
        .select("*", F.posexplode_outer("earlier").alias("index", "old"))
    )
    years_apart = (F.col("month") - F.col("old.month")) / 12
    deltas = {
        name: F.col(f"{name}_mean") - F.col(f"old.{name}_mean")
        for name in stats.MEASURES
    }
    return pairs.groupBy("zone_id").agg(
        F.expr("count_if(coalesce(index, 0) = 0) AS n_months"),
        F.expr("count(old) AS n_pairs"),
        *(
            F.median(deltas[name] / years_apart).alias(f"{name}_per_year")
            for name in deltas
        ),
    )


def decompose_seasonality(readings: DataFrame) -> DataFrame:
    """Decompose each country's monthly carbon intensity using a centred 12-month moving average."""
    country_window = Window.partitionBy("country").orderBy("month")
    outer_window = country_window.rangeBetween(-6, 6)
    inner_window = country_window.rangeBetween(-5, 5)
    # Adding both sums counts the inner eleven months twice and the outer two once.
    weighted_sum = F.sum("carbon_mean").over(outer_window) + F.sum("carbon_mean").over(
        inner_window
    )
    calendar_month_window = Window.partitionBy("country", F.pmod("month", 12))
    return (
        stats.compute_monthly_statistics(readings, "country")
        .select("country", "month", "carbon_mean")
        .withColumn(
            "trend", F.when(F.count("*").over(outer_window) == 13, weighted_sum / 24)
        )
        .withColumn(
            "seasonal",
            F.avg(F.col("carbon_mean") - F.col("trend")).over(calendar_month_window),
        )
        .withColumn("adjusted", F.col("carbon_mean") - F.col("seasonal"))
        .withColumn("month", month_label("month"))
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's monthly means year over year to control for seasonality.

    Returns one row per zone and month, including the year-to-date carbon mean. The ratio is null
    if the prior-year value is missing or near zero.
    """
    return compare_year_over_year(READINGS.read(spark, data_dir))


def zone_carbon_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's decarbonisation rate, robust to seasonality and outliers.

    Returns one row per zone with the median annual change in both monthly means, over all pairs of
    the same calendar month in different years. The slopes are null for zones with no such pair.
    """
    return compute_seasonal_slopes(READINGS.read(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each country's monthly carbon intensity so that months are comparable.

    `trend` requires six months of data on either side. `seasonal` is the mean deviation from the
    trend for that calendar month, and `adjusted` is the monthly mean minus `seasonal`.
    """
    return decompose_seasonality(READINGS.read(spark, data_dir))

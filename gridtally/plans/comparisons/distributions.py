"""Distributions of hourly values and the correlation between the two measures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.validity import finite_or_null
from gridtally.operators import stats
from gridtally.operators.percentiles import exact_percentiles
from gridtally.operators.readings import current_readings, filter_valid_readings
from gridtally.sources.warehouse import READINGS

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def compute_yearly_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles per country, year and measure."""
    unpivoted_df = (
        filter_valid_readings(readings, "country")
        .selectExpr(
            "country", "year(ts) AS year", "ci_direct AS carbon", "cfe_pct AS cfe"
        )
        .unpivot(["country", "year"], list(stats.MEASURES), "measure", "value")
    )
    return exact_percentiles(
        unpivoted_df, ["country", "year", "measure"], "value", PERCENTILES
    )


def compute_duration_curve(series: DataFrame, band_width: int = 25) -> DataFrame:
    """Count the readings in each carbon intensity band and at or above it, per zone and year."""
    # An outlier whose band overflows 64 bits gets a null band instead of failing the job.
    year = F.year("ts").alias("year")
    band = F.floor(F.col("ci_direct") / band_width).alias("band")
    band_counts = series.groupBy("zone_id", year, band).agg(
        stats.row_count("n_readings")
    )
    zone_year_window = Window.partitionBy("zone_id", "year")
    n_at_or_above = F.sum("n_readings").over(zone_year_window.orderBy(F.desc("band")))
    return band_counts.select(
        "zone_id",
        "year",
        F.try_multiply("band", F.lit(band_width)).alias("band_from"),
        "n_readings",
        n_at_or_above.alias("n_at_or_above"),
        (n_at_or_above / F.sum("n_readings").over(zone_year_window)).alias(
            "share_at_or_above"
        ),
    )


def regress_carbon_on_cfe(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of carbon intensity on carbon-free share per zone and year.

    Constant inputs are detected by comparing min and max, as their computed variance may not be 0.
    """
    moments = (
        filter_valid_readings(readings, "zone_id")
        .groupBy("zone_id", F.year("ts").alias("year"))
        .agg(
            stats.row_count(),
            *stats.aggregates("mean", "min", "max", "stddev_pop"),
            F.covar_pop("ci_direct", "cfe_pct").alias("covariance"),
        )
    )
    carbon_varies = F.expr("carbon_min < carbon_max")
    cfe_varies = F.expr("cfe_min < cfe_max")
    fitted_slope = F.expr("try_divide(covariance, cfe_stddev_pop * cfe_stddev_pop)")
    slope = F.when(cfe_varies, F.when(carbon_varies, fitted_slope).otherwise(0))
    carbon_mean = F.when(carbon_varies, F.col("carbon_mean")).otherwise(
        F.col("carbon_min")
    )
    correlation = F.expr("try_divide(covariance, carbon_stddev_pop * cfe_stddev_pop)")
    return moments.select(
        "zone_id",
        "year",
        "n_rows",
        finite_or_null(slope).alias("slope"),
        finite_or_null(carbon_mean - slope * F.col("cfe_mean")).alias("intercept"),
        F.when(carbon_varies & cfe_varies, finite_or_null(correlation)).alias(
            "correlation"
        ),
    )


def country_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact yearly percentiles per country, which unlike min and max are robust to spikes.

    Returns one row per country, year and measure (`carbon` or `cfe`), with percentiles from the
    5th to the 95th, linearly interpolated between neighbouring values.
    """
    return compute_yearly_percentiles(READINGS.read(spark, data_dir))


def intensity_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each year a zone spends at or above each carbon intensity level.

    Returns one row per zone, year and 25 g band that contains current readings, with the count and
    share of readings in that band or higher.
    """
    return compute_duration_curve(current_readings(READINGS.read(spark, data_dir)))


def carbon_cfe_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the relationship between carbon-free share and carbon intensity per zone and year.

    Returns the least-squares slope and intercept, and the Pearson correlation. Results that are
    undefined for constant input are null, never NaN.
    """
    return regress_carbon_on_cfe(READINGS.read(spark, data_dir))

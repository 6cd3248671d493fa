"""Carbon intensity forecasts, returned with the actual values and a naive baseline."""

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    MICROS_PER_DAY,
    utc_date,
    epoch_micros,
    month_label,
    timestamp_literal,
)
from gridtally.functions.validity import clamp
from gridtally.operators import stats
from gridtally.operators.readings import current_readings
from gridtally.operators.skew import spread
from gridtally.plans.models import HOLDOUT_START, scale
from gridtally.sources.warehouse import READINGS
from gridtally.storage.workspace import stage_to_parquet

# Window lengths, in days, of the rolling means used by the day-ahead forecast.
LOOKBACK_DAYS = (1, 3, 14)
# Strength of the prior towards repeating yesterday, as a sum of squared relative residuals.
PERSISTENCE_PRIOR = 1e-6

# Variances in the monthly model, relative to the monthly noise variance.
LEVEL_VARIANCE = 100.0
LEVEL_STEP_VARIANCE = 0.2
SEASON_VARIANCES = (4.0, 0.03)
# Prior noise for a zone with little history, as a fraction of its mean.
PRIOR_NOISE = 0.1
# Z-score of a two-sided 90% prediction interval.
INTERVAL_Z_SCORE = 1.645

_FORECAST_COLUMNS = ["forecast", "low", "high"]


def forecast_next_day(
    series: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast each reading from `holdout_start` on that has a reading exactly 24 hours earlier.

    The forecast starts from the zone's historical mean at that time of day. A regression pooled
    across all zones estimates how much of the recent residuals from that mean persists.
    """
    features = stage_to_parquet(_compute_recent_residuals(series))
    is_holdout = F.col("ts") >= timestamp_literal(holdout_start)
    weights = _fit_persistence_weights(features.where(~is_holdout))
    scaled_forecast = sum(
        (F.col("departures")[i] * w for i, w in enumerate(weights)), F.col("usual")
    )
    forecast = scale.clamp_to_finite(scaled_forecast * F.col("unit")).alias("forecast")
    return features.where(is_holdout).select(
        "zone_id", "ts", "actual", "baseline", forecast
    )


def _compute_recent_residuals(series: DataFrame) -> DataFrame:
    """Compute each reading's historical mean and the mean residual over each lookback window.

    Window sizes are bounded because a zone has at most one reading per day at a given time of day.

    All values except `actual` and `baseline` are divided by `unit` to keep squares from
    overflowing. It is a power of two, so the scaling is exact and does not leak future readings.
    """
    day_window = Window.partitionBy("zone_id", "time_of_day").orderBy("day")
    running_window, past_window = (
        day_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unit = F.pow(
        2, F.floor(F.log2(1 + F.max(F.abs("ci_direct")).over(full_window)) * 0.6)
    )
    carbon = F.col("size") * clamp(
        F.expr("ci_direct / unit / size"), scale.MAX_MULTIPLE
    )
    past_mean = F.avg("carbon").over(past_window)
    max_deviation = F.when(
        F.count("*").over(past_window) >= 7,
        3 * F.stddev_pop("carbon").over(past_window),
    )
    # Spikes do not predict the next day, so clip them before computing the rolling means.
    clipped = F.greatest(
        F.least("carbon", past_mean + max_deviation), past_mean - max_deviation
    )
    residuals = [
        F.avg("tamed").over(day_window.rangeBetween(-n, -1)) - F.col("usual")
        for n in LOOKBACK_DAYS
    ]
    return (
        series.withColumns(
            {
                "day": F.unix_date(utc_date("ts")),
                "time_of_day": F.pmod(epoch_micros("ts"), MICROS_PER_DAY),
            }
        )
        .withColumns(
            {"unit": unit, "size": scale.typical_scale("ci_direct", running_window)}
        )
        .withColumn("size", F.col("size") / F.col("unit"))
        .withColumn("carbon", carbon)
        .withColumns({"usual": past_mean, "tamed": clipped})
        .select(
            "zone_id",
            "ts",
            F.col("ci_direct").alias("actual"),
            F.first("ci_direct")
            .over(day_window.rangeBetween(-1, -1))
            .alias("baseline"),
            "unit",
            "size",
            "usual",
            F.array(*residuals).alias("departures"),
        )
        .where("baseline IS NOT NULL")
    )


def _fit_persistence_weights(training: DataFrame) -> list[float]:
    """Fit least-squares weights for the residuals, without an intercept.

    The prior puts all weight on the previous day. Each row is normalised by its zone's scale, or
    by its own magnitude if larger, so that no single zone or spike dominates the fit.
    """
    n = len(LOOKBACK_DAYS)
    terms = [
        *(F.col("departures")[i] for i in range(n)),
        F.expr("actual / unit - usual"),
    ]
    with_scale = training.withColumn("size", F.greatest("size", *map(F.abs, terms)))
    normalised = with_scale.select(
        [(term / F.col("size")).alias(f"x{i}") for i, term in enumerate(terms)]
    )
    sums = [
        F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(n) for j in range(n + 1)
    ]
    products = np.nan_to_num(
        np.array(normalised.agg(*sums).first(), dtype=float)
    ).reshape(n, n + 1)
    prior = PERSISTENCE_PRIOR * np.eye(n)
    return np.linalg.solve(products[:, :n] + prior, products[:, n] + prior[0]).tolist()


def forecast_year(readings: DataFrame, year: int = HOLDOUT_START.year) -> DataFrame:
    """Forecast each zone's monthly means for `year`, with a 90% prediction interval.

    The model is a random-walk level plus yearly seasonality, fitted to the zone's earlier monthly
    means. Only months with an actual and a baseline (the same month a year earlier) are returned.
    """
    start_month = 12 * year

    @F.pandas_udf("forecast array<double>, low array<double>, high array<double>")
    def predict_months(months: pd.Series, means: pd.Series) -> pd.DataFrame:
        target_months = start_month + np.arange(12)
        predictions = [
            _predict_gaussian_process(*history, target_months)
            for history in zip(months, means, strict=True)
        ]
        return pd.DataFrame(predictions, columns=_FORECAST_COLUMNS)

    observation = F.struct("month", F.col("carbon_mean").alias("mean"))
    forecasts = (
        stats.compute_monthly_statistics(readings, "zone_id")
        .transform(spread, "zone_id")
        .groupBy("zone_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("month") < start_month, observation))
            ).alias("history"),
            F.map_from_entries(F.collect_list(F.struct("month", "carbon_mean"))).alias(
                "means"
            ),
        )
        .where(F.size("history") > 0)
        .withColumn("fit", predict_months("history.month", "history.mean"))
        .withColumn(
            "month", F.explode(F.sequence(F.lit(start_month), F.lit(start_month + 11)))
        )
    )
    month = F.col("month")
    return forecasts.select(
        "zone_id",
        month_label(month).alias("month"),
        F.col("means")[month].alias("actual"),
        F.col("means")[month - 12].alias("baseline"),
        *(
            F.col("fit")[name][month - start_month].alias(name)
            for name in _FORECAST_COLUMNS
        ),
    ).where("actual IS NOT NULL AND baseline IS NOT NULL")


def _predict_gaussian_process(
    months: np.ndarray, means: np.ndarray, target_months: np.ndarray
) -> list[np.ndarray]:
    """Fit a Gaussian process to `means` and return its forecast and bounds at `target_months`."""
    means, scale_factor = scale.scale_values(means)
    times = np.concatenate([months, target_months]) - months[0]
    lags = np.subtract.outer(times, times)
    covariance = np.eye(len(times)) + LEVEL_VARIANCE
    covariance += LEVEL_STEP_VARIANCE * np.minimum.outer(times, times)
    for harmonic, variance in enumerate(SEASON_VARIANCES, start=1):
        covariance += variance * np.cos(2 * np.pi * harmonic * lags / 12)

    n, mean = len(means), means.mean()
    centred = means - mean
    cross_cov = covariance[n:, :n]
    precision = np.linalg.inv(covariance[:n, :n])
    noise = (centred @ precision @ centred + (PRIOR_NOISE * mean) ** 2) / n
    variance = np.diag(covariance[n:, n:] - cross_cov @ precision @ cross_cov.T)
    forecast = mean + cross_cov @ precision @ centred
    margin = INTERVAL_Z_SCORE * np.sqrt(noise * variance)
    return [
        scale.unscale_values(forecast + sign * margin, scale_factor)
        for sign in (0, -1, 1)
    ]


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly carbon intensity a day ahead for load planning, backtested from 2024 on.

    Returns one row per current reading from 2024 on that has a reading 24 hours earlier (its
    `baseline`). The model is trained on pre-2024 data, and each forecast uses only readings from
    at least 24 hours before its target time.
    """
    return forecast_next_day(current_readings(READINGS.read(spark, data_dir)))


def monthly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's monthly means for 2024 using data up to the end of 2023.

    Returns one row per zone and month: the forecast with a 90% prediction interval, the actual
    value, and the same month of 2023 as the baseline.
    """
    return forecast_year(READINGS.read(spark, data_dir))

"""Impute a zone's missing hours so that its monthly and yearly means cover every hour.

Each missing hour in a long gap is modelled as the sum of four components:

* the zone's trend and its daily and yearly seasonality;
* the residuals of the other zones in its grid area from their own seasonality and level at that
  hour, weighted by how closely this zone tracks them;
* the zone's local level in the weeks before and after the gap;
* the zone's previous and next observed residuals, which decay over about a day.

Spark aggregates related zones per hour, which avoids a pairwise join of zones. Each zone and decade
is then fitted in one task, which also receives the nearest year of readings on each side, however
distant. A task therefore handles at most twelve years of hourly data, regardless of history length.
Readings are first averaged per clock hour.
"""

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    MICROS_PER_HOUR,
    floor_div,
    from_epoch_micros,
    epoch_hours,
    month_index,
    month_start,
    period_label,
    year_of_month,
)
from gridtally.operators.readings import current_readings, join_country_lookup
from gridtally.operators.skew import broadcast_if_small, prepare_lookup, spread
from gridtally.operators.stats import MEASURES
from gridtally.plans.models import scale
from gridtally.sources.warehouse import COUNTRIES, READINGS
from gridtally.storage.table import Table
from gridtally.storage.workspace import materialize, run_folder, stage_to_parquet

METHODS = ["reported", "interpolated", "from_related", "from_season"]

# Interpolate linearly between readings at most this many hours apart.
MAX_INTERPOLATED_STEP = 7
# Exponential decay time constants (1/e) for a reading's effect on the level and on a single hour.
LEVEL_DAYS = 30
DECAY_HOURS = 30
# Pseudo-counts, in readings or zones, that shrink estimates towards zero.
RIDGE_PENALTY = 50
LEVEL_PRIOR = 12
AREA_PRIOR = 3
# Cap each zone's z-score so that its spikes do not propagate across the grid area.
MAX_Z_SCORE = 3.0

_FIT_KEYS = ["zone_id", "decade"]
_MONTHS_PER_DECADE = 120
_HOURS_PER_YEAR = 8766
_UPPER_LIMITS = {"ci_direct": np.inf, "cfe_pct": 100.0}


def reconstruct_series(raw_readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Return every hour from each zone's first month to its last, labelled with its `method`."""
    readings = stage_to_parquet(_standardise_readings(raw_readings, countries))
    area_groups = readings.dropna(subset="grid_area").groupBy("grid_area", "hour")
    totals = (F.sum(f"{name}_score").alias(f"{name}_total") for name in _UPPER_LIMITS)
    area_hours = prepare_lookup(area_groups.agg(F.count("*").alias("n_zones"), *totals))
    decades = materialize(_summarize_decades(readings))
    calendar = _build_hourly_calendar(decades).join(
        area_hours, ["grid_area", "hour"], "left"
    )
    # Re-alias the columns to avoid ambiguous references, as they share lineage with `readings`.
    calendar = calendar.toDF(*calendar.columns)

    inputs = calendar, _add_decade_overlap(readings, decades)
    calendar_groups, reading_groups = (
        df.drop("grid_area", "month").groupBy(*_FIT_KEYS) for df in inputs
    )
    schema = "zone_id string, hour long, ci_direct double, cfe_pct double, method int"
    return (
        calendar_groups.cogroup(reading_groups)
        .applyInPandas(_fill_calendar, schema)
        .select(
            "zone_id",
            from_epoch_micros(F.col("hour") * MICROS_PER_HOUR).alias("ts"),
            *_UPPER_LIMITS,
            F.lit(METHODS)[F.col("method")].alias("method"),
        )
    )


def compute_period_means(series: DataFrame) -> DataFrame:
    """Compute monthly and yearly zone means of a complete series, with hour counts per method."""

    def sum_for_method(column: str, method: str) -> Column:
        return F.sum(F.when(F.col("method") == method, F.col(column)).otherwise(0))

    monthly_totals = series.groupBy(
        "zone_id", month_index("ts").alias("month"), "method"
    ).agg(
        F.count("*").alias("n"),
        *(F.sum(column).alias(name) for name, column in MEASURES.items()),
    )
    aggregates = {"n_hours": F.sum("n")}
    aggregates |= {f"n_{method}": sum_for_method("n", method) for method in METHODS}
    aggregates |= {f"{name}_mean": F.sum(name) / F.sum("n") for name in MEASURES}
    aggregates |= {
        f"reported_{name}_mean": F.try_divide(
            sum_for_method(name, "reported"), sum_for_method("n", "reported")
        )
        for name in MEASURES
    }
    keys = ["zone_id", "year", "month"]
    return (
        monthly_totals.withColumn("year", year_of_month("month"))
        .groupingSets([keys[:2], keys], *keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("zone_id", period_label("year", "month").alias("period"), *aggregates)
    )


def _standardise_readings(raw_readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Return hourly means with the zone's most frequent `grid_area` and a z-score per measure."""
    month = month_index("ts")
    keys = floor_div(month, _MONTHS_PER_DECADE).alias("decade"), month.alias("month")
    means = (scale.clamp_to_finite(F.avg(name)).alias(name) for name in _UPPER_LIMITS)
    readings = (
        join_country_lookup(
            current_readings(raw_readings, country=F.max("country")), countries, "left"
        )
        .groupBy("zone_id", *keys, epoch_hours("ts").alias("hour"))
        .agg(F.max("grid_area").alias("grid_area"), *means)
    )
    schema = readings.withColumns(
        {f"{name}_score": F.col(name) for name in _UPPER_LIMITS}
    ).schema
    return (
        spread(readings, *_FIT_KEYS)
        .groupBy(*_FIT_KEYS)
        .applyInPandas(_compute_z_scores, schema)
    )


def _summarize_decades(readings: DataFrame) -> DataFrame:
    """Return the time range per zone and decade, and the previous and next non-empty decades."""
    zone_window = Window.partitionBy("zone_id").orderBy("decade")
    bounds = (
        F.expr(f"{agg}({unit}) AS {agg}_{unit}")
        for agg in ("min", "max")
        for unit in ("month", "hour")
    )
    return (
        readings.groupBy(*_FIT_KEYS, "grid_area")
        .agg(*bounds)
        .withColumn("earlier", F.lag("decade").over(zone_window))
        .withColumn("later", F.lead("decade").over(zone_window))
    )


def _build_hourly_calendar(decades: DataFrame) -> DataFrame:
    """Generate the hours each fit must cover, after repartitioning so they are never shuffled."""
    decade_start = F.col("decade") * _MONTHS_PER_DECADE
    start_month = F.greatest(
        F.expr("IF(earlier IS NULL, min_month, NULL)"), decade_start
    )
    stop_month = F.expr("IF(later IS NULL, max_month + 1, NULL)")
    stop_month = F.least(stop_month, decade_start + _MONTHS_PER_DECADE)
    start, stop = (
        F.unix_date(month_start(x.cast("int"))) * 24 for x in (start_month, stop_month)
    )
    all_decades = F.expr("explode(sequence(decade, coalesce(later - 1, decade)))")
    return (
        decades.withColumn("decade", all_decades)
        .withColumns({"start": start, "stop": stop})
        .transform(spread, *_FIT_KEYS)
        .select(
            *_FIT_KEYS,
            "grid_area",
            F.expr("explode(sequence(start, stop - 1L)) AS hour"),
        )
    )


def _add_decade_overlap(readings: DataFrame, decades: DataFrame) -> DataFrame:
    """Replicate each decade's first and last year of readings up to the nearest non-empty decades."""
    target_decades = f"""explode(sequence(
        coalesce(IF(hour < min_hour + {_HOURS_PER_YEAR}, earlier, NULL), decade),
        coalesce(IF(hour > max_hour - {_HOURS_PER_YEAR}, later, NULL), decade)))"""
    decade_bounds = decades.where("earlier IS NOT NULL OR later IS NOT NULL").drop(
        "grid_area"
    )
    joined = readings.join(broadcast_if_small(decade_bounds), _FIT_KEYS, "left")
    return joined.withColumn("decade", F.expr(target_decades)).select(*readings.columns)


def _compute_z_scores(zone: pd.DataFrame) -> pd.DataFrame:
    """Add clipped z-scores of the residuals from the zone's trend, seasonality and local level."""
    hours = zone["hour"].to_numpy()
    time_features = _build_time_features(hours)
    for name in _UPPER_LIMITS:
        values, _ = scale.scale_values(zone[name].to_numpy())
        residuals = _winsorize(values - _fit_predict_ridge(time_features, values))
        residuals -= _estimate_local_level(hours, residuals)
        zone[f"{name}_score"] = (residuals / (residuals.std() + 1e-8)).clip(
            -MAX_Z_SCORE, MAX_Z_SCORE
        )
    return zone.assign(grid_area=zone["grid_area"].mode().get(0))


def _fill_calendar(calendar: pd.DataFrame, readings: pd.DataFrame) -> pd.DataFrame:
    """Fill every hour in `calendar`. Readings outside it are used for fitting but not returned."""
    zone = calendar.merge(readings.drop(columns=_FIT_KEYS), "outer", "hour", sort=True)
    hours = zone["hour"].to_numpy()
    is_observed = zone["ci_direct"].notna().to_numpy()
    time_features = _build_time_features(hours)
    is_short_gap = (
        sum(_hours_to_neighbours(hours, is_observed)) <= MAX_INTERPOLATED_STEP
    )
    n_related = zone["n_zones"] - is_observed

    for name, upper_limit in _UPPER_LIMITS.items():
        values = zone[name].to_numpy()
        related_totals = zone[f"{name}_total"] - zone[f"{name}_score"].fillna(0)
        related_scores = (
            (related_totals / (n_related + AREA_PRIOR)).fillna(0).to_numpy()
        )
        scaled, scale_factor = scale.scale_values(values)
        imputed = scale.unscale_values(
            _reconstruct_values(hours, scaled, time_features, related_scores),
            scale_factor,
        )
        interpolated = np.nan_to_num(
            np.interp(hours, hours[is_observed], values[is_observed])
        )
        zone[name] = np.where(is_short_gap, interpolated, imputed.clip(0, upper_limit))

    zone["method"] = np.select(
        [is_observed, is_short_gap, n_related > 0], [0, 1, 2], 3
    ).astype("int32")
    return zone.loc[
        zone["decade"].notna(), ["zone_id", "hour", *_UPPER_LIMITS, "method"]
    ]


def _reconstruct_values(
    hours: np.ndarray,
    values: np.ndarray,
    time_features: np.ndarray,
    related_scores: np.ndarray,
) -> np.ndarray:
    """Fit the four components to successive residuals and sum them. NaN marks a missing value."""
    seasonal = _fit_predict_ridge(time_features, values)
    residuals = _winsorize(values - seasonal)
    area_effect = _fit_predict_ridge(
        related_scores[:, None], residuals - _estimate_local_level(hours, residuals)
    )
    level = _estimate_local_level(hours, residuals - area_effect)
    return (
        seasonal
        + area_effect
        + level
        + _decay_residuals(hours, residuals - area_effect - level)
    )


def _build_time_features(hours: np.ndarray) -> np.ndarray:
    """Build a trend, a yearly harmonic and six daily harmonics, three of which vary by season."""

    def build_fourier_terms(period: int, harmonics: range) -> np.ndarray:
        angles = np.outer(np.arange(period), harmonics) * (2 * np.pi / period)
        return np.hstack([np.cos(angles), np.sin(angles)])[hours % period]

    yearly = build_fourier_terms(_HOURS_PER_YEAR, range(1, 2))
    daily = build_fourier_terms(24, range(1, 4))
    interactions = (daily[:, :, None] * yearly[:, None, :]).reshape(len(hours), -1)
    return np.column_stack(
        [
            hours / _HOURS_PER_YEAR,
            yearly,
            build_fourier_terms(24, range(1, 7)),
            interactions,
        ]
    )


def _fit_predict_ridge(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fit a ridge regression on the observed values and return predictions for all rows."""
    is_observed = ~np.isnan(values)
    feature_means = features[is_observed].mean(axis=0)
    x = features[is_observed] - feature_means
    y = _winsorize(values[is_observed])
    weights = np.linalg.solve(
        x.T @ x + RIDGE_PENALTY * np.eye(len(feature_means)), x.T @ y
    )
    return y.mean() + features @ weights - feature_means @ weights


def _estimate_local_level(hours: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Return each hour's mean of observed residuals, exponentially weighted by distance in days."""
    days, day_index = np.unique(hours // 24, return_inverse=True)
    # Pack each day's sum (real) and count (imaginary) into a complex number to accumulate both.
    daily_totals = np.bincount(day_index, np.nan_to_num(residuals))
    daily_totals = daily_totals + 1j * np.bincount(day_index, ~np.isnan(residuals))
    decays = np.exp(-np.diff(days) / LEVEL_DAYS)

    def sum_with_decay(terms: np.ndarray, decays: np.ndarray) -> np.ndarray:
        steps = zip(decays.tolist(), terms[:-1].tolist(), strict=True)
        sums = accumulate(
            steps, lambda acc, step: step[0] * (acc + step[1]), initial=0j
        )
        return np.array(list(sums))

    weighted = (
        daily_totals
        + sum_with_decay(daily_totals, decays)
        + sum_with_decay(daily_totals[::-1], decays[::-1])[::-1]
    )
    return (weighted.real / (weighted.imag + LEVEL_PRIOR))[day_index]


def _decay_residuals(hours: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Combine each hour's previous and next observed residuals using exponential decay weights."""
    hours_since, hours_until = _hours_to_neighbours(hours, ~np.isnan(residuals))
    prev_weight = np.exp(-hours_since / DECAY_HOURS)
    next_weight = np.exp(-hours_until / DECAY_HOURS)
    observed = pd.Series(residuals)
    weighted_sum = (
        observed.ffill().fillna(0) * prev_weight
        + observed.bfill().fillna(0) * next_weight
    )
    return weighted_sum.to_numpy() / np.maximum(1, prev_weight + next_weight)


def _hours_to_neighbours(
    hours: np.ndarray, is_observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hours since the previous reading and until the next, or infinity if none exists."""
    observed_hours = pd.Series(hours).where(is_observed)
    prev_hour = observed_hours.ffill().fillna(-np.inf)
    next_hour = observed_hours.bfill().fillna(np.inf)
    return hours - prev_hour.to_numpy(), next_hour.to_numpy() - hours


def _winsorize(values: np.ndarray) -> np.ndarray:
    """Clip values to the 0.5th and 99.5th percentiles so that spikes do not distort a fit."""
    return values.clip(*np.nanquantile(values, [0.005, 0.995]))


def long_gap_reconstruction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly and yearly zone means from gap-filled data so that outages do not bias them.

    Writes each zone's complete hourly series and returns one row per zone and period: the means,
    the counts of reported, interpolated and imputed hours, and the means of the reported hours.
    """
    series = reconstruct_series(
        READINGS.read(spark, data_dir), COUNTRIES.read(spark, data_dir)
    )
    table = Table(spark, output_dir or run_folder(spark, "complete-series"))
    return compute_period_means(table.replace(series))

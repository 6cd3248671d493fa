"""Models relating a zone's direct carbon intensity to its life-cycle intensity.

Within a zone the relationship is nearly linear and depends on the plant fleet, so a linear
regression can impute missing life-cycle values. Estimated readings use different emission factors
and deviate from the fit to measured readings, which identifies them when their flag is missing.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import timestamp_literal
from gridtally.functions.parsing import parse_flag
from gridtally.functions.validity import clamp, finite_or_null
from gridtally.operators.readings import filter_valid_readings
from gridtally.operators.skew import prepare_lookup
from gridtally.plans.models import HOLDOUT_START, scale
from gridtally.sources.warehouse import READINGS

# Prior weight that shrinks a zone's slope towards the pooled slope, as a sum of squares in g^2.
SLOPE_PRIOR = 1000.0
# Pseudo-count that shrinks a zone's share of estimated rows towards the overall share.
SHARE_PRIOR = 10.0
# A direct intensity above this multiple of the zone's highest valid value is treated as a spike.
SPIKE_FACTOR = 1.5
# Regression residuals are bucketed by whole percent and capped at this magnitude.
MAX_RESIDUAL = 20

_OUTPUT_COLUMNS = ("zone_id", "ts", "ci_direct", "cfe_pct")
_MISSING_RESIDUAL_BUCKET = 2 * MAX_RESIDUAL + 1


def impute_lifecycle(
    readings: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the life-cycle intensity of rows that lack it (`missing`) or are held out (`test`).

    Each zone has one regression for its estimated rows and one for the rest. A direct value that
    is a spike or negative is replaced by the value implied by the carbon-free share.
    """
    keys = ["zone_id", "is_estimated"]
    is_training = (F.col("ts") < timestamp_literal(holdout_start)) & F.isnotnull(
        "lifecycle"
    )
    features = _prepare_scaled_features(readings, is_training).fillna(
        False, "is_estimated"
    )
    regression_stats = prepare_lookup(
        features.filter(is_training & F.col("is_sound"))
        .groupBy(*keys)
        .agg(
            *_regression_moments(F.col("y")),
            F.max("x").alias("highest"),
            F.regr_slope("x", "cfe_pct").alias("per_cfe"),
            F.regr_intercept("x", "cfe_pct").alias("at_no_cfe"),
        )
    )
    is_outlier = ~F.col("x").between(0, SPIKE_FACTOR * F.col("highest"))
    implied_direct = F.expr("greatest(0, at_no_cfe + per_cfe * cfe_pct)")
    direct = F.when(is_outlier & F.isnotnull("per_cfe"), implied_direct).otherwise(
        F.col("x")
    )
    return (
        features.filter(~is_training)
        .join(regression_stats, keys, "left")
        .select(
            *_OUTPUT_COLUMNS,
            F.when(F.isnull("lifecycle"), "missing").otherwise("test").alias("role"),
            F.col("lifecycle").alias("actual"),
            _predict_linear(regression_stats, direct).alias("predicted"),
        )
    )


def score_estimates(
    readings: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each unlabelled or held-out row is an estimate.

    Uses naive Bayes on two features: the zone's share of estimated rows, and the row's residual
    from the fit to the zone's measured rows. Both are count-based, so fitting takes two scans.
    """
    is_estimated = F.col("is_estimated")
    is_training = (
        F.col("ts") < timestamp_literal(holdout_start)
    ) & is_estimated.isNotNull()
    features = _prepare_scaled_features(readings, is_training)
    class_counts = [
        F.count_if(is_estimated).alias("n_yes"),
        F.count_if(~is_estimated).alias("n_no"),
    ]
    measured_y = F.when(~is_estimated & F.col("is_sound"), F.col("y"))
    zone_stats = prepare_lookup(
        features.filter(is_training)
        .groupBy("zone_id")
        .agg(*class_counts, *_regression_moments(measured_y))
    )
    features = features.join(zone_stats, "zone_id", "left").withColumn(
        "departure", _residual_bucket(_predict_linear(zone_stats, F.col("x")))
    )

    # Safe to collect: one row for each of the few residual buckets.
    bucket_counts = (
        features.filter(is_training).groupBy("departure").agg(*class_counts).collect()
    )
    n_estimated, n_measured = (
        1 + sum(row[name] for row in bucket_counts) for name in ("n_yes", "n_no")
    )
    base_rate = n_estimated / (n_estimated + n_measured)

    def compute_odds(n_positive, n_negative):
        return (n_positive + SHARE_PRIOR * base_rate) / (
            n_negative + SHARE_PRIOR * (1 - base_rate)
        )

    log_likelihood_ratios = [0.0] * (_MISSING_RESIDUAL_BUCKET + 1)
    for row in bucket_counts:
        log_likelihood_ratios[row.departure] = math.log(
            compute_odds(row.n_yes, row.n_no) * n_measured / n_estimated
        )
    log_odds = (
        F.log(compute_odds(F.col("n_yes"), F.col("n_no")))
        + F.lit(log_likelihood_ratios)[F.col("departure")]
    )
    return (
        features.filter(~is_training)
        .fillna(0, ["n_yes", "n_no"])
        .select(
            *_OUTPUT_COLUMNS,
            "is_estimated",
            (1 / (1 + F.exp(-log_odds))).alias("score"),
        )
    )


def _prepare_scaled_features(readings: DataFrame, is_training: Column) -> DataFrame:
    """Add `x` and `y`: the direct and life-cycle intensities divided by the zone's scale, `size`."""
    lifecycle = finite_or_null("ci_lifecycle")
    is_in_range = F.col("ci_direct").between(0, lifecycle) & F.col("cfe_pct").between(
        0, 100
    )
    valid_readings = filter_valid_readings(readings, "zone_id").select(
        *_OUTPUT_COLUMNS,
        lifecycle.alias("lifecycle"),
        is_in_range.alias("is_possible"),
        parse_flag("data_estimated").alias("is_estimated"),
    )
    zone_groups = valid_readings.filter(is_training & F.col("is_possible")).groupBy(
        "zone_id"
    )
    zone_scales = prepare_lookup(
        zone_groups.agg(scale.typical_scale("lifecycle").alias("size"))
    )
    return (
        valid_readings.join(zone_scales, "zone_id", "left")
        .fillna(1.0, "size")
        .withColumns({"x": F.expr("ci_direct / size"), "y": F.expr("lifecycle / size")})
        .withColumn(
            "is_sound", F.col("is_possible") & (F.col("y") <= scale.MAX_MULTIPLE)
        )
    )


def _regression_moments(y: Column) -> list[Column]:
    """Return the aggregates needed to fit a linear regression on rows where `y` is not null."""
    moments = {
        "mean_x": F.regr_avgx,
        "mean_y": F.regr_avgy,
        "sxx": F.regr_sxx,
        "sxy": F.regr_sxy,
    }
    aggregates = (moment(y, "x").alias(name) for name, moment in moments.items())
    return [*aggregates, F.max("size").alias("line_size")]


def _predict_linear(regression_stats: DataFrame, x: Column) -> Column:
    """Predict in grams for rows joined to `regression_stats`, falling back to the pooled fit."""
    pooled_slope = regression_stats.selectExpr(
        "coalesce(try_divide(sum(sxy), sum(sxx)), 1)"
    ).first()[0]
    intercepts = (F.col("mean_y") - pooled_slope * F.col("mean_x")) * F.col("line_size")
    pooled_intercept = (
        regression_stats.agg(F.percentile_approx(intercepts, 0.5)).first()[0] or 0.0
    )
    prior = SLOPE_PRIOR / F.col("size") / F.col("size")
    zone_slope = F.try_divide(F.col("sxy") + prior * pooled_slope, F.col("sxx") + prior)
    zone_prediction = F.col("size") * (
        F.col("mean_y") + zone_slope * (x - F.col("mean_x"))
    )
    return scale.clamp_to_finite(
        F.coalesce(zone_prediction, pooled_intercept + pooled_slope * x * F.col("size"))
    )


def _residual_bucket(expected: Column) -> Column:
    """Map the life-cycle residual from `expected` to a bucket in [0, `_MISSING_RESIDUAL_BUCKET`]."""
    residual_pct = F.rint(100 * (F.try_divide("lifecycle", expected) - 1))
    bucket = clamp(residual_pct, MAX_RESIDUAL).cast("int") + MAX_RESIDUAL
    return F.coalesce(
        F.when(F.isnotnull("mean_x"), bucket), F.lit(_MISSING_RESIDUAL_BUCKET)
    )


def lifecycle_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing life-cycle intensities for rows that strict validation would otherwise drop.

    Returns those rows (`missing`) and, for model evaluation, all rows from 2024 on that have the
    value (`test`). The model is trained on the remaining rows.
    """
    return impute_lifecycle(READINGS.read(spark, data_dir))


def estimated_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each row with a missing flag is to be estimated rather than measured.

    Returns those rows and, for model evaluation, all labelled rows from 2024 on. `score` ranges
    from 0 to 1 and uses neither the row's flag nor its estimation method.
    """
    return score_estimates(READINGS.read(spark, data_dir))

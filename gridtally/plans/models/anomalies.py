"""Multivariate anomaly detection on each zone's four hourly measures.

Each zone is modelled by the mean and covariance of its measures, and readings are scored by
Mahalanobis distance. This detects values that are individually in range but mutually inconsistent.
The model is fitted on physically plausible rows, then refitted without the outliers from the first
fit so that bad readings do not inflate the covariance.

Measures are divided by their typical scale in the zone. The scaled values from all zones form a
pooled model, which is the fallback for zones with too few training rows.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.validity import finite_or_null
from gridtally.operators.readings import (
    DELIVERY_ORDER,
    STRICT_FIELDS,
    max_row_per_key_partitioned,
    filter_valid_readings,
)
from gridtally.operators.skew import prepare_lookup
from gridtally.plans.models import scale
from gridtally.plans.quality.files import plausibility_rules
from gridtally.schema import MEASURE_NAMES
from gridtally.sources.warehouse import READINGS
from gridtally.storage.workspace import materialize, stage_to_parquet

REVIEW_THRESHOLD = 6.0
MIN_TRAINING_HOURS = 24
# Noise floor for each measure, in absolute terms and relative to its scale.
# It keeps the covariance invertible for zones whose measures are constant or proportional.
ABSOLUTE_NOISE = 0.5
RELATIVE_NOISE = 0.01

_AXES = range(len(MEASURE_NAMES))
_AXIS_PAIRS = list(combinations_with_replacement(_AXES, 2))
_OPTIONAL_AXES = [MEASURE_NAMES.index(name) for name in STRICT_FIELDS]
_SIZE_COLUMNS = [f"size_{i}" for i in _AXES]
_SCALED_COLUMNS = [f"x_{i}" for i in _AXES]


def score_hours(
    raw_readings: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each current reading with its anomaly `score` and a `needs_review` flag.

    `suspect` is the measure least explained by the others, and `expected` is its conditional mean
    given them. Readings are scored on their non-null measures. `score`, `suspect` and `expected`
    are null only if no zone has a training row with those measures; the reading then needs review.
    """
    valid_readings = filter_valid_readings(raw_readings, "zone_id").withColumns(
        {name: finite_or_null(name) for name in STRICT_FIELDS}
    )
    latest_readings = max_row_per_key_partitioned(
        valid_readings, ["zone_id", "ts"], [*DELIVERY_ORDER, *STRICT_FIELDS]
    )
    readings = stage_to_parquet(latest_readings.select("zone_id", "ts", *MEASURE_NAMES))

    scale_aggs = (
        scale.typical_scale(name).alias(_SIZE_COLUMNS[i])
        for i, name in enumerate(MEASURE_NAMES)
    )
    scaled_measures = {
        _SCALED_COLUMNS[i]: F.col(MEASURE_NAMES[i]) / F.col(_SIZE_COLUMNS[i])
        for i in _AXES
    }
    null_bitmask = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(STRICT_FIELDS)
    )
    features = (
        readings.join(
            prepare_lookup(readings.groupBy("zone_id").agg(*scale_aggs)), "zone_id"
        )
        .withColumns(scaled_measures | {"pattern": null_bitmask})
        .withColumn("peak", F.greatest(F.lit(1.0), *map(F.abs, _SCALED_COLUMNS)))
    )

    violates_rules = F.greatest(*plausibility_rules().values())
    is_plausible = ~violates_rules & (F.col("peak") <= scale.MAX_MULTIPLE)
    initial_scores = _add_scores(features, _fit_model(features, is_plausible))
    return _add_scores(
        features,
        _fit_model(initial_scores, is_plausible & (F.col("score") <= review_threshold)),
    ).select(
        *readings.columns,
        "score",
        F.coalesce(F.col("score") > review_threshold, F.lit(True)).alias(
            "needs_review"
        ),
        "worst.suspect",
        "worst.expected",
    )


def _compute_moments(features: DataFrame, is_training: Column) -> DataFrame:
    """Compute the training row count `n`, sums and sums of products per zone and `pattern`.

    `pattern` is a bitmask of missing optional measures. Each pattern is trained on the zone's rows
    with no other measures missing, falling back to those of all zones if there are too few.
    """
    terms = {"n": "1D"} | {f"sum_{i}": f"x_{i}" for i in _AXES}
    terms |= {f"sum_{i}_{j}": f"x_{i} * x_{j}" for i, j in _AXIS_PAIRS}
    sum_aggs = [F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in terms]
    candidate_pattern = F.explode(F.lit(list(range(2 ** len(STRICT_FIELDS)))))
    zone_moments = materialize(
        features.withColumn("counts", is_training)
        .groupBy("zone_id", *_SIZE_COLUMNS, F.col("pattern").alias("lacks"))
        .agg(
            *(
                F.expr(f"sum(IF(counts, {term}, 0)) AS {name}")
                for name, term in terms.items()
            )
        )
        .withColumn("pattern", candidate_pattern)
        .where("(lacks | pattern) = pattern")
        .groupBy("zone_id", *_SIZE_COLUMNS, "pattern")
        .agg(*sum_aggs)
    )
    # Safe to broadcast: one row per pattern.
    pooled_moments = zone_moments.groupBy("pattern").agg(
        F.struct(*sum_aggs).alias("pooled")
    )
    selected_moments = F.when(
        F.col("n") >= MIN_TRAINING_HOURS, F.struct(*terms)
    ).otherwise(F.col("pooled"))
    joined = zone_moments.join(F.broadcast(pooled_moments), "pattern").withColumn(
        "chosen", selected_moments
    )
    return joined.select("zone_id", *_SIZE_COLUMNS, "pattern", "chosen.*").where(
        "n > 0"
    )


def _fit_model(features: DataFrame, is_training: Column) -> DataFrame:
    """Estimate the means and precision (inverse covariance) matrix per zone and `pattern`."""
    means = {f"mean_{i}": F.expr(f"sum_{i} / n") for i in _AXES}
    covariances = {
        (i, j): F.expr(f"sum_{i}_{j} / n - mean_{i} * mean_{j}") for i, j in _AXIS_PAIRS
    }
    for i in _AXES:
        scaled_noise = ABSOLUTE_NOISE / F.coalesce(_SIZE_COLUMNS[i], F.lit(1.0))
        covariances[i, i] += scaled_noise**2 + RELATIVE_NOISE**2
    invert_udf = F.pandas_udf(_invert_covariances, "array<double>")
    return prepare_lookup(
        _compute_moments(features, is_training)
        .withColumns(means)
        .withColumn("inverse", invert_udf(F.array(*covariances.values()), "pattern"))
        .select(
            "zone_id",
            "pattern",
            *means,
            *(
                F.col("inverse")[n].alias(_precision_column_name(i, j))
                for n, (i, j) in enumerate(_AXIS_PAIRS)
            ),
        )
    )


def _precision_column_name(i: int, j: int) -> str:
    """Return the column name for entry (i, j) of the symmetric precision matrix."""
    return f"precision_{min(i, j)}_{max(i, j)}"


def _invert_covariances(covariances: pd.Series, patterns: pd.Series) -> pd.Series:
    rows, columns = np.transpose(_AXIS_PAIRS)
    matrices = np.zeros((len(patterns), len(_AXES), len(_AXES)))
    matrices[:, rows, columns] = matrices[:, columns, rows] = np.stack(covariances)
    is_present = np.ones((len(patterns), len(_AXES)), dtype=bool)
    for bit, axis in enumerate(_OPTIONAL_AXES):
        is_present[:, axis] = patterns.to_numpy() >> bit & 1 == 0
    both_present = is_present[:, :, None] & is_present[:, None, :]
    matrices = np.where(both_present, matrices, np.eye(len(_AXES)))
    return pd.Series(list((np.linalg.inv(matrices) * both_present)[:, rows, columns]))


def _add_scores(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the Mahalanobis distance as `score` and the largest conditional residual as `worst`.

    The `pull_*` columns hold the precision matrix times the deviations from the mean. Deviations
    are divided by the row's `peak` before squaring to prevent overflow.
    """
    deviations = {
        f"offset_{i}": F.expr(f"coalesce((x_{i} - mean_{i}) / peak, 0)") for i in _AXES
    }
    weighted_deviations = {
        f"pull_{i}": sum(
            F.col(_precision_column_name(i, j)) * F.col(f"offset_{j}") for j in _AXES
        )
        for i in _AXES
    }
    squared_distance = sum(F.col(f"offset_{i}") * F.col(f"pull_{i}") for i in _AXES)
    max_residual = F.when(
        F.isnotnull("mean_0"), F.greatest(*map(_conditional_residual, _AXES))
    )
    return (
        features.join(model, ["zone_id", "pattern"], "left")
        .withColumns(deviations)
        .withColumns(weighted_deviations)
        .withColumn("score", F.sqrt(F.abs(squared_distance)) * F.col("peak"))
        .select(
            *features.columns,
            scale.clamp_to_finite("score").alias("score"),
            max_residual.alias("worst"),
        )
    )


def _conditional_residual(axis: int) -> Column:
    """Return a struct of a measure's standardised conditional residual, name and expected value."""
    name = MEASURE_NAMES[axis]
    weighted_deviation = f"pull_{axis}"
    precision = _precision_column_name(axis, axis)
    residual = (
        F.try_divide(weighted_deviation, precision)
        * F.col("peak")
        * F.col(_SIZE_COLUMNS[axis])
    )
    return F.struct(
        F.try_divide(F.abs(weighted_deviation), F.sqrt(precision)).alias("surprise"),
        F.lit(name).alias("suspect"),
        (F.col(name) - residual).alias("expected"),
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per zone and hour, and identify the most anomalous measure.

    Returns one row per current reading. `score` is the Mahalanobis distance over the zone's four
    measures, and `needs_review` is set when it exceeds six.
    """
    return score_hours(READINGS.read(spark, data_dir))

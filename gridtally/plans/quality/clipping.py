"""Yearly zone statistics with spikes removed by iterative sigma clipping.

Each pass drops values more than three standard deviations from the mean of the remaining values.
A typical zone-year has a few thousand values and is clipped in memory after a single shuffle. A
zone-year too large for one task is clipped in distributed passes, with only its bounds as state.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.readings import filter_valid_readings
from gridtally.operators.skew import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    prepare_lookup,
    transform_with_hot_keys,
)
from gridtally.plans.quality.outliers import MARGIN
from gridtally.sources.warehouse import READINGS
from gridtally.storage.workspace import stage_to_parquet

CLIP_SIGMAS = 3
MAX_PASSES = 10

_GROUP_KEYS = ["zone_id", "year"]
_SCHEMA = (
    "zone_id string, year int, n_kept bigint, n_removed bigint, n_rounds int, "
    "carbon_mean double, carbon_min double, carbon_max double"
)


def clip_spikes(readings: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Compute sigma-clipped carbon statistics and the count of removed values per zone and year."""
    values = filter_valid_readings(readings, "zone_id").selectExpr(
        "zone_id", "year(ts) AS year", "ci_direct"
    )
    hot_keys = find_hot_keys(values, _GROUP_KEYS, max_group_rows)
    return transform_with_hot_keys(values, hot_keys, _clip_per_group, _clip_distributed)


def _clip_per_group(values: DataFrame) -> DataFrame:
    return values.groupBy(*_GROUP_KEYS).applyInArrow(_clip_in_memory, _SCHEMA)


def _clip_in_memory(key: tuple, group: pa.Table) -> pa.Table:
    inliers = group["ci_direct"].to_numpy()
    n_passes = 0
    while n_passes < MAX_PASSES:
        is_outlier = (
            np.abs(inliers - inliers.mean()) > CLIP_SIGMAS * inliers.std() + MARGIN
        )
        if not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    return pa.table(
        {
            "zone_id": [key[0]],
            "year": [key[1]],
            "n_kept": [len(inliers)],
            "n_removed": [len(group) - len(inliers)],
            "n_rounds": pa.array([n_passes], pa.int32()),
            "carbon_mean": [inliers.mean()],
            "carbon_min": [inliers.min()],
            "carbon_max": [inliers.max()],
        }
    )


def _clip_distributed(values: DataFrame) -> DataFrame:
    values = stage_to_parquet(values)
    bounds = prepare_lookup(values.select(*_GROUP_KEYS).distinct()).withColumns(
        {"low": F.lit(-math.inf), "high": F.lit(math.inf), "n_rounds": F.lit(0)}
    )
    inliers = F.when(
        F.col("ci_direct").between(F.col("low"), F.col("high")), F.col("ci_direct")
    )
    has_outliers = (
        "carbon_min < carbon_mean - reach OR carbon_max > carbon_mean + reach"
    )
    for _ in range(MAX_PASSES + 1):
        summary = prepare_lookup(
            values.join(bounds, _GROUP_KEYS)
            .groupBy(*bounds.columns)
            .agg(
                F.count(inliers).alias("n_kept"),
                (F.count("*") - F.count(inliers)).alias("n_removed"),
                F.avg(inliers).alias("carbon_mean"),
                F.min(inliers).alias("carbon_min"),
                F.max(inliers).alias("carbon_max"),
                (CLIP_SIGMAS * F.stddev_pop(inliers) + MARGIN).alias("reach"),
            )
        )
        if summary.filter(has_outliers).isEmpty():
            break
        bounds = summary.selectExpr(
            *_GROUP_KEYS,
            "greatest(low, carbon_mean - reach) AS low",
            "least(high, carbon_mean + reach) AS high",
            f"n_rounds + int({has_outliers}) AS n_rounds",
        )
    return summary.drop("low", "high", "reach")


def clipped_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly carbon statistics per zone, excluding spikes that distort the standard report.

    Returns one row per zone and year: the counts of kept and removed values, the number of passes
    that removed any (`n_rounds`, at most ten), and the mean, minimum and maximum of the kept values.
    """
    return clip_spikes(READINGS.read(spark, data_dir))

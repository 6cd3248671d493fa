"""Exact percentiles for groups of any size.

Spark's built-in exact percentile holds all of a group's values in one task. This module builds a
histogram of narrow bins ("bands") instead, finds the bands that contain the target ranks, and sorts
only their distinct values. Bands that still have too many distinct values are subdivided again.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.skew import MAX_GROUP_ROWS, broadcast_if_small
from gridtally.storage.workspace import materialize, stage_to_parquet

# The initial bands are log-spaced, with a width of about 0.1% of their value, so they need no
# knowledge of the data. Fewer than 1.5 million bands cover the full range of doubles.
_BAND_RESOLUTION = 1024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_band_values: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return `n_rows` and the named, interpolated `quantiles` of `value_col` per non-null key."""
    ranks = {
        name: quantile * (F.col("n_rows") - 1) for name, quantile in quantiles.items()
    }
    counts = stage_to_parquet(
        df.groupBy(*keys, F.col(value_col).alias("value")).count()
    ).withColumns(
        {
            "n_rows": F.lit(None).cast("long"),
            "n_below": F.lit(0).cast("long"),
            "band": F.floor(
                F.signum("value") * F.log1p(F.abs("value")) * _BAND_RESOLUTION
            ),
        }
    )
    refined_band = F.floor(
        F.expr("coalesce(try_divide(value - low, high - low), 0)") * _BAND_RESOLUTION
    )
    has_oversized_band = True
    while has_oversized_band:
        bands = materialize(_find_target_bands(ranks.values(), counts, keys))
        has_oversized_band = not bands.filter(
            F.col("n_values") > max_band_values
        ).isEmpty()
        counts = (
            counts.drop("n_rows")
            .join(broadcast_if_small(bands), [*keys, "n_below", "band"])
            .withColumns({"n_below": F.col("band_start"), "band": refined_band})
            .select(*counts.columns)
        )

    band_window = Window.partitionBy(*keys, "n_below").orderBy("value")
    return (
        counts.withColumn(
            "start",
            F.col("n_below") + F.sum("count").over(band_window) - F.col("count"),
        )
        .groupBy(*keys, "n_rows")
        .agg(*(_interpolate(rank).alias(name) for name, rank in ranks.items()))
    )


def _find_target_bands(
    ranks: Iterable[Column], counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the bands that contain the target ranks.

    `n_below` counts the group's rows below the range being split, so it also identifies that range.
    """
    range_window = Window.partitionBy(*keys, "n_below").orderBy("band")
    bands = counts.groupBy(*keys, "n_rows", "n_below", "band").agg(
        F.sum("count").alias("count"),
        F.count("*").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    ranked_bands = bands.withColumn(
        "n_rows", F.coalesce("n_rows", F.sum("count").over(Window.partitionBy(*keys)))
    ).withColumn(
        "start", F.col("n_below") + F.sum("count").over(range_window) - F.col("count")
    )
    conditions = [
        _contains_index(round_fn(rank))
        for rank in ranks
        for round_fn in (F.floor, F.ceil)
    ]
    return (
        ranked_bands.filter(F.greatest(*conditions))
        .withColumnRenamed("start", "band_start")
        .drop("count")
    )


def _contains_index(index: Column) -> Column:
    """Check whether a zero-based index into the sorted group is in [`start`, `start` + `count`)."""
    return index.between(F.col("start"), F.col("start") + F.col("count") - 1)


def _interpolate(rank: Column) -> Column:
    low = F.max(F.when(_contains_index(F.floor(rank)), F.col("value")))
    high = F.max(F.when(_contains_index(F.ceil(rank)), F.col("value")))
    return low + (rank - F.floor(rank)) * (high - low)

"""Downsampling and compression for charts and long-term storage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    utc_date,
    epoch_hours,
    is_on_the_hour,
    month_label,
    month_index,
)
from gridtally.operators import stats
from gridtally.operators.readings import current_readings
from gridtally.operators.skew import spread
from gridtally.sources.warehouse import READINGS

_MONTH_KEYS = ["zone_id", "month"]
_CURVE_SCHEMA = (
    "zone_id string, month int, n_readings bigint, starts array<timestamp_ntz>, "
    "levels array<double>"
)


def downsample_daily(series: DataFrame) -> DataFrame:
    """Return the means and the first, last, min and max carbon intensity per zone and day."""
    return series.groupBy("zone_id", utc_date("ts").alias("day")).agg(
        stats.row_count("n_readings"),
        *stats.aggregates("mean"),
        F.expr("min_by(ci_direct, ts) AS carbon_first"),
        F.expr("max_by(ci_direct, ts) AS carbon_last"),
        F.expr("min(ci_direct) AS carbon_min"),
        F.expr("min(struct(ci_direct, ts)).ts AS min_ts"),
        F.expr("max(ci_direct) AS carbon_max"),
        F.expr("min(struct(-ci_direct, ts)).ts AS max_ts"),
    )


def fit_step_curves(landed: DataFrame, tolerance: float = 10) -> DataFrame:
    """Fit a step function per zone and month that is within `tolerance` of each current reading.

    A step's end depends on its start, so each month is processed sequentially in one task. Only
    off-hour readings can make a month large, so they are first merged per hour, in parallel. With
    at most one of them per hour, the step count is optimal. Otherwise it is less than twice the
    optimum, because no two adjacent steps can be merged.
    """

    def to_segments(df: DataFrame) -> DataFrame:
        readings = current_readings(df).withColumn("month", month_index("ts"))
        return readings.selectExpr(
            *_MONTH_KEYS, "ts", "ci_direct low", "ci_direct high", "1L n"
        )

    def fit_month(month_segments: pa.Table) -> pa.Table:
        steps = _merge_segments(month_segments, tolerance)
        list_offsets = [0, len(steps)]
        return pa.table(
            {
                **{key: steps[key][:1] for key in _MONTH_KEYS},
                "n_readings": [steps["n"].to_numpy().sum()],
                "starts": pa.ListArray.from_arrays(
                    list_offsets, steps["ts"].combine_chunks()
                ),
                "levels": [steps["low"].to_numpy() / 2 + steps["high"].to_numpy() / 2],
            }
        )

    off_hour_segments = to_segments(landed.filter(~is_on_the_hour("ts")))
    repartitioned = spread(
        off_hour_segments.withColumn("hour", epoch_hours("ts")), "zone_id", "hour"
    )
    merged_segments = repartitioned.groupBy("zone_id", "hour").applyInArrow(
        lambda segments: _merge_segments(segments, tolerance),
        off_hour_segments.schema.toNullable(),
    )
    return (
        to_segments(landed.filter(is_on_the_hour("ts")))
        .union(merged_segments)
        .groupBy(*_MONTH_KEYS)
        .applyInArrow(fit_month, _CURVE_SCHEMA)
        .withColumn("month", month_label("month"))
    )


def _merge_segments(segments: pa.Table, tolerance: float) -> pa.Table:
    """Merge consecutive segments (`n` readings between `low` and `high`) into the fewest steps."""
    segments = segments.sort_by("ts")
    starts = list(
        _find_step_starts(
            segments["low"].to_numpy(), segments["high"].to_numpy(), 2 * tolerance
        )
    )
    steps = segments.select([*_MONTH_KEYS, "ts"]).take(starts)
    for name, ufunc in (("low", np.minimum), ("high", np.maximum), ("n", np.add)):
        steps = steps.append_column(
            name, [ufunc.reduceat(segments[name].to_numpy(), starts)]
        )
    return steps


def _find_step_starts(
    lows: np.ndarray, highs: np.ndarray, max_range: float
) -> Iterator[int]:
    """Yield the start index of each step. Extending steps greedily minimises their number."""
    step_min, step_max = -np.inf, np.inf
    for index, (low, high) in enumerate(
        zip(lows.tolist(), highs.tolist(), strict=True)
    ):
        if high - step_min > max_range or step_max - low > max_range:
            yield index
            step_min, step_max = low, high
        else:
            step_min = min(step_min, low)
            step_max = max(step_max, high)


def dashboard_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the hourly series to daily resolution, preserving peaks for charts.

    Returns one row per zone and UTC day, with the means of its current readings and its first,
    last, minimum and maximum carbon values. Both extremes include the time of first occurrence.
    """
    return downsample_daily(current_readings(READINGS.read(spark, data_dir)))


def compressed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each zone's carbon intensity for archiving, as a step function accurate to 10 g.

    Returns one row per zone and month. To reconstruct a current reading, find the last entry of
    `starts` at or before its timestamp and take the corresponding entry of `levels`.
    """
    return fit_step_curves(READINGS.read(spark, data_dir))

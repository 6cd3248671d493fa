"""Level shift detection per zone, and country means adjusted for changing zone coverage."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import utc_date, month_label
from gridtally.operators import stats
from gridtally.operators.readings import filter_valid_readings
from gridtally.operators.skew import spread
from gridtally.sources.warehouse import READINGS


def detect_level_segments(
    readings: DataFrame, min_days: int = 14, min_shift: float = 30
) -> DataFrame:
    """Split each zone's daily means at level shifts above `min_shift`, using binary segmentation.

    Spark first aggregates hours to days, so the segmented array has one entry per calendar day.
    """

    @F.pandas_udf("array<array<int>>")
    def find_segment_bounds(daily_means: pd.Series) -> pd.Series:
        return daily_means.map(
            lambda means: list(_find_segments(means, min_days, min_shift))
        )

    return (
        filter_valid_readings(readings, "zone_id")
        .groupBy("zone_id", utc_date("ts").alias("day"))
        .agg(F.avg("ci_direct").alias("mean"))
        .transform(spread, "zone_id")
        .groupBy("zone_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "mean"))).alias("days"))
        .withColumn("span", F.explode(find_segment_bounds("days.mean")))
        .selectExpr("zone_id", "slice(days, span[0] + 1, span[1] - span[0]) AS days")
        .selectExpr(
            "zone_id",
            "array_min(days.day) AS first_day",
            "array_max(days.day) AS last_day",
            "bigint(size(days)) AS n_days",
            "reduce(days.mean, 0D, (total, mean) -> total + mean) / size(days) AS carbon_mean",
        )
    )


def _find_segments(
    values: np.ndarray, min_size: int, min_shift: float
) -> Iterator[tuple[int, int]]:
    pending = [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        split = _find_best_split(values[start:stop], min_size)
        left = values[start : start + split]
        right = values[start + split : stop]
        if split and abs(left.mean() - right.mean()) > min_shift:
            pending += [(start + split, stop), (start, start + split)]
        else:
            yield start, stop


def _find_best_split(values: np.ndarray, min_size: int) -> int:
    """Return the split index that minimises squared error, or 0 if no split is possible."""
    left_sizes = np.arange(min_size, len(values) - min_size + 1)
    if not len(left_sizes):
        return 0
    gains = np.cumsum(values - values.mean())[left_sizes - 1] ** 2 / (
        left_sizes * (len(values) - left_sizes)
    )
    # Treat gains within floating-point tolerance as ties and pick the earliest split.
    return int(left_sizes[np.argmax(gains >= gains.max() * (1 - 1e-12))])


def fit_coverage_adjusted_levels(readings: DataFrame) -> DataFrame:
    """Fit `zone monthly mean = level + zone offset` and return the level per country and month.

    The fit minimises squared errors plus squared offsets. Given the levels, a zone's offset is the
    sum of its residuals divided by (its month count + 1). Substituting this eliminates the offsets
    and leaves a linear system whose coefficients are sums over zones. Spark aggregates those, so
    each country needs one months-by-months system regardless of how many zones it has.
    """
    zone_window = Window.partitionBy("country", "zone_id")
    zone_months = stats.compute_monthly_statistics(
        readings, "country", "zone_id"
    ).withColumns(
        {
            "months": F.collect_list("month").over(zone_window),
            "share": 1 / (F.count("*").over(zone_window) + 1),
            "zone_sum": F.sum("carbon_mean").over(zone_window),
        }
    )
    coefficients = (
        zone_months.withColumn("other", F.explode("months"))
        .groupBy("country", "month", "other")
        .agg(
            stats.row_count("n_zones"),
            F.expr("avg(carbon_mean) AS plain_mean"),
            F.expr("sum(IF(month = other, 1, 0) - share) AS coefficient"),
            F.expr("sum(carbon_mean - share * zone_sum) AS target"),
        )
    )
    schema = "country string, month int, n_zones bigint, plain_mean double, adjusted_mean double"
    levels = coefficients.groupBy("country").applyInPandas(_solve_levels, schema)
    return levels.withColumn("month", month_label("month"))


def _solve_levels(entries: pd.DataFrame) -> pd.DataFrame:
    months = entries[entries["month"] == entries["other"]].sort_values("month")
    matrix = np.zeros((len(months), len(months)))
    rows, columns = (
        np.searchsorted(months["month"], entries[axis]) for axis in ("month", "other")
    )
    matrix[rows, columns] = entries["coefficient"]
    levels = np.linalg.solve(matrix, months["target"])
    return months[["country", "month", "n_zones", "plain_mean"]].assign(
        adjusted_mean=levels
    )


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each zone's history at level shifts, such as when plants open or close.

    Returns one row per segment of daily carbon means. A split requires at least 14 days on each
    side and a difference in means of more than 30 g.
    """
    return detect_level_segments(READINGS.read(spark, data_dir))


def coverage_adjusted_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly country means adjusted for zones that start or stop reporting.

    Returns one row per country and month. `plain_mean` averages the reporting zones;
    `adjusted_mean` also corrects for the typical carbon intensity of those zones.
    """
    return fit_coverage_adjusted_levels(READINGS.read(spark, data_dir))

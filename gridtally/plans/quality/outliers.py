"""Outlier and stuck-value detection within each zone's readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.operators.percentiles import exact_percentiles
from gridtally.operators.readings import (
    DELIVERY_ORDER,
    current_readings,
    max_row_per_key,
    filter_valid_readings,
)
from gridtally.operators.runs import find_runs
from gridtally.operators.skew import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    prepare_lookup,
    transform_with_hot_keys,
)
from gridtally.sources.warehouse import READINGS
from gridtally.storage.workspace import stage_to_parquet

# Tolerance so that floating-point error does not flag a value exactly on the threshold.
MARGIN = 1e-6

_GROUP_KEYS = ["zone_id", "hour"]
_DEVIATION = "abs(ci_direct - typical)"


def find_constant_runs(series: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of `min_hours` or more consecutive hours with constant `ci_direct` and `cfe_pct`."""
    runs = find_runs(
        series, ["ci_direct", "cfe_pct"], hourly=True, keep=f"length >= {min_hours:d}"
    )
    return runs.selectExpr(
        "zone_id", "start_ts", "end_ts", "length AS n_hours", "ci_direct", "cfe_pct"
    )


def find_hourly_outliers(
    landed: DataFrame,
    mad_threshold: float = 6,
    min_readings: int = 10,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find readings more than `mad_threshold` MADs from the median for their zone and hour of day.

    MAD is the median absolute deviation. A group usually has one reading per day, so its medians
    use a window. Groups over `max_group_rows` rows get the same medians from distributed counts.
    """
    with_hour = landed.withColumn("hour", F.hour("ts"))
    hot_keys = find_hot_keys(
        with_hour.dropna(subset=_GROUP_KEYS), _GROUP_KEYS, max_group_rows
    )
    with_stats = transform_with_hot_keys(
        with_hour,
        hot_keys,
        _compute_median_stats_per_group,
        _compute_median_stats_distributed,
    )
    is_outlier = F.expr(_DEVIATION) - mad_threshold * F.col("spread") > MARGIN
    return with_stats.filter((F.col("n_rows") >= min_readings) & is_outlier).select(
        "zone_id", "ts", "ci_direct", "typical", "spread"
    )


def _current(landed: DataFrame) -> DataFrame:
    readings = max_row_per_key(
        filter_valid_readings(landed, "zone_id"), [*_GROUP_KEYS, "ts"], DELIVERY_ORDER
    )
    return readings.select(*_GROUP_KEYS, "ts", "ci_direct")


def _compute_median_stats_per_group(landed: DataFrame) -> DataFrame:
    """Deduplicate and compute medians in one shuffle, as groups are small even with duplicates."""
    readings = _current(landed.repartition(*_GROUP_KEYS))
    window = Window.partitionBy(*_GROUP_KEYS)
    return readings.withColumns(
        {
            "n_rows": F.count("*").over(window),
            "typical": F.median("ci_direct").over(window),
        }
    ).withColumn("spread", F.median(F.expr(_DEVIATION)).over(window))


def _compute_median_stats_distributed(landed: DataFrame) -> DataFrame:
    readings = stage_to_parquet(_current(landed))
    medians = exact_percentiles(readings, _GROUP_KEYS, "ci_direct", {"typical": 0.5})
    with_median = readings.join(prepare_lookup(medians), _GROUP_KEYS)
    deviations = with_median.withColumn("deviation", F.expr(_DEVIATION))
    mad = exact_percentiles(deviations, _GROUP_KEYS, "deviation", {"spread": 0.5}).drop(
        "n_rows"
    )
    return with_median.join(prepare_lookup(mad), _GROUP_KEYS)


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck meters: six or more consecutive hours with both measures unchanged.

    Returns one row per run of current readings. Runs of zeros are included, since values alone
    cannot distinguish a zero-carbon zone from a failed meter.
    """
    return find_constant_runs(current_readings(READINGS.read(spark, data_dir)))


def hour_of_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers by zone and hour of day for review.

    `typical` is the median for the zone and UTC hour, and `spread` the median absolute deviation
    (MAD). A current reading is flagged if it is over six MADs away, in a group of at least ten.
    """
    return find_hourly_outliers(READINGS.read(spark, data_dir))

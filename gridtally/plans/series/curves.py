"""Rolling means, exponential smoothing and gap filling for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_WEEK,
    from_epoch_micros,
    is_on_the_hour,
)
from gridtally.operators.readings import (
    DELIVERY_ORDER,
    current_readings,
    filter_valid_readings,
)
from gridtally.operators.skew import (
    MAX_GROUP_ROWS,
    find_keys_having,
    transform_with_hot_keys,
)
from gridtally.operators.timeline import (
    MAX_EXACT_VALUE,
    block_window,
    get_latest_in_blocks,
    assign_time_blocks,
    trailing_count,
    trailing_sum,
    with_ewma,
    with_trailing_aggregates,
    deduplicate_hot_blocks,
)
from gridtally.sources.warehouse import READINGS

NEGLIGIBLE = 1e-6
# A zone with more off-hour rows than this may have far more than 168 readings in a week.
MAX_OFF_HOUR_ROWS = 2000

# Long blocks keep the one-week overlap replicated into each block a small share of the shuffle.
_TRAILING_BLOCK = 13 * MICROS_PER_WEEK


def compute_trailing_means(
    landed: DataFrame, max_off_hour_rows: int = MAX_OFF_HOUR_ROWS
) -> DataFrame:
    """Compute trailing one-day and one-week statistics for every current reading.

    Missing hours are not filled, so their windows hold fewer rows. Hourly zones need one shuffle.
    Zones with much more frequent deliveries or extreme values use a slower, general fallback.
    """
    is_extreme = F.greatest(F.abs("ci_direct"), F.abs("cfe_pct")) >= MAX_EXACT_VALUE
    valid_rows = assign_time_blocks(
        filter_valid_readings(landed, "zone_id"), length=_TRAILING_BLOCK
    )
    block_stats = valid_rows.groupBy("zone_id", "block").agg(
        F.count_if(~is_on_the_hour("ts")).alias("n_off_hour"),
        (F.bool_or(is_extreme) | (F.count("*") > MAX_GROUP_ROWS)).alias("is_odd"),
    )
    is_irregular = (F.sum("n_off_hour") > max_off_hour_rows) | F.bool_or("is_odd")
    irregular_zones = find_keys_having(block_stats, ["zone_id"], is_irregular)
    return transform_with_hot_keys(
        landed, irregular_zones, _trailing_totals_hourly, _trailing_totals_irregular
    ).selectExpr(
        "zone_id",
        "ts",
        "n_day",
        "carbon_day / n_day AS carbon_day_mean",
        "carbon_day_max",
        "cfe_day / n_day AS cfe_day_mean",
        "n_week",
        "carbon_week / n_week AS carbon_week_mean",
    )


def _trailing_totals_hourly(landed: DataFrame) -> DataFrame:
    window_aggs = {
        "n_day": trailing_count(MICROS_PER_DAY),
        "carbon_day": trailing_sum("ci_direct", MICROS_PER_DAY),
        "carbon_day_max": F.max("ci_direct").over(
            block_window().rangeBetween(1 - MICROS_PER_DAY, 0)
        ),
        "cfe_day": trailing_sum("cfe_pct", MICROS_PER_DAY),
        "n_week": trailing_count(MICROS_PER_WEEK),
        "carbon_week": trailing_sum("ci_direct", MICROS_PER_WEEK),
    }
    block_rows = get_latest_in_blocks(
        landed, before=MICROS_PER_WEEK, length=_TRAILING_BLOCK
    )
    return (
        block_rows.withColumns(window_aggs)
        .filter("is_home")
        .select("zone_id", "ts", *window_aggs)
    )


def _trailing_totals_irregular(landed: DataFrame) -> DataFrame:
    carbon = F.col("ci_direct")
    day_sums = {"n_day": F.lit(1), "carbon_day": carbon, "cfe_day": F.col("cfe_pct")}
    with_day_totals = with_trailing_aggregates(
        current_readings(landed), MICROS_PER_DAY, day_sums, {"carbon_day_max": carbon}
    )
    with_week_totals = with_trailing_aggregates(
        with_day_totals, MICROS_PER_WEEK, {"n_week": F.lit(1), "carbon_week": carbon}
    )
    return with_week_totals.drop(*DELIVERY_ORDER)


def smooth_exponentially(series: DataFrame, half_life_hours: int = 24) -> DataFrame:
    """Compute the time-decayed EWMA of carbon intensity over each zone's full history."""
    readings = series.select("zone_id", "ts", "ci_direct")
    return with_ewma(
        readings, "ci_direct", half_life_hours * MICROS_PER_HOUR, "smoothed"
    ).withColumn(
        "smoothed",
        F.when(F.abs("smoothed") < NEGLIGIBLE, 0.0).otherwise(F.col("smoothed")),
    )


def fill_short_gaps(landed: DataFrame, max_step_hours: int = 7) -> DataFrame:
    """Return on-the-hour readings, interpolating between those up to `max_step_hours` apart."""
    max_step_micros = max_step_hours * MICROS_PER_HOUR
    next_reading = F.lead(F.struct("at", "ci_direct", "cfe_pct")).over(block_window())
    hourly_grid = (
        get_latest_in_blocks(
            deduplicate_hot_blocks(landed.filter(is_on_the_hour("ts"))),
            after=max_step_micros,
        )
        .withColumn("next", next_reading)
        .filter("is_home")
        .withColumn(
            "n",
            F.expr(
                f"IF(next.at - at <= {max_step_micros}, (next.at - at) div {MICROS_PER_HOUR}, 1)"
            ),
        )
        .withColumn("step", F.expr("explode(sequence(0L, n - 1))"))
    )
    return hourly_grid.select(
        "zone_id",
        from_epoch_micros(F.col("at") + F.col("step") * MICROS_PER_HOUR).alias("ts"),
        *(
            F.expr(
                f"IF(step = 0, {name}, {name} + (next.{name} - {name}) * step / n) AS {name}"
            )
            for name in ("ci_direct", "cfe_pct")
        ),
        F.expr("step > 0 AS is_filled"),
    )


def rolling_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling one-day and one-week means for every zone-hour, for dashboards.

    Returns one row per current reading. The 24-hour and 168-hour windows end at that reading and
    can cross month and year boundaries; `n_day` and `n_week` count the readings in each.
    """
    return compute_trailing_means(READINGS.read(spark, data_dir))


def smoothed_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each zone's carbon intensity with a half-life of one day.

    Returns one row per current reading. Weights decay by elapsed time rather than row count, so
    readings from before an outage carry little weight. Magnitudes below 1e-6 are returned as 0.
    """
    return smooth_exponentially(current_readings(READINGS.read(spark, data_dir)))


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular hourly series per zone, for tools that cannot handle gaps.

    Returns the current on-the-hour readings, with gaps of up to six hours linearly interpolated and
    flagged `is_filled`. Longer gaps are left unfilled; see `long_gap_reconstruction` for those.
    """
    return fill_short_gaps(READINGS.read(spark, data_dir))

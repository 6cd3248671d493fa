"""Low-carbon periods and carbon intensity ramp rates per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    MICROS_PER_HOUR,
    utc_date,
    month_label,
    month_index,
)
from gridtally.functions.formatting import round_for_report
from gridtally.operators.readings import current_readings
from gridtally.operators.runs import find_runs
from gridtally.operators.timeline import (
    get_latest_in_blocks,
    value_at_offset,
    deduplicate_hot_blocks,
)
from gridtally.sources.warehouse import READINGS


def find_cleanest_slots(landed: DataFrame, slot_hours: int = 4) -> DataFrame:
    """Find the contiguous slot with the lowest mean carbon intensity per zone and day.

    Ties go to the earliest slot. A slot belongs to its start date and may extend past midnight.
    """
    lead_values = [
        value_at_offset("ci_direct", offset * MICROS_PER_HOUR)
        for offset in range(1, slot_hours)
    ]
    slots = (
        get_latest_in_blocks(
            deduplicate_hot_blocks(landed), after=slot_hours * MICROS_PER_HOUR
        )
        .withColumn("mean", sum(lead_values, F.col("ci_direct")) / slot_hours)
        .filter("is_home")
    )
    candidate = F.when(
        F.isnotnull("mean"), F.struct(round_for_report("mean"), "ts", "mean")
    )
    daily_stats = slots.groupBy("zone_id", "block", utc_date("ts").alias("day")).agg(
        F.min(candidate).alias("best"),
        F.avg("ci_direct").alias("day_carbon_mean"),
        F.count("mean").alias("n_slots"),
    )
    return daily_stats.filter("n_slots > 0").selectExpr(
        "zone_id",
        "day",
        "best.ts AS start_ts",
        "best.mean AS slot_carbon_mean",
        "day_carbon_mean",
        "n_slots",
    )


def find_clean_streaks(series: DataFrame, min_cfe_pct: float = 90) -> DataFrame:
    """Find runs of consecutive hours where a zone's carbon-free share is at least `min_cfe_pct`."""
    flagged = series.withColumn("is_clean", F.col("cfe_pct") >= min_cfe_pct)
    run_aggs = {"cfe_pct": "min", "ci_direct": "sum"}
    runs = find_runs(
        flagged, ["is_clean"], hourly=True, summaries=run_aggs, keep="is_clean"
    )
    return runs.selectExpr(
        "zone_id",
        "start_ts",
        "end_ts",
        "length AS n_hours",
        "cfe_pct AS cfe_min",
        "ci_direct / length AS carbon_mean",
    )


def compute_monthly_ramps(landed: DataFrame) -> DataFrame:
    """Compute the mean absolute, maximum and minimum hour-over-hour change per zone and month."""
    ramps = (
        get_latest_in_blocks(deduplicate_hot_blocks(landed), before=MICROS_PER_HOUR)
        .withColumn("previous", value_at_offset("ci_direct", -MICROS_PER_HOUR))
        .filter("is_home AND previous IS NOT NULL")
        .withColumn("ramp", round_for_report(F.col("ci_direct") - F.col("previous")))
    )
    monthly_stats = ramps.groupBy("zone_id", month_index("ts").alias("month")).agg(
        F.expr("count(*) AS n_ramps"),
        F.expr("avg(abs(ramp)) AS mean_abs_ramp"),
        F.expr("max(ramp) AS max_ramp"),
        F.expr("min(struct(-ramp, ts)).ts AS max_ramp_ts"),
        F.expr("min(ramp) AS min_ramp"),
        F.expr("min(struct(ramp, ts)).ts AS min_ramp_ts"),
    )
    return monthly_stats.withColumn("month", month_label("month"))


def cleanest_daily_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's lowest-carbon four-hour slot per day, for scheduling flexible loads.

    Returns one row per zone and UTC day on which four consecutive hourly readings start, with both
    the slot mean and the daily mean.
    """
    return find_cleanest_slots(READINGS.read(spark, data_dir))


def carbon_free_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a zone was continuously at least 90% carbon-free.

    Returns one row per streak of current readings exactly one hour apart, with no minimum length.
    A missing hour ends a streak because its value is unknown.
    """
    return find_clean_streaks(current_readings(READINGS.read(spark, data_dir)))


def steepest_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's carbon intensity ramp rates, which show how quickly readings go stale.

    A ramp is the change since the reading exactly one hour earlier. Returns one row per zone and
    month, with the mean absolute ramp and the steepest rise and fall with their timestamps.
    """
    return compute_monthly_ramps(READINGS.read(spark, data_dir))

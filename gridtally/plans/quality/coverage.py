"""Hourly coverage per zone: gap detection and monthly completeness.

Reported hours are encoded as bitmasks. Partial aggregation then deduplicates them before the
shuffle, and each shuffled row covers many hours.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    MICROS_PER_HOUR,
    utc_date,
    from_epoch_micros,
    epoch_hours,
    month_label,
    month_index,
    month_start,
)
from gridtally.operators import stats
from gridtally.operators.readings import filter_valid_readings
from gridtally.sources.warehouse import READINGS


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find each zone's maximal runs of missing clock hours between two valid readings."""
    bitmasks = (
        filter_valid_readings(readings, "zone_id")
        .withColumn("hour", epoch_hours("ts"))
        .groupBy("zone_id", F.expr("shiftright(hour, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(hour & 63))) AS covered"))
    )
    # Only hours that start or end a run of set bits in their bitmask can be adjacent to a gap.
    boundaries = bitmasks.selectExpr(
        "zone_id",
        "word",
        "covered & ~shiftleft(covered, 1) AS begins",
        "covered & ~shiftrightunsigned(covered, 1) AS ends",
    ).selectExpr(
        "*",
        "explode(filter(sequence(0, 63), i -> getbit(begins | ends, i) = 1)) AS bit",
    )
    gaps = (
        boundaries.selectExpr(
            "zone_id", "word * 64 + bit AS hour", "getbit(ends, bit) = 1 AS is_end"
        )
        .withColumn(
            "next", F.lead("hour").over(Window.partitionBy("zone_id").orderBy("hour"))
        )
        .filter("is_end AND next > hour + 1")
    )
    return gaps.select(
        "zone_id",
        from_epoch_micros((F.col("hour") + 1) * MICROS_PER_HOUR).alias("gap_start"),
        from_epoch_micros((F.col("next") - 1) * MICROS_PER_HOUR).alias("gap_end"),
        F.expr("next - hour - 1 AS n_hours"),
    )


def compute_completeness(readings: DataFrame) -> DataFrame:
    """Compute the fraction of hours covered in each month, from a zone's first month to its last."""
    monthly_counts = (
        filter_valid_readings(readings, "zone_id")
        .groupBy("zone_id", utc_date("ts").alias("day"))
        .agg(stats.row_count(), F.expr("bit_or(shiftleft(1, hour(ts))) AS covered"))
        .groupBy("zone_id", month_index("day").alias("reported"))
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("int(sum(bit_count(covered))) AS n_hours"),
        )
    )
    next_reported = F.lead("reported").over(
        Window.partitionBy("zone_id").orderBy("reported")
    )
    calendar = monthly_counts.withColumn(
        "last", F.coalesce(next_reported - 1, "reported")
    ).withColumn("month", F.explode(F.sequence("reported", "last")))
    return calendar.select(
        "zone_id",
        month_label("month").alias("month"),
        (F.day(F.last_day(month_start("month"))) * 24).alias("expected_hours"),
        F.expr("IF(month = reported, n_hours, 0) AS covered_hours"),
        F.expr("IF(month = reported, n_rows - n_hours, 0) AS surplus_rows"),
    ).withColumn("completeness", F.col("covered_hours") / F.col("expected_hours"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each zone's series so that they can be backfilled from the source.

    Returns one row per gap, with its first and last missing hour. Time before a zone's first valid
    reading or after its last does not count as a gap.
    """
    return find_gaps(READINGS.read(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly completeness per month, to show how reliable each monthly mean is.

    Returns one row per zone and month from the zone's first to its last, including empty months.
    `surplus_rows` counts the valid rows in excess of one per covered hour.
    """
    return compute_completeness(READINGS.read(spark, data_dir))

"""Audits of how late-arriving files and feed corrections affect published statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_label, month_index, timestamp_literal
from gridtally.operators.readings import (
    DELIVERY_ORDER,
    MESSAGE_ORDER,
    current_readings,
    max_row_per_key_partitioned,
    filter_valid_readings,
)
from gridtally.operators.stats import MEASURES, row_count
from gridtally.sources.warehouse import FEED, READINGS

AUDIT_DATE = datetime(2024, 2, 1)


def find_restatements(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the before and after means of zone-months where the feed inserts or changes readings.

    A single aggregation over the union selects the latest file row and feed message for each hour,
    which avoids a join.
    """
    file_rows = filter_valid_readings(landed, "zone_id").select(
        "zone_id", "ts", F.struct(*DELIVERY_ORDER).alias("stored")
    )
    messages = filter_valid_readings(feed, "zone_id").select(
        "zone_id", "ts", F.struct(*MESSAGE_ORDER).alias("sent")
    )
    latest_per_hour = (
        file_rows.unionByName(messages, allowMissingColumns=True)
        .groupBy("zone_id", "ts")
        .agg(F.max("stored").alias("stored"), F.max("sent").alias("sent"))
        .withColumn(
            "wins", F.expr("stored IS NULL OR sent.received_at >= stored.landed_at")
        )
    )
    is_changed = "sent.ci_direct != stored.ci_direct OR sent.cfe_pct != stored.cfe_pct"
    monthly_stats = latest_per_hour.groupBy(
        "zone_id", month_index("ts").alias("month")
    ).agg(
        F.expr("count_if(stored IS NULL) AS n_inserted"),
        F.expr(f"count_if(wins AND ({is_changed})) AS n_changed"),
        F.expr("avg(stored.ci_direct) AS carbon_before"),
        F.expr("avg(IF(wins, sent.ci_direct, stored.ci_direct)) AS carbon_after"),
        F.expr("avg(stored.cfe_pct) AS cfe_before"),
        F.expr("avg(IF(wins, sent.cfe_pct, stored.cfe_pct)) AS cfe_after"),
    )
    return monthly_stats.filter("n_inserted + n_changed > 0").withColumn(
        "month", month_label("month")
    )


def compare_means_as_of(landed: DataFrame, as_of: datetime) -> DataFrame:
    """Compare annual zone means from files landed before `as_of` with those from all files."""
    before_cutoff = F.col("landed_at") < timestamp_literal(as_of)
    readings = current_readings(
        landed, past=F.max(F.when(before_cutoff, F.struct(*DELIVERY_ORDER)))
    )
    return readings.groupBy(F.year("ts").alias("year"), "zone_id").agg(
        F.count("past").alias("n_then"),
        F.avg("past.ci_direct").alias("carbon_then"),
        F.avg("past.cfe_pct").alias("cfe_then"),
        F.count("*").alias("n_now"),
        F.avg("ci_direct").alias("carbon_now"),
        F.avg("cfe_pct").alias("cfe_now"),
    )


def measure_duplicate_bias(landed: DataFrame) -> DataFrame:
    """Compare annual zone means before and after deduplication."""
    sum_exprs = {f"{name}_sum": F.sum(column) for name, column in MEASURES.items()}
    readings = current_readings(landed, n_rows=F.count("*"), **sum_exprs)
    return readings.groupBy(F.year("ts").alias("year"), "zone_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_readings"),
        (F.sum("carbon_sum") / F.sum("n_rows")).alias("carbon_all_rows"),
        F.avg("ci_direct").alias("carbon_current"),
        (F.sum("cfe_sum") / F.sum("n_rows")).alias("cfe_all_rows"),
        F.avg("cfe_pct").alias("cfe_current"),
    )


def count_current_rows_by_file(landed: DataFrame) -> DataFrame:
    """For each file with valid rows, count those that are still the current reading of their hour.

    Ties go to the greatest file path, so identical copies of a file cannot supersede each other.
    """
    valid_rows = filter_valid_readings(landed, "zone_id")
    current_rows = max_row_per_key_partitioned(
        valid_rows, ["zone_id", "ts"], [*DELIVERY_ORDER, "file_path"]
    )
    return (
        valid_rows.groupBy("file_path")
        .agg(row_count("n_usable"))
        .join(
            current_rows.groupBy("file_path").agg(row_count("n_current")),
            "file_path",
            "left",
        )
        .fillna(0, "n_current")
        .withColumn("is_superseded", F.col("n_current") == 0)
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published monthly zone means that the feed restates, with their new values.

    Returns one row per zone and month where the feed inserts an hour, or changes one with a message
    at least as recent as its file. The `_before` means are null for months found only in the feed.
    """
    return find_restatements(READINGS.read(spark, data_dir), FEED.read(spark, data_dir))


def annual_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annual means as of 1 February 2024 with the current means, to explain changes.

    Returns one row per year and zone. Both sides are deduplicated; the point-in-time columns
    (`_then`) use only files that landed before that date.
    """
    return compare_means_as_of(READINGS.read(spark, data_dir), AUDIT_DATE)


def annual_repeat_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and revised deliveries bias the annual means.

    The reports count every delivered row. Returns one row per year and zone with those means, the
    means of the deduplicated readings, and both row counts.
    """
    return measure_duplicate_bias(READINGS.read(spark, data_dir))


def superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landed files that are fully superseded by later deliveries and can be archived.

    Returns one row per file with valid rows. Removing every file flagged `is_superseded` leaves the
    current readings unchanged.
    """
    return count_current_rows_by_file(READINGS.read(spark, data_dir))

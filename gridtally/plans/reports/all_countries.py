"""Resumable job that builds the annual and monthly reports for every country in a single scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    month_label,
    month_index,
    year_label,
    year_of_month,
)
from gridtally.functions.paths import country_code, is_result_path
from gridtally.functions.validity import is_filled
from gridtally.operators import stats
from gridtally.operators.readings import CORE_FIELDS, filter_valid_readings
from gridtally.plans.reports import annual, monthly
from gridtally.plans.reports.inputs import (
    FileChoice,
    HourlyInput,
    WarehouseInput,
    as_input,
)
from gridtally.sinks import report_files
from gridtally.storage.workspace import materialize, run_folder

_REPORT_FILE_GLOB = "query[12]_*.csv"


def run(
    spark: SparkSession, source: HourlyInput | str, file_format: str, result_dir: str
) -> DataFrame:
    """Publish all reports from `source`, usually a directory path, and return their manifest."""
    fields = (*CORE_FIELDS, "zone_id")
    return publish(
        as_input(spark, source).table(file_format, fields, FileChoice()), result_dir
    )


def publish(readings: DataFrame, result_dir: str) -> DataFrame:
    """Write missing or stale report files and return a manifest of all report files.

    Up-to-date files from a previous, possibly interrupted, run are not rewritten.
    """
    rows = materialize(_build_file_rows(readings))
    lines = report_files.build_file_lines(
        rows, "section_no", "position", "date", "zone_id"
    )
    report_files.publish(
        report_files.filter_stale_files(lines, result_dir, _REPORT_FILE_GLOB),
        result_dir,
    )
    return rows.groupBy("file_name", "country_code").agg(
        stats.row_count("n_lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("carbon_mean").alias("carbon_total"),
        F.sum("cfe_mean").alias("cfe_total"),
    )


def _build_file_rows(readings: DataFrame) -> DataFrame:
    file_partials = stats.compute_partials(
        filter_valid_readings(readings),
        "file_path",
        "zone_id",
        month_index("ts").alias("month"),
    )
    # Rows that count only toward the monthly report are grouped under a null zone.
    annual_zone = F.when(~is_result_path() & is_filled("zone_id"), F.col("zone_id"))
    partials = materialize(
        stats.merge(
            file_partials, country_code(), annual_zone.alias("zone_id"), "month"
        )
    )

    years = stats.merge(
        partials.dropna(subset="zone_id"),
        "country_code",
        year_of_month("month").alias("date"),
        "zone_id",
    )
    months = stats.merge(partials, "country_code", "month")
    months = stats.finalize_partials(months).select(
        "country_code", month_label("month").alias("date"), *stats.MEAN_COLUMNS
    )
    annual_rows = annual.build_file_rows(stats.finalize_partials(years), "zone_id")
    return annual_rows.withColumn("date", year_label("date")).unionByName(
        monthly.file_rows(monthly.build_sections(months)), allowMissingColumns=True
    )


def all_reports_resumable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the annual, monthly and ranking files for every country, and return their manifest.

    Returns one row per file: country, data line count, date range, and the sums of the means as a
    checksum. A rerun in the same directory writes only missing or stale files.
    """
    result_dir = output_dir or run_folder(spark, "all-reports")
    return run(spark, WarehouseInput(spark, data_dir), "parquet", result_dir)

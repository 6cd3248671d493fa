"""Differences in how the annual report's text and table modes parse the same CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.paths import is_result_path
from gridtally.operators.readings import CORE_FIELDS
from gridtally.plans.reports.annual import TEXT_PARSERS
from gridtally.sources.csv_lines import read_in_both_modes
from gridtally.sources.warehouse import CSV_LINES


def compare_modes(lines: DataFrame) -> DataFrame:
    """Compute each mode's valid line count and mean carbon intensity per input file."""
    fields = (*CORE_FIELDS, "zone_name")
    is_valid = F.expr(" AND ".join(f"by_header.{name} IS NOT NULL" for name in fields))
    text_ci = "by_position.ci_direct"
    table_ci = F.when(is_valid, F.col("by_header.ci_direct"))
    return (
        read_in_both_modes(lines.filter(~is_result_path()), TEXT_PARSERS, fields)
        .groupBy("file_path", "is_refused")
        .agg(
            F.count(text_ci).alias("n_text"),
            F.avg(text_ci).alias("carbon_text"),
            F.count(table_ci).alias("n_table"),
            F.avg(table_ci).alias("carbon_table"),
        )
    )


def report_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the CSV files that make the annual report differ between text and table mode.

    Returns one row per input file. Text mode drops lines with quoted commas and misreads reordered
    columns; table mode rejects entire files and drops lines with invalid timestamps.
    """
    return compare_modes(CSV_LINES.read(spark, data_dir))

"""File inventory, combined statistics and reconciliation for the three landing folders."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.paths import country_code, is_result_path
from gridtally.operators import stats
from gridtally.operators.readings import CORE_FIELDS, filter_valid_readings
from gridtally.operators.skew import repartition_and_aggregate
from gridtally.plans.reports.inputs import parse_csv_lines
from gridtally.plans.reports.monthly import DEFAULT_COUNTRY
from gridtally.sources.columns import normalize
from gridtally.sources.warehouse import CONVERTED, CSV_LINES, READINGS
from gridtally.storage.workspace import materialize

_COMPARED_FIELDS = ("zone_id", *CORE_FIELDS)


def build_file_inventory(
    sources: Mapping[str, DataFrame], country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """List each source's files with their row count, country and the reports that would read them."""
    row_counts = (
        _union_sources(sources, "file_path")
        .groupBy("source_table", "file_path")
        .agg(stats.row_count())
    )
    files = materialize(
        row_counts.select("source_table", "file_path", country_code(), "n_rows")
    )
    # Safe to broadcast: there are at most 676 two-letter country codes.
    file_counts = files.groupBy("source_table", "country_code").agg(
        stats.row_count("country_files")
    )
    return files.join(
        F.broadcast(file_counts), ["source_table", "country_code"]
    ).select(
        *files.columns,
        (~is_result_path()).alias("in_annual"),
        (F.col("country_code") == country).alias("in_monthly"),
        "country_files",
    )


def compute_combined_statistics(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute yearly zone statistics across all sources, with row counts in `n_<source>`."""
    source_counts = [
        F.count_if(F.col("source_table") == name).alias(f"n_{name}") for name in sources
    ]
    return (
        filter_valid_readings(_union_sources(sources, *_COMPARED_FIELDS), "zone_id")
        .groupBy(F.year("ts").alias("year"), "zone_id")
        .agg(*source_counts, *stats.aggregates("mean", "min", "max"))
    )


def reconcile(csv_readings: DataFrame, parquet_readings: DataFrame) -> DataFrame:
    """Count matched, CSV-only and Parquet-only readings per zone and year.

    The inputs are compared as multisets. Counting each distinct reading per source takes one
    shuffle, whereas a join would fan out on duplicates. Nearly all readings are distinct, so they
    are aggregated in partitions of bounded size.
    """
    counts = repartition_and_aggregate(
        filter_valid_readings(
            _union_sources(
                {"csv": csv_readings, "parquet": parquet_readings}, *_COMPARED_FIELDS
            ),
            "zone_id",
        ),
        _COMPARED_FIELDS,
        F.expr("count_if(source_table = 'csv') AS n_csv"),
        F.expr("count_if(source_table = 'parquet') AS n_parquet"),
    ).withColumn("n_both", F.least("n_csv", "n_parquet"))
    return counts.groupBy("zone_id", F.year("ts").alias("year")).agg(
        F.expr("sum(n_both) AS n_matched"),
        F.expr("sum(n_csv - n_both) AS n_only_csv"),
        F.expr("sum(n_parquet - n_both) AS n_only_parquet"),
    )


def _union_sources(sources: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    labelled_sources = (
        df.select(F.lit(name).alias("source_table"), *columns)
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, labelled_sources)


def converted_parquet_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize converted Parquet data to the canonical schema so that any job can read it.

    No rows are dropped and invalid values never fail the job: malformed timestamps, malformed
    numbers and empty strings become null. `country_code` is derived from the file name.
    """
    return normalize(CONVERTED.read(spark, data_dir)).select("*", country_code())


def file_country_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with the country parsed from its name, to help find misnamed files.

    Returns one row per table and file with its row count, whether the annual and monthly reports
    would read it, and the number of files in that table with the same country code.
    """
    tables = (READINGS, CSV_LINES, CONVERTED)
    return build_file_inventory(
        {table.name: table.read(spark, data_dir) for table in tables}
    )


def mixed_source_annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly zone statistics over the union of the typed, CSV and converted sources.

    Returns one row per year and zone id, with the row count from each source. Readings are not
    deduplicated across sources.
    """
    return compute_combined_statistics(
        {
            "typed": READINGS.read(spark, data_dir),
            "csv": parse_csv_lines(CSV_LINES.read(spark, data_dir), _COMPARED_FIELDS),
            "converted": normalize(CONVERTED.read(spark, data_dir)),
        }
    )


def csv_parquet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV and typed Parquet readings to detect lossy conversions.

    Rows match on timestamp, zone id and both reported measures, and each row matches at most once.
    Returns one row per zone and year with the matched count and each source's unmatched count.
    """
    csv_readings = parse_csv_lines(CSV_LINES.read(spark, data_dir), _COMPARED_FIELDS)
    return reconcile(csv_readings, READINGS.read(spark, data_dir))

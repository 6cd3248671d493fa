"""Export hourly readings as standard CSV files, partitioned by country and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.paths import country_code
from gridtally.sinks.csv_export import CsvExport
from gridtally.sources.warehouse import READINGS
from gridtally.storage.workspace import run_folder


def export_readings(readings: DataFrame, path: str) -> CsvExport:
    """Export readings with a non-null timestamp, overwriting any previous export at `path`."""
    sink = CsvExport(readings.sparkSession, path)
    timestamped_readings = readings.dropna(subset="ts")
    sink.replace(
        timestamped_readings.withColumns(
            {"country_code": country_code(), "year": F.year("ts")}
        )
    )
    return sink


def country_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export readings to CSV for downstream tools and return the rows read back from the files.

    All rows with a timestamp are exported, including duplicates. Values round-trip exactly, except
    that timestamps lose fractional seconds, and empty strings, NaN and infinities become null.
    """
    path = output_dir or run_folder(spark, "csv-export")
    return export_readings(READINGS.read(spark, data_dir), path).read()

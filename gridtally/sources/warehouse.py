"""The five Parquet tables that the named queries read, stored at `<data_dir>/<name>.parquet`.

Schemas are explicit, so opening a table triggers no inference job and a type mismatch is an error.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtally import schema
from gridtally.storage.filesystem import literal_pattern


class WarehouseTable(NamedTuple):
    """A table stored as a single Parquet file or a folder of Parquet files."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table as a batch DataFrame."""
        path = f"{literal_pattern(data_dir)}/{self.name}.parquet"
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a plain path to be a folder, whereas a glob can also match a file.
        return reader.parquet(f"{literal_pattern(data_dir)}/{{{self.name}.parquet}}")


READINGS = WarehouseTable("hourly_readings", schema.LANDED_READINGS)
CSV_LINES = WarehouseTable("hourly_csv_lines", schema.CSV_LINES)
CONVERTED = WarehouseTable("hourly_converted", schema.CONVERTED_READINGS)
FEED = WarehouseTable("hourly_feed", schema.FEED_MESSAGES)
COUNTRIES = WarehouseTable("countries", schema.COUNTRIES)

TABLES = (READINGS, CSV_LINES, CONVERTED, FEED, COUNTRIES)

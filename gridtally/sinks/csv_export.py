"""Export hourly readings as CSV files that use the standard header and round-trip losslessly."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridtally.functions.validity import filled_or_null, finite_or_null
from gridtally.operators.skew import repartition_for_write
from gridtally.schema import FIELD_NAMES, FIELDS, NUMBER, TEXT, TIME, TIME_FORMAT
from gridtally.sources.columns import canonicalize_names
from gridtally.storage.filesystem import Folder, literal_pattern

# Quoted line breaks make a CSV file unsplittable, so a single task has to read all of it.
MAX_ROWS_PER_FILE = 1_000_000
# Write without a shuffle unless that would produce smaller files, or more per task, than this.
MIN_MEAN_ROWS_PER_FILE = 2_000
MAX_OPEN_FILES = 512

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_PARTITION_COLUMNS = ("country_code", "year")
_POINTER_FILE = "current.json"
_CLEANERS = {TIME: F.col, NUMBER: finite_or_null, TEXT: filled_or_null}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
}


class CsvExport:
    """A versioned CSV export stored at `path`.

    Each export writes `country_code=<code>/year=<year>/*.csv` to a new subfolder. `current.json`
    points to it only once the write is complete, so consumers never see a partial export.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def replace(self, readings: DataFrame) -> None:
        """Export readings, which need `country_code` and `year`. Fractional seconds are dropped."""
        name = f"export-{uuid.uuid4().hex}"
        fields = [
            _CLEANERS[field.type](field.name).alias(field.heading) for field in FIELDS
        ]
        with _partition_for_write(
            readings.select(*fields, *_PARTITION_COLUMNS)
        ) as rows:
            writer = rows.write.options(
                maxRecordsPerFile=MAX_ROWS_PER_FILE, **_CSV_OPTIONS
            )
            writer.partitionBy(*_PARTITION_COLUMNS).csv(self._folder.child(name))
        self._folder.write_json(_POINTER_FILE, {"folder": name})

    def location(self) -> str:
        """Return the folder of the current export."""
        return self._folder.child(self._folder.read_json(_POINTER_FILE)["folder"])

    def superseded(self) -> list[str]:
        """List the folders of earlier exports. They are safe to delete but never removed here."""
        folders = map(self._folder.child, self._folder.find("export-*"))
        return sorted(set(folders) - {self.location()})

    def read(self) -> DataFrame:
        """Read the current export, failing on a mismatched header or a malformed line."""
        schema = StructType(
            [StructField(field.heading, field.type) for field in FIELDS]
        )
        reader = self._spark.read.schema(
            schema.add("country_code", TEXT).add("year", "integer")
        )
        path = literal_pattern(self.location())
        csv_reader = reader.options(
            multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
        )
        return canonicalize_names(csv_reader.csv(path)).select(
            *_PARTITION_COLUMNS, *FIELD_NAMES
        )


@contextmanager
def _partition_for_write(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows to write inside the `with` block, repartitioning only if necessary.

    Keeping the input partitioning avoids both a shuffle and a sort, because the session is
    temporarily configured to let a task keep one file open per output partition.
    """
    if not _can_skip_shuffle(rows):
        yield repartition_for_write(rows, *_PARTITION_COLUMNS)
        return
    conf = rows.sparkSession.conf
    previous_limit = conf.get(_OPEN_FILES_SETTING)
    # Spark falls back to sorting as soon as the limit is reached.
    conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES + 1)
    try:
        yield rows
    finally:
        conf.set(_OPEN_FILES_SETTING, previous_limit)


def _can_skip_shuffle(rows: DataFrame) -> bool:
    """Check that the input splits use at least half the cores and write few, large enough files."""
    files = (
        rows.withColumn("split", F.spark_partition_id())
        .groupBy("split", *_PARTITION_COLUMNS)
        .count()
    )
    splits = files.groupBy("split").agg(
        F.count("*").alias("n_files"), F.sum("count").alias("size")
    )
    within_limits = (
        (2 * F.count("*") >= rows.sparkSession.sparkContext.defaultParallelism)
        & (F.max("n_files") <= MAX_OPEN_FILES)
        & (F.sum("size") >= MIN_MEAN_ROWS_PER_FILE * F.sum("n_files"))
    )
    return bool(splits.select(within_limits).first()[0])

"""Read landing folders into the same schemas as the warehouse tables.

Filters on `file_path` are pushed down to the file listing, so other files are never opened.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.operators.skew import prepare_lookup
from gridtally.sources.columns import normalize


def read_parquet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load readings with canonical names and types, plus the source `file_path` of each row.

    Column names may vary between files, but the same name with two types is an error. Rows that
    already have a `file_path` keep it.
    """
    rows = spark.read.option("mergeSchema", True).parquet(folder)
    path_columns = ["file_path"] if "file_path" in rows.columns else []
    return normalize(
        rows.withColumn("file_path", F.coalesce(*path_columns, _source_path()))
    )


def read_text_folder(
    spark: SparkSession, folder: str | Sequence[str], file_filter: Column | None = None
) -> DataFrame:
    """Read the files that match `file_filter` as rows of `file_path`, `line_no` and `line_text`."""
    lines = _locate_lines(spark.read.text(folder))
    return number_lines(lines if file_filter is None else lines.filter(file_filter))


def scan_text_folder(
    spark: SparkSession, folder: str, file_filter: Column | None = None
) -> DataFrame:
    """Like `read_text_folder`, for jobs that only need to identify each file's first line.

    That line has the file's lowest `line_no`; the other numbers are arbitrary and may be null. This
    avoids the extra pass that counts the lines.
    """
    lines = _locate_lines(spark.read.text(folder))
    sort_key = F.when(F.col("split") == 0, F.monotonically_increasing_id())
    filtered = lines if file_filter is None else lines.filter(file_filter)
    return filtered.select("file_path", sort_key.alias("line_no"), "line_text")


def stream_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files as they arrive. Apply `number_lines` to each micro-batch."""
    return _locate_lines(spark.readStream.text(folder))


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1. The input must still be in read order.

    A large file is read in many splits, and the lines of a split get consecutive ids. Counting
    each split therefore gives the offset from id to line number, and no file has to be sorted.
    """
    lines = raw_lines.withColumn("id", F.monotonically_increasing_id())
    running_count = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_path", "split")
        .agg(F.count("*").alias("n_lines"), F.max("id").alias("last_id"))
        .select(
            "file_path", "split", (running_count - F.col("last_id")).alias("offset")
        )
    )
    return lines.join(prepare_lookup(offsets), ["file_path", "split"]).select(
        "file_path", (F.col("id") + F.col("offset")).alias("line_no"), "line_text"
    )


def _locate_lines(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        _source_path().alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )


def _source_path() -> Column:
    """Return the source file path without the percent-encoding that Spark adds."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))

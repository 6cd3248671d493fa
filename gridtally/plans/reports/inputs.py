"""Hourly input sources, file formats and parsing modes for the reports."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.paths import is_country_file, is_result_path
from gridtally.plans.ingest.store import ReadingStore
from gridtally.sources.columns import normalize
from gridtally.sources.csv_lines import ValidatedFiles
from gridtally.sources.csv_summaries import SummarySpec, summarize_by_header
from gridtally.sources.folders import read_parquet_folder, scan_text_folder
from gridtally.sources.warehouse import CONVERTED, CSV_LINES, READINGS


class Mode(StrEnum):
    """How input files are parsed and validated."""

    TEXT = "text"
    """Lines are split on every comma and parsed by position."""
    TABLE = "table"
    """Headers and timestamps are validated, and quoted fields are supported."""


class Format(StrEnum):
    """Input file format."""

    CSV = "csv"
    PARQUET = "parquet"


def is_text_mode(mode: str, file_format: str) -> bool:
    """Return whether `mode` is text mode. Raise ValueError for an unsupported mode/format pair."""
    mode_and_format = Mode(mode), Format(file_format)
    if mode_and_format == (Mode.TEXT, Format.PARQUET):
        raise ValueError("text mode reads CSV files only; use table mode for Parquet")
    return mode_and_format[0] is Mode.TEXT


@dataclass(frozen=True)
class FileChoice:
    """Filter on the input files a job reads. Matches all files by default."""

    country: str | None = None
    skip_results: bool = False

    def condition(self) -> Column:
        """Return the filter predicate on `file_path`."""
        matches_country = is_country_file(self.country) if self.country else F.lit(True)
        return (
            matches_country & ~is_result_path()
            if self.skip_results
            else matches_country
        )


class HourlyInput(ABC):
    """Storage-independent interface for reading hourly input files."""

    @abstractmethod
    def lines(self, file_filter: FileChoice) -> DataFrame:
        """Read `file_path`, `line_no` and `line_text` from the matching CSV files."""

    @abstractmethod
    def readings(self, file_filter: FileChoice) -> DataFrame:
        """Read `file_path` and the typed fields from the matching Parquet files."""

    def table(
        self, file_format: str, fields: Sequence[str], file_filter: FileChoice
    ) -> DataFrame:
        """Read `file_path` and the typed `fields` from the matching files in either format."""
        if Format(file_format) is Format.CSV:
            return parse_csv_lines(self.lines(file_filter), fields)
        return self.readings(file_filter).select("file_path", *fields)

    def summarized(
        self,
        file_format: str,
        fields: Sequence[str],
        file_filter: FileChoice,
        spec: SummarySpec,
    ) -> DataFrame:
        """Aggregate the rows of `table` according to `spec` in a single scan, even for CSV."""
        if Format(file_format) is Format.CSV:
            return summarize_by_header(self.lines(file_filter), fields, spec)
        return spec.of(self.readings(file_filter))


@dataclass(frozen=True)
class LandingFolder(HourlyInput):
    """A directory of CSV or Parquet files, or a store populated by the ingest job.

    Files that do not match the filter are pruned from the listing and never opened.
    """

    spark: SparkSession
    path: str

    def lines(self, file_filter: FileChoice) -> DataFrame:
        return scan_text_folder(self.spark, self.path, file_filter.condition())

    def readings(self, file_filter: FileChoice) -> DataFrame:
        store = ReadingStore(self.spark, self.path)
        if not store.exists():
            return read_parquet_folder(self.spark, self.path).filter(
                file_filter.condition()
            )
        rows = store.readings().filter(file_filter.condition())
        return (
            rows.filter(F.col("country_code") == file_filter.country)
            if file_filter.country
            else rows
        )


@dataclass(frozen=True)
class WarehouseInput(HourlyInput):
    """Input from the warehouse tables. `converted` selects string-valued over typed readings."""

    spark: SparkSession
    data_dir: str
    converted: bool = False

    def lines(self, file_filter: FileChoice) -> DataFrame:
        return CSV_LINES.read(self.spark, self.data_dir).filter(file_filter.condition())

    def readings(self, file_filter: FileChoice) -> DataFrame:
        if self.converted:
            return normalize(
                CONVERTED.read(self.spark, self.data_dir).filter(
                    file_filter.condition()
                )
            )
        return READINGS.read(self.spark, self.data_dir).filter(file_filter.condition())


def as_input(spark: SparkSession, source: HourlyInput | str) -> HourlyInput:
    """Return `source` if it is an `HourlyInput`; otherwise wrap the path in a `LandingFolder`."""
    return (
        source if isinstance(source, HourlyInput) else LandingFolder(spark, str(source))
    )


def parse_csv_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse CSV lines into `file_path` and typed `fields`, logging and skipping rejected files."""
    return ValidatedFiles(lines).log_refusals().records(*fields)

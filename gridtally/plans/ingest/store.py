"""Load landed CSV files into a validated, typed Parquet store, with a quarantine and a ledger."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.paths import country_code
from gridtally.operators.skew import repartition_for_write, prepare_lookup
from gridtally.schema import FIELD_NAMES
from gridtally.sources.csv_lines import ValidatedFiles
from gridtally.sources.csv_repair import repair_rejected_lines
from gridtally.sources.warehouse import CSV_LINES
from gridtally.storage.table import Table
from gridtally.storage.workspace import run_folder

QUARANTINE_COLUMNS = ("file_path", "line_no", "reason", "line_text")

# Partition value for rejected lines. It cannot collide with a country code.
_REJECTED_PARTITION = "rejected"


class ReadingStore:
    """Parquet store of validated readings and quarantined lines, rooted at `path`.

    Each load parses and writes its input once: readings are partitioned by country and rejected
    lines go to a dedicated partition. The ledger is committed last and records the active load for
    each file. This makes loads atomic and allows a file to be reloaded, even with fewer lines or
    none, without rewriting the rows of other files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = Table(spark, f"{path}/lines", partition_by=["country_code"])
        self._ledger = Table(spark, f"{path}/ledger", key=["file_path"])

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._ledger.exists()

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata recorded by committed loads."""
        return self._ledger.progress()

    def load(self, lines: DataFrame, **progress: Any) -> None:
        """Load complete files, replacing any rows previously loaded from the same paths."""
        validated_files = ValidatedFiles(lines).log_refusals()
        load_no = self._lines.progress().get("load_no", 0) + 1
        is_rejected = F.isnotnull("reason")
        rows = validated_files.validated().withColumns(
            {
                "line_text": F.when(is_rejected, F.col("line_text")),
                "load_no": F.lit(load_no),
                "country_code": F.when(is_rejected, _REJECTED_PARTITION).otherwise(
                    country_code()
                ),
            }
        )
        written_rows = self._lines.add(
            repartition_for_write(rows, "country_code"), load_no=load_no
        )

        committed_progress = self.progress()
        aborted_loads = [
            *committed_progress.get("stopped_loads", []),
            *range(committed_progress.get("load_no", 0) + 1, load_no),
        ]
        entries = self._ledger_entries(validated_files.files, written_rows).withColumn(
            "load_no", F.lit(load_no)
        )
        self._ledger.add(
            entries, load_no=load_no, stopped_loads=aborted_loads, **progress
        )

    def recover(self) -> None:
        """Repair quarantined lines where possible and append them as readings.

        Repaired rows keep their `reason` and `load_no`, so a single write also removes them from
        the quarantine, and reloading their file replaces them along with its other rows.
        """
        repaired = repair_rejected_lines(self._rejected()).withColumns(
            {"line_text": F.lit(None).cast("string"), "country_code": country_code()}
        )
        rows = repaired.select(*self._lines.read().columns)
        self._lines.add(repartition_for_write(rows, "country_code"), has_recovered=True)

    def readings(self) -> DataFrame:
        """Return accepted lines as typed readings. Filtering on `country_code` prunes partitions."""
        return self._accepted().select(
            "file_path", "line_no", "country_code", *FIELD_NAMES
        )

    def recovered(self) -> DataFrame:
        """Return readings recovered from the quarantine, with their original rejection reason."""
        rows = self._accepted().filter("reason IS NOT NULL")
        return rows.select("file_path", "line_no", "reason", *FIELD_NAMES)

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their file path, line number and rejection reason."""
        return self._rejected().select(*QUARANTINE_COLUMNS)

    def ledger(self) -> DataFrame:
        """Return each file's rejection status, line counts and timestamp range as of its load."""
        return self._ledger.read().drop("is_reload", "load_no")

    def _ledger_entries(self, files: DataFrame, written_rows: DataFrame) -> DataFrame:
        loaded_ts = F.when(F.isnull("reason"), F.col("ts"))
        file_stats = written_rows.groupBy("file_path").agg(
            F.count(loaded_ts).alias("n_loaded"),
            F.count("reason").alias("n_rejected"),
            F.min(loaded_ts).alias("first_ts"),
            F.max(loaded_ts).alias("last_ts"),
        )
        existing_files = files.limit(0)
        if self.exists():
            existing_files = self._ledger.matching(
                files, ["file_path"], span="file_path"
            )
        return (
            files.select("file_path", "is_refused")
            .join(file_stats, "file_path", "left")
            .join(
                existing_files.select("file_path", F.lit(True).alias("is_reload")),
                "file_path",
                "left",
            )
            .fillna({"n_loaded": 0, "n_rejected": 0, "is_reload": False})
        )

    def _accepted(self) -> DataFrame:
        return self._current().filter(F.col("country_code") != _REJECTED_PARTITION)

    def _rejected(self) -> DataFrame:
        rejected = self._current().filter(F.col("country_code") == _REJECTED_PARTITION)
        if not self._lines.progress().get("has_recovered"):
            return rejected
        return rejected.join(self.recovered(), ["file_path", "line_no"], "left_anti")

    def _current(self) -> DataFrame:
        """Return lines from each file's latest committed load. Only reloaded files need a lookup."""
        lines = self._lines.read()
        committed_progress = self.progress()
        is_complete = F.col("load_no") <= committed_progress.get("load_no", 0)
        reloads = (
            self._ledger.read()
            .filter(F.col("is_reload") & is_complete)
            .selectExpr("file_path AS reloaded_path", "load_no AS reload_no")
        )
        is_superseded = F.expr("file_path = reloaded_path AND load_no < reload_no")
        committed_lines = lines.filter(
            is_complete & ~F.col("load_no").isin(committed_progress["stopped_loads"])
        )
        return committed_lines.join(prepare_lookup(reloads), is_superseded, "left_anti")


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the lines that fail validation, and return them."""
    rejected = ValidatedFiles(lines).validated().dropna(subset="reason")
    return Table(lines.sparkSession, path).replace(rejected.select(*QUARANTINE_COLUMNS))


def csv_to_parquet_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files into a typed store so that downstream jobs need not parse them again.

    Returns one row per accepted line, with its file and line number, as read back from the store. A
    line must have exactly eleven fields, a valid timestamp, a zone id and both reported measures.
    """
    store = ReadingStore(spark, output_dir or run_folder(spark, "reading-store"))
    store.load(CSV_LINES.read(spark, data_dir))
    return store.readings()


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV lines for later repair, and return them.

    `reason` is the first failed check, in this order: `bad_header` (all lines of a rejected file),
    `blank`, `repeated_header`, `field_count`, `bad_time`, `no_zone`, `bad_number`.
    """
    path = output_dir or run_folder(spark, "quarantine")
    return quarantine(CSV_LINES.read(spark, data_dir), path)


def csv_quarantine_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair quarantined CSV lines and append them to the typed store to reduce data loss.

    Returns one row per recovered line, with its original rejection `reason`. Handles unexpected or
    missing headers, wrong field counts, ISO and day-first timestamps, decimal commas and percent
    signs; other lines stay quarantined. Runs an initial load if the store does not exist.
    """
    store = ReadingStore(spark, output_dir or run_folder(spark, "reading-store"))
    if not store.exists():
        store.load(CSV_LINES.read(spark, data_dir))
    store.recover()
    return store.recovered()

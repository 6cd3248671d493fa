"""Compute aggregates per CSV file in a single pass over the text.

A file's first line determines which of its lines are included, and checking it up front would scan
the input twice. Every file is therefore aggregated as if it had the standard header, and the same
aggregation checks its actual first line. Only the few files that differ are corrected afterwards.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.operators.skew import broadcast_if_small, estimated_bytes
from gridtally.sources.csv_lines import (
    Parsers,
    log_refused_files,
    read_by_header,
    read_by_position,
)
from gridtally.storage.workspace import materialize_with_metrics

# Maximum number of paths to list in an IN filter, which lets the scan prune all other files.
MAX_NAMED_FILES = 1000


class SummarySpec(NamedTuple):
    """Defines `aggregates` over readings that match `condition`, by `file_path` and `keys`."""

    keys: Mapping[str, Column]
    aggregates: Sequence[Column]
    condition: Column

    def of(self, readings: DataFrame) -> DataFrame:
        """Filter and aggregate rows that are already known to be readings."""
        keys = (key.alias(name) for name, key in self.keys.items())
        return (
            readings.filter(self.condition)
            .groupBy("file_path", *keys)
            .agg(*self.aggregates)
        )


def summarize_by_header(
    lines: DataFrame, fields: Collection[str], spec: SummarySpec
) -> DataFrame:
    """Aggregate the same rows as `ValidatedFiles.records`, logging and excluding refused files."""
    rows = read_by_header(lines, fields)
    is_refused = F.min_by(F.when(F.col("is_reading"), True), "line_no")
    summaries, refused = _summarize(rows, spec, is_refused)
    log_refused_files(refused.starts.select("file_path"), refused.n_files)
    return refused.dropped_from(summaries)


def summarize_by_position(
    lines: DataFrame, parsers: Parsers, spec: SummarySpec
) -> DataFrame:
    """Aggregate the lines for which every parser returns a non-null value.

    A file's first line is treated as its header and dropped wherever it recurs. A real header
    already fails to parse, so only files that start with a reading are read again. That line is
    matched by its 64-bit hash, since aggregating its text would make Spark sort all lines.
    """
    line_hash = F.xxhash64("line_text")
    first_line_hash = F.min_by(F.when(F.col("is_reading"), line_hash), "line_no")
    summaries, headerless = _summarize(
        read_by_position(lines, parsers), spec, first_line_hash
    )
    if not headerless.n_files:
        return summaries
    data_lines = headerless.joined_to(lines).filter(line_hash != F.col("start"))
    recomputed = spec.of(read_by_position(data_lines, parsers).filter("is_reading"))
    return headerless.dropped_from(summaries).unionByName(recomputed)


class _FlaggedFiles:
    """Files flagged by their first line, given in `starts` as `file_path` and `start`.

    A short list is also collected to the driver for use as an IN filter.
    """

    def __init__(self, starts: DataFrame, n_files: int, n_bytes: int) -> None:
        self.starts, self.n_files = starts, n_files
        self._side = broadcast_if_small(starts, n_bytes=n_bytes)
        self._named = None
        if n_files <= MAX_NAMED_FILES:
            self._named = dict(starts.collect()) if n_files else {}

    def dropped_from(self, rows: DataFrame) -> DataFrame:
        """Exclude the rows that belong to flagged files."""
        if self._named is None:
            return rows.join(self._side, "file_path", "left_anti")
        return rows.filter(~F.col("file_path").isin(*self._named))

    def joined_to(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to flagged files, joined with each file's `start`."""
        if self._named is not None:
            rows = rows.filter(F.col("file_path").isin(*self._named))
        return rows.join(self._side, "file_path")


def _summarize(
    rows: DataFrame, spec: SummarySpec, start: Column
) -> tuple[DataFrame, _FlaggedFiles]:
    """Return the summary of all readings and the files whose `start` aggregate is not null."""
    is_included = (F.col("is_reading") & spec.condition).eqNullSafe(True)
    keys = {name: F.when(is_included, key) for name, key in spec.keys.items()} | {
        "counts": is_included
    }
    columns = ["file_path", *keys]
    groups = rows.withColumns(keys).groupingSets([columns, ["file_path"]], *columns)
    totals = groups.agg(*spec.aggregates, start.alias("start"))
    # `counts` is null only in rows from the file-level grouping set.
    is_flagged = "counts IS NULL AND start IS NOT NULL"
    totals, metrics = materialize_with_metrics(
        totals.filter(f"counts OR ({is_flagged})"),
        n_files=F.count_if(F.expr(is_flagged)),
        n_bytes=estimated_bytes(totals.select("file_path", "start"), is_flagged),
    )
    starts = totals.filter(is_flagged).select("file_path", "start")
    return totals.filter("counts").drop("counts", "start"), _FlaggedFiles(
        starts, **metrics
    )

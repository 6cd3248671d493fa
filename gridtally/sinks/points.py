"""Build time-series points and write them to a folder or a caller-supplied client.

A point is a row with `series` (measurement and tags), `time_ns` and `line` (line protocol).
Points are upserted by series and time, so delivery is idempotent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from itertools import batched
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    epoch_nanos,
    from_epoch_micros,
    month_index,
    timestamp_literal,
)
from gridtally.functions.formatting import format_line_protocol, format_series_key
from gridtally.storage.filesystem import Folder
from gridtally.storage.table import Table
from gridtally.storage.workspace import stage_to_parquet

# Supported years for point timestamps, well inside the range of 64-bit nanoseconds.
FIRST_YEAR = 1700
LAST_YEAR = 2200

_MIN_TIMESTAMP = datetime(1678, 1, 1)


@dataclass(frozen=True)
class Target:
    """A named collection of points. A retention of 0 days keeps them indefinitely.

    `FolderSink` partitions them by month, unless `is_summary` is set and retention is unlimited.
    """

    name: str
    retention_days: int = 0
    is_summary: bool = False

    def earliest(self, now: datetime | None = None) -> datetime:
        """Return the retention cutoff as of `now` (naive UTC, defaults to the current time)."""
        if not self.retention_days:
            return _MIN_TIMESTAMP
        now = now or datetime.now(UTC).replace(tzinfo=None)
        return now - min(timedelta(days=self.retention_days), now - _MIN_TIMESTAMP)


def as_points(
    rows: DataFrame,
    measurement: str,
    tags: Sequence[str],
    fields: Sequence[str],
    time: Column,
) -> DataFrame:
    """Add `series`, `time_ns` and `line` to rows; `time` is a UTC timestamp or date."""
    keyed_rows = rows.withColumns(
        {"series": format_series_key(measurement, tags), "time_ns": epoch_nanos(time)}
    )
    return keyed_rows.withColumn(
        "line", format_line_protocol("series", fields, "time_ns")
    )


class PointSink(Protocol):
    """A destination for time-series points."""

    def earliest(self, target: Target) -> datetime:
        """Return the retention cutoff. Older points would expire at once and can be skipped."""

    def deliver(self, target: Target, points: DataFrame) -> None:
        """Create the target if it is missing and upsert points, one per series and time."""


class FolderSink:
    """Stores each target as a table under one folder, for use without a database.

    `now` is the naive UTC reference time for retention and defaults to the current time.
    """

    def __init__(
        self, spark: SparkSession, path: str, now: datetime | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._now = now

    def earliest(self, target: Target) -> datetime:
        """Return the retention cutoff. An existing target keeps its original retention period."""
        return self._as_created(target).earliest(self._now)

    def deliver(self, target: Target, points: DataFrame) -> None:
        """Upsert new or changed points that have not expired, preserving all their columns."""
        if not self._folder.exists(f"{target.name}.json"):
            self._folder.write_json(f"{target.name}.json", asdict(target))
        table = self._table(target.name)
        points = points.filter(_is_at_or_after(self.earliest(target)))
        if not table.exists():
            table.replace(points)
            return
        points = stage_to_parquet(points)
        stored = table.matching(points, table.key, span="time_ns")
        changed = stage_to_parquet(
            points.join(stored, "line", "left_anti").select(*points.columns)
        )
        if not changed.isEmpty():
            table.add(changed)
        self.expire(target.name)

    def expire(self, name: str) -> None:
        """Remove points older than the target's retention period."""
        target = self._as_created(Target(name))
        if target.retention_days:
            cutoff = target.earliest(self._now)
            self._table(name).cut_off(
                cutoff.year * 12 + cutoff.month - 1, _is_at_or_after(cutoff)
            )

    def read(self, name: str) -> DataFrame:
        """Read the points of a target."""
        return self._table(name).read()

    def superseded(self, name: str) -> list[str]:
        """List the folders of a target's expired points. The sink never deletes them."""
        return self._table(name).superseded()

    def _as_created(self, target: Target) -> Target:
        if not self._folder.exists(f"{target.name}.json"):
            return target
        return Target(**self._folder.read_json(f"{target.name}.json"))

    def _table(self, name: str) -> Table:
        target = self._as_created(Target(name))
        month = None
        if target.retention_days or not target.is_summary:
            month = month_index(from_epoch_micros(F.expr("time_ns div 1000")))
        return Table(
            self._spark, self._folder.child(name), ["series", "time_ns"], period=month
        )


class PointClient(Protocol):
    """A connection to a time-series database. It is pickled and used on the executors."""

    def ensure_target(self, target: Target) -> None:
        """Create the target with its retention period if it does not exist."""

    def write(self, target: Target, lines: Sequence[str]) -> None:
        """Write one batch of line protocol, raising on failure."""


@dataclass(frozen=True)
class ClientSink:
    """Sends points in batches directly from the executors. The database enforces retention."""

    client: PointClient
    batch_size: int = 5000

    def earliest(self, target: Target) -> datetime:
        """Return the oldest timestamp that the database would still accept."""
        return target.earliest()

    def deliver(self, target: Target, points: DataFrame) -> None:
        """Send every unexpired point at least once; a retried task overwrites its own points."""
        client, batch_size = self.client, self.batch_size

        def write_partition(rows: Iterator[Row]) -> None:
            for batch in batched((row.line for row in rows), batch_size):
                client.write(target, batch)

        client.ensure_target(target)
        points.filter(_is_at_or_after(self.earliest(target))).select(
            "line"
        ).foreachPartition(write_partition)


def _is_at_or_after(cutoff: datetime) -> Column:
    return F.col("time_ns") >= epoch_nanos(timestamp_literal(cutoff))

"""A Parquet table with atomic overwrites, appends and upserts.

Spark's overwrite mode deletes the old rows before the new ones are written, and its append mode
duplicates rows when a job restarts. Here each write goes to a new data directory and then commits a
small versioned manifest that lists the table's current directories. A partial write is never
listed, so it is invisible to readers and does not block the next write. The manifest also records
the writer's progress, so a restarted job knows exactly what has been committed.

A table supports one writer at a time. Files are never deleted; `superseded` lists obsolete paths.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions import ColumnOrName
from gridtally.operators.skew import (
    repartition_for_write,
    is_small,
    split_possible_matches,
)
from gridtally.storage.filesystem import Folder

# Number of same-generation directories that are compacted into one of the next generation. This
# keeps the directories to read logarithmic in the number of small writes a stream has made.
MERGE_FAN_IN = 8
_NEVER_MERGED = -1
_PERIOD = "stored_period"


@dataclass
class _Manifest:
    version: int = 0
    key: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    generations: list[int] = field(default_factory=list)
    schema: dict[str, Any] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    first_periods: dict[str, int] = field(default_factory=dict)


class Table:
    """A table stored at `path`. With a `key`, newer rows replace all older rows with the same key.

    The key is saved in the manifest, so readers can omit it. `period` is an expression giving a
    row's calendar period as an integer, such as a month index. If there is a key, it must determine
    the period. Files are partitioned by period, so lookups scan only the partitions they need.

    `block` is a coarser-grained form of the key, such as zone and day. It lets reads and lookups
    avoid shuffling blocks that contain no key from a later write or from the lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        period: Column | None = None,
        block: Sequence[ColumnOrName] = (),
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._period = period
        self._block = list(block)
        self._known = _Manifest()
        self.key = list(key) or self._manifest().key

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def progress(self) -> dict[str, Any]:
        """Return the committed progress metadata, such as the last batch ID."""
        return dict(self._manifest().progress)

    def read(self) -> DataFrame:
        """Return a snapshot of the table, which is unaffected by later writes."""
        writes = self._all_writes()
        last_write = len(self._known.folders) - 1
        if not self._block or not last_write:
            return self._standing(writes)
        base = writes.filter("_write = 0")
        deltas = writes.filter("_write > 0")
        affected, unaffected = split_possible_matches(base, deltas, self._block)
        possibly_stale = affected.union(deltas.filter(F.col("_write") < last_write))
        current = unaffected.union(deltas.filter(F.col("_write") == last_write))
        return self._standing(writes, among=possibly_stale).union(
            current.drop("_write", _PERIOD)
        )

    def matching(
        self, lookup_df: DataFrame, join_cols: Sequence[str], span: str
    ) -> DataFrame:
        """Semi-join the table with `lookup_df`, which must be materialized, on `join_cols`.

        Intended for looking up a small batch in a large table. Files in other periods, or outside
        the range of the `span` column in `lookup_df`, are skipped. The remaining rows are shuffled
        only if `lookup_df` is too large to broadcast. If the table has a key, `join_cols` and
        `span` must be part of it. If it has a block, `join_cols` must determine the block.
        """
        keys = lookup_df.select(*join_cols)
        can_broadcast = is_small(keys)
        candidates = self._all_writes().filter(self._may_hold(lookup_df, span))
        if self._block and not can_broadcast:
            candidates, _ = split_possible_matches(candidates, keys, self._block)
        keys = F.broadcast(keys) if can_broadcast else keys.distinct()
        return self._standing(candidates.join(keys, list(join_cols), "left_semi"))

    def period_column(self) -> Column:
        """Return the `period` expression, aliased to its partition column name."""
        return self._period.alias(_PERIOD)

    def replace(self, df: DataFrame, **progress: Any) -> DataFrame:
        """Overwrite the table with `df`, and return the rows read back from storage.

        If `df` includes the `period_column`, it is assumed to be partitioned by it already and is
        written without repartitioning.
        """
        previous = self._manifest()
        schema = df.drop(_PERIOD).schema
        data_dir = self._write(df)
        self._publish(previous, [data_dir], [_NEVER_MERGED], schema, progress)
        return self._scan(data_dir, schema).drop(_PERIOD)

    def add(self, df: DataFrame, **progress: Any) -> DataFrame:
        """Upsert `df` by key, or append it if there is no key, and return the rows as written."""
        previous = self._manifest()
        new_dir = self._write(df)
        data_dirs = [*previous.folders, new_dir]
        generations = [*previous.generations, 0]
        while generations[-MERGE_FAN_IN:] == [generations[-1]] * MERGE_FAN_IN:
            compacted = self._standing(
                self._writes(data_dirs[-MERGE_FAN_IN:], df.schema)
            )
            if self._period is None:
                compacted = compacted.hint("rebalance", *self._partition_by)
            data_dirs[-MERGE_FAN_IN:] = [self._write(compacted)]
            generations[-MERGE_FAN_IN:] = [generations[-1] + 1]
        self._publish(previous, data_dirs, generations, df.schema, progress)
        return self._scan(new_dir, df.schema).drop(_PERIOD)

    def cut_off(self, period: int, keep_condition: Column) -> None:
        """Delete all rows before `period`, and the rows within it that fail `keep_condition`.

        Earlier periods are only excluded in the manifest, so at most the retained rows of the
        boundary period are rewritten.
        """
        previous = self._manifest()
        writes = self._all_writes()
        boundary = self._standing(writes.filter(F.col(_PERIOD) == period))
        data_dirs = list(previous.folders)
        generations = list(previous.generations)
        if not boundary.filter(~keep_condition).isEmpty():
            data_dirs.append(self._write(boundary.filter(keep_condition)))
            generations.append(0)
            period += 1
        elif writes.filter(F.col(_PERIOD) < period).isEmpty():
            return
        cutoffs = {
            data_dir: max(period, previous.first_periods.get(data_dir, period))
            for data_dir in previous.folders
        }
        schema = StructType.fromJson(previous.schema)
        self._publish(
            replace(previous, first_periods=cutoffs), data_dirs, generations, schema, {}
        )

    def superseded(self) -> list[str]:
        """Return obsolete paths, which are safe to delete while no job is using the table."""
        manifest = self._manifest()
        obsolete = set(self._folder.find("rows-*")) - set(manifest.folders)
        for data_dir, cutoff in manifest.first_periods.items():
            partition_dirs = self._folder.find(f"{data_dir}/{_PERIOD}=*")
            obsolete |= {
                name for name in partition_dirs if int(name.rpartition("=")[2]) < cutoff
            }
        return [self._folder.child(name) for name in sorted(obsolete)]

    def _may_hold(self, lookup_df: DataFrame, span: str) -> Column:
        """Build a Parquet pushdown filter from the `span` range and periods of `lookup_df`.

        The bounds are collected as strings to avoid conversion to Python's local time zone.
        """
        # The number of calendar periods is bounded, so they are safe to collect.
        periods = F.lit(None) if self._period is None else F.collect_set(self._period)
        bounds = F.min(span).cast("string"), F.max(span).cast("string")
        *bounds, periods = lookup_df.agg(*bounds, periods).first()
        low, high = (
            F.lit(bound).cast(lookup_df.schema[span].dataType) for bound in bounds
        )
        if periods is None:
            return F.col(span).between(low, high)
        return F.col(span).between(low, high) & (
            F.isnull(_PERIOD) | F.col(_PERIOD).isin(periods)
        )

    def _write(self, df: DataFrame) -> str:
        data_dir = f"rows-{uuid.uuid4().hex}"
        partition_cols = self._partition_by
        if self._period is not None:
            partition_cols = [_PERIOD, *partition_cols]
            if _PERIOD not in df.columns:
                df = repartition_for_write(
                    df.withColumn(_PERIOD, self._period), *partition_cols
                )
        df.write.parquet(self._folder.child(data_dir), partitionBy=partition_cols)
        return data_dir

    def _scan(self, data_dir: str, schema: StructType) -> DataFrame:
        """Read a directory's retained rows with their period (null if not partitioned by it)."""
        schema = StructType(list(schema)).add(_PERIOD, "long")
        df = self._spark.read.schema(schema).parquet(self._folder.pattern(data_dir))
        if data_dir in self._known.first_periods:
            df = df.filter(F.col(_PERIOD) >= self._known.first_periods[data_dir])
        return df.select(*schema.names) if self._partition_by else df

    def _all_writes(self) -> DataFrame:
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(
                f"nothing has been written to {self._folder.path} yet"
            )
        return self._writes(manifest.folders, StructType.fromJson(manifest.schema))

    def _writes(self, data_dirs: Sequence[str], schema: StructType) -> DataFrame:
        """Union the directories' rows, adding each directory's zero-based index as `_write`."""
        scans = (
            self._scan(data_dir, schema).withColumn("_write", F.lit(index))
            for index, data_dir in enumerate(data_dirs)
        )
        return reduce(DataFrame.union, scans)

    def _standing(self, writes: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Return the rows of `among` (default: `writes`) that no later write has superseded."""
        df = writes if among is None else among
        if not self.key:
            return df.drop("_write", _PERIOD)
        # Aggregate only the keys of later writes, so that a large initial write is just filtered.
        latest = (
            writes.filter("_write > 0")
            .groupBy(*self.key)
            .agg(F.max("_write").alias("_newest"))
        )
        same_key = [
            F.col(f"rows.{name}") == F.col(f"later.{name}") for name in self.key
        ]
        is_superseded = [*same_key, F.col("_write") < F.col("_newest")]
        current = df.alias("rows").join(
            latest.alias("later"), is_superseded, "left_anti"
        )
        return current.drop("_write", _PERIOD)

    def _publish(
        self,
        previous: _Manifest,
        data_dirs: list[str],
        generations: list[int],
        schema: StructType,
        progress: dict[str, Any],
    ) -> None:
        version = previous.version + 1
        if self._folder.exists(_manifest_name(version)):
            raise RuntimeError(
                f"another job has written to {self._folder.path} in the meantime"
            )
        progress = previous.progress | progress
        cutoffs = {
            name: cutoff
            for name, cutoff in previous.first_periods.items()
            if name in data_dirs
        }
        manifest = _Manifest(
            version,
            self.key,
            data_dirs,
            generations,
            schema.jsonValue(),
            progress,
            cutoffs,
        )
        self._folder.write_json(_manifest_name(version), asdict(manifest))
        self._known = manifest

    def _manifest(self) -> _Manifest:
        """Return the latest manifest.

        Versions are contiguous, so an exponential search finds it without listing the directory.
        """
        version, stride = self._known.version, 1
        while stride:
            if self._folder.exists(_manifest_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._known.version:
            self._known = _Manifest(**self._folder.read_json(_manifest_name(version)))
        return self._known


def _manifest_name(version: int) -> str:
    return f"_manifest-{version:010d}.json"

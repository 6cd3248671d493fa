"""Sharding balanced by byte size, using a fixed number of virtual slots.

Each record is hashed to a slot, and a small versioned map assigns slots to shards. When the data or
shard count changes, the map is updated incrementally, so most records stay in their shard and only
moved slots need to be fetched again. Small slots share a file and large slots are split across
files, so task size does not grow with slot size.

    <target>/map-000001.json     slot map; writing it commits the version
    <target>/<data>/shard=<n>/   Parquet files, in the directory referenced by the map
"""

import math
import uuid
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.llm import arrays
from gridtally.operators.skew import find_keys_having, transform_with_hot_keys
from gridtally.storage.filesystem import Folder
from gridtally.storage.workspace import stage_to_parquet

RECORD_OVERHEAD = 16
_UNASSIGNED = -1
# Above this file count, the target file size is increased to keep the layout table bounded.
_MAX_FULL_FILES = 2**19


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards.

    Slots are assigned by text hash, so identical texts share a shard. `scattered` lists slots too
    large for any shard; their records are salted by id to spread them across all slots.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    @classmethod
    def blank(cls, n_slots: int) -> "SlotMap":
        """Create a version 0 map with all slots unassigned."""
        return cls(0, 0, [_UNASSIGNED] * n_slots, [])

    def slot(self, record_id: Column, text: Column, *salts: Column) -> Column:
        """Return a record's virtual slot. Non-null `salts` distinguish duplicate records."""
        n_slots = F.lit(len(self.shard_of_slot))
        keys = [text], [text, record_id, *salts]
        by_text, by_id = (F.pmod(F.xxhash64(*key), n_slots) for key in keys)
        return (
            F.when(by_text.isin(self.scattered), by_id).otherwise(by_text).cast("int")
        )

    def rebalanced(
        self, slot_bytes: np.ndarray, n_shards: int, tolerance: float
    ) -> "SlotMap":
        """Return the next version of the map, rebalanced across `n_shards`.

        Unassigned slots go to the least loaded shard, largest slot first. If any shard then
        deviates from the mean load by more than `tolerance`, slots move from overloaded shards to
        the least loaded one, provided neither crosses the mean.
        """
        shards = np.array(self.shard_of_slot)
        largest_first = np.argsort(-slot_bytes, kind="stable")
        is_assigned = (shards != _UNASSIGNED) & (shards < n_shards)
        loads = np.bincount(
            shards[is_assigned], slot_bytes[is_assigned], n_shards
        ).astype(float)
        slot_counts = np.bincount(shards[is_assigned], minlength=n_shards)
        for slot in largest_first[~is_assigned[largest_first]]:
            # Balance empty slots by slot count so that future records are spread evenly.
            shards[slot] = (loads if slot_bytes[slot] else slot_counts).argmin()
            loads[shards[slot]] += slot_bytes[slot]
            slot_counts[shards[slot]] += 1

        excess = loads - loads.mean()
        if np.abs(excess).max() > tolerance * loads.mean():
            for slot in largest_first:
                source, target = shards[slot], excess.argmin()
                if 0 < slot_bytes[slot] <= min(excess[source], -excess[target]):
                    shards[slot] = target
                    excess[[source, target]] += -slot_bytes[slot], slot_bytes[slot]
        return SlotMap(self.version + 1, n_shards, shards.tolist(), self.scattered)

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard has changed since `previous`."""
        return np.flatnonzero(
            np.not_equal(self.shard_of_slot, previous.shard_of_slot)
        ).tolist()


class ShardStore:
    """Versioned, append-only storage for a sharded table. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs: DataFrame,
        n_shards: int,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        n_slots: int = 8192,
        tolerance: float = 0.01,
        file_bytes: int = 256 * 2**20,
    ) -> SlotMap:
        """Write all rows as a new version, rebalancing the latest slot map to fit them.

        A record's size is the UTF-8 byte length of its text (0 for null) plus `RECORD_OVERHEAD`.
        `n_slots` is fixed by the first version; use at least 100 per shard. Each task writes one
        file of about `file_bytes`.

        All rows and columns are preserved, regardless of their values. Rows with the same id and
        text stay adjacent unless their total size exceeds a file or shard, in which case they are
        salted by input position. Empty input produces a complete map and empty shards.
        """
        base_map = self.slot_map() or SlotMap.blank(n_slots)
        keyed_df = docs.select(
            F.col(id_col).alias("id"),
            F.col(text_col).cast("string").alias("text"),
            F.lit(None).cast("long").alias("copy"),
            F.struct("*").alias("record"),
        )
        slot_bytes, slot_rows = _compute_slot_totals(keyed_df, base_map)
        shard_bytes = slot_bytes.sum() / n_shards
        file_bytes = max(file_bytes, math.ceil(slot_bytes.sum() / _MAX_FULL_FILES))

        max_bytes = min(shard_bytes, file_bytes)
        is_skewed = slot_bytes > min(shard_bytes, np.median(slot_bytes) + max_bytes)
        skewed_slots = np.flatnonzero(is_skewed & (slot_rows > 1))
        if len(skewed_slots):
            keyed_df = _salt_duplicates(
                keyed_df, base_map, skewed_slots.tolist(), float(max_bytes)
            )
            oversized_slots = skewed_slots[
                slot_bytes[skewed_slots] > shard_bytes
            ].tolist()
            base_map = replace(
                base_map, scattered=sorted({*base_map.scattered, *oversized_slots})
            )
            slot_bytes, slot_rows = _compute_slot_totals(keyed_df, base_map)
        slot_map = base_map.rebalanced(slot_bytes, n_shards, tolerance)

        assigned_df, n_files = _assign_files(
            keyed_df, slot_map, slot_bytes, slot_rows, file_bytes
        )
        output_df = _repartition_by_file(assigned_df, n_files)
        data_dir = f"data-{slot_map.version:06d}-{uuid.uuid4().hex}"
        output_df.write.partitionBy("shard").parquet(self._folder.child(data_dir))
        self._folder.write_json(
            _slot_map_filename(slot_map.version),
            {
                "map": asdict(slot_map),
                "data": data_dir,
                "schema": output_df.schema.jsonValue(),
            },
        )
        return slot_map

    def slot_map(self, version: int | None = None) -> SlotMap | None:
        """Return the slot map for `version` (default: latest), or None if it does not exist."""
        manifest = self._stored(version)
        return manifest and SlotMap(**manifest["map"])

    def read(self, version: int | None = None) -> DataFrame:
        """Read `version` (default: latest), with the original columns in the `record` struct.

        The other columns are `virtual_slot`, `size`, `position` (consecutive from 0 within each
        shard) and `shard`.
        """
        manifest = self._stored(version)
        if manifest is None:
            raise FileNotFoundError(
                f"no shards have been written to {self._folder.path}"
            )
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(self._folder.pattern(manifest["data"]))

    def _stored(self, version: int | None) -> dict | None:
        names = self._folder.find(
            "map-*.json" if version is None else _slot_map_filename(version)
        )
        return self._folder.read_json(names[-1]) if names else None


def _slot_map_filename(version: int) -> str:
    return f"map-{version:06d}.json"


def _assign_slots(keyed_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each `record` with its `virtual_slot`, `size` and within-slot sort hash, `order`."""
    return keyed_df.select(
        slot_map.slot(F.col("id"), F.col("text"), F.col("copy")).alias("virtual_slot"),
        _record_size().alias("size"),
        F.xxhash64("id", "text", "copy").alias("order"),
        "record",
    )


def _record_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def _compute_slot_totals(keyed_df: DataFrame, slot_map: SlotMap) -> np.ndarray:
    return _compute_totals(
        _assign_slots(keyed_df, slot_map), "virtual_slot", len(slot_map.shard_of_slot)
    )


def _compute_totals(df: DataFrame, key_col: str, n_keys: int) -> np.ndarray:
    """Return the total bytes and row count per slot or segment."""
    aggregates = df.groupBy(key_col).agg(F.sum("size"), F.count("*")).toArrow()
    keys, *values = (column.to_numpy() for column in aggregates.columns)
    totals = np.zeros((2, n_keys), np.int64)
    totals[:, keys] = values
    return totals


def _salt_duplicates(
    keyed_df: DataFrame, slot_map: SlotMap, skewed_slots: list[int], max_bytes: float
) -> DataFrame:
    """Set a unique `copy` salt on duplicates in `skewed_slots` whose group exceeds `max_bytes`.

    The salts are materialized so that later passes and task retries see the same values.
    """
    hashed_df = keyed_df.withColumn("content", F.xxhash64("id", "text"))
    skewed_df = hashed_df.filter(
        slot_map.slot(F.col("id"), F.col("text")).isin(skewed_slots)
    )
    hot_keys = find_keys_having(
        skewed_df, ["content"], (F.count("*") > 1) & (F.sum(_record_size()) > max_bytes)
    )

    def add_salt(duplicates_df: DataFrame) -> DataFrame:
        return stage_to_parquet(
            duplicates_df.withColumn("copy", F.monotonically_increasing_id())
        )

    return transform_with_hot_keys(hashed_df, hot_keys, lambda df: df, add_salt).drop(
        "content"
    )


def _assign_files(
    keyed_df: DataFrame,
    slot_map: SlotMap,
    slot_bytes: np.ndarray,
    slot_rows: np.ndarray,
    file_bytes: int,
) -> tuple[DataFrame, int]:
    """Return the records with their slots and `_plan_file_layout` columns, and the file count.

    A slot larger than a file is split into segments that cover equal ranges of the `order` hash.
    """
    n_segments = np.maximum(-(-slot_bytes // file_bytes), 1)
    offsets = arrays.offsets_of(n_segments)
    slots = np.arange(len(n_segments), dtype=np.int32)
    splits = pa.table(
        {"virtual_slot": slots, "first_segment": offsets[:-1], "n_segments": n_segments}
    )
    segment_in_slot = F.shiftright(
        (F.shiftright("order", 32) + 2**31) * F.col("n_segments"), 32
    )
    segmented_df = _join_lookup_table(_assign_slots(keyed_df, slot_map), splits)
    segmented_df = segmented_df.withColumn(
        "segment", F.col("first_segment") + segment_in_slot
    )

    has_splits = offsets[-1] > len(slots)
    totals = (
        _compute_totals(segmented_df, "segment", offsets[-1])
        if has_splits
        else (slot_bytes, slot_rows)
    )
    layout = _plan_file_layout(
        np.repeat(slot_map.shard_of_slot, n_segments), *totals, file_bytes
    )
    return _join_lookup_table(segmented_df, layout), layout["file"][-1].as_py() + 1


def _join_lookup_table(df: DataFrame, lookup: pa.Table) -> DataFrame:
    """Broadcast join `lookup` on its first column.

    The lookup table has one row per slot, plus at most `_MAX_FULL_FILES` more.
    """
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(lookup)), lookup.column_names[0]
    )


def _plan_file_layout(
    segment_shards: np.ndarray, n_bytes: np.ndarray, n_rows: np.ndarray, file_bytes: int
) -> pa.Table:
    """Return each segment's shard, file, and that file's starting position within the shard."""
    segments = np.argsort(segment_shards, kind="stable")
    shards = segment_shards[segments]
    shard_starts = np.searchsorted(shards, shards)
    byte_offsets, row_offsets = (
        offsets[:-1] - offsets[shard_starts]
        for offsets in map(arrays.offsets_of, (n_bytes[segments], n_rows[segments]))
    )
    is_file_start = arrays.is_run_start(shards, byte_offsets // file_bytes)
    file_ids = np.cumsum(is_file_start) - 1
    return pa.table(
        {
            "segment": segments,
            "shard": shards.astype(np.int32),
            "file": file_ids.astype(np.int32),
            "first_position": row_offsets[is_file_start][file_ids],
        }
    )


def _repartition_by_file(assigned_df: DataFrame, n_files: int) -> DataFrame:
    """Shuffle once into one partition per file and add each record's `position` in its shard."""
    partitioned_df = assigned_df.repartitionById(n_files, "file")
    file_window = Window.partitionBy("shard", "file").orderBy("virtual_slot", "order")
    position = F.col("first_position") + F.row_number().over(file_window) - 1
    return partitioned_df.select(
        "record", "virtual_slot", "size", position.alias("position"), "shard"
    )

"""Skew handling, and join and partitioning strategies based on measured data size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName
from gridtally.storage.workspace import materialize_with_metrics

Transform = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 48 * 2**20
MAX_GROUP_ROWS = 1_000_000
PORTION_ROWS = 500_000
# The full set of bucket IDs fits within `MAX_BROADCAST_BYTES`.
MATCH_BUCKETS = 2**21

_BYTES_PER_CELL = 16
_KEY_BUCKETS = 4096
# Unsplit groups must be small relative to a partition, since several may hash to the same task.
_MIN_GROUPS_PER_PARTITION = 10
_WRITE_SALTS = 16
# Above this bucket occupancy, too few rows would be pruned to justify a second scan.
_MAX_OCCUPIED_FRACTION = 0.75


def estimated_bytes(rows: DataFrame, predicate: str = "true") -> Column:
    """Return an aggregate estimating the in-memory size of the flat rows matching `predicate`."""
    string_bytes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([str(_BYTES_PER_CELL * len(rows.columns)), *string_bytes])
    return F.expr(f"coalesce(sum(IF({predicate}, {row_bytes}, 0)), 0)")


def is_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, n_bytes: int | None = None
) -> bool:
    """Check if flat, materialized rows fit in `max_bytes`; measure them if `n_bytes` is None."""
    if n_bytes is None:
        n_bytes = rows.select(estimated_bytes(rows)).first()[0]
    return n_bytes <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, n_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes `is_small`.

    Larger DataFrames use a regular join, where adaptive query execution (AQE) splits hot keys.
    """
    return F.broadcast(rows) if is_small(rows, max_bytes, n_bytes) else rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its large source table.

    Spark overestimates an aggregate's size and would shuffle the large table before runtime
    statistics are available, so the aggregate is materialized and measured first.
    """
    return _prepare_lookup_with_size(rows)[0]


def _prepare_lookup_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    rows, metrics = materialize_with_metrics(rows, n_bytes=estimated_bytes(rows))
    return broadcast_if_small(rows, n_bytes=metrics["n_bytes"]), metrics["n_bytes"]


def join_aggregate(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazily join a per-key aggregate to `rows`, allowing hot keys to be split across tasks.

    AQE splits a skewed key only if both sides come directly from a shuffle. An aggregate on the
    join keys does not, so it is shuffled again. This uses the key hash rather than round-robin,
    because a retried task must route each row identically even if its sums round differently.
    """
    return rows.join(aggregated_df.repartition(F.xxhash64(*keys)), list(keys), how)


def find_keys_having(
    rows: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame | None:
    """Return a lookup of the keys that satisfy the aggregate `condition`, or None if none do."""
    matching_df = rows.groupBy(*keys).agg(condition.alias("is_met")).filter("is_met")
    matching_df, n_bytes = _prepare_lookup_with_size(matching_df.select(*keys))
    return matching_df if n_bytes else None


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows, or None if there are none."""
    return find_keys_having(rows, keys, F.count("*") > max_rows)


def transform_with_hot_keys(
    rows: DataFrame,
    hot_keys: DataFrame | None,
    default_transform: Transform,
    hot_transform: Transform,
) -> DataFrame:
    """Apply `hot_transform` to rows with `hot_keys`, and the cheaper default to the rest.

    Both transforms must return the same columns.
    """
    if hot_keys is None:
        return default_transform(rows)
    regular_df, hot_df = (
        rows.join(hot_keys, hot_keys.columns, how) for how in ("left_anti", "left_semi")
    )
    return default_transform(regular_df).unionByName(hot_transform(hot_df))


def split_possible_matches(
    rows: DataFrame, other_df: DataFrame, join_keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches with `other_df` on `join_keys` and definite non-matches.

    Neither part is shuffled, so a later join only needs to shuffle the first. The hash buckets
    occupied by `other_df` are computed eagerly and broadcast; their count has a fixed upper bound.
    """
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(MATCH_BUCKETS))
    occupied_df = other_df.select(bucket.alias("_taken")).distinct()
    occupied_df, metrics = materialize_with_metrics(occupied_df, n_taken=F.count("*"))
    if metrics["n_taken"] > _MAX_OCCUPIED_FRACTION * MATCH_BUCKETS:
        return rows, rows.limit(0)
    occupied_df = F.broadcast(occupied_df)
    is_occupied = bucket == F.col("_taken")
    return rows.join(occupied_df, is_occupied, "left_semi"), rows.join(
        occupied_df, is_occupied, "left_anti"
    )


def repartition_and_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    in_ranges: bool = False,
    together: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by mostly unique keys, with at most about `PORTION_ROWS` rows per task.

    Map-side aggregation saves nothing on such keys and holds a whole input split in memory, and
    AQE sizes post-shuffle tasks by compressed bytes. The rows are therefore counted eagerly and
    shuffled unaggregated into as many partitions as needed. Counting by hash bucket also detects
    keys too frequent for one task, which are still pre-aggregated before the shuffle.

    With `in_ranges`, rows are range partitioned, which costs an extra scan to find the boundaries.
    The result can then be written partitioned by the first key without another shuffle.

    `together` is a subset of the keys. Rows with equal values in it are co-located, so a window
    over them needs no shuffle. Groups that may be too large for that are partitioned by all keys,
    and the added `is_crowded` column is true for all of their rows.
    """
    partition_keys = together or keys

    def aggregate(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*keys).agg(*aggregates)
        return (
            aggregated_df.withColumn("is_crowded", F.lit(False))
            if together
            else aggregated_df
        )

    def repartition(df: DataFrame, n_partitions: int) -> DataFrame:
        return (df.repartitionByRange if in_ranges else df.repartition)(
            n_partitions, *partition_keys
        )

    bucket = F.pmod(F.xxhash64(*partition_keys), F.lit(_KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    if n_rows <= PORTION_ROWS and not together:
        return aggregate(rows.repartition(keys[0]) if in_ranges else rows)
    max_rows = PORTION_ROWS / _MIN_GROUPS_PER_PARTITION if together else PORTION_ROWS
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > n_rows / _KEY_BUCKETS + max_rows
    ]
    # Leave headroom for a second sort, either for a window or for writing a union.
    rows_per_partition = (
        PORTION_ROWS / 2 if together or (in_ranges and hot_buckets) else PORTION_ROWS
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_rows / rows_per_partition), n_cores)
    if not hot_buckets:
        return aggregate(repartition(rows, n_partitions))
    regular_df = repartition(rows.filter(~bucket.isin(hot_buckets)), n_partitions)
    hot_df = rows.filter(bucket.isin(hot_buckets))
    if together:
        hot_aggregated_df = repartition_and_aggregate(hot_df, keys, *aggregates)
        return aggregate(regular_df).unionByName(
            hot_aggregated_df.withColumn("is_crowded", F.lit(True))
        )
    return aggregate(regular_df).unionByName(aggregate(hot_df))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key for a step that is expensive relative to its input size.

    AQE coalesces partitions by byte size and would otherwise run this work in only a few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance rows so that small output partitions get few files and hot ones get many tasks.

    The salt is derived from the input split, so only partitions spanning many splits are spread
    out. AQE splits any that are still too large.
    """
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % _WRITE_SALTS)
    return salted_df.hint("rebalance", *partition_cols, "_salt").drop("_salt")

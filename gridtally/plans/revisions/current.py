"""The current readings table: one row per zone and timestamp, upserted from the feed."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import utc_date, month_index
from gridtally.operators import stats
from gridtally.operators.readings import (
    DELIVERY_ORDER,
    get_latest_messages,
    current_readings,
    max_row_per_key,
    filter_valid_readings,
)
from gridtally.operators.skew import repartition_and_aggregate
from gridtally.sources.warehouse import FEED, READINGS
from gridtally.storage.table import Table
from gridtally.storage.workspace import materialize, run_folder

_KEY = ["zone_id", "ts"]


def deduplicate_readings(landed: DataFrame) -> DataFrame:
    """Return the latest reading per key, with the key's row count and distinct value count.

    Rows are pre-aggregated by value, so no per-key set of values is held in memory.
    """
    value_counts = repartition_and_aggregate(
        filter_valid_readings(landed, "zone_id"),
        [*_KEY, "ci_direct", "cfe_pct"],
        F.max("landed_at").alias("landed_at"),
        stats.row_count(),
    )
    latest = max_row_per_key(
        value_counts,
        _KEY,
        DELIVERY_ORDER,
        n_rows=F.sum("n_rows"),
        n_values=F.count("*"),
    )
    return latest.select(
        *_KEY, "ci_direct", "cfe_pct", "landed_at", "n_rows", "n_values"
    )


class CurrentReadings:
    """A readings table at `path`, partitioned by month, that supports upserts from the feed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        zone_day = ["zone_id", utc_date("ts")]
        self._table = Table(
            spark, path, key=_KEY, period=month_index("ts"), block=zone_day
        )

    def rebuild(self, landed: DataFrame) -> None:
        """Overwrite the table from landed files, deduplicating and partitioning in one shuffle."""
        self._table.replace(
            current_readings(landed, period=self._table.period_column()).selectExpr(
                "* EXCEPT (landed_at)",
                "landed_at AS updated_at",
                "'kept' AS action",
                "CAST(NULL AS BIGINT) AS message_id",
            )
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert messages that are newer than the stored readings, writing only those rows.

        A message wins a timestamp tie against a file row but not against itself, so the merge is
        idempotent.
        """
        # Unlike a checkpoint, caching preserves partitioning by key, which saves a join shuffle.
        messages = get_latest_messages(feed).persist(StorageLevel.DISK_ONLY)
        try:
            self._table.add(self._winners(messages))
        finally:
            messages.unpersist()

    def read(self) -> DataFrame:
        """Return the stored readings; `action` records the last merge action on each row."""
        return self._table.read().drop("message_id")

    def _winners(self, messages: DataFrame) -> DataFrame:
        """Return the messages that are new or newer than the stored row, in the table's schema."""
        message_keys = materialize(messages.select(*_KEY))
        existing = self._table.matching(message_keys, _KEY, span="ts").selectExpr(
            *_KEY, "updated_at", "message_id AS stored_id"
        )
        is_newer = """
            updated_at IS NULL OR received_at > updated_at
            OR (received_at = updated_at AND (stored_id IS NULL OR message_id > stored_id))
        """
        upserts = messages.join(existing, _KEY, "left").filter(is_newer)
        return upserts.selectExpr(
            *_KEY,
            "ci_direct",
            "cfe_pct",
            "received_at AS updated_at",
            "IF(updated_at IS NULL, 'inserted', 'updated') AS action",
            "message_id",
        )


def latest_readings_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated readings, one per zone and timestamp.

    Keeps the most recently landed valid row. `n_rows` counts the hour's valid deliveries and
    `n_values` their distinct value pairs; more than one pair means the reading was revised.
    """
    table = Table(spark, output_dir or run_folder(spark, "latest-readings"))
    return table.replace(deduplicate_readings(READINGS.read(spark, data_dir)))


def feed_upsert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the landed readings, upsert the feed messages, and return the merged table.

    Returns one row per zone and timestamp. `action` is `inserted` for an hour found only in the
    feed, `updated` if its latest message is at least as recent as its file, and otherwise `kept`.
    """
    table = CurrentReadings(spark, output_dir or run_folder(spark, "current-readings"))
    table.rebuild(READINGS.read(spark, data_dir))
    table.merge(FEED.read(spark, data_dir))
    return table.read()

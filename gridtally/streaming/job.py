"""Base classes for streaming jobs, with checkpointing and exactly-once writes to result tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.calendar import month_index
from gridtally.sources.warehouse import FEED, WarehouseTable
from gridtally.storage.table import Table
from gridtally.storage.workspace import materialize, run_folder


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `path`. Reuse the path to resume.

    Spark replays an interrupted micro-batch. Each table commits the batch ID atomically with the
    rows, so a replay skips the writes that are already committed.
    """

    source: WarehouseTable = FEED
    """The warehouse table that the job streams from."""
    key: Sequence[str] = ()
    """The upsert key of the result table. If empty, rows are appended."""
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.table = Table(spark, f"{path}/result", key=self.key, period=self.period())

    @classmethod
    def run(
        cls, spark: SparkSession, data_dir: str, path: str | None = None
    ) -> DataFrame:
        """Process all available warehouse data, resuming if `path` contains an earlier run."""
        job = cls(spark, path or run_folder(spark, cls.__name__))
        return job.catch_up(cls.source.stream(spark, data_dir))

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce each micro-batch."""

    def period(self) -> Column | None:
        """Return the result table's partition expression, needed by jobs that look up results."""
        return None

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The result table must be written last."""
        self.table.add(batch, batch=batch_id)

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def has_stored(self, batch_id: int) -> bool:
        """Return whether `store` has completed for this batch."""
        return is_batch_committed(self.table.progress(), batch_id)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as `1 minute`, or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes(stream)
            .writeStream.trigger(**trigger)
            .foreachBatch(self._take)
            .start(
                outputMode=self.output_mode,
                checkpointLocation=f"{self.path}/checkpoint",
            )
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def merged_with_stored(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge `df` with the stored rows for its keys. The last key column must be time-based."""
        if not self.table.exists():
            return df
        df = materialize(df)
        return merge_fn(
            df.unionByName(self.table.matching(df, self.key, span=self.key[-1]))
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if self.has_stored(batch_id):
            # Consume the replayed batch anyway: Spark commits its state only as the rows are read.
            batch.write.format("noop").mode("append").save()
        else:
            self.store(batch, batch_id)


class MessageJob(StreamJob):
    """A streaming job that deduplicates feed messages, however often or late they are redelivered.

    Processed messages are stored in the `messages` table. A streaming `dropDuplicates` would keep
    every ID in executor state indefinitely and shuffle all duplicates of a message to one task.
    Here duplicates are reduced before the shuffle. A duplicate has the same `ts` as the original,
    so each batch looks up its IDs only in the month partitions that it covers.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.messages = Table(spark, f"{path}/messages", period=month_index("ts"))

    @abstractmethod
    def updates(self, new_messages: DataFrame) -> DataFrame:
        """Return the result rows to insert or update. `new_messages` are already in `messages`."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(
            self.updates(self.first_deliveries(batch, batch_id)), batch=batch_id
        )

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch, then store and return the messages not seen in earlier batches."""
        if is_batch_committed(self.messages.progress(), batch_id):
            return self.messages.read().filter(F.col("batch_id") == batch_id)
        new_messages = batch.dropDuplicates(["message_id"])
        if self.messages.exists():
            new_messages = materialize(new_messages)
            existing = self.messages.matching(
                new_messages, ["message_id"], span="message_id"
            )
            new_messages = new_messages.join(existing, "message_id", "left_anti")
        with_batch_id = new_messages.withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        return self.messages.add(with_batch_id, batch=batch_id)


def is_batch_committed(progress: dict, batch_id: int) -> bool:
    """Return whether a table's progress metadata shows the batch as committed."""
    return progress.get("batch", -1) >= batch_id

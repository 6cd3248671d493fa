"""Streaming averages over the message feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    utc_date,
    hours_interval,
    month_label,
    month_index,
)
from gridtally.operators import stats
from gridtally.operators.readings import (
    CORE_FIELDS,
    MESSAGE_ORDER,
    max_row_per_key,
    filter_valid_readings,
)
from gridtally.storage.table import Table
from gridtally.streaming.job import MessageJob, is_batch_committed

LATE_AFTER_HOURS = 48
WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

_ZONE_MESSAGE_COLUMNS = ("message_id", "received_at", "zone_id", *CORE_FIELDS)


class LiveDailyMeans(MessageJob):
    """Computes daily zone means over on-time messages and routes late ones to the `late` table.

    Lateness depends on a message's own timestamps, not its position in the stream, so replays are
    deterministic.
    """

    key = ("zone_id", "day")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.late = Table(spark, f"{path}/late")

    def period(self) -> Column:
        return month_index("day")

    def changes(self, stream: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > F.col("ts") + hours_interval(LATE_AFTER_HOURS)
        return filter_valid_readings(stream, "zone_id").select(
            *_ZONE_MESSAGE_COLUMNS, is_late.alias("is_late")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = self.first_deliveries(batch, batch_id)
        if not is_batch_committed(self.late.progress(), batch_id):
            self.late.add(
                new_messages.filter("is_late").select(*_ZONE_MESSAGE_COLUMNS),
                batch=batch_id,
            )
        self.table.add(self.updates(new_messages), batch=batch_id)

    def updates(self, new_messages: DataFrame) -> DataFrame:
        is_on_time = ~F.col("is_late")
        agg_exprs = {
            "n_on_time": F.count_if(is_on_time),
            "n_late": F.count_if("is_late"),
            "carbon_sum": F.sum(F.when(is_on_time, F.col("ci_direct"))),
            "cfe_sum": F.sum(F.when(is_on_time, F.col("cfe_pct"))),
        }
        daily_totals = new_messages.groupBy("zone_id", utc_date("ts").alias("day")).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        sums = stats.merge_aggregates(dict.fromkeys(agg_exprs, "sum"))
        return self.merged_with_stored(
            daily_totals, lambda df: df.groupBy(*self.key).agg(*sums)
        )

    def result(self) -> DataFrame:
        means = (
            f"try_divide({name}_sum, n_on_time) AS {name}_mean"
            for name in stats.MEASURES
        )
        return self.table.read().selectExpr(*self.key, "n_on_time", "n_late", *means)


class LiveCountryWindows(MessageJob):
    """Computes each country's averages over 24-hour sliding windows with a six-hour slide."""

    key = ("country", "window_start")

    def period(self) -> Column:
        return month_index("window_start")

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream, "country").select(
            "message_id", "country", *CORE_FIELDS
        )

    def updates(self, new_messages: DataFrame) -> DataFrame:
        window_start = F.window("ts", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
            "window_start"
        )
        partials = stats.compute_partials(new_messages, "country", window_start)
        return self.merged_with_stored(partials, lambda df: stats.merge(df, *self.key))

    def result(self) -> DataFrame:
        return stats.finalize_partials(self.table.read()).selectExpr(
            *self.key, "n_rows AS n_messages", "carbon_mean", "carbon_max", "cfe_mean"
        )


class LiveRevisedMonths(MessageJob):
    """Computes monthly zone statistics from the latest revision of each hourly reading.

    A superseded value cannot be retracted from a minimum, so the months affected by a batch are
    recomputed from their stored messages.
    """

    key = ("zone_id", "month")

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream, "zone_id").select(
            *_ZONE_MESSAGE_COLUMNS, month_index("ts").alias("month")
        )

    def updates(self, new_messages: DataFrame) -> DataFrame:
        affected = new_messages
        if self.table.exists():
            affected = self.messages.matching(new_messages, self.key, span="month")
        latest = max_row_per_key(
            affected, [*self.key, "ts"], MESSAGE_ORDER, n_sent=F.count("*")
        )
        monthly_stats = latest.groupBy(*self.key).agg(
            stats.row_count("n_readings"),
            F.sum(F.col("n_sent") - 1).alias("n_superseded"),
            *stats.aggregates("mean", "min", "max"),
        )
        return monthly_stats.withColumn("month", month_label("month"))


def stream_daily_means_late_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute daily zone means, excluding late-arriving messages.

    Returns one row per zone and UTC day, with separate counts of on-time and late messages. The
    means cover messages received within 48 hours of their event time, and are null if there are
    none. Late messages go to a side table. Messages are deduplicated by ID, so distinct messages
    for the same hour all count.
    """
    return LiveDailyMeans.run(spark, data_dir, output_dir)


def stream_sliding_country_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute 24-hour sliding averages per country to smooth out the daily cycle.

    Returns one row per country and window. Windows start every six hours from midnight UTC, so a
    message is counted once in each of four windows, however late it arrives.
    """
    return LiveCountryWindows.run(spark, data_dir, output_dir)


def stream_revised_monthly_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute monthly zone statistics, excluding superseded values.

    Returns one row per zone and month. Only the last message received for each zone and timestamp
    is used; `n_superseded` counts the others.
    """
    return LiveRevisedMonths.run(spark, data_dir, output_dir)

"""Streaming jobs that monitor the grid and feed: latest readings, alerts and estimate quality."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import (
    MICROS_PER_HOUR,
    MICROS_PER_WEEK,
    epoch_micros,
    floor_div,
    from_epoch_micros,
)
from gridtally.functions.parsing import parse_flag
from gridtally.operators.intervals import merge_sessions
from gridtally.operators.readings import (
    MESSAGE_ORDER,
    max_row_per_key,
    filter_valid_readings,
)
from gridtally.operators.skew import prepare_lookup, spread
from gridtally.streaming.job import MessageJob, StreamJob

HIGH_CARBON_THRESHOLD = 400
SESSION_GAP = 3 * MICROS_PER_HOUR
MAX_MEASUREMENT_DELAY = 72 * MICROS_PER_HOUR
# A zone and hour with more pairs than this is salted across multiple tasks.
PAIRS_PER_SHARE = 100_000


class LiveBoard(StreamJob):
    """Tracks each zone's latest reading. A maximum is idempotent, so no deduplication is needed."""

    key = ("zone_id",)

    def changes(self, stream: DataFrame) -> DataFrame:
        readings = filter_valid_readings(stream, "zone_id").withColumn(
            "is_estimated", parse_flag("data_estimated")
        )
        return max_row_per_key(
            readings, self.key, ["ts", *MESSAGE_ORDER, "is_estimated"]
        )


class _LiveSessions(StreamJob):
    """Sessionizes each zone's events with a maximum gap of three hours.

    Spark's session windows need a watermark to emit results, which would stop a late event from
    merging two sessions. Here sessions are stored per week: a batch rewrites only the affected
    weeks, and sessions that cross a week boundary are merged on read.
    """

    key = ("zone_id", "week")
    output_mode = "append"
    summaries: Mapping[str, str] = {}

    def period(self) -> Column:
        return floor_div("week", 4)

    def updated_weeks(self, events: DataFrame) -> DataFrame:
        """Return all sessions in the weeks affected by `events`, which needs a `start` column."""
        merge_fn = partial(
            merge_sessions, max_gap=SESSION_GAP, summaries=self.summaries, keys=self.key
        )
        intervals = events.withColumns(
            {"end": F.col("start"), "week": floor_div("start", MICROS_PER_WEEK)}
        )
        return self.merged_with_stored(merge_fn(intervals), merge_fn)

    def sessions(self) -> DataFrame:
        """Return the sessions, merged across weeks, as of the last committed batch."""
        return merge_sessions(self.table.read(), SESSION_GAP, self.summaries)


class LiveEpisodes(MessageJob, _LiveSessions):
    """Produces one alert per zone and episode of high carbon intensity."""

    summaries = {"n_messages": "sum", "carbon_max": "max"}

    def changes(self, stream: DataFrame) -> DataFrame:
        high_carbon = filter_valid_readings(stream, "zone_id").filter(
            F.col("ci_direct") >= HIGH_CARBON_THRESHOLD
        )
        return high_carbon.select("message_id", "zone_id", "ts", "ci_direct")

    def updates(self, new_messages: DataFrame) -> DataFrame:
        events = new_messages.select(
            "zone_id",
            epoch_micros("ts").alias("start"),
            F.lit(1).alias("n_messages"),
            F.col("ci_direct").alias("carbon_max"),
        )
        return self.updated_weeks(events)

    def result(self) -> DataFrame:
        return self.sessions().select(
            "zone_id",
            from_epoch_micros("start").alias("start_ts"),
            from_epoch_micros("end").alias("end_ts"),
            *self.summaries,
        )


class LiveSilences(_LiveSessions):
    """Detects feed outages: the gaps between a zone's activity sessions and after its last one."""

    def changes(self, stream: DataFrame) -> DataFrame:
        # Keep messages without a zone under an empty ID, as they still advance the feed's time.
        return stream.select(
            "zone_id", epoch_micros("received_at").alias("start")
        ).fillna("")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(self.updated_weeks(batch), batch=batch_id)

    def result(self) -> DataFrame:
        last_received = F.lit(self.table.read().agg(F.max("end")).first()[0])
        next_start = F.lead("start").over(
            Window.partitionBy("zone_id").orderBy("start")
        )
        return (
            self.sessions()
            .filter("zone_id != ''")
            .withColumn("resumed", next_start)
            .filter(F.coalesce("resumed", last_received) - F.col("end") > SESSION_GAP)
            .select(
                "zone_id",
                from_epoch_micros("end").alias("silent_from"),
                from_epoch_micros("resumed").alias("resumed_at"),
            )
        )


class LiveEstimateErrors(MessageJob):
    """Joins each estimate to all measurements of its zone and hour received up to three days later.

    A pair is appended by the batch that delivers the second of its two messages.
    """

    def changes(self, stream: DataFrame) -> DataFrame:
        readings = filter_valid_readings(stream, "zone_id").select(
            "message_id",
            "zone_id",
            "ts",
            "ci_direct",
            "estimation_method",
            epoch_micros("received_at").alias("received"),
            parse_flag("data_estimated").alias("is_estimate"),
        )
        return readings.dropna(subset="is_estimate")

    def updates(self, new_messages: DataFrame) -> DataFrame:
        batch_pairs = _join_estimates_to_measurements(new_messages, new_messages)
        if not self.table.exists():
            return batch_pairs
        bounds = F.array(
            *(F.col("received") + sign * MAX_MEASUREMENT_DELAY for sign in (-1, 1))
        )
        lookup_df = new_messages.withColumn("received", F.explode(bounds))
        candidates = self.messages.matching(
            lookup_df, ["zone_id", "ts"], span="received"
        )
        prior_messages = candidates.filter(
            F.col("batch_id") <= self.table.progress()["batch"]
        )
        return batch_pairs.union(
            _join_estimates_to_measurements(prior_messages, new_messages)
        ).union(_join_estimates_to_measurements(new_messages, prior_messages))


def _join_estimates_to_measurements(
    estimate_source: DataFrame, measurement_source: DataFrame
) -> DataFrame:
    """Join the estimates in `estimate_source` to the measurements in `measurement_source`.

    Receipt time is bucketed into periods as long as the maximum delay, so a matching measurement
    falls in the estimate's period or the next. Adding the period to the join key avoids comparing
    all pairs of messages for an hour that is resent many times. Keys that still produce many pairs
    are salted: estimates are hashed to a salt value and measurements are replicated for each one.
    Adaptive query execution would not detect this skew, because the join input is small in bytes.
    """
    key = ["zone_id", "ts", "period"]
    period = floor_div("received", MAX_MEASUREMENT_DELAY)
    estimates = estimate_source.filter("is_estimate").withColumn(
        "period", F.explode(F.array(period, period + 1))
    )
    measurements = measurement_source.filter("NOT is_estimate").withColumn(
        "period", period
    )
    n_pairs = F.count_if("is_estimate").cast("double") * F.count_if(
        ~F.col("is_estimate")
    )
    n_partitions = F.lit(
        int(estimates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_salts = F.least(
        F.ceil(n_pairs / PAIRS_PER_SHARE), F.count_if("is_estimate"), n_partitions
    )
    salt_counts = (
        estimates.unionByName(measurements).groupBy(*key).agg(n_salts.alias("n_shares"))
    )
    skewed_keys = prepare_lookup(salt_counts.filter("n_shares > 1"))

    def add_salt(messages: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_count = messages.join(skewed_keys, key, "left").fillna(1, "n_shares")
        return spread(
            with_salt_count.withColumn("share", F.expr(salt_expr)), *key, "share"
        )

    estimates = add_salt(estimates, "pmod(xxhash64(message_id), n_shares)")
    measurements = add_salt(measurements, "explode(sequence(0, n_shares - 1))")
    return (
        estimates.alias("estimate")
        .join(measurements.alias("measurement"), [*key, "share"])
        .filter(
            F.expr("measurement.received - estimate.received").between(
                0, MAX_MEASUREMENT_DELAY
            )
        )
        .selectExpr(
            "estimate.message_id AS estimate_id",
            "measurement.message_id AS measurement_id",
            "zone_id",
            "ts",
            "estimate.estimation_method",
            "estimate.ci_direct AS estimated_carbon",
            "measurement.ci_direct AS measured_carbon",
            "abs(estimate.ci_direct - measurement.ci_direct) AS abs_error",
        )
    )


def stream_latest_per_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest reading for each zone.

    Returns one row per zone, from the message with the latest event time, with ties broken by the
    latest receipt time. A correction for an earlier hour therefore never replaces a newer reading.
    """
    return LiveBoard.run(spark, data_dir, output_dir)


def stream_high_carbon_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group readings of 400 g or more into episodes, so that each episode raises a single alert.

    Returns one row per zone and episode, including ongoing ones. An episode ends after more than
    three hours without such a reading, and a late message can still merge two episodes.
    """
    return LiveEpisodes.run(spark, data_dir, output_dir)


def stream_silent_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect feed outages: gaps of more than three hours with no messages from a zone.

    Returns one row per outage, based on receipt time. Any message, valid or not, counts as
    activity. `resumed_at` is null if the outage is still ongoing as of the feed's latest message.
    """
    return LiveSilences.run(spark, data_dir, output_dir)


def stream_estimate_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the error of live estimates against later measurements, to compare methods.

    Returns one row per estimate and measurement pair for the same zone and hour, where the
    measurement was received no earlier than the estimate and at most 72 hours later.
    """
    return LiveEstimateErrors.run(spark, data_dir, output_dir)

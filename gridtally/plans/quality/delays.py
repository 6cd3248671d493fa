"""Arrival latency of hourly readings in the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import MICROS_PER_HOUR, epoch_micros
from gridtally.operators.percentiles import exact_percentiles
from gridtally.operators.readings import filter_valid_readings
from gridtally.sources.warehouse import FEED

DELAY_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def compute_delay_percentiles(feed: DataFrame) -> DataFrame:
    """Compute country delay percentiles, in hours, of each zone-hour's `first` and `last` message."""
    delay = (epoch_micros("received_at") - epoch_micros("ts")) / MICROS_PER_HOUR
    delays = (
        filter_valid_readings(feed, "country", "zone_id")
        .groupBy("country", "zone_id", "ts")
        .agg(F.min(delay).alias("first"), F.max(delay).alias("last"))
        .unpivot("country", ["first", "last"], "message", "hours")
    )
    percentiles = exact_percentiles(
        delays, ["country", "message"], "hours", DELAY_PERCENTILES
    )
    return percentiles.withColumnRenamed("n_rows", "n_zone_hours")


def feed_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival and last-update delays per country, to help set a late-data threshold.

    Returns two rows per country: exact percentiles of the delay from a zone-hour's event time to
    its first valid message, and to its last.
    """
    return compute_delay_percentiles(FEED.read(spark, data_dir))

"""Incremental sessionisation of events that may arrive out of order.

A session is a row with `zone_id`, `start` and `end` (epoch microseconds). Merging partial sessions
gives the same result however the events are split, so streaming state holds sessions, not events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import floor_div
from gridtally.operators.stats import merge_aggregates


def merge_sessions(
    pieces: DataFrame,
    max_gap: int,
    summaries: Mapping[str, str] | None = None,
    keys: Sequence[str] = ("zone_id",),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart.

    A single event is an interval with `start` equal to `end`. `summaries` maps extra columns to
    `sum`, `min` or `max`. Intervals starting in the same `max_gap`-wide time bucket always share a
    session and are merged before the shuffle, so the time span bounds each window partition's size.
    """
    aggregates = merge_aggregates({"start": "min", "end": "max", **(summaries or {})})
    buckets = pieces.groupBy(*keys, floor_div("start", max_gap).alias("slot")).agg(
        *aggregates
    )
    time_window = Window.partitionBy(*keys).orderBy("slot")
    previous_max_end = F.max("end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "opens",
            F.when(F.col("start") - previous_max_end <= max_gap, 0).otherwise(1),
        )
        .withColumn("session", F.sum("opens").over(time_window))
        .groupBy(*keys, "session")
        .agg(*aggregates)
        .drop("session")
    )

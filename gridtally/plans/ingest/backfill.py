"""Backfill hourly readings into a time-series store with a retention policy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import timestamp_literal
from gridtally.operators.readings import current_readings
from gridtally.sinks.points import LAST_YEAR, FolderSink, PointSink, Target, as_points
from gridtally.sources.warehouse import READINGS
from gridtally.storage.workspace import run_folder

MEASUREMENT = "carbon_hourly"
TARGET = Target("hourly", retention_days=730)
BACKFILL_TIME = datetime(2025, 1, 1)


def backfill(raw_readings: DataFrame, sink: PointSink, target: Target = TARGET) -> None:
    """Write each current reading to the sink as a point tagged with its zone.

    The time filter is pushed down to the Parquet reader to skip rows outside the retention period.
    """
    start = timestamp_literal(sink.earliest(target))
    end = timestamp_literal(datetime(LAST_YEAR + 1, 1, 1))
    readings = current_readings(
        raw_readings.filter((F.col("ts") >= start) & (F.col("ts") < end))
    )
    points = as_points(
        readings, MEASUREMENT, ["zone_id"], ["cfe_pct", "ci_direct"], F.col("ts")
    )
    sink.deliver(target, points.drop("ts", "landed_at"))


def hourly_points_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill hourly readings as points and return those within the retention period.

    Retention is 730 days, counted back from 2025-01-01. Returns one row per zone and timestamp,
    with the current reading's two measures and its `line` in line protocol.
    """
    sink = FolderSink(
        spark, output_dir or run_folder(spark, "points"), now=BACKFILL_TIME
    )
    backfill(READINGS.read(spark, data_dir), sink)
    return sink.read(TARGET.name).select(
        "zone_id", "time_ns", "ci_direct", "cfe_pct", "line"
    )

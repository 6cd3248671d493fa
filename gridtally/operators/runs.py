"""Find maximal runs of consecutive matching readings per zone (gaps and islands).

Runs are first detected within time blocks. Only a block's first and last segments can continue
into another block, so the merge step receives at most two rows per block, regardless of how many
readings the zone has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import MICROS_PER_HOUR, from_epoch_micros
from gridtally.operators.stats import merge_aggregates
from gridtally.operators.timeline import block_window, assign_time_blocks


def find_runs(
    series: DataFrame,
    match_cols: Sequence[str],
    hourly: bool,
    summaries: Mapping[str, str] | None = None,
    keep: str = "true",
) -> DataFrame:
    """Return one row per maximal run of consecutive readings with equal, non-null `match_cols`.

    With `hourly`, any interval other than exactly one hour also ends a run. `summaries` maps
    columns to `sum`, `min` or `max`. The result has `zone_id`, `match_cols`, `start_ts`, `end_ts`,
    `length` and the aggregated columns, for the runs that satisfy the SQL predicate `keep`.
    """
    summaries = summaries or {}
    aggregates = merge_aggregates(
        {"start": "min", "end": "max", "length": "sum", "is_edge": "max", **summaries}
    )

    def merge_segments(segments: DataFrame, partition_col: str) -> DataFrame:
        time_window = Window.partitionBy("zone_id", partition_col).orderBy("start")
        continues_run = F.lit(True)
        for name in match_cols:
            continues_run &= F.col(name) == F.lag(name).over(time_window)
        if hourly:
            continues_run &= (
                F.col("start") - F.lag("end").over(time_window) == MICROS_PER_HOUR
            )
        if partition_col != "block":
            # Segments from the same block were either already compared or are not adjacent.
            continues_run &= F.col("block") != F.lag("block").over(time_window)
        running_window = time_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            segments.withColumn("opens", F.when(continues_run, 0).otherwise(1))
            .withColumn("run", F.sum("opens").over(running_window))
            .groupBy("zone_id", partition_col, "run", *match_cols)
            .agg(*aggregates)
        )

    is_edge = F.isnull(F.lag("at").over(block_window())) | F.isnull(
        F.lead("at").over(block_window())
    )
    readings = assign_time_blocks(series).withColumns(
        {
            "start": F.col("at"),
            "end": F.col("at"),
            "length": F.lit(1),
            "is_edge": is_edge,
        }
    )
    segments = merge_segments(readings, "block").filter(F.col("is_edge") | F.expr(keep))
    # A zone's boundary segments share a null key. Interior segments are final and stay per block.
    runs = merge_segments(
        segments.withColumn("meeting", F.when(~F.col("is_edge"), F.col("block"))),
        "meeting",
    )
    return runs.filter(keep).select(
        "zone_id",
        *match_cols,
        from_epoch_micros("start").alias("start_ts"),
        from_epoch_micros("end").alias("end_ts"),
        "length",
        *summaries,
    )

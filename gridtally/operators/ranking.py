"""Top-k ranking and row numbering without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName
from gridtally.functions.formatting import round_for_report
from gridtally.operators.stats import MEASURES
from gridtally.storage.workspace import materialize

TOP_K = 5


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with a one-based `position`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_and_bottom_k(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    tiebreakers: Sequence[str],
    k: int = TOP_K,
) -> DataFrame:
    """Return the `k` highest and `k` lowest rows per key for each measure.

    Adds `ranking` (`<measure>_desc` or `<measure>_asc`) and `position`. A row can appear in
    several rankings. Ties are ordered by `tiebreakers`, ascending in both directions.
    """
    entries = [
        F.struct(F.lit(f"{name}_{direction}").alias("ranking"), score.alias("score"))
        for name, value in measures.items()
        for direction, score in (("desc", -value), ("asc", value))
    ]
    exploded_df = df.select("*", F.inline(F.array(*entries)))
    return top_k(exploded_df, [*keys, "ranking"], ["score", *tiebreakers], k).drop(
        "score"
    )


def top_and_bottom_months(
    monthly_df: DataFrame, keys: Sequence[str], month_col: str = "month", k: int = TOP_K
) -> DataFrame:
    """Return the top and bottom months by both means, rounded as reported; earlier months win ties."""
    means = {name: round_for_report(f"{name}_mean") for name in MEASURES}
    return top_and_bottom_k(monthly_df, keys, means, [month_col], k)


def with_row_number(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a global, zero-based `row_no`. `order_by` must define a total order.

    Rows are range-partitioned and sorted, and each is numbered by its index in its partition plus
    the sizes of all preceding partitions. The result reads from a checkpoint and is cheap to reuse.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # One row per Spark partition, so both the window and the broadcast are small.
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(F.col("_size") > 0).orderBy("_range")
    )
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("_size"), F.max("_id").alias("_last_id"))
        .select("_range", (cumulative_count - 1 - F.col("_last_id")).alias("_offset"))
    )
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias("row_no")
    )

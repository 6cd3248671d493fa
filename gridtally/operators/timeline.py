"""Time series window operations that avoid processing a whole zone in one task.

A series has one row per `zone_id` and `ts`. Time is divided into blocks, and windows are
partitioned by zone and block. Bounded windows replicate the rows they need from neighbouring
blocks; unbounded windows aggregate each block and carry the totals forward.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtally.functions.calendar import MICROS_PER_WEEK, epoch_micros, floor_div
from gridtally.operators.readings import (
    DELIVERY_ORDER,
    current_readings,
    filter_valid_readings,
)
from gridtally.operators.skew import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    transform_with_hot_keys,
)

MAX_EXACT_VALUE = 1e12

_BLOCK_KEYS = ["zone_id", "block"]
_HALF_LIVES_PER_BLOCK = 32
# After this many blocks a weight underflows a double, so older blocks contribute exactly 0.
_BLOCKS_TO_UNDERFLOW = 34


def assign_time_blocks(
    series: DataFrame, before: int = 0, after: int = 0, length: int = MICROS_PER_WEEK
) -> DataFrame:
    """Add `at` (epoch microseconds) and `block`. Default blocks start at midnight.

    With `before` or `after`, each block also gets copies of the rows up to that many microseconds
    outside it, and `is_home` distinguishes originals from copies.
    """
    epoch_df = series.withColumn("at", epoch_micros("ts"))
    source_block = floor_div("at", length)
    if not (before or after):
        return epoch_df.withColumn("block", source_block)
    first_block = floor_div(F.col("at") - after, length)
    last_block = floor_div(F.col("at") + before, length)
    exploded_df = epoch_df.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    return exploded_df.withColumn("is_home", F.col("block") == source_block)


def deduplicate_hot_blocks(
    landed: DataFrame, max_block_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the valid deliveries, deduplicating only weekly blocks too large for one task."""
    weekly_blocks = assign_time_blocks(landed)
    hot_keys = find_hot_keys(
        weekly_blocks.dropna(subset=_BLOCK_KEYS), _BLOCK_KEYS, max_block_rows
    )
    return transform_with_hot_keys(
        weekly_blocks, hot_keys, _select_valid_deliveries, current_readings
    )


def get_latest_in_blocks(
    landed: DataFrame, before: int = 0, after: int = 0, length: int = MICROS_PER_WEEK
) -> DataFrame:
    """Return the current readings, divided into blocks by `assign_time_blocks`.

    Deduplication shares its shuffle with downstream windows. All deliveries of a block go to one
    task, so block sizes must be known to be moderate, for example after `deduplicate_hot_blocks`.
    """
    next_at = F.lead("at").over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("at", *DELIVERY_ORDER)
    )
    blocks = assign_time_blocks(
        _select_valid_deliveries(landed), before, after, length
    ).withColumn("next_at", next_at)
    return blocks.filter("NOT at <=> next_at").drop("next_at", "landed_at")


def _select_valid_deliveries(landed: DataFrame) -> DataFrame:
    return filter_valid_readings(landed, "zone_id").select(
        "zone_id", "ts", *DELIVERY_ORDER
    )


def block_window() -> WindowSpec:
    """Return a window partitioned by zone and block, ordered by time."""
    return Window.partitionBy(*_BLOCK_KEYS).orderBy("at")


def value_at_offset(column: str, offset: int) -> Column:
    """Return the value exactly `offset` microseconds later, regardless of gaps; null if absent."""
    return F.first(column).over(block_window().rangeBetween(offset, offset))


def trailing_count(span: int) -> Column:
    """Count the rows in the trailing window `(at - span, at]`, within each row's block."""
    return _running_total_delta(F.count("*"), span)


def trailing_sum(column: str, span: int) -> Column:
    """Sum over `(at - span, at]` within the block, for absolute values below `MAX_EXACT_VALUE`.

    Integer and fractional parts are summed separately to preserve precision in the running totals.
    """
    integer_part = F.rint(column)
    return _running_total_delta(F.sum(integer_part), span) + _running_total_delta(
        F.sum(F.col(column) - integer_part), span
    )


def _running_total_delta(aggregate: Column, span: int) -> Column:
    """Subtract two running totals, which takes linear time, unlike a sliding frame."""
    current_window, lagged_window = (
        block_window().rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -span)
    )
    return aggregate.over(current_window) - F.coalesce(
        aggregate.over(lagged_window), F.lit(0)
    )


def with_trailing_aggregates(
    series: DataFrame,
    span: int,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and maxima over each row's trailing window `(ts - span, ts]`.

    With blocks of length `span`, each window is a suffix of the previous block plus a prefix of
    the current one. Two running aggregates, one in each direction, compute it in linear time.
    This costs more than `trailing_sum`, but avoids subtraction and so supports any magnitude.
    """
    running_window = Window.partitionBy("zone_id", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = running_window.orderBy("phase", "is_home")
    backward_window = running_window.orderBy(F.desc("phase"), F.desc("is_home"))

    def aggregate_by_block(agg_func, value: Column) -> tuple[Column, Column]:
        current = agg_func(F.when(F.col("is_home"), value)).over(forward_window)
        return current, agg_func(F.when(~F.col("is_home"), value)).over(backward_window)

    columns = {
        name: F.greatest(*aggregate_by_block(F.max, value))
        for name, value in (maxima or {}).items()
    }
    for name, value in sums.items():
        current, previous = aggregate_by_block(F.sum, value)
        columns[name] = current + F.coalesce(previous, F.lit(0))
    return (
        assign_time_blocks(series, before=span, length=span)
        .withColumn("phase", F.pmod("at", span))
        .withColumns(columns)
        .filter("is_home")
        .select(*series.columns, *columns)
    )


def with_ewma(
    series: DataFrame, value_col: str, half_life: int, output_col: str
) -> DataFrame:
    """Add the exponentially weighted moving average of `value_col` over the zone's full history.

    Weights halve every `half_life` and are relative to the end of the row's block, so they never
    exceed 1 and cannot overflow. Earlier blocks contribute their totals, decayed by age.
    """
    length = _HALF_LIVES_PER_BLOCK * half_life
    age = (F.col("block") + 1) * length - F.col("at")
    weighted_df = assign_time_blocks(series, length=length).withColumn(
        "weight", F.pow(0.5, age / half_life)
    )
    terms = {"weighted": F.col("weight") * F.col(value_col), "weights": F.col("weight")}
    block_totals = weighted_df.groupBy("zone_id", "block").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    history_window = (
        Window.partitionBy("zone_id")
        .orderBy("block")
        .rangeBetween(-_BLOCKS_TO_UNDERFLOW, -1)
    )
    history_totals = block_totals.withColumn(
        "past", F.collect_list(F.struct("block", *terms)).over(history_window)
    ).select(
        "zone_id", "block", *(_decayed_history_sum(name).alias(name) for name in terms)
    )
    running_window = block_window().rowsBetween(Window.unboundedPreceding, 0)
    weighted_sum, total_weight = (
        F.col(name) + F.sum(term).over(running_window) for name, term in terms.items()
    )
    # A sort-merge join shuffles by the window's partition keys, so the window reuses that shuffle.
    # An inner join would push a null filter down to only one side, so both would scan the input.
    return weighted_df.join(
        history_totals.hint("merge"), ["zone_id", "block"], "left"
    ).select(*series.columns, (weighted_sum / total_weight).alias(output_col))


def _decayed_history_sum(total_col: str) -> Column:
    def add_decayed(acc: Column, past_block: Column) -> Column:
        half_lives = _HALF_LIVES_PER_BLOCK * (F.col("block") - past_block["block"])
        return acc + past_block[total_col] * F.pow(0.5, half_lives)

    return F.aggregate("past", F.lit(0.0), add_decayed)

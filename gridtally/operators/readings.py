"""Validate readings and deduplicate repeated deliveries of the same zone and timestamp."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.validity import has_fields
from gridtally.operators.skew import repartition_and_aggregate

# Fields required by every statistic.
CORE_FIELDS = ("ts", "ci_direct", "cfe_pct")
# Additional fields required by the monthly report's strict validation.
STRICT_FIELDS = ("ci_lifecycle", "re_pct")

# Deduplication keeps the maximum row in this order. The measures are deterministic tie-breakers.
DELIVERY_ORDER = ("landed_at", "ci_direct", "cfe_pct")
MESSAGE_ORDER = ("received_at", "message_id", "ci_direct", "cfe_pct")


def filter_valid_readings(df: DataFrame, *extra_fields: str) -> DataFrame:
    """Keep rows with a timestamp, finite carbon and carbon-free values, and all `extra_fields`."""
    return df.filter(has_fields(*CORE_FIELDS, *extra_fields))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the `order_cols` of the maximum row per key, plus any `extras` aggregates.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(*_max_row_aggregates(order_cols, extras))
        .select(*keys, "greatest.*", *extras)
    )


def max_row_per_key_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    in_ranges: bool = False,
    together: Sequence[str] = (),
    **extras: Column,
) -> DataFrame:
    """Like `max_row_per_key`, but for a large table with mostly unique keys.

    Triggers a row count. The result has partitions of bounded size, which also bounds downstream
    work in the same tasks, such as a top-k sort. See `repartition_and_aggregate` for `in_ranges`
    and `together`.
    """
    aggregated_df = repartition_and_aggregate(
        df,
        keys,
        *_max_row_aggregates(order_cols, extras),
        in_ranges=in_ranges,
        together=together,
    )
    flag_cols = ["is_crowded"] if together else []
    return aggregated_df.select(*keys, "greatest.*", *extras, *flag_cols)


def _max_row_aggregates(
    order_cols: Sequence[str], extras: Mapping[str, Column]
) -> list[Column]:
    extra_aggregates = [aggregate.alias(name) for name, aggregate in extras.items()]
    return [F.max(F.struct(*order_cols)).alias("greatest"), *extra_aggregates]


def current_readings(
    landed: DataFrame, *scope: str, period: Column | None = None, **extras: Column
) -> DataFrame:
    """Return the most recently landed valid reading per zone and timestamp, within `scope`.

    `period` is an aliased expression derived from the timestamp, such as its month. It becomes the
    first column, and the result is partitioned by it, ready to be written.
    """
    valid_df = filter_valid_readings(landed, *scope, "zone_id")
    keys = [*scope, "zone_id", "ts"]
    if period is not None:
        valid_df = valid_df.select(period, "*")
        keys = [valid_df.columns[0], *keys]
    return max_row_per_key_partitioned(
        valid_df, keys, DELIVERY_ORDER, in_ranges=period is not None, **extras
    )


def get_latest_messages(feed: DataFrame, **extras: Column) -> DataFrame:
    """Return the most recently received valid message per zone and timestamp."""
    return max_row_per_key(
        filter_valid_readings(feed, "zone_id"),
        ["zone_id", "ts"],
        MESSAGE_ORDER,
        **extras,
    )


def join_country_lookup(
    df: DataFrame, countries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the country code, grid area and UTC offset by joining on the exact `country` name.

    The lookup table has one row per two-letter code, so at most 676 rows are broadcast.
    """
    return df.drop("country_code").join(F.broadcast(countries), "country", how)

"""Calendar arithmetic on timezone-naive UTC timestamps.

Nothing here depends on the session time zone, so results are the same on every cluster.
Months are grouped and compared as integer indexes (`year * 12 + month - 1`), and are only
formatted as strings once the row count is small.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, to_column

# Durations in microseconds.
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY

_EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive UTC `datetime` to a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def hours_interval(n_hours: int) -> Column:
    """Return an interval of `n_hours` hours."""
    return F.expr(f"INTERVAL {n_hours:d} HOURS")


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity to keep buckets uniform before 1970."""
    return F.call_function(
        "div", to_column(value) - F.pmod(value, divisor), F.lit(divisor)
    )


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", to_column(ts) - timestamp_literal(_EPOCH), F.expr(_ONE_MICROSECOND)
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of `epoch_micros`."""
    return timestamp_literal(_EPOCH) + F.expr(_ONE_MICROSECOND) * to_column(micros)


def epoch_nanos(ts: ColumnOrName) -> Column:
    """Convert a timestamp or date to epoch nanoseconds. Fits in 64 bits for years 1678 to 2261."""
    return epoch_micros(to_column(ts).cast("timestamp_ntz")) * 1000


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return to_column(ts).cast("date")


def epoch_hours(ts: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.unix_date(utc_date(ts)).cast("long") * 24 + F.hour(ts)


def is_on_the_hour(ts: ColumnOrName) -> Column:
    """Check whether minutes, seconds and fractional seconds are all zero."""
    return epoch_micros(ts) % MICROS_PER_HOUR == 0


def month_index(ts: ColumnOrName) -> Column:
    """Return the sequential month index, `year * 12 + month - 1`."""
    return F.year(ts) * 12 + F.month(ts) - 1


def year_of_month(month: ColumnOrName) -> Column:
    """Extract the year from a month index."""
    return F.floor(to_column(month) / 12).cast("int")


def month_start(month: ColumnOrName) -> Column:
    """Convert a month index to the first day of that month."""
    return F.make_date(year_of_month(month), F.pmod(month, 12) + 1, F.lit(1))


def month_label(month: ColumnOrName) -> Column:
    """Format a month index as `yyyy_MM`."""
    return F.format_string("%04d_%02d", year_of_month(month), F.pmod(month, 12) + 1)


def year_label(year: ColumnOrName) -> Column:
    """Format a year as `yyyy`."""
    return F.format_string("%04d", year)


def period_label(year: ColumnOrName, month: ColumnOrName | None = None) -> Column:
    """Label a rollup row with its most granular period: `yyyy_MM`, `yyyy` or `all`."""
    label = F.when(F.isnotnull(year), year_label(year)).otherwise("all")
    if month is None:
        return label
    return F.when(F.isnotnull(month), month_label(month)).otherwise(label)

"""Format result rows as CSV lines or time-series line protocol."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, to_column

DECIMALS = 6


def round_for_report(number: ColumnOrName) -> Column:
    """Round a number to report precision.

    Rankings use the rounded value so that floating-point summation order cannot affect a rank.
    """
    return F.round(number, DECIMALS)


def fixed_point(number: ColumnOrName) -> Column:
    """Format a number with exactly six decimal places and no exponent or thousands separator."""
    return F.format_string(f"%.{DECIMALS}f", number)


def csv_field(text: ColumnOrName) -> Column:
    """Escape a CSV field, quoting it only if it contains a comma, quote or line break."""
    text = to_column(text)
    quoted = F.format_string('"%s"', F.regexp_replace(text, '"', '""'))
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def format_csv_line(
    labels: Sequence[ColumnOrName], numbers: Sequence[ColumnOrName]
) -> Column:
    """Format a report row as CSV, with text labels followed by numbers."""
    return F.concat_ws(",", *map(csv_field, labels), *map(fixed_point, numbers))


def format_series_key(measurement: str, tags: Sequence[str] = ()) -> Column:
    """Build `measurement,tag=value,...`, escaping spaces, commas and equals signs in tag values."""
    tag_pairs = [
        F.concat(F.lit(f"{tag}="), F.regexp_replace(tag, "([ ,=])", r"\\$1"))
        for tag in tags
    ]
    return F.concat_ws(",", F.lit(measurement), *tag_pairs)


def format_line_protocol(
    series: ColumnOrName, fields: Sequence[str], time_ns: ColumnOrName
) -> Column:
    """Format a point in line protocol. Numeric values round-trip exactly."""
    field_pairs = [
        F.concat(F.lit(f"{field}="), F.col(field).cast("string")) for field in fields
    ]
    return F.concat_ws(
        " ", series, F.concat_ws(",", *field_pairs), to_column(time_ns).cast("string")
    )

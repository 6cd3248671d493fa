"""Strict parsers from strings to typed values. Malformed input returns null and never fails a job.

Spark's casts accept far more than the file format allows (`12f`, `0x1p3`, a date without a time),
so each cast is guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gridtally.functions import ColumnOrName, to_column
from gridtally.functions.validity import filled_or_null, is_finite
from gridtally.schema import NUMBER, TEXT, TIME

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_MONTH_PATTERN = r"\A\d{4}_(?:0[1-9]|1[0-2])\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format `yyyy-MM-dd HH:mm:ss`."""
    text = to_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. A sign, exponent and surrounding spaces are allowed."""
    text = to_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def parse_leading_year(text: ColumnOrName) -> Column:
    """Parse four leading digits as a year, ignoring the rest of the string."""
    text = to_column(text)
    return F.when(text.rlike(r"\A\d{4}"), text.substr(1, 4).try_cast("int"))


def parse_month_label(text: ColumnOrName) -> Column:
    """Parse a `yyyy_MM` label into the first day of that month."""
    text = to_column(text)
    return F.when(
        text.rlike(_MONTH_PATTERN), F.translate(text, "_", "-").try_cast("date")
    )


def parse_flag(text: ColumnOrName) -> Column:
    """Parse `true` or `false`, ignoring case and surrounding spaces."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized == "true", True).when(normalized == "false", False)


_PARSERS = {TIME: parse_time, NUMBER: parse_number, TEXT: filled_or_null}


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse text as one of the three data types in the readings schema."""
    return _PARSERS[data_type](text)

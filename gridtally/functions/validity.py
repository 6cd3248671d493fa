"""Column expressions for detecting and cleaning missing or invalid values."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, to_column
from gridtally.schema import FIELD_TYPES, NUMBER, TEXT, TIME


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def is_filled(text: ColumnOrName) -> Column:
    """Check that a string is non-empty, propagating nulls. Whitespace counts as non-empty."""
    return to_column(text) != ""


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), to_column(number))


def clamp(number: ColumnOrName, limit: float) -> Column:
    """Clamp a number to the range [`-limit`, `limit`], propagating nulls."""
    number = to_column(number)
    return F.when(number > limit, limit).when(number < -limit, -limit).otherwise(number)


def filled_or_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(is_filled(text), to_column(text))


_PRESENCE_TESTS = {TIME: F.isnotnull, TEXT: is_filled, NUMBER: is_finite}


def has_fields(*names: str) -> Column:
    """Check that all the named fields of a reading have valid values."""
    return reduce(
        operator.and_, (_PRESENCE_TESTS[FIELD_TYPES[name]](name) for name in names)
    )

"""Normalize the column names and types of Parquet files to the canonical schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from gridtally.functions.calendar import from_epoch_micros
from gridtally.functions.parsing import parse_as
from gridtally.schema import FIELD_TYPES, FIELDS, TEXT

_CANONICAL_NAMES = {
    alias.lower(): field.name
    for field in FIELDS
    for alias in (field.name, field.heading, field.sanitised)
}


def canonicalize_names(rows: DataFrame) -> DataFrame:
    """Rename raw and sanitised headings to their canonical names, matching case-insensitively.

    Other columns pass through.
    """
    return rows.toDF(
        *(_CANONICAL_NAMES.get(name.lower(), name) for name in rows.columns)
    )


def normalize(rows: DataFrame) -> DataFrame:
    """Convert any known fields to their canonical names and types. No rows are dropped.

    Aliases of the same field, such as those in files from different writers, are coalesced.
    """
    variants: dict[str, list[Column]] = {}
    for column in rows.schema:
        name, value = _CANONICAL_NAMES.get(column.name.lower()), F.col(
            f"`{column.name}`"
        )
        value = _convert(value, column.dataType, FIELD_TYPES[name]) if name else value
        variants.setdefault(name or column.name, []).append(value)
    return rows.select(
        *(F.coalesce(*values).alias(name) for name, values in variants.items())
    )


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == TEXT:
        return parse_as(value, target_type)
    if source_type == TimestampType():
        return from_epoch_micros(F.unix_micros(value))
    return value.cast(target_type)

"""Reparse CSV lines that failed validation, using more lenient rules.

Fields are located by the column names in each file's first line, and lines may have too few or too
many fields. Two additional formats are accepted for timestamps and two for numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.parsing import parse_as
from gridtally.operators.readings import CORE_FIELDS
from gridtally.operators.skew import join_aggregate
from gridtally.schema import FIELD_NAMES, FIELDS, HEADINGS, NUMBER, TEXT, TIME, Field
from gridtally.sources.csv_lines import (
    split_fields,
    first_lines,
    evaluate_once,
    strip_byte_order_mark,
)

# Per type, (pattern, replacement) pairs that convert unambiguous formats to the standard one.
_REPAIRS = {
    TIME: [
        (r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z\z", "$1 $2"),
        (r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1 $4:00"),
    ],
    NUMBER: [(r"%\z", ""), (",", ".")],
    TEXT: [],
}


def repair_rejected_lines(rejected: DataFrame) -> DataFrame:
    """Return the recoverable rejected lines, with parsed fields in place of `line_text`.

    `rejected` must have `file_path`, `line_no`, `line_text` and `reason`, and include every line of
    refused files. If such a file starts with no standard heading, standard column order is assumed.
    """
    names = split_fields(strip_byte_order_mark("first_line"))
    positions = F.transform(
        F.lit(list(HEADINGS)), lambda heading: F.array_position(names, heading)
    )
    layouts = first_lines(rejected.filter("reason = 'bad_header'")).select(
        "file_path",
        "first_line_no",
        F.when(F.array_max(positions) > 0, positions).alias("places"),
    )

    is_first_line = F.col("line_no") == F.col("first_line_no")
    text = F.when(is_first_line, strip_byte_order_mark("line_text")).otherwise(
        F.col("line_text")
    )
    passthrough = [
        name for name in rejected.columns if name not in ("line_text", *FIELD_NAMES)
    ]
    return (
        join_aggregate(rejected, layouts, ["file_path"], "left")
        .select(*passthrough, "places", evaluate_once(texts=split_fields(text)))
        .select(
            *passthrough,
            evaluate_once(**{field.name: _repair_field(field) for field in FIELDS})
        )
        .dropna(subset=[*CORE_FIELDS, "zone_id"])
    )


def _repair_field(field: Field) -> Column:
    index = FIELDS.index(field)
    text = F.get(
        "texts", F.coalesce(F.col("places")[index] - 1, F.lit(index)).cast("int")
    )
    for pattern, replacement in _REPAIRS[field.type]:
        text = F.regexp_replace(text, pattern, replacement)
    return parse_as(text, field.type)

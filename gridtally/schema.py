"""Schema of an hourly reading: its eleven fields, their source column names and table schemas."""

import re
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIME = TimestampNTZType()
TEXT = StringType()
NUMBER = DoubleType()


class Field(NamedTuple):
    """The canonical name, CSV heading and data type of one field of a reading."""

    name: str
    heading: str
    type: DataType

    @property
    def sanitised(self) -> str:
        """The heading as converters write it for formats that forbid punctuation in names."""
        return re.sub(r"[^A-Za-z0-9_]", "_", self.heading)


# The columns of an hourly file, in file order: canonical name, CSV heading, type.
FIELDS = (
    Field("ts", "Datetime (UTC)", TIME),
    Field("country", "Country", TEXT),
    Field("zone_name", "Zone name", TEXT),
    Field("zone_id", "Zone id", TEXT),
    Field("ci_direct", "Carbon intensity gCO₂eq/kWh (direct)", NUMBER),
    Field("ci_lifecycle", "Carbon intensity gCO₂eq/kWh (Life cycle)", NUMBER),
    Field("cfe_pct", "Carbon-free energy percentage (CFE%)", NUMBER),
    Field("re_pct", "Renewable energy percentage (RE%)", NUMBER),
    Field("data_source", "Data source", TEXT),
    Field("data_estimated", "Data estimated", TEXT),
    Field("estimation_method", "Data estimation method", TEXT),
)

FIELD_NAMES = tuple(field.name for field in FIELDS)
FIELD_TYPES = {field.name: field.type for field in FIELDS}
MEASURE_NAMES = tuple(field.name for field in FIELDS if field.type == NUMBER)
HEADINGS = tuple(field.heading for field in FIELDS)
STANDARD_HEADER = ",".join(HEADINGS)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LANDED_READINGS = _struct(**FIELD_TYPES, file_path=TEXT, landed_at=TIME)
CSV_LINES = _struct(file_path=TEXT, line_no=LongType(), line_text=TEXT)
CONVERTED_READINGS = _struct(
    **{field.sanitised.lower(): TEXT for field in FIELDS}, file_path=TEXT
)
FEED_MESSAGES = _struct(message_id=LongType(), received_at=TIME, **FIELD_TYPES)
COUNTRIES = _struct(
    country_code=TEXT, country=TEXT, grid_area=TEXT, utc_offset_minutes=IntegerType()
)

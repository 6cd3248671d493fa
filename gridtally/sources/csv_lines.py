"""Parse CSV files, given as rows of `file_path`, `line_no` and `line_text`.

There are three parsing modes, from lenient to strict:

* `read_by_position` assumes the column order and splits on every comma (the reports' text mode);
* `ValidatedFiles.records` requires the standard header and honours quotes (their table mode);
* `ValidatedFiles.validated` also assigns a rejection reason to every invalid line.

Lines are never repartitioned by file, so a huge file is spread over as many tasks as any other
input of its size. A first pass finds the files with header anomalies, and only that list is joined
back, so the number of normal files does not matter either. Jobs that only need aggregates skip
that pass; see `csv_summaries`.
"""

import logging
import operator
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName
from gridtally.functions.parsing import parse_as
from gridtally.operators.skew import broadcast_if_small, prepare_lookup, estimated_bytes
from gridtally.schema import FIELD_NAMES, FIELD_TYPES, STANDARD_HEADER, TEXT
from gridtally.storage.workspace import materialize_with_metrics, run_folder

logger = logging.getLogger(__name__)

Parsers = Mapping[str, Callable[[Column], Column]]

BYTE_ORDER_MARK = "\ufeff"

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in (*FIELD_NAMES, "malformed"))
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}
_FIELD_REGEX = '(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,]*+'
# Spark's CSV parser fails the whole job on a line with more fields than this.
_MAX_PARSED_FIELDS = 20_000
_MAX_LOGGED_FILES = 100
_HAS_HEADER_ANOMALY = "is_refused OR header_line_no != 1"


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove one leading byte-order mark, if present."""
    return F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def first_lines(lines: DataFrame) -> DataFrame:
    """Return `first_line_no` and `first_line` per `file_path`. Finding the number reads no text."""
    min_line_nos = prepare_lookup(
        lines.groupBy("file_path").agg(F.min("line_no").alias("line_no"))
    )
    matched = lines.join(min_line_nos, min_line_nos.columns, "left_semi")
    renamed = matched.selectExpr(
        "file_path", "line_no AS first_line_no", "line_text AS first_line"
    )
    return renamed.distinct()


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, with no limit on the field count."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, r'\A"([^"]*+(?:""[^"]*+)*+)"?', "$1")
        return F.when(
            field.startswith('"'), F.regexp_replace(inner, '""', '"')
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_REGEX})")
    )
    return F.transform(fields, unquote)


def read_by_position(lines: DataFrame, parsers: Parsers) -> DataFrame:
    """Parse the named fields of each line by position, setting `is_reading` if none is null.

    Each parser receives the text at its field's position, or null if the line is too short.
    """
    tokens = lines.select(
        "*", evaluate_once(pieces=F.split(_leading_text(parsers), ","))
    )
    parsed = tokens.select(
        *lines.columns, evaluate_once(**_parse_fields(parsers, "pieces"))
    )
    return parsed.withColumn("is_reading", _all_not_null(map(F.col, parsers)))


def read_by_header(lines: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse each line into typed `fields`, setting `is_reading` unless it is the standard header.

    Missing and unparseable fields are null; extra fields are ignored.
    """
    flagged = lines.withColumn("is_reading", ~_is_standard_header())
    tokens = flagged.select("*", _tokenize_line(_leading_text(fields)))
    return _add_typed_fields(tokens, fields).select(*flagged.columns, *fields)


def log_refused_files(paths: DataFrame, n_refused: int) -> None:
    """Log an error per refused file. If there are too many to log, also write out the full list."""
    if n_refused:
        for (path,) in paths.orderBy("file_path").take(_MAX_LOGGED_FILES):
            logger.error("refused %s: its first line is not the standard header", path)
    if n_refused > _MAX_LOGGED_FILES:
        folder = run_folder(paths.sparkSession, "refused-files")
        paths.write.text(folder)
        logger.error(
            "refused %d files in all; every one is named in %s", n_refused, folder
        )


def read_in_both_modes(
    lines: DataFrame, parsers: Parsers, fields: Collection[str]
) -> DataFrame:
    """Parse every line in both the reports' text mode and their table mode.

    Returns `file_path`, `is_refused` and the structs `by_position` and `by_header`. Each struct
    holds the fields parsed in that mode, or is null if the mode drops the line.
    """
    files = lines.groupBy("file_path").agg(
        _is_refused(), _headerless_first_line_hash(parsers)
    )
    anomalies = prepare_lookup(files.filter("is_refused OR line_hash IS NOT NULL"))
    flagged = lines.join(anomalies, "file_path", "left").fillna(False, "is_refused")
    flagged = flagged.select(
        "*", evaluate_once(cut=F.split(_leading_text(parsers), ","))
    )
    by_position = F.struct(
        *(value.alias(name) for name, value in _parse_fields(parsers, "cut").items())
    )
    parsed = flagged.select("*", evaluate_once(parsed=by_position))
    typed = _add_typed_fields(
        parsed.select("*", _tokenize_line(_leading_text(fields))), fields
    )
    is_reading = _all_not_null(F.col("parsed")[name] for name in parsers)
    is_first_line = F.xxhash64("line_text").eqNullSafe(F.col("line_hash"))
    return typed.select(
        "file_path",
        "is_refused",
        F.when(is_reading & ~is_first_line, F.col("parsed")).alias("by_position"),
        F.when(~F.col("is_refused") & ~_is_standard_header(), F.struct(*fields)).alias(
            "by_header"
        ),
    )


class ValidatedFiles:
    """CSV files with validated headers. Creating an instance scans the files once.

    A file is refused unless its first line, ignoring a byte-order mark, is the standard header: any
    other layout would silently put values in the wrong columns. `files` has the result per file.
    """

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines
        files = lines.groupBy("file_path").agg(
            F.min("line_no").alias("header_line_no"), _is_refused()
        )
        self.files, self._measured = materialize_with_metrics(
            files,
            n_refused=F.count_if("is_refused"),
            refused_bytes=estimated_bytes(files, "is_refused"),
            unusual_bytes=estimated_bytes(files, _HAS_HEADER_ANOMALY),
        )

    def log_refusals(self) -> Self:
        """Log refused files as errors."""
        log_refused_files(self._refused(), self._measured["n_refused"])
        return self

    def records(self, *fields: str) -> DataFrame:
        """Return `file_path` and `fields` for accepted files, as parsed by `read_by_header`."""
        refused = broadcast_if_small(
            self._refused(), n_bytes=self._measured["refused_bytes"]
        )
        rows = read_by_header(
            self._lines.join(refused, "file_path", "left_anti"), fields
        )
        return rows.filter("is_reading").select("file_path", *fields)

    def validated(self) -> DataFrame:
        """Return every line except accepted headers, with its typed fields and a `reason`.

        The reason is null for a valid reading, and otherwise names the first failed check.
        """
        anomalies = self.files.filter(_HAS_HEADER_ANOMALY)
        anomalies = broadcast_if_small(
            anomalies, n_bytes=self._measured["unusual_bytes"]
        )
        typed = (
            self._lines.join(anomalies, "file_path", "left")
            .filter("is_refused OR line_no > coalesce(header_line_no, 1)")
            .select("*", _tokenize_line(F.col("line_text")))
            .transform(_add_typed_fields, FIELD_NAMES)
        )
        has_wrong_field_count = F.array_size("pieces") != len(FIELD_NAMES)
        reason = (
            F.when(F.col("is_refused"), "bad_header")
            .when(F.trim("line_text") == "", "blank")
            .when(F.col("line_text") == STANDARD_HEADER, "repeated_header")
            .when(
                has_wrong_field_count | F.isnotnull("quoted.malformed"), "field_count"
            )
            .when(F.isnull("ts"), "bad_time")
            .when(F.isnull("zone_id"), "no_zone")
            .when(F.isnull("ci_direct") | F.isnull("cfe_pct"), "bad_number")
        )
        return typed.select(
            *self._lines.columns, *FIELD_NAMES, evaluate_once(reason=reason)
        )

    def _refused(self) -> DataFrame:
        return self.files.filter("is_refused").select("file_path")


def _is_standard_header() -> Column:
    return F.col("line_text").isin(STANDARD_HEADER, BYTE_ORDER_MARK + STANDARD_HEADER)


def _is_refused() -> Column:
    return F.min_by(~_is_standard_header(), "line_no").alias("is_refused")


def _headerless_first_line_hash(parsers: Parsers) -> Column:
    """Build an aggregate for the 64-bit hash of a file's first line, if it parses as a reading.

    A real header already fails to parse, so it needs no lookup. Aggregating the line's text
    instead of its hash would make Spark sort all lines.
    """
    is_reading = _all_not_null(
        _parse_fields(parsers, F.split(_leading_text(parsers), ",")).values()
    )
    return F.min_by(F.when(is_reading, F.xxhash64("line_text")), "line_no").alias(
        "line_hash"
    )


def _parse_fields(parsers: Parsers, tokens: ColumnOrName) -> dict[str, Column]:
    return {
        name: parse(_get_field_token(name, tokens)) for name, parse in parsers.items()
    }


def _all_not_null(values: Iterable[Column]) -> Column:
    return reduce(operator.and_, map(F.isnotnull, values))


def _leading_text(fields: Collection[str]) -> Column:
    """Truncate the line after the last of `fields`, assuming no quoted commas.

    This skips the long text fields at the end of the line.
    """
    return F.substring_index("line_text", ",", 1 + max(map(FIELD_NAMES.index, fields)))


def _get_field_token(field: str, tokens: ColumnOrName = "pieces") -> Column:
    return F.get(tokens, FIELD_NAMES.index(field))


def _tokenize_line(text: Column) -> Column:
    """Split `text` into `pieces`, or parse the full line into `quoted` if `text` contains a quote.

    Most lines have no quotes, and splitting on commas costs a third as much as the CSV parser.
    """
    has_quote = text.contains('"')
    return evaluate_once(
        pieces=F.when(~has_quote, F.split(text, ",", len(FIELD_NAMES) + 1)),
        quoted=F.when(
            has_quote, F.from_csv(_sanitise_line(), _TEXT_SCHEMA, _CSV_OPTIONS)
        ),
    )


def _sanitise_line() -> Column:
    """Rewrite the line to work around two cases that Spark's CSV parser mishandles.

    A line that could exceed the field limit is truncated to one extra field. An opening quote at
    the end of the line, which the parser would treat as literal text, is dropped.
    """
    line = F.col("line_text")
    known_fields = f"(?s)^((?:{_FIELD_REGEX},){{{len(FIELD_NAMES)}}}).*"
    trimmed = F.when(line.endswith(',"'), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    is_long = F.octet_length(line) > _MAX_PARSED_FIELDS
    return F.when(is_long, F.regexp_replace(trimmed, known_fields, "$1")).otherwise(
        trimmed
    )


def _add_typed_fields(tokens: DataFrame, fields: Collection[str]) -> DataFrame:
    """Add typed `fields`. Only timestamps and numbers are costly enough to need `evaluate_once`."""
    columns = {
        name: parse_as(
            F.coalesce(_get_field_token(name), F.col("quoted")[name]), FIELD_TYPES[name]
        )
        for name in fields
    }
    text_columns = {
        name: columns.pop(name) for name in fields if FIELD_TYPES[name] == TEXT
    }
    return (
        tokens.select("*", evaluate_once(**columns)) if columns else tokens
    ).withColumns(text_columns)


def evaluate_once(**columns: Column) -> Column:
    """Select costly columns through a generator, so that later filters do not recompute them.

    It also splits the generated code into methods that are short enough for the JVM to compile.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )

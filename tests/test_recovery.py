"""Tests for recovering quarantined CSV lines. All malformed input is synthetic."""

import csv
import re
from datetime import datetime

from gridtally.cli import main
from gridtally.plans.ingest.store import ReadingStore, csv_quarantine_recovery
from gridtally.schema import HEADINGS, STANDARD_HEADER
from gridtally.sources.folders import read_text_folder
from gridtally.sources.warehouse import CSV_LINES
from tests.support import at, make_csv_row, collect_sorted_tuples, write_csv

BOM = "\N{BYTE ORDER MARK}"
TIMESTAMP_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%d/%m/%Y %H:%M")


def parse_timestamp(text, formats=TIMESTAMP_FORMATS):
    for fmt in formats:
        try:
            timestamp = datetime.strptime(text, fmt)
        except ValueError:
            continue
        if timestamp.strftime(fmt) == text:
            return timestamp
    return None


def parse_number(text):
    is_decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if is_decimal and abs(float(text)) < float("inf") else None


def compute_expected_recovery(lines):
    first_lines = {}
    for path, line_no, text in lines:
        text = text if path in first_lines else text.removeprefix(BOM)
        header, fields = (
            next(csv.reader([line]))
            for line in (first_lines.setdefault(path, text), text)
        )
        named_fields = list(
            zip(header if set(header) & set(HEADINGS) else HEADINGS, fields)
        )
        raw_values = [
            dict(reversed(named_fields)).get(heading, "") for heading in HEADINGS
        ]
        values = [
            parse_timestamp(raw_values[0]),
            *(field or None for field in raw_values[1:]),
        ]
        values[4:8] = [
            parse_number(field.removesuffix("%").replace(",", "."))
            for field in raw_values[4:8]
        ]
        error_flags = {
            "bad_header": first_lines[path] != STANDARD_HEADER,
            "field_count": len(fields) != len(HEADINGS),
            "bad_time": parse_timestamp(raw_values[0], TIMESTAMP_FORMATS[:1]) is None,
            "bad_number": None
            in (parse_number(raw_values[4]), parse_number(raw_values[6])),
        }
        if any(error_flags.values()) and all(
            values[index] is not None for index in (0, 3, 4, 6)
        ):
            yield path, line_no, max(error_flags, key=error_flags.get), *values


def test_recovery_matches_line_by_line_reference(warehouse):
    expected = list(
        compute_expected_recovery(collect_sorted_tuples(warehouse.read(CSV_LINES)))
    )

    actual = collect_sorted_tuples(
        csv_quarantine_recovery(warehouse.spark, warehouse.path)
    )

    assert len({row[2] for row in expected}) == 4 and actual == expected


def test_recovery_is_idempotent_and_file_reload_replaces_recovered_rows(
    spark, tmp_path
):
    rows = [
        make_csv_row(carbon="1"),
        make_csv_row("02/01/2023 05:00", '"2,5"', "9 %"),
        make_csv_row(carbon="n/a"),
    ]
    write_csv(tmp_path / "in" / "IT_a.csv", *rows)
    store = ReadingStore(spark, str(tmp_path / "store"))
    store.load(read_text_folder(spark, str(tmp_path / "in")))

    store.recover()
    main(["recover", "--input", str(tmp_path / "store")])

    readings = collect_sorted_tuples(store.readings(), "ts", "ci_direct", "cfe_pct")
    assert readings == [(at(0), 1, 50), (at(29), 2.5, 9)]
    assert collect_sorted_tuples(store.quarantine(), "line_no", "reason") == [
        (4, "bad_number")
    ]

    write_csv(tmp_path / "in" / "IT_a.csv", make_csv_row(carbon="7"), "damaged")
    store.load(read_text_folder(spark, str(tmp_path / "in")))
    assert collect_sorted_tuples(store.readings(), "ci_direct") == [(7,)]
    assert collect_sorted_tuples(store.quarantine(), "line_no", "reason") == [
        (3, "field_count")
    ]

"""Tests for single-pass aggregation of CSV files with standard, nonstandard or missing headers."""

import pytest
from pyspark.sql import functions as F

from gridtally.functions.parsing import parse_number
from gridtally.schema import STANDARD_HEADER
from gridtally.sources import csv_summaries
from gridtally.sources.csv_summaries import (
    SummarySpec,
    summarize_by_header,
    summarize_by_position,
)
from gridtally.sources.folders import scan_text_folder
from tests.support import make_csv_row, settings_of, collect_sorted_tuples, write_csv

PARSERS = {"ci_direct": parse_number}


@pytest.fixture
def summary(spark):
    total = F.sum("ci_direct").alias("total")
    return SummarySpec(
        {"is_high": F.col("ci_direct") > 5}, [total], F.col("ci_direct") > 0
    )


@pytest.fixture
def folder(tmp_path):
    one, two, ten, negative = (
        make_csv_row(carbon=value) for value in ("1", "2", "10", "-1")
    )
    write_csv(tmp_path / "usual.csv", one, STANDARD_HEADER, negative, "", *[ten] * 300)
    write_csv(tmp_path / "headless.csv", *[two] * 300, one, header=one)
    write_csv(tmp_path / "foreign.csv", ten, STANDARD_HEADER, header="a,b")
    write_csv(tmp_path / "lone.csv", header=ten)
    return tmp_path


def collect_with_file_names(partials_df):
    return collect_sorted_tuples(
        partials_df.withColumn("file_path", F.substring_index("file_path", "/", -1))
    )


@pytest.mark.parametrize("max_named", [0, 1000])
def test_handles_nonstandard_headers_regardless_of_max_named_files(
    spark, folder, summary, monkeypatch, max_named
):
    monkeypatch.setattr(csv_summaries, "MAX_NAMED_FILES", max_named)
    expected_standard = [("usual.csv", False, 1), ("usual.csv", True, 3000)]

    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = scan_text_folder(spark, str(folder))
        by_position = collect_with_file_names(
            summarize_by_position(lines, PARSERS, summary)
        )
        by_header = collect_with_file_names(
            summarize_by_header(lines, ["ci_direct"], summary)
        )

    assert by_position == [
        ("foreign.csv", True, 10),
        ("headless.csv", False, 600),
        *expected_standard,
    ]
    assert by_header == expected_standard


def test_only_headerless_files_are_rescanned(spark, folder, summary):
    lines = scan_text_folder(spark, str(folder))
    by_position = summarize_by_position(lines, PARSERS, summary)
    by_header = summarize_by_header(lines, ["ci_direct"], summary)

    for name in ("usual.csv", "foreign.csv"):
        (folder / name).unlink()

    assert (
        len(collect_with_file_names(by_position)),
        len(collect_with_file_names(by_header)),
    ) == (4, 2)

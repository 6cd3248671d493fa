"""Tests for folder ingestion, the validated reading store, and the CSV export."""

import csv
import io
import math
import re
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridtally.functions.paths import (
    COUNTRY_FILE_PATTERN,
    country_code,
    is_country_file,
)
from gridtally.plans.ingest.export import export_readings
from gridtally.plans.ingest.store import ReadingStore
from gridtally.plans.reports import annual, monthly
from gridtally.plans.reports.inputs import FileChoice, LandingFolder
from gridtally.schema import FIELD_NAMES, HEADINGS, STANDARD_HEADER
from gridtally.sinks import csv_export
from gridtally.sources.columns import normalize
from gridtally.sources.csv_lines import ValidatedFiles
from gridtally.sources.folders import read_text_folder
from gridtally.sources.warehouse import CSV_LINES
from gridtally.storage.table import Table
from tests.support import (
    at,
    make_csv_row,
    make_df,
    get_executed_plan,
    make_reading,
    settings_of,
    collect_sorted_tuples,
    write_csv,
)

SPECIAL_CHARS = st.sampled_from(" ,\"\\#\t'é東\U0001f50c")
PATH_PARTS = st.sampled_from(
    ["/", "/IT_", "SE_", "it_", "É", "x", "\n", ".csv", ".parquet"]
)
FEW_EXAMPLES = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def lines(spark, **files):
    rows = [
        {"file_path": f"/in/{name}.csv", "line_no": line_no, "line_text": text}
        for name, body in files.items()
        for line_no, text in enumerate([STANDARD_HEADER, *body], start=1)
    ]
    return make_df(spark, rows, CSV_LINES)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    body = [f"line {line_no}" if line_no % 7 else "" for line_no in range(2, 400)]
    for name in ("a+b %20.csv", "c.csv"):
        write_csv(tmp_path / name, *body, header="line 1")

    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        numbered_lines = collect_sorted_tuples(read_text_folder(spark, str(tmp_path)))

    assert numbered_lines == [
        (f"file:{tmp_path / name}", line_no, text)
        for name in ("a+b %20.csv", "c.csv")
        for line_no, text in enumerate(["line 1", *body], start=1)
    ]


@pytest.mark.parametrize("mode", ["text", "table"])
def test_reports_identify_first_line_of_multi_split_file(spark, tmp_path, mode):
    body = [make_csv_row(carbon=str(carbon)) for carbon in range(1, 60)]
    write_csv(tmp_path / "in" / "IT_a.csv", *body, STANDARD_HEADER)
    write_csv(
        tmp_path / "in" / "SE_headless.csv", STANDARD_HEADER, *body, header=body[-1]
    )

    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        report = annual.run(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), mode, "csv"
        )

    expected = (
        [("IT", 30, 59), ("SE", 29.5, 58)] if mode == "text" else [("IT", 30, 59)]
    )
    assert (
        collect_sorted_tuples(report, "country_code", "carbon_mean", "carbon_max")
        == expected
    )


@FEW_EXAMPLES
@given(
    st.lists(st.lists(PATH_PARTS, max_size=7).map("".join), min_size=100, max_size=200)
)
@example(
    [
        "IT_a.csv",
        "/IT_a.csv",
        "/SE_x/IT_a.csv",
        "/SE_x/a.csv",
        "/IT_\n.csv",
        "/IT_.parquet",
    ]
)
def test_country_code_matches_regex_capture_group(spark, paths):
    df = spark.createDataFrame([(path,) for path in paths], "file_path string")

    for path, code in df.select("file_path", country_code()).collect():
        match = re.match(COUNTRY_FILE_PATTERN, path)
        assert code == (match[1] if match else "unknown")


def test_country_filter_prunes_files_before_reading(spark, tmp_path):
    write_csv(tmp_path / "IT_a.csv", make_csv_row())
    # Deliberately invalid gzip, so any attempt to decompress it fails.
    (tmp_path / "SE_a.csv.gz").write_text("not compressed")

    assert read_text_folder(spark, str(tmp_path), is_country_file("IT")).count() == 2
    assert (
        LandingFolder(spark, str(tmp_path))
        .table("csv", ["ts"], FileChoice("IT"))
        .count()
        == 1
    )


def test_normalize_applies_only_to_existing_columns(spark):
    df = spark.createDataFrame([("Z", " 1e2 ", "")], ["Zone_id", "cfe_pct", "note"])

    assert normalize(df).first().asDict() == {
        "zone_id": "Z",
        "cfe_pct": 100.0,
        "note": "",
    }


@FEW_EXAMPLES
@given(names=st.lists(st.text(SPECIAL_CHARS, min_size=1), min_size=30, max_size=60))
def test_parses_quoted_fields_with_special_characters(spark, names):
    buffer = io.StringIO()
    fields = make_csv_row().split(",")
    csv.writer(buffer).writerows(
        [*fields[:2], name, *fields[3:10], name] for name in names
    )

    parsed_df = ValidatedFiles(
        lines(spark, IT_a=buffer.getvalue().splitlines())
    ).validated()

    assert collect_sorted_tuples(
        parsed_df, "line_no", "zone_name", "estimation_method", "reason"
    ) == [(line_no, name, name, None) for line_no, name in enumerate(names, start=2)]


def test_excessive_field_count_is_flagged_without_raising(spark):
    validated_files = ValidatedFiles(lines(spark, IT_a=[make_csv_row() + "," * 30_000]))

    assert collect_sorted_tuples(validated_files.validated(), "reason") == [
        ("field_count",)
    ]
    assert collect_sorted_tuples(validated_files.records("ci_direct"), "ci_direct") == [
        (100,)
    ]


def test_trailing_unclosed_quote_is_dropped_regardless_of_line_length(spark):
    body = [make_csv_row(name="N" * length) + '"' for length in (1, 30_000)]

    parsed_df = ValidatedFiles(lines(spark, IT_a=body)).validated()

    assert collect_sorted_tuples(parsed_df, "line_no", "estimation_method") == [
        (2, None),
        (3, None),
    ]


def test_reloading_file_replaces_its_rows(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    store.load(
        lines(
            spark,
            IT_a=[make_csv_row(), "bad"],
            IT_b=[make_csv_row()],
            SE_c=[make_csv_row(), ""],
        )
    )

    store.load(lines(spark, IT_a=[make_csv_row(carbon="7")], IT_b=[]))

    assert collect_sorted_tuples(store.readings(), "file_path", "ci_direct") == [
        ("/in/IT_a.csv", 7),
        ("/in/SE_c.csv", 100),
    ]
    assert collect_sorted_tuples(store.quarantine()) == [
        ("/in/SE_c.csv", 3, "blank", "")
    ]
    assert collect_sorted_tuples(store.ledger(), "n_loaded", "n_rejected") == [
        (0, 0),
        (1, 0),
        (1, 1),
    ]


def test_load_interrupted_before_ledger_commit_is_not_visible(
    spark, tmp_path, monkeypatch
):
    store = ReadingStore(spark, str(tmp_path))
    store.load(lines(spark, IT_a=[make_csv_row()]))
    original_add = Table.add

    def interrupt_ledger_write(table, rows, **kwargs):
        if table.key:
            raise KeyboardInterrupt
        return original_add(table, rows, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "add", interrupt_ledger_write)
        store.load(lines(spark, IT_a=[make_csv_row(carbon="7")], IT_b=[make_csv_row()]))

    reopened_store = ReadingStore(spark, str(tmp_path))
    assert collect_sorted_tuples(reopened_store.readings(), "ci_direct") == [(100,)]
    reopened_store.load(lines(spark, IT_b=[make_csv_row(carbon="8")]))
    assert collect_sorted_tuples(reopened_store.readings(), "ci_direct") == [
        (8,),
        (100,),
    ]


def test_store_supports_reports_and_country_partition_pruning(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path / "store"))
    store.load(lines(spark, IT_a=[make_csv_row()], SE_b=[make_csv_row(carbon="5")]))

    report = annual.run(
        spark, str(tmp_path / "store"), str(tmp_path / "out"), "table", "parquet"
    )
    assert collect_sorted_tuples(report, "country_code", "carbon_mean") == [
        ("IT", 100),
        ("SE", 5),
    ]

    (sweden_file,) = tmp_path.rglob("country_code=SE/*.parquet")
    sweden_file.write_text("made up to fail if it is opened")
    assert collect_sorted_tuples(
        store.readings().filter("country_code = 'IT'"), "ci_direct"
    ) == [(100,)]
    report = monthly.run(
        spark, str(tmp_path / "store"), str(tmp_path / "out"), "table", "parquet"
    )
    assert set(collect_sorted_tuples(report, "carbon_intensity")) == {(100,)}


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.text(SPECIAL_CHARS | st.sampled_from("\r\n"), min_size=1), st.floats()
        ),
        min_size=30,
        max_size=60,
    )
)
@example(
    [(text, 0.1) for text in ("\r", "a\r\nb", '""', "\\", " ", "NULL", "\0", "\ufeffa")]
)
def test_export_round_trips_text_and_numbers(spark, tmp_path_factory, values):
    rows = [
        make_reading(at(hour), number, zone_name=text, estimation_method=text)
        for hour, (text, number) in enumerate(values)
    ]

    exported = export_readings(
        make_df(spark, rows), str(tmp_path_factory.mktemp("export"))
    )

    assert collect_sorted_tuples(
        exported.read(), "ts", "zone_name", "estimation_method", "ci_direct"
    ) == [
        (at(hour), text, text, number if math.isfinite(number) else None)
        for hour, (text, number) in enumerate(values)
    ]
    (path,) = Path(exported.location()).glob("country_code=IT/year=2023/*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == list(HEADINGS)
    assert [record[2] for record in sorted(records)] == [text for text, _ in values]


@pytest.mark.parametrize("max_open_files", [2, 1])
def test_large_export_shuffles_only_when_exceeding_max_open_files(
    spark, tmp_path, monkeypatch, max_open_files
):
    n_partitions = spark.sparkContext.defaultParallelism
    ids_df = spark.range(0, 4000 * n_partitions, numPartitions=n_partitions)
    df = ids_df.crossJoin(
        F.broadcast(make_df(spark, [make_reading(zone_name=' a,"b"\n')]))
    )
    path_expr = F.expr("IF(id % 2 = 0, '/in/IT_a.csv', '/in/SE_a.csv')")
    df = df.withColumns({"ci_direct": F.col("id") / 7, "file_path": path_expr})
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writes, original_csv = [], DataFrameWriter.csv

    def record_csv_write(writer, folder):
        writes.append(
            (
                "hashpartitioning" in get_executed_plan(writer._df),
                spark.conf.get(conf_key),
            )
        )
        original_csv(writer, folder)

    monkeypatch.setattr(DataFrameWriter, "csv", record_csv_write)
    monkeypatch.setattr(csv_export, "MAX_OPEN_FILES", max_open_files, raising=False)
    exported = export_readings(df, str(tmp_path))

    assert writes == [(False, "3") if max_open_files == 2 else (True, "0")]
    assert spark.conf.get(conf_key) == "0"
    expected = collect_sorted_tuples(
        df.select(country_code(), F.year("ts"), *FIELD_NAMES)
    )
    assert collect_sorted_tuples(exported.read()) == expected


def test_export_supersedes_previous_export(spark, tmp_path):
    export_readings(make_df(spark, [make_reading(datetime(2021, 1, 1))]), str(tmp_path))

    exported = export_readings(
        make_df(spark, [make_reading(file_path="/in/SE_a.csv")]), str(tmp_path)
    )

    assert collect_sorted_tuples(exported.read(), "country_code", "year") == [
        ("SE", 2023)
    ]
    (path,) = Path(exported.location()).rglob("*.csv")
    assert path.read_text(encoding="utf-8").splitlines()[0] == STANDARD_HEADER
    (previous_path,) = exported.superseded()
    assert (Path(previous_path) / "country_code=IT" / "year=2021").is_dir()

"""End-to-end tests for the report jobs, from input directory to output files."""

import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridtally.plans.reports import all_countries, annual, monthly
from gridtally.schema import FIELDS, HEADINGS
from gridtally.sinks import report_files
from gridtally.sinks.points import FolderSink
from gridtally.storage.filesystem import Folder
from tests.support import (
    as_arrow,
    make_csv_row,
    make_df,
    make_reading,
    settings_of,
    collect_sorted_tuples,
    write_csv,
)

ANNUAL_IT = [
    "date,zone_id,carbon_mean,carbon_min,carbon_max,cfe_mean,cfe_min,cfe_max",
    "2022,{zone},10000000.000000,10000000.000000,10000000.000000,0.000000,0.000000,0.000000",
    "2023,{zone},68.393333,9.500000,121.240000,60.000000,40.000000,90.000000",
]


@pytest.fixture
def csv_dir(tmp_path):
    folder = tmp_path / "csv"
    write_csv(
        folder / "IT_2023 (1).csv",
        make_csv_row("2023-01-01 00:00:00", "121.24", "40"),
        make_csv_row("2023-02-01 00:00:00", "74.44", "50"),
        make_csv_row("2023-03-26 02:00:00", "9.5", "90"),
        make_csv_row(carbon="n/a"),
    )
    write_csv(folder / "IT_2022.csv", make_csv_row("2022-12-31 23:00:00", "1e7", "0"))
    write_csv(
        folder / "SE_2023.csv", make_csv_row(carbon="5", zone="SE", name="Sweden")
    )
    write_csv(
        folder / "SE_result.csv", make_csv_row(carbon="999", zone="SE", name="Sweden")
    )
    write_csv(folder / "other.csv", make_csv_row(carbon="7"))
    return str(folder)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def read_lines(path):
    return path.read_text(encoding="utf-8").splitlines()


def list_file_names(folder):
    return sorted(path.name for path in folder.iterdir())


@pytest.mark.parametrize(("mode", "zone"), [("text", "IT-N"), ("table", "North")])
def test_annual_report_writes_one_file_per_country(
    spark, csv_dir, out, capsys, mode, zone
):
    annual.run(spark, csv_dir, str(out), mode, "csv")

    expected = [line.format(zone=zone) for line in ANNUAL_IT]
    assert list_file_names(out) == [
        "query1_IT.csv",
        "query1_SE.csv",
        "query1_unknown.csv",
    ]
    assert read_lines(out / "query1_IT.csv") == expected
    assert ",5.000000,5.000000,5.000000," in read_lines(out / "query1_SE.csv")[1]
    assert "\n".join(expected) in capsys.readouterr().out


@pytest.mark.parametrize("stored_as", ["typed", "text", "zoned"])
def test_parquet_input_supports_sanitised_names_and_alternate_types(
    spark, tmp_path, out, stored_as
):
    rows = [
        make_reading(datetime(2022, 12, 31, 23), 1e7, 0),
        make_reading(datetime(2023, 1, 1), 121.24, 40),
        make_reading(datetime(2023, 2, 1), 74.44, 50),
        make_reading(datetime(2023, 3, 26, 2), 9.5, 90),
    ]
    columns = {field.sanitised: as_arrow(rows)[field.name] for field in FIELDS}
    if stored_as == "text":
        columns = {
            field.sanitised: [str(row[field.name]) for row in rows] for field in FIELDS
        }
    if stored_as == "zoned":
        columns[FIELDS[0].sanitised] = [row["ts"].replace(tzinfo=UTC) for row in rows]
    (tmp_path / "in").mkdir()
    pq.write_table(pa.table(columns), tmp_path / "in" / "IT_all.parquet")

    annual.run(spark, str(tmp_path / "in"), str(out), "table", "parquet")

    assert read_lines(out / "query1_IT.csv") == [
        line.format(zone="North") for line in ANNUAL_IT
    ]


@pytest.mark.parametrize("job", [annual, monthly])
def test_text_mode_rejects_parquet(spark, job, out):
    with pytest.raises(ValueError, match="CSV files only"):
        job.run(spark, "unused", str(out), "text", "parquet")


def test_table_mode_logs_and_skips_file_with_reordered_columns(
    spark, tmp_path, out, caplog
):
    write_csv(tmp_path / "in" / "IT_good.csv", make_csv_row(carbon="10"))
    write_csv(
        tmp_path / "in" / "IT_bad.csv",
        make_csv_row(),
        header=",".join(reversed(HEADINGS)),
    )

    report_df = annual.run(spark, str(tmp_path / "in"), str(out), "table", "csv")

    assert collect_sorted_tuples(report_df, "carbon_max") == [(10,)]
    assert [
        record.levelname for record in caplog.records if "IT_bad" in record.message
    ] == ["ERROR"]


@pytest.mark.parametrize("mode", ["text", "table"])
def test_monthly_report_writes_all_months_and_four_rankings(spark, csv_dir, out, mode):
    monthly.run(spark, csv_dir, str(out), mode)

    months = [
        "2022_12,10000000.000000,0.000000",
        "2023_01,121.240000,40.000000",
        "2023_02,74.440000,50.000000",
        "2023_03,9.500000,90.000000",
    ]
    header = "date,carbon_intensity,cfe"
    assert list_file_names(out) == ["query2_IT_full.csv", "query2_IT_rk.csv"]
    assert read_lines(out / "query2_IT_full.csv") == [header, *months]
    assert read_lines(out / "query2_IT_rk.csv") == [
        header,
        *months,
        *months[::-1] * 2,
        *months,
    ]


def test_monthly_report_reads_all_files_for_requested_country(spark, csv_dir, out):
    monthly.run(spark, csv_dir, str(out), "table", country="SE")

    assert read_lines(out / "query2_SE_full.csv")[1:] == [
        "2023_01,502.000000,50.000000"
    ]


def test_strict_means_require_all_four_measures(spark):
    rows = [
        make_reading(),
        make_reading(ci_direct=1, ci_lifecycle=None),
        make_reading(ci_direct=1, re_pct=None),
    ]
    readings_df = make_df(spark, rows)

    assert collect_sorted_tuples(
        monthly.means_from_table(readings_df), "carbon_mean"
    ) == [(34,)]
    assert collect_sorted_tuples(
        monthly.means_from_table(readings_df, strict=True), "carbon_mean"
    ) == [(100,)]


@pytest.mark.parametrize("mode", ["text", "table"])
def test_saving_points_does_not_change_report_files(spark, csv_dir, out, mode):
    annual.run(spark, csv_dir, str(out), mode, "csv", save_points=True)
    monthly.run(spark, csv_dir, str(out), mode, save_points=True)

    sink = FolderSink(spark, str(out / "points"))
    assert collect_sorted_tuples(sink.read("Q1"), "year", "zone_id", "carbon_min") == [
        (2022, "IT-N", 1e7),
        (2023, "IT-N", 7),
        (2023, "SE", 5),
    ]
    assert sink.read("Q2").count() == 4
    assert len(read_lines(out / "query1_IT.csv")) == len(ANNUAL_IT)


def test_preview_is_limited_to_ten_rows(spark, out, capsys):
    rows = [make_reading(zone_id=f"Z{i:02}") for i in range(30)]

    annual.publish(
        annual.yearly_summary("zone_id").of(make_df(spark, rows)), "zone_id", str(out)
    )

    assert re.findall(r"Z\d+", capsys.readouterr().out) == [
        f"Z{i:02}" for i in range(10)
    ]


def test_publish_replaces_existing_file_only_on_success(spark, out):
    def publish(line_expr):
        df = spark.range(3).withColumns(
            {"file_name": F.lit("a.csv"), "header": F.lit("head")}
        )
        lines_df = report_files.build_file_lines(
            df.withColumn("line_text", F.expr(line_expr)), "id"
        )
        report_files.publish(lines_df, str(out))

    publish("'old'")
    with pytest.raises(Exception, match="broken"):
        publish("IF(id = 2, raise_error('broken'), 'half')")
    assert (list_file_names(out), read_lines(out / "a.csv")) == (
        ["a.csv"],
        ["head", "old", "old", "old"],
    )

    publish("string(id)")
    assert (list_file_names(out), read_lines(out / "a.csv")) == (
        ["a.csv"],
        ["head", "0", "1", "2"],
    )


def test_interrupted_run_resumes_without_rewriting_completed_files(
    spark, csv_dir, out, tmp_path, monkeypatch
):
    baseline_dir = tmp_path / "whole"
    manifest = collect_sorted_tuples(
        all_countries.run(spark, csv_dir, "csv", str(baseline_dir))
    )
    original_move = Folder.move

    def interrupt_after_three_files(folder, source, target):
        if len(list(out.glob("*.csv"))) == 3:
            raise KeyboardInterrupt
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", interrupt_after_three_files)
        all_countries.run(spark, csv_dir, "csv", str(out))
    completed_inodes = {path: path.stat().st_ino for path in out.glob("*.csv")}
    (out / "_staging-of-a-killed-run").mkdir()
    (out / "query2_SE_rk.csv").write_text("from last week\n")

    assert (
        collect_sorted_tuples(all_countries.run(spark, csv_dir, "csv", str(out)))
        == manifest
    )
    assert {path: path.stat().st_ino for path in completed_inodes} == completed_inodes
    assert len(list_file_names(baseline_dir)) == 9
    for name in list_file_names(baseline_dir):
        assert read_lines(out / name) == read_lines(baseline_dir / name)


def test_combined_run_output_matches_individual_jobs(spark, csv_dir, out, tmp_path):
    all_countries.run(spark, csv_dir, "csv", str(tmp_path / "all"))
    annual.run(spark, csv_dir, str(out), "text", "csv")
    monthly.run(spark, csv_dir, str(out), "table")

    for name in list_file_names(out):
        assert read_lines(out / name) == read_lines(tmp_path / "all" / name)


def test_annual_lines_format_statistics_in_order(warehouse):
    lines = warehouse.query("annual_result_lines").sort_values(
        ["country_code", "line_no"]
    )
    expected = warehouse.query("annual_stats").sort_values(
        ["country_code", "date", "zone_id"]
    )

    assert (lines["line_no"] == lines.groupby("country_code").cumcount() + 1).all()
    headers = lines[lines["line_no"] == 1]
    assert set(headers["line_text"]) == {ANNUAL_IT[0]}
    assert headers[["year", "zone_id"]].isna().all(axis=None)
    for line, row in zip(
        lines[lines["line_no"] > 1].itertuples(), expected.values, strict=True
    ):
        country, year, zone, *statistics = row
        label, *numbers = line.line_text.rsplit(",", 6)
        escaped_zone = (
            '"' + zone.replace('"', '""') + '"' if set(zone) & set(',"\r\n') else zone
        )
        assert (line.country_code, line.year, line.zone_id) == (country, year, zone)
        assert label == f"{year},{escaped_zone}"
        assert all(re.fullmatch(r"-?\d+\.\d{6}", number) for number in numbers)
        assert list(map(float, numbers)) == pytest.approx(statistics, abs=5.01e-7)


def test_parquet_input_supports_mixed_canonical_and_sanitised_names(
    spark, tmp_path, out
):
    def write_parquet(file_name, get_column_name, cast=lambda column: column):
        arrow_table = as_arrow([make_reading()])
        columns = {
            get_column_name(field): cast(arrow_table[field.name]) for field in FIELDS
        }
        pq.write_table(pa.table(columns), tmp_path / "in" / file_name)

    (tmp_path / "in").mkdir()
    write_parquet("IT_a.parquet", lambda field: field.name)
    write_parquet("SE_b.parquet", lambda field: field.sanitised)

    report_df = annual.run(spark, str(tmp_path / "in"), str(out), "table", "parquet")
    assert collect_sorted_tuples(report_df, "country_code", "carbon_mean") == [
        ("IT", 100),
        ("SE", 100),
    ]

    write_parquet(
        "FR_c.parquet",
        lambda field: field.name,
        lambda column: column.cast(pa.string()),
    )
    with pytest.raises(Exception, match="CANNOT_MERGE"):
        annual.run(spark, str(tmp_path / "in"), str(out), "table", "parquet")


def test_rejected_file_list_is_not_truncated(spark, tmp_path, out, caplog):
    for i in range(150):
        write_csv(tmp_path / "in" / f"IT_{i}.csv", header="no header")

    annual.run(spark, str(tmp_path / "in"), str(out), "table", "csv")

    (folder,) = re.findall(
        r"refused 150 files in all; every one is named in (\S+)", caplog.text
    )
    assert spark.read.text(folder).distinct().count() == 150


def test_brackets_in_output_path_are_treated_literally(spark, csv_dir, tmp_path):
    for _ in range(2):
        all_countries.run(spark, csv_dir, "csv", str(tmp_path / "out[1]"))

    assert len(list_file_names(tmp_path / "out[1]")) == 9


def test_empty_result_overwrites_report_on_remote_filesystem(spark, csv_dir, tmp_path):
    mount_conf = {"fs.viewfs.mounttable.reports.link./mounted": tmp_path.as_uri()}
    write_csv(tmp_path / "none" / "IT_a.csv")
    full_path, rankings_path = (
        tmp_path / "out" / f"query2_IT_{suffix}.csv" for suffix in ("full", "rk")
    )

    with settings_of(spark, mount_conf):
        monthly.run(spark, csv_dir, "viewfs://reports/mounted/out", "text")
        assert len(read_lines(full_path)) == 5
        monthly.run(
            spark, str(tmp_path / "none"), "viewfs://reports/mounted/out", "text"
        )

    assert (
        read_lines(full_path)
        == read_lines(rankings_path)
        == ["date,carbon_intensity,cfe"]
    )

"""Tests for the command-line interface."""

import re

import pytest

from gridtally.cli import main
from gridtally.queries import QUERIES
from gridtally.sinks.points import FolderSink
from gridtally.specification import specification_sql
from tests.support import assert_same_rows, make_csv_row, to_pandas, write_csv


def test_end_to_end_ingest_report_and_export(spark, tmp_path, capsys):
    write_csv(tmp_path / "in" / "SE_a.csv", make_csv_row(carbon="12.5"), "bad")

    def run_cli(command: str, source: str, target: str) -> None:
        main(
            [
                *command.split(),
                f"--input={tmp_path / source}",
                f"--output={tmp_path / target}",
            ]
        )

    run_cli("watch", "in", "store")
    run_cli("ingest", "in", "store")
    run_cli("annual --mode table --format parquet --save-points", "store", "out")
    run_cli("monthly --mode text --country SE", "in", "out")
    run_cli("all-reports --format parquet", "store", "all")
    run_cli("export --format parquet", "store", "export")

    assert "2023,North,12.500000" in capsys.readouterr().out
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "points",
        *(path.name for path in (tmp_path / "all").iterdir()),
    }
    (exported,) = (tmp_path / "export").rglob("*.csv")
    assert len(exported.read_text(encoding="utf-8").splitlines()) == 2


def test_named_query_saves_rows_as_parquet(awkward, tmp_path):
    main(
        [
            "query",
            "annual_stats",
            "--input",
            awkward.path,
            "--save-rows",
            str(tmp_path / "out"),
        ]
    )

    written_df = awkward.spark.read.parquet(str(tmp_path / "out"))
    assert written_df.count() == len(awkward.query("annual_stats"))


def test_output_option_applies_only_to_queries_that_write_files(
    awkward, tmp_path, capsys
):
    path_args = ["--input", awkward.path, "--output", str(tmp_path)]

    main(["query", "monthly_report_parquet", *path_args])
    with pytest.raises(SystemExit):
        main(["query", "annual_stats", *path_args])

    assert {path.name for path in tmp_path.iterdir()} == {
        "query2_IT_full.csv",
        "query2_IT_rk.csv",
    }
    assert "writes no files" in capsys.readouterr().err


def test_stream_command_and_named_query_share_checkpoint(awkward, tmp_path):
    name = "stream_sliding_country_means"

    main(["stream", name, "--input", awkward.path, "--output", str(tmp_path)])
    files_before = sorted(tmp_path.rglob("*.parquet"))
    result_df = QUERIES[name](awkward.spark, awkward.path, str(tmp_path))

    assert_same_rows(to_pandas(result_df), awkward.execute(specification_sql(name)))
    assert sorted(tmp_path.rglob("*.parquet")) == files_before


def test_backfill_without_retention_keeps_all_hourly_points(awkward, tmp_path):
    main(["backfill", "--input", awkward.path, "--points-dir", str(tmp_path)])

    points_df = FolderSink(awkward.spark, str(tmp_path)).read("hourly")
    assert points_df.count() == len(awkward.sql("FROM readings WHERE year <= 2200"))


def test_describe_covers_all_queries(capsys):
    main(["describe"])
    assert re.findall(r"^  (\w+): \w", capsys.readouterr().out, re.MULTILINE) == list(
        QUERIES
    )

    main(["describe", "coverage_gaps"])
    assert "One row per gap" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ("--mode text --format parquet", "CSV files only"),
        ("--mode text --points-dir points", "need --save-points"),
        (
            "--mode text --save-points --points-url http://db.invalid",
            "needs --points-org",
        ),
    ],
)
def test_rejects_invalid_option_combinations(options, message, capsys):
    with pytest.raises(SystemExit):
        main(["annual", "--input", "in", "--output", "out", *options.split()])

    assert message in capsys.readouterr().err

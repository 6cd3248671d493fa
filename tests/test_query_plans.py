"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from gridtally.functions.paths import country_code
from gridtally.queries import QUERIES
from gridtally.sources.csv_lines import ValidatedFiles
from gridtally.sources.warehouse import CSV_LINES
from gridtally.storage import workspace
from tests.support import get_executed_plan

MAX_COMPILED_METHOD_BYTES = 8000


def plan(sample, name: str) -> str:
    return get_executed_plan(QUERIES[name](sample.spark, sample.path))


def test_annual_stats_prunes_columns_pushes_filters_and_avoids_python_udfs(sample):
    plan_text = plan(sample, "annual_stats")

    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan_text)
    assert re.sub(r"#\d+", "", columns) == "ts,zone_id,ci_direct,cfe_pct,file_path"
    assert "PushedFilters: [IsNotNull" in plan_text
    assert "partial_sum" in plan_text
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "monthly_rankings_by_zone",
        "extreme_hours_by_country",
        "stratified_reading_sample",
    ],
)
def test_top_k_limit_is_applied_before_shuffle(sample, name):
    assert re.search(r"WindowGroupLimit.*Partial", plan(sample, name))


@pytest.mark.parametrize(
    "name", ["smoothed_intensity", "zone_vs_country_gap", "stratified_reading_sample"]
)
def test_queries_that_reuse_readings_scan_once(sample, name):
    assert plan(sample, name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "rolling_day_means",
        "gap_filled_series",
        "steepest_ramps",
        "cleanest_daily_window",
    ],
)
def test_windows_are_partitioned_by_zone_and_time_block(sample, name):
    partition_keys = re.findall(
        r"windowspecdefinition\((\w+)#\d+, (\w+)#", plan(sample, name)
    )

    assert set(partition_keys) == {("zone_id", "block")}


def test_hourly_outliers_use_one_shuffle(sample):
    assert plan(sample, "hour_of_day_outliers").count("Exchange") == 1


def test_peer_comparison_reuses_deduplication_shuffle(sample):
    plan_text = re.sub(r"#\d+", "", plan(sample, "zone_vs_country_gap"))

    assert re.findall(r"Exchange hashpartitioning\(country, (\w+)", plan_text) == [
        "zone_id",
        "ts",
    ]
    assert plan_text.count("Exchange") == 2


def test_peer_comparison_does_not_shuffle_cfe_pct(sample):
    plan_text = re.sub(r"#\d+", "", plan(sample, "zone_vs_country_gap"))

    shuffled_columns = re.findall(
        r"Exchange hashpartitioning\(country, ts.*\n.*Project \[(.*)\]", plan_text
    )
    assert shuffled_columns == ["country, zone_id, landed_at, ci_direct, ts"]


def test_line_validation_codegen_stays_below_jit_method_size_limit(sample, capsys):
    validated_df = (
        ValidatedFiles(sample.read(CSV_LINES)).validated().select("*", country_code())
    )

    validated_df.toArrow()
    validated_df.explain("codegen")

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 0.75 * MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "name", ["rolling_day_means", "gap_filled_series", "steepest_ramps"]
)
def test_series_are_shuffled_and_sorted_once(sample, name):
    plan_text = plan(sample, name)

    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(zone_id#\d+, (\w+)", plan_text
    )
    assert [key for key in shuffle_keys if "group" not in key] == ["block"]
    assert (
        len(re.findall(r"Sort \[zone_id#\d+ ASC NULLS FIRST, (?:block|ts)#", plan_text))
        == 1
    )


@pytest.mark.parametrize(
    "name", ["annual_report_text", "monthly_points_export", "report_mode_differences"]
)
def test_first_line_lookup_avoids_sort(sample, name, monkeypatch):
    plans = []
    original_materialize = workspace.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(workspace, "materialize", materialize_spy)
    QUERIES[name](sample.spark, sample.path)

    (plan_text,) = plans
    assert "partial_min_by" in plan_text and "Sort" not in plan_text


def test_zone_name_versions_are_numbered_within_time_blocks(sample):
    plan_text = plan(sample, "zone_name_history")

    assert re.findall(
        r"row_number\(\) windowspecdefinition\(\w+#\d+, (\w+)", plan_text
    ) == ["block"]

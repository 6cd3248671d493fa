"""Check time series and data quality queries with no SQL specification against brute force."""

from bisect import bisect

import numpy as np
import pandas as pd
import pytest

from gridtally.operators.timeline import get_latest_in_blocks, deduplicate_hot_blocks
from gridtally.plans.quality.clipping import clip_spikes
from gridtally.plans.quality.outliers import find_hourly_outliers
from gridtally.plans.series.curves import compute_trailing_means
from gridtally.plans.series.downsampling import fit_step_curves
from gridtally.specification import specification_sql
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_reading,
    to_pandas,
    collect_sorted_tuples,
)


def test_exponential_smoothing_uses_full_history(warehouse):
    expected = warehouse.sql("SELECT zone_id, ts, ci_direct FROM readings")
    for _, zone_readings in expected.groupby("zone_id"):
        timestamps = zone_readings["ts"].to_numpy()
        age_days = np.subtract.outer(timestamps, timestamps) / np.timedelta64(24, "h")
        weights = np.where(age_days >= 0, 0.5 ** np.abs(age_days), 0)
        means = weights @ zone_readings["ci_direct"] / weights.sum(axis=1)
        expected.loc[zone_readings.index, "smoothed"] = np.where(
            np.abs(means) < 1e-6, 0, means
        )

    assert_same_rows(warehouse.query("smoothed_intensity"), expected)


def compute_min_steps(values: np.ndarray) -> int:
    min_steps = [0]
    for stop in range(1, len(values) + 1):
        reversed_prefix = values[:stop][::-1]
        max_step_length = (
            np.maximum.accumulate(reversed_prefix)
            - np.minimum.accumulate(reversed_prefix)
            <= 20
        ).sum()
        min_steps.append(1 + min(min_steps[stop - max_step_length : stop]))
    return min_steps[-1]


def test_step_curves_stay_within_tolerance_with_minimum_steps(warehouse):
    curves = warehouse.query("compressed_series").set_index(["zone_id", "month"])
    zone_months = (
        warehouse.sql("FROM readings").sort_values("ts").groupby(["zone_id", "month"])
    )

    assert sorted(curves.index) == sorted(zone_months.groups)
    for key, readings in zone_months:
        n_readings, starts, levels = curves.loc[key]
        timestamps = readings["ts"].to_numpy()
        values = readings["ci_direct"].to_numpy()
        assert n_readings == len(readings)
        assert starts[0] == timestamps[0] and np.array_equal(
            starts, np.intersect1d(starts, timestamps)
        )
        fitted_values = levels[np.searchsorted(starts, timestamps, "right") - 1]
        assert np.abs(fitted_values - values).max() <= 10 + 1e-9
        assert len(starts) == len(levels) == compute_min_steps(values)


def test_skewed_month_stays_within_tolerance_with_under_twice_minimum_steps(spark):
    values = np.random.default_rng(4).normal(scale=3, size=2000).cumsum()
    rows = [make_reading(at(index / 20), value) for index, value in enumerate(values)]
    rows.append(make_reading(zone_id="SE"))

    dense_curve, sparse_curve = collect_sorted_tuples(
        fit_step_curves(make_df(spark, rows))
    )

    _, _, n_readings, starts, levels = dense_curve
    fitted_values = [levels[bisect(starts, row["ts"]) - 1] for row in rows[:-1]]
    assert (n_readings, starts[0]) == (2000, at(0))
    assert np.abs(fitted_values - values).max() <= 10 + 1e-9
    assert len(starts) < 2 * compute_min_steps(values)
    assert sparse_curve == ("SE", "2023_01", 1, [at(0)], [100])


def compute_expected_clipping(readings: pd.DataFrame) -> pd.DataFrame:
    results = []
    for key, group in readings.groupby(["zone_id", "year"]):
        history = [group["ci_direct"]]
        for _ in range(10):
            inliers = history[-1]
            history.append(
                inliers[
                    (inliers - inliers.mean()).abs() <= 3 * inliers.std(ddof=0) + 1e-6
                ]
            )
        inliers = history[-1]
        n_iterations = len(set(map(len, history))) - 1
        counts = (len(inliers), len(group) - len(inliers), n_iterations)
        results.append((*key, *counts, inliers.mean(), inliers.min(), inliers.max()))
    column_names = (
        "zone_id year n_kept n_removed n_rounds carbon_mean carbon_min carbon_max"
    )
    return pd.DataFrame(results, columns=column_names.split())


def test_clipping_matches_brute_force(warehouse):
    expected = compute_expected_clipping(warehouse.sql("FROM zone_rows"))

    assert expected["n_rounds"].max() > 1
    assert_same_rows(warehouse.query("clipped_annual_means"), expected)


def test_clipping_matches_brute_force_for_skewed_zone_years(awkward):
    clipped_df = clip_spikes(awkward.read(), max_group_rows=100)

    assert_same_rows(
        to_pandas(clipped_df), compute_expected_clipping(awkward.sql("FROM zone_rows"))
    )


@pytest.mark.parametrize("max_group_rows", [10, 1000])
def test_clipping_stops_after_ten_iterations(spark, max_group_rows):
    values = [0.0] * 30 + [10.0**power for power in range(12)]
    readings_df = make_df(spark, [make_reading(ci_direct=value) for value in values])

    clipped_df = clip_spikes(readings_df, max_group_rows)

    assert collect_sorted_tuples(clipped_df, "n_rounds", "n_removed", "carbon_max") == [
        (10, 10, 10)
    ]


def test_skew_handling_preserves_hour_of_day_medians(awkward):
    outliers_df = find_hourly_outliers(awkward.read(), max_group_rows=20)

    assert_same_rows(to_pandas(outliers_df), awkward.query("hour_of_day_outliers"))


def test_trailing_means_match_specification_for_dense_zones(awkward):
    off_hour_rows = awkward.sql("FROM landed WHERE ts <> date_trunc('hour', ts)")
    off_hour_counts = off_hour_rows.groupby("zone_id").size()
    assert off_hour_counts.nunique() > 1

    means_df = compute_trailing_means(
        awkward.read(), max_off_hour_rows=int(off_hour_counts.min())
    )

    assert_same_rows(
        to_pandas(means_df), awkward.execute(specification_sql("rolling_day_means"))
    )


@pytest.mark.parametrize("spike", [9e11, 1e300])
def test_trailing_means_retain_precision_after_spike(spark, spike):
    rows = [make_reading(at(hour), spike if hour == 0 else 0.01) for hour in range(170)]

    last_row = compute_trailing_means(make_df(spark, rows)).orderBy("ts").tail(1)[0]

    assert (last_row.n_day, last_row.n_week, last_row.carbon_day_max) == (24, 168, 0.01)
    assert [last_row.carbon_day_mean, last_row.carbon_week_mean] == pytest.approx(
        [0.01, 0.01], rel=1e-12
    )


def test_hot_blocks_are_deduplicated_before_block_shuffle(spark):
    rows = [
        *(make_reading(at(0), value) for value in range(300)),
        *[make_reading(zone_id="SE")] * 2,
    ]

    deduplicated_df = deduplicate_hot_blocks(make_df(spark, rows), max_block_rows=100)

    assert collect_sorted_tuples(deduplicated_df, "zone_id", "ci_direct") == [
        ("IT-N", 299),
        ("SE", 100),
        ("SE", 100),
    ]
    assert collect_sorted_tuples(
        get_latest_in_blocks(deduplicated_df), "ci_direct"
    ) == [(100,), (299,)]

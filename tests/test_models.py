"""Test exact models against brute-force results and learned models against held-out data."""

from datetime import datetime
from itertools import combinations, cycle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.operators.readings import current_readings
from gridtally.plans.models.anomalies import score_hours
from gridtally.plans.models.clusters import cluster_zone_years, cluster_days
from gridtally.plans.models.correlation import (
    find_candidate_block_pairs,
    find_correlated_groups,
)
from gridtally.plans.models.forecasts import forecast_next_day, forecast_year
from gridtally.plans.models.levels import detect_level_segments
from gridtally.plans.models.lifecycle import impute_lifecycle, score_estimates
from gridtally.plans.models.reconstruction import (
    reconstruct_series,
    compute_period_means,
)
from gridtally.sources.warehouse import COUNTRIES
from gridtally.storage.table import Table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_reading,
    to_pandas,
    collect_sorted_tuples,
    write_warehouse,
)


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def override_column_from(readings, start_ts: str, column: str, value):
    """Return the readings with `column` set to `value` at and after `start_ts`."""
    should_override = F.expr(f"ts >= TIMESTAMP_NTZ '{start_ts}'")
    return readings.withColumn(
        column, F.when(should_override, value).otherwise(F.col(column))
    )


@pytest.mark.parametrize("max_passes", [1, 50])
def test_zone_year_clusters_match_brute_force(warehouse, max_passes):
    zone_years = warehouse.sql("""
        SELECT zone_id, year, avg(ci_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean
        FROM zone_rows GROUP BY ALL ORDER BY round(carbon_mean, 6), zone_id, year
    """)
    points = zone_years[["carbon_mean", "cfe_mean"]].to_numpy() / [10, 1]
    centroids = points[[(2 * j + 1) * len(points) // 8 for j in range(4)]]
    for _ in range(max_passes):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for j in set(labels):
            centroids[j] = points[labels == j].mean(axis=0)
    zone_years["cluster"] = labels
    zone_years[["centre_carbon", "centre_cfe"]] = centroids[labels] * [10, 1]

    assert_same_rows(
        to_pandas(cluster_zone_years(warehouse.read(), max_passes=max_passes)),
        zone_years,
    )


def test_daily_profiles_form_compact_clusters(warehouse, tmp_path):
    assignments = to_pandas(
        cluster_days(current_readings(warehouse.read()), str(tmp_path))
    )
    days = warehouse.sql("""
        SELECT zone_id, ts::DATE AS day, list(ci_direct ORDER BY ts) AS hours
        FROM readings WHERE ts = date_trunc('hour', ts)
        GROUP BY ALL HAVING count(*) = 24 AND min(ci_direct) < max(ci_direct)
    """).merge(assignments, how="outer", validate="1:1")
    hourly = np.stack(days["hours"])
    profiles = (hourly - hourly.mean(axis=1)[:, None]) / hourly.std(axis=1)[:, None]
    centroids = pd.DataFrame(profiles).groupby(days["cluster"]).mean()
    stored_centroids = to_pandas(
        Table(warehouse.spark, str(tmp_path)).read()
    ).sort_values("cluster")

    assert set(days["cluster"]) <= set(range(8))
    assert np.allclose(days["carbon_mean"], hourly.mean(axis=1))
    assert np.allclose(np.stack(stored_centroids["mean_shape"]), centroids)
    assigned_centroids = centroids.loc[days["cluster"]]
    assert np.allclose(
        days["distance"], np.linalg.norm(profiles - assigned_centroids, axis=1)
    )
    assert (days["distance"] ** 2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    min_distances = np.linalg.norm(
        profiles[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.isclose(min_distances, days["distance"]).mean() >= 0.95


@pytest.mark.parametrize("block_size", [2, 1000])
def test_correlated_groups_match_brute_force(warehouse, block_size):
    monthly_means = warehouse.sql("""
        SELECT grid_area, zone_id, month, avg(ci_direct) AS mean
        FROM zone_rows JOIN countries USING (country) GROUP BY ALL
    """)
    expected = []
    for area, rows in monthly_means.groupby("grid_area"):
        pivoted = rows.pivot(index="month", columns="zone_id", values="mean")
        n_links, groups = dict.fromkeys(pivoted, 0), {zone: {zone} for zone in pivoted}
        for a, b in combinations(pivoted, 2):
            overlap = pivoted[[a, b]].dropna()
            is_eligible = (
                len(overlap) >= 6 and (overlap.max() - overlap.min()).min() >= 1e-6
            )
            if is_eligible and overlap[a].corr(overlap[b]) >= 0.8:
                n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
                groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
        expected += [
            (area, z, n_links[z], min(groups[z]), len(groups[z])) for z in pivoted
        ]

    result = to_pandas(
        find_correlated_groups(warehouse.read(), warehouse.read(COUNTRIES), block_size)
    )

    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_zones_with_near_constant_overlap_are_not_linked(awkward):
    near_constant = [1e-8 * month for month in range(6)]
    series = {
        "a": [*near_constant, 500],
        "b": range(6),
        "c": range(0, 12, 2),
        "d": range(5),
    }
    rows = [
        make_reading(datetime(2023, month, 1), value, zone_id=zone)
        for zone, values in series.items()
        for month, value in enumerate(values, start=1)
    ]

    groups = find_correlated_groups(
        make_df(awkward.spark, rows), awkward.read(COUNTRIES)
    )

    assert collect_sorted_tuples(groups, "zone_id", "group_id") == [
        ("a", "a"),
        ("b", "b"),
        ("c", "b"),
        ("d", "d"),
    ]


def test_adjusted_means_match_least_squares_solution(warehouse):
    monthly_means = warehouse.sql("""
        SELECT country, zone_id, month, avg(ci_direct) AS mean
        FROM zone_rows WHERE country <> '' GROUP BY ALL
    """)
    expected = monthly_means.groupby(["country", "month"])["mean"].agg(
        n_zones="size", plain_mean="mean"
    )
    for country, rows in monthly_means.groupby("country"):
        months, zones = (
            pd.get_dummies(rows[name], dtype=float) for name in ("month", "zone_id")
        )
        penalty = np.eye(months.shape[1] + zones.shape[1])[months.shape[1] :]
        design_matrix = np.vstack([np.hstack([months, zones]), penalty])
        solution = np.linalg.lstsq(design_matrix, [*rows["mean"], *[0] * len(penalty)])[
            0
        ]
        expected.loc[country, "adjusted_mean"] = solution[: months.shape[1]]

    assert_same_rows(
        warehouse.query("coverage_adjusted_monthly_means"), expected.reset_index()
    )


def test_level_segments_match_brute_force(warehouse):
    def find_segments(days):
        means = days["mean"].to_numpy()
        splits = range(14, len(days) - 13)
        if splits:
            split = min(
                splits,
                key=lambda n: n * means[:n].var() + len(means[n:]) * means[n:].var(),
            )
            if abs(means[:split].mean() - means[split:].mean()) > 30:
                return find_segments(days[:split]) + find_segments(days[split:])
        return [(days["day"].min(), days["day"].max(), len(days), means.mean())]

    daily_means = warehouse.sql("""
        SELECT zone_id, ts::DATE AS day, avg(ci_direct) AS mean
        FROM zone_rows GROUP BY ALL ORDER BY day
    """)
    expected = [
        (zone, *row)
        for zone, rows in daily_means.groupby("zone_id")
        for row in find_segments(rows)
    ]

    result = warehouse.query("level_shift_segments")

    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_change_point_tie_resolves_to_earliest_split(spark):
    levels = [0.1] * 14 + [50.1] + [100.1] * 14
    readings = make_df(
        spark, [make_reading(at(24 * day), level) for day, level in enumerate(levels)]
    )

    assert [
        n
        for _, n in collect_sorted_tuples(
            detect_level_segments(readings), "first_day", "n_days"
        )
    ] == [14, 15]


def test_day_ahead_forecast_covers_every_hour_with_baseline(warehouse):
    result = warehouse.query("day_ahead_forecast")
    expected = warehouse.sql("""
        SELECT zone_id, today.ts, today.ci_direct AS actual, earlier.ci_direct AS baseline
        FROM readings today JOIN readings earlier USING (zone_id)
        WHERE earlier.ts = today.ts - INTERVAL 24 HOUR AND today.year >= 2024
    """)

    assert_same_rows(result.drop(columns="forecast"), expected)
    assert np.isfinite(result["forecast"]).all()


def test_day_ahead_forecast_beats_baseline_without_leakage(sample):
    result = sample.query("day_ahead_forecast")
    perturbed_df = override_column_from(
        sample.read(), "2024-05-31 12:00", "ci_direct", F.col("ci_direct") * 3
    )
    perturbed_result = to_pandas(forecast_next_day(current_readings(perturbed_df)))

    assert rms(result["forecast"] - result["actual"]) < 0.9 * rms(
        result["baseline"] - result["actual"]
    )
    before_cutoff = (
        df[df["ts"] < "2024-06-01 12:00"] for df in (result, perturbed_result)
    )
    assert_same_rows(*(df.drop(columns="actual") for df in before_cutoff))


def test_monthly_outlook_covers_every_month_with_baseline(warehouse):
    result = warehouse.query("monthly_outlook")
    expected = warehouse.sql("""
        SELECT zone_id, this.month, this.carbon_mean AS actual, earlier.carbon_mean AS baseline
        FROM zone_months this JOIN zone_months earlier USING (zone_id)
        WHERE this.year = 2024 AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
    """)

    assert_same_rows(result[expected.columns], expected)
    assert result["forecast"].between(result["low"], result["high"]).all()
    assert np.isfinite(result[["low", "high"]]).all(axis=None)


def test_monthly_outlook_beats_baseline_without_leakage(sample):
    result = sample.query("monthly_outlook")
    perturbed_df = override_column_from(
        sample.read(), "2024-01-01", "ci_direct", F.col("ci_direct") * 3
    )

    assert rms(result["forecast"] - result["actual"]) < rms(
        result["baseline"] - result["actual"]
    )
    assert 0.7 <= result["actual"].between(result["low"], result["high"]).mean() <= 0.99
    assert_same_rows(
        to_pandas(forecast_year(perturbed_df).drop("actual")),
        result.drop(columns="actual"),
    )


def test_every_row_outside_the_training_set_is_imputed(warehouse):
    result = warehouse.query("lifecycle_imputation")
    expected = warehouse.sql("""
        SELECT zone_id, ts, ci_direct, cfe_pct,
            if(isfinite(ci_lifecycle), 'test', 'missing') AS role,
            if(isfinite(ci_lifecycle), ci_lifecycle, NULL) AS actual
        FROM zone_rows WHERE year >= 2024 OR actual IS NULL
    """)

    assert_same_rows(result.drop(columns="predicted"), expected)
    assert np.isfinite(result["predicted"]).all()


def test_imputation_is_accurate_without_target_leakage(sample):
    result = sample.query("lifecycle_imputation")
    perturbed_df = override_column_from(
        sample.read(), "2024-01-01", "ci_lifecycle", F.col("ci_lifecycle") * 3
    )

    mae = result[["predicted", "ci_direct"]].sub(result["actual"], axis=0).abs().mean()
    assert mae["predicted"] < 0.1 * mae["ci_direct"]
    perturbed_result = to_pandas(impute_lifecycle(perturbed_df).drop("actual"))
    assert_same_rows(perturbed_result, result.drop(columns="actual"))


def test_every_row_outside_the_training_set_is_scored(warehouse):
    result = warehouse.query("estimated_flag_classifier")
    expected = warehouse.sql("""
        SELECT zone_id, ts, ci_direct, cfe_pct,
            CASE lower(trim(data_estimated, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
                AS is_estimated
        FROM zone_rows WHERE year >= 2024 OR is_estimated IS NULL
    """)

    assert_same_rows(result.drop(columns="score"), expected)
    assert result["score"].between(0, 1).all()


def test_estimated_flag_classifier_has_high_auc_without_target_leakage(sample):
    result = sample.query("estimated_flag_classifier")
    labelled = result.dropna(subset="is_estimated")
    ranks = labelled["score"].rank()[labelled["is_estimated"].astype(bool)]
    perturbed_df = override_column_from(
        sample.read(), "2024-01-01", "data_estimated", "true"
    )

    assert (ranks.mean() - (len(ranks) + 1) / 2) / (len(labelled) - len(ranks)) > 0.95
    perturbed_result = to_pandas(
        score_estimates(perturbed_df.drop("estimation_method")).drop("is_estimated")
    )
    assert_same_rows(perturbed_result, result.drop(columns="is_estimated"))


def test_inconsistent_measures_are_flagged_for_review(spark):
    def make_consistent_reading(hour):
        cfe = 30.0 + hour % 50
        carbon = 6 * (100 - cfe)
        return make_reading(
            at(hour), carbon, cfe, ci_lifecycle=30 + 1.2 * carbon, re_pct=0.8 * cfe
        )

    rows = [make_consistent_reading(hour) for hour in range(500)] + [
        make_reading(zone_id="NEW")
    ]
    rows[10] |= {"ci_direct": 200.0}
    rows[20] |= {"re_pct": 25.0, "ci_lifecycle": None}
    rows[30] |= {"re_pct": None, "ci_lifecycle": float("nan")}

    scores = score_hours(make_df(spark, rows))

    flagged_df = scores.where("needs_review AND zone_id = 'IT-N'")
    assert collect_sorted_tuples(flagged_df, "ts", "suspect", "expected") == [
        (at(10), "ci_direct", pytest.approx(360, rel=0.01)),
        (at(20), "re_pct", pytest.approx(40, rel=0.01)),
    ]
    assert scores.where("score IS NULL").isEmpty()


def test_scoring_uses_available_measures_and_global_fallback_for_new_zones(spark):
    def make_rows_with_spike(zone, count, scale):
        values = [(at(n), scale * (100 + n % 20), 60 - n % 20) for n in range(count)]
        values[5] = at(5), 8 * values[5][1], values[5][2]
        return [
            make_reading(*row, zone_id=zone, re_pct=None, ci_lifecycle=None)
            for row in values
        ]

    scores = score_hours(
        make_df(
            spark,
            make_rows_with_spike("OLD", 501, 300)
            + make_rows_with_spike("YOUNG", 20, 1),
        )
    )

    assert scores.where("score IS NULL").isEmpty()
    assert collect_sorted_tuples(scores.where("score > 50"), "zone_id", "ts") == [
        ("OLD", at(5)),
        ("YOUNG", at(5)),
    ]
    assert collect_sorted_tuples(
        scores.where("needs_review AND zone_id = 'OLD'"), "ts"
    ) == [(at(5),)]


def test_spikes_are_flagged_and_review_rate_stays_low(sample):
    scores = sample.query("learned_anomaly_scores")
    spikes = scores[scores["ci_direct"] > 2 * scores["ci_lifecycle"].abs() + 50]

    assert len(scores) == len(sample.sql("FROM readings"))
    assert len(spikes) > 10 and spikes["needs_review"].all()
    assert scores["needs_review"].mean() < 0.02


def test_reconstruction_beats_hourly_median_on_held_out_gap(sample):
    is_held_out = F.expr(
        "year(ts) = 2023 AND month(ts) = 1 + pmod(xxhash64(zone_id), 12)"
    )
    held_out_df = current_readings(sample.read().where(is_held_out))
    train_df = sample.read().where(~is_held_out)
    baseline_df = (
        current_readings(train_df)
        .groupBy("zone_id", F.hour("ts").alias("hour"))
        .agg(F.median("ci_direct").alias("usual"))
    )

    comparison = to_pandas(
        reconstruct_series(train_df, sample.read(COUNTRIES))
        .join(
            held_out_df.selectExpr("zone_id", "ts", "ci_direct AS truth"),
            ["zone_id", "ts"],
        )
        .withColumn("hour", F.hour("ts"))
        .join(baseline_df, ["zone_id", "hour"])
    )

    mae = (
        comparison[["ci_direct", "usual"]].sub(comparison["truth"], axis=0).abs().mean()
    )
    assert len(comparison) > 1000 and "reported" not in set(comparison["method"])
    assert mae["ci_direct"] < 0.6 * mae["usual"]


def test_reconstruction_preserves_readings_and_covers_every_hour(awkward):
    hours = [*range(48), *range(51, 100), *range(700, 744), 20_000]
    rows = [make_reading(at(hour), hour % 24) for hour in hours]
    rows += [make_reading(at(hour), zone_id="IT-S") for hour in range(100, 300)]

    series = reconstruct_series(make_df(awkward.spark, rows), awkward.read(COUNTRIES))
    series = series.where("zone_id = 'IT-N'")

    assert collect_sorted_tuples(
        series.where("method = 'reported'"), "ts", "ci_direct"
    ) == [(at(hour), hour % 24) for hour in hours]
    expected_hours = pd.date_range("2023-01-01", "2025-04-30 23:00", freq="h")
    assert [ts for (ts,) in collect_sorted_tuples(series, "ts")] == list(expected_hours)
    count_columns = (
        "n_hours",
        "n_reported",
        "n_interpolated",
        "n_from_related",
        "n_from_season",
    )
    assert collect_sorted_tuples(
        compute_period_means(series).where("n_reported > 0"), "period", *count_columns
    ) == [
        ("2023", 8760, 141, 3, 200, 8416),
        ("2023_01", 744, 141, 3, 200, 400),
        ("2025", 2880, 1, 0, 0, 2879),
        ("2025_04", 720, 1, 0, 0, 719),
    ]


def test_gap_across_decade_boundary_is_reconstructed_from_both_sides(awkward):
    timestamps = pd.date_range("2019-01-01", "2019-12-24", freq="h").to_pydatetime()
    rows = [
        *(make_reading(ts, 100) for ts in timestamps),
        make_reading(datetime(2020, 1, 2), 150),
    ]

    series = reconstruct_series(make_df(awkward.spark, rows), awkward.read(COUNTRIES))

    carbon = to_pandas(series).set_index("ts")["ci_direct"].sort_index()
    assert len(carbon) == 8760 + 744 and 100 < carbon["2020-01"].mean() < 110


def test_empty_decade_is_reconstructed_from_adjacent_decades(awkward):
    rows = [
        make_reading(datetime(2009, 12, 20), 10),
        make_reading(datetime(2020, 1, 5), 30),
    ]

    means = compute_period_means(
        reconstruct_series(make_df(awkward.spark, rows), awkward.read(COUNTRIES))
    )

    annual_rows = collect_sorted_tuples(
        means.where("length(period) = 4"), "period", "n_hours", "carbon_mean"
    )
    assert sum(n_hours for _, n_hours, _ in annual_rows) == 744 + 87_648 + 744
    carbon = [mean for _, _, mean in annual_rows]
    assert carbon == sorted(carbon) and 10 < carbon[0] < 15 and 25 < carbon[-1] < 30


def test_sub_hourly_readings_are_resampled_to_hourly_means(awkward):
    rows = [
        make_reading(at(hour + offset), 100 * offset)
        for hour in range(200)
        for offset in (0.25, 0.75)
    ]

    means = compute_period_means(
        reconstruct_series(make_df(awkward.spark, rows), awkward.read(COUNTRIES))
    )

    assert collect_sorted_tuples(means, "n_hours", "n_reported", "carbon_mean")[0] == (
        744,
        200,
        pytest.approx(50),
    )


def test_models_handle_zone_with_very_high_intensity(awkward):
    rows = [
        make_reading(at(hour), 30_000, ci_lifecycle=33_000)
        for hour in range(0, 9000, 12)
    ]
    readings = make_df(awkward.spark, rows)
    series = reconstruct_series(readings, awkward.read(COUNTRIES))

    assert np.allclose(
        to_pandas(forecast_next_day(current_readings(readings)))["forecast"], 30_000
    )
    assert np.allclose(to_pandas(forecast_year(readings))["forecast"], 30_000)
    assert np.allclose(to_pandas(impute_lifecycle(readings))["predicted"], 33_000)
    assert np.allclose(to_pandas(series)["ci_direct"], 30_000)


@pytest.mark.parametrize("has_spike", [False, True])
def test_day_ahead_forecast_beats_baseline_on_downward_trend(spark, has_spike):
    rows = [make_reading(at(24 * day), 900 - 2 * day) for day in range(400)]
    rows[10]["ci_direct"] = 25_000 if has_spike else 880

    result = to_pandas(forecast_next_day(current_readings(make_df(spark, rows))))

    assert (
        len(result) == 35 and (result["forecast"] - result["actual"]).abs().mean() < 2
    )


def test_candidate_pairs_exclude_blocks_that_cannot_be_linked(spark):
    rising, months = np.arange(8.0), list(range(8))
    blocks = [
        (months, rising),
        (months, rising**1.2),
        (months, -rising),
        (months[5:], rising[5:]),
    ]
    rows = [
        ("grid", n, block_months, values.tolist())
        for n, (block_months, values) in enumerate(blocks)
    ]
    schema = "grid_area string, block long, months array<int>, means array<double>"

    candidate_pairs = find_candidate_block_pairs(spark.createDataFrame(rows, schema))

    assert collect_sorted_tuples(candidate_pairs, "low", "high") == [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_reconstruction_and_anomaly_scores_are_finite_for_edge_cases(awkward):
    means = awkward.query("long_gap_reconstruction")
    scores = awkward.query("learned_anomaly_scores")

    assert np.isfinite(means[["carbon_mean", "cfe_mean"]]).all(axis=None)
    assert np.isfinite(scores.loc[scores["zone_id"] == "IT", "score"]).all()


@pytest.fixture(scope="module")
def absurd(spark, tmp_path_factory):
    """Build a warehouse with one normal zone and one with synthetic values near float64 limits."""
    extreme_values = cycle([1e308, 5.0, -1e308, 1e160, 5e-324, 1.7e308, 70.0])
    rows = []
    for hour in [*range(24), *range(8660, 8860)]:
        flag = {"data_estimated": str(hour % 3 == 0)}
        rows.append(make_reading(at(hour), 100 + hour % 24, ci_lifecycle=150, **flag))
        value = next(extreme_values)
        rows.append(
            make_reading(
                at(hour), value, hour % 9, zone_id="X", ci_lifecycle=value, **flag
            )
        )
    return write_warehouse(
        spark, tmp_path_factory.mktemp("absurd"), hourly_readings=rows
    )


@pytest.mark.parametrize(
    ("name", "column", "low", "high"),
    [
        ("daily_shape_clusters", "distance", 0, 1),
        ("day_ahead_forecast", "forecast", 90, 130),
        ("monthly_outlook", "high", 100, 200),
        ("lifecycle_imputation", "predicted", 140, 160),
        ("estimated_flag_classifier", "score", 0, 1),
        ("learned_anomaly_scores", "score", 0, 3),
    ],
)
def test_extreme_values_do_not_break_models_or_distort_other_zones(
    absurd, name, column, low, high
):
    result = absurd.query(name)
    normal_values = result.loc[result["zone_id"] == "IT-N", column]

    assert np.isfinite(result[column]).all()
    assert (
        0 < len(normal_values) < len(result) and normal_values.between(low, high).all()
    )


def test_extreme_values_do_not_propagate_to_gaps_in_related_zones(absurd, awkward):
    series = to_pandas(reconstruct_series(absurd.read(), awkward.read(COUNTRIES)))

    assert np.isfinite(series["ci_direct"]).all()
    assert series.loc[series["zone_id"] == "IT-N", "ci_direct"].between(90, 130).all()

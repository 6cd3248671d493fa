"""Check that approximate queries stay within their documented error bounds."""

import numpy as np

from gridtally.operators.readings import current_readings
from gridtally.plans.sketches.sampling import sample_zone_years
from gridtally.plans.sketches.summaries import QUANTILES, estimate_distinct_zone_hours
from tests.support import assert_same_rows, to_pandas, collect_sorted_tuples


def test_quantile_rank_error_is_within_half_a_percent(warehouse):
    actual = warehouse.query("approx_intensity_quantiles").set_index(
        ["country", "period"]
    )
    groups = warehouse.sql("""
        SELECT country, unnest([month, year::TEXT, 'all']) AS period, ci_direct
        FROM usable WHERE country <> ''
    """).groupby(["country", "period"])["ci_direct"]

    assert actual["n_rows"].to_dict() == groups.size().to_dict()
    assert (np.diff(actual[list(QUANTILES)], axis=1) >= 0).all()
    for key, values in groups:
        for name, probability in QUANTILES.items():
            quantile = actual.at[key, name]
            assert values.min() <= quantile <= values.max()
            assert (values < quantile).sum() <= (probability + 0.005) * len(values) + 1
            assert (values <= quantile).sum() >= (probability - 0.005) * len(values) - 1


def test_distinct_zone_hours_are_within_five_percent(warehouse):
    actual = warehouse.query("approx_distinct_zone_hours")
    exact = warehouse.sql("""
        SELECT country, coalesce(year(ts)::TEXT, 'all') AS period, count(*) AS n_rows,
            count(DISTINCT (zone_id, date_trunc('hour', ts))) AS n
        FROM (FROM hourly_readings UNION ALL BY NAME FROM hourly_feed)
        WHERE ts IS NOT NULL AND country <> '' AND zone_id <> ''
        GROUP BY country, ROLLUP (year(ts))
    """)

    assert_same_rows(actual.drop(columns="approx_zone_hours"), exact.drop(columns="n"))
    joined = actual.merge(exact)
    assert (
        (joined["approx_zone_hours"] - joined["n"]).abs()
        <= np.maximum(0.05 * joined["n"], 2)
    ).all()


def test_distinct_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "'Ardia' AS country",
        "string(id) AS zone_id",
        "TIMESTAMP_NTZ '2023-01-01' AS ts",
    )

    baseline = collect_sorted_tuples(
        estimate_distinct_zone_hours(df), "approx_zone_hours"
    )
    with_duplicates = collect_sorted_tuples(
        estimate_distinct_zone_hours(df.union(df).repartition(5)), "approx_zone_hours"
    )

    assert baseline == with_duplicates
    assert abs(baseline[0][0] - 200_000) < 4000


def test_stratified_sample_represents_every_zone_year(warehouse):
    sampled = warehouse.query("stratified_reading_sample")
    readings = warehouse.sql(
        "SELECT zone_id, year, ts, ci_direct, cfe_pct FROM readings"
    )
    strata, samples = (df.groupby(["zone_id", "year"]) for df in (readings, sampled))
    sample_sizes = strata.size().clip(upper=50)

    assert len(sampled.merge(readings).drop_duplicates(["zone_id", "ts"])) == len(
        sampled
    )
    assert samples["draw"].agg(sorted).tolist() == [
        list(range(1, n + 1)) for n in sample_sizes
    ]
    assert np.allclose(samples["weight"].sum(), strata.size())
    assert (samples["n_readings"].max() == strata.size()).all()
    error = (samples["ci_direct"].mean() - strata["ci_direct"].mean()).abs()
    assert (
        error <= 4 * strata["ci_direct"].std(ddof=0) / np.sqrt(sample_sizes) + 1e-6
    ).mean() >= 0.9


def test_stratified_sample_is_independent_of_row_order(awkward):
    shuffled_df = awkward.read().repartition(7).sortWithinPartitions("cfe_pct")

    sampled = to_pandas(sample_zone_years(current_readings(shuffled_df)))

    assert_same_rows(sampled, awkward.query("stratified_reading_sample"))


def test_nearest_neighbours_are_exact_for_small_zone_counts(warehouse):
    actual = warehouse.query("approx_similar_zones")
    pairs = warehouse.sql("""
        WITH profiles AS (
            SELECT year, zone_id, list(mean ORDER BY hour) AS profile
            FROM (SELECT year, zone_id, hour(ts) AS hour, avg(ci_direct) AS mean
                  FROM zone_rows GROUP BY ALL)
            GROUP BY ALL HAVING count(*) = 24
        )
        SELECT year, a.zone_id, b.zone_id AS neighbour_id,
            list_distance(a.profile, b.profile) AS distance,
            row_number() OVER (PARTITION BY year, a.zone_id ORDER BY distance) AS position
        FROM profiles a JOIN profiles b USING (year) WHERE a.zone_id <> b.zone_id
    """)

    rank_columns = ["year", "zone_id", "position", "distance"]
    assert_same_rows(
        actual[rank_columns], pairs.loc[pairs["position"] <= 3, rank_columns]
    )
    joined = actual.merge(pairs, on=["year", "zone_id", "neighbour_id"], validate="1:1")
    assert len(joined) == len(actual) and np.allclose(
        joined["distance_x"], joined["distance_y"]
    )

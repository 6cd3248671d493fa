"""Test the distributed operators against brute-force results."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.functions.calendar import MICROS_PER_DAY
from gridtally.operators.components import connected_components
from gridtally.operators.intervals import merge_sessions
from gridtally.operators.neighbours import nearest_neighbours
from gridtally.operators.percentiles import exact_percentiles
from gridtally.operators.ranking import with_row_number
from gridtally.operators.runs import find_runs
from gridtally.operators.skew import (
    broadcast_if_small,
    repartition_for_write,
    join_aggregate,
)
from gridtally.operators.timeline import with_ewma, with_trailing_aggregates
from tests.support import (
    at,
    make_df,
    get_executed_plan,
    make_reading,
    settings_of,
    to_pandas,
    collect_sorted_tuples,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_runs_can_span_multiple_blocks(spark):
    levels = [1] * 700 + [2] * 3 + [1] * 200
    series = make_df(
        spark, [make_reading(at(hour), level) for hour, level in enumerate(levels)]
    )

    runs = find_runs(series.where(F.dayofyear("ts") != 36), ["ci_direct"], hourly=True)

    assert collect_sorted_tuples(runs, "start_ts", "length") == [
        (at(0), 700),
        (at(700), 3),
        (at(703), 137),
        (at(864), 39),
    ]


def test_trailing_sum_is_exact_after_spike_leaves_window(spark):
    series = make_df(
        spark, [make_reading(at(hour), 1e300 if hour == 5 else 1) for hour in range(40)]
    )

    totals = with_trailing_aggregates(
        series, MICROS_PER_DAY, {"total": F.col("ci_direct")}
    )

    assert [total for _, total in collect_sorted_tuples(totals, "ts", "total")][
        28:31
    ] == [1e300, 24, 24]


def test_ewma_includes_spike_until_contribution_is_negligible(spark):
    rows = [
        make_reading(at(0), 2.0**500),
        make_reading(at(24 * 500), 1),
        make_reading(at(24 * 36500), 5),
    ]

    means = with_ewma(make_df(spark, rows), "ci_direct", MICROS_PER_DAY, "mean")

    assert [
        mean for _, mean in collect_sorted_tuples(means, "ts", "mean")
    ] == pytest.approx([2.0**500, 2, 5])


@pytest.mark.parametrize("max_band_values", [1, 1000])
def test_percentiles_are_exact_for_ties_mixed_signs_and_dense_bands(
    spark, max_band_values
):
    rng = np.random.default_rng(1)
    groups = {
        "one": [3.0],
        "ties": [0.0] * 50 + [-0.0, 1.0],
        "wide": rng.normal(size=301) * 10.0 ** rng.integers(-9, 9, 301),
        "narrow": 100 + rng.random(500) * 1e-6,
    }
    pandas_df = pd.DataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], columns=["key", "x"]
    )
    quantiles = {"low": 0.0, "third": 1 / 3, "most": 0.99, "high": 1.0}

    result = exact_percentiles(
        spark.createDataFrame(pandas_df), ["key"], "x", quantiles, max_band_values
    )

    assert result.count() == len(groups)
    for key, n_rows, *values in collect_sorted_tuples(result):
        assert n_rows == len(groups[key])
        assert values == pytest.approx(
            np.quantile(groups[key], [*quantiles.values()]), rel=1e-13
        )


def test_rows_are_numbered_across_partitions(spark):
    with settings_of(spark, NO_PARTITION_COALESCING):
        numbered_rows = collect_sorted_tuples(
            with_row_number(spark.range(1000), F.desc("id"))
        )

    assert numbered_rows == [(i, 999 - i) for i in range(1000)]


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    large_df = spark.range(100)
    small_df = spark.range(10).withColumn("text", F.lit("x" * 100))

    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_executed_plan(
            large_df.join(broadcast_if_small(small_df, 2000), "id")
        )
        assert "Broadcast" not in get_executed_plan(
            large_df.join(broadcast_if_small(small_df, 1000), "id")
        )


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }

    with settings_of(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(
            df.join(df.groupBy("key").count(), "key")
        )
        assert "skew=true" in get_executed_plan(
            join_aggregate(df, df.groupBy("key").count(), ["key"])
        )


def test_skewed_output_partition_is_written_by_multiple_tasks(spark):
    df = spark.range(0, 800, numPartitions=8).selectExpr(
        "IF(id < 50, 'rare', 'hot') AS part"
    )

    with settings_of(spark, NO_PARTITION_COALESCING):
        task_assignments = to_pandas(
            repartition_for_write(df, "part").select("part", F.spark_partition_id())
        )

    n_tasks = task_assignments.drop_duplicates().groupby("part").size()
    assert n_tasks["rare"] == 1 and n_tasks["hot"] > 2


def test_connected_components_resolves_long_chains_per_scope(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [("a", *pair) for pair in zip(chain, chain[1:])] + [
        ("b", 5, 7),
        ("b", 9, 9),
    ]

    roots = connected_components(
        spark.createDataFrame(edges, "s string, node int, other int"), "s"
    )

    assert collect_sorted_tuples(roots) == [("a", node, 0) for node in range(1, 60)] + [
        ("b", 7, 5)
    ]


def test_sessions_merge_when_nested_or_within_max_gap(spark):
    intervals = [(0, 100), (10, 20), (103, 103), (107, 110), (-7, -4)]
    intervals_df = spark.createDataFrame(
        [("z", *interval, 1) for interval in intervals],
        "zone_id string, start long, end long, n int",
    )

    sessions = merge_sessions(intervals_df, 3, {"n": "sum"})

    assert collect_sorted_tuples(sessions, "start", "end", "n") == [
        (-7, -4, 1),
        (0, 103, 3),
        (107, 110, 1),
    ]


def test_nearest_neighbours_handles_many_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 4)) @ rng.normal(size=(4, 24))
    vectors[:500] = 0
    rows = [(1, str(i), vector) for i, vector in enumerate(vectors.tolist())]
    rows += [(2, "a", [0.0] * 24), (2, "b", [1.0] * 24), (3, "alone", [0.0] * 24)]
    points = spark.createDataFrame(rows, "scope int, id string, vector array<double>")

    result = to_pandas(nearest_neighbours(points, k=3, leaf_size=128))

    assert result.groupby("scope").size().to_dict() == {1: 4500, 2: 2}
    result = result[result["scope"] == 1].astype({"id": int, "neighbour_id": int})
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    assert np.allclose(
        result["distance"], distances[result["id"], result["neighbour_id"]]
    )
    exact_distances = np.sort(distances)[result["id"], result["position"] - 1]
    assert (result["distance"] <= 1.2 * exact_distances + 1e-6).mean() >= 0.95


def test_nearest_neighbours_meets_approximation_bound_with_many_leaves(spark):
    vectors = np.random.default_rng(7).normal(size=(20_000, 24))
    rows = [(1, str(i), vector) for i, vector in enumerate(vectors.tolist())]
    points = spark.createDataFrame(rows, "scope int, id string, vector array<double>")

    result = to_pandas(nearest_neighbours(points, k=3)).astype({"id": int})

    subset = result[result["id"] < 300].sort_values(["id", "position"])
    exact_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[1:4]
        for vector in vectors[:300]
    ]
    assert len(result) == 60_000
    assert (subset["distance"] <= 1.2 * np.ravel(exact_distances) + 1e-6).mean() >= 0.99

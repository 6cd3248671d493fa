"""Aggregations on high-cardinality keys keep the number of rows per task bounded."""

import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridtally.operators import skew
from gridtally.operators.readings import current_readings
from gridtally.plans.comparisons.peers import compare_to_peers
from gridtally.plans.comparisons.rankings import top_and_bottom_hours
from gridtally.plans.ingest.folders import reconcile
from gridtally.plans.revisions.current import CurrentReadings
from gridtally.sources.warehouse import FEED
from gridtally.specification import specification_sql
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_executed_plan,
    make_reading,
    collect_sorted_tuples,
)

CHUNK_SIZE = 50


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    monkeypatch.setattr(skew, "PORTION_ROWS", CHUNK_SIZE, raising=False)


def get_max_partition_size(df) -> int:
    return max(
        size
        for _, size in collect_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize("n_hours", [400, 1600])
def test_partition_size_stays_bounded_as_input_grows(spark, n_hours):
    landed_df = make_df(spark, [make_reading(at(hour)) for hour in range(n_hours)])

    assert get_max_partition_size(current_readings(landed_df)) < 2 * CHUNK_SIZE


def test_ranking_excludes_duplicated_superseded_extreme(spark):
    rows = [make_reading(at(hour), hour) for hour in range(200)]
    rows += [make_reading(at(7), 9000, landed_at=at(8))] * 500

    ranked_df = top_and_bottom_hours(make_df(spark, rows), k=1)

    assert collect_sorted_tuples(ranked_df, "ranking", "ts") == [
        ("carbon_asc", at(0)),
        ("carbon_desc", at(199)),
    ]


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    df = spark.range(0, 2000, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key"
    )

    counts_df = skew.repartition_and_aggregate(df, ["key"], F.count("*"))

    assert collect_sorted_tuples(counts_df) == [(-1, 1800)] + [
        (key, 1) for key in range(0, 2000, 10)
    ]
    assert re.search(r"Exchange.*\n.*partial_count", get_executed_plan(counts_df))


@pytest.mark.parametrize(
    "name",
    [
        "extreme_hours_by_country",
        "annual_stats_as_of",
        "zone_vs_country_gap",
        "superseded_files",
        "zone_name_history",
        "latest_readings_table",
        "feed_upsert_readings",
    ],
)
def test_small_partitions_do_not_change_results(awkward, name):
    assert_same_rows(awkward.query(name), awkward.execute(specification_sql(name)))


def test_reconcile_repartitions_before_aggregating(spark):
    common_rows = [make_reading(at(hour)) for hour in range(1, 499)]
    csv_df = make_df(
        spark, [*common_rows, make_reading(at(0), -0.0), make_reading(at(1))]
    )
    parquet_df = make_df(
        spark, [*common_rows, make_reading(at(0), 0.0), make_reading(at(1), 7)]
    )

    reconciled_df = reconcile(csv_df, parquet_df)

    assert collect_sorted_tuples(reconciled_df) == [("IT-N", 2023, 499, 1, 1)]
    *_, first_shuffle = get_executed_plan(reconciled_df).split("Exchange")
    assert f", {1000 // CHUNK_SIZE}), REPARTITION" in first_shuffle
    assert "Aggregate" not in first_shuffle


@pytest.mark.parametrize("n_days", [CHUNK_SIZE, 8 * CHUNK_SIZE])
def test_rebuild_deduplicates_and_writes_in_one_shuffle(
    spark, tmp_path, monkeypatch, n_days
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    store = CurrentReadings(spark, str(tmp_path))
    store.rebuild(make_df(spark, [make_reading(at(24 * day)) for day in range(n_days)]))

    assert [plan.count("Exchange") for plan in plans] == [1]
    assert store.read().count() == n_days


def test_rebuild_scales_write_tasks_with_month_size(spark, tmp_path):
    rows = [make_reading(at(24 * day)) for day in range(365)]
    rows += [make_reading(zone_id=f"Z{i}") for i in range(435)]

    CurrentReadings(spark, str(tmp_path)).rebuild(make_df(spark, rows))

    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == len(rows)
    assert max(row_counts) < 2 * CHUNK_SIZE
    assert len(row_counts) < 12 + max(
        len(rows) / CHUNK_SIZE, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("n_copies", [1, CHUNK_SIZE // 3, 3 * CHUNK_SIZE])
def test_upsert_ignores_duplicate_and_invalid_rows(spark, tmp_path, n_copies):
    invalid_rows = [
        make_reading(None),
        make_reading(zone_id=None),
        make_reading(zone_id=""),
    ]
    invalid_rows += [make_reading(at(0), value) for value in (None, math.nan, math.inf)]
    landed_rows = [
        make_reading(at(0), 1),
        make_reading(at(0), 9, landed_at=at(1)),
        make_reading(at(-500_000.5), 2),
    ]
    landed_rows += [make_reading(at(800), 3, country=None)]
    feed_rows = [
        make_reading(at(0), 7, received_at=at(2)),
        make_reading(at(800), 4),
        make_reading(at(801), 5),
    ]
    store = CurrentReadings(spark, str(tmp_path))

    store.rebuild(make_df(spark, (landed_rows + invalid_rows) * n_copies))
    store.merge(make_df(spark, (feed_rows + invalid_rows) * 2, FEED))

    assert (
        store.read().columns == "zone_id ts ci_direct cfe_pct updated_at action".split()
    )
    assert collect_sorted_tuples(store.read(), "ts", "ci_direct", "action") == [
        (at(-500_000.5), 2, "kept"),
        (at(0), 1, "kept"),
        (at(800), 4, "updated"),
        (at(801), 5, "inserted"),
    ]


def test_only_skewed_groups_are_split_across_partitions(spark):
    df = spark.range(0, 2000, numPartitions=4).selectExpr(
        "IF(id < 400, -1, id div 2) AS g", "id"
    )

    counts_df = skew.repartition_and_aggregate(
        df, ["g", "id"], F.count("*"), together=["g"]
    )

    group_partitions_df = counts_df.select(
        "g", "is_crowded", F.spark_partition_id()
    ).distinct()
    partition_counts_df = group_partitions_df.groupBy("g", "is_crowded").count()
    assert (
        collect_sorted_tuples(
            partition_counts_df.filter("count > 1 AND NOT is_crowded")
        )
        == []
    )
    assert collect_sorted_tuples(
        partition_counts_df.filter("count > 2"), "g", "is_crowded"
    ) == [(-1, True)]
    assert partition_counts_df.filter("is_crowded").count() < 50
    assert collect_sorted_tuples(counts_df, "g", "id") == collect_sorted_tuples(df)
    assert get_max_partition_size(counts_df) < 2 * CHUNK_SIZE


@pytest.mark.parametrize("is_crowded", [False, True])
def test_peer_comparison_matches_with_and_without_skew(spark, monkeypatch, is_crowded):
    monkeypatch.setattr(skew, "PORTION_ROWS", 5 if is_crowded else 500)
    hourly_values = [
        {"a": 10, "b": 10, "c": 40},
        {"a": 0.0, "b": -0.0},
        {"a": 1e300, "b": 1e18, "c": 60.3, "d": -1e18},
        {"a": 5, "b": None, "c": math.nan, "d": math.inf, "": 1, None: 1},
    ]
    rows = [
        make_reading(at(0).replace(year=year), value, zone_id=zone)
        for year, values_by_zone in enumerate(hourly_values, start=2020)
        for zone, value in values_by_zone.items()
    ]
    rows += [rows[0] | {"ci_direct": 1, "landed_at": at(0)}]
    for missing_field in ({"ts": None}, {"country": None}, {"country": ""}):
        rows += [make_reading(zone_id=zone) | missing_field for zone in "ab"]

    gaps_df = compare_to_peers(make_df(spark, rows * 2))

    assert ("Join" in get_executed_plan(gaps_df)) == is_crowded
    assert collect_sorted_tuples(gaps_df.drop("country")) == [
        ("a", 2020, 1, 10, 25, 0, 0),
        ("a", 2021, 1, 0, 0, 0, 0),
        ("a", 2022, 1, 1e300, 60.3 / 3, 0, 1),
        ("b", 2020, 1, 10, 25, 0, 0),
        ("b", 2021, 1, 0, 0, 0, 0),
        ("b", 2022, 1, 1e18, 1e300 / 3, 0, 0),
        ("c", 2020, 1, 40, 10, 0, 1),
        ("c", 2022, 1, 60.3, 1e300 / 3, 0, 0),
        ("d", 2022, 1, -1e18, 1e300 / 3, 1, 0),
    ]


def test_zone_year_combines_skewed_and_non_skewed_hours(spark):
    rows = [make_reading(at(0), i, zone_id=f"Z{i}") for i in range(201)]
    rows += [
        make_reading(at(1), 30, zone_id="Z0"),
        make_reading(at(1), 9.5, zone_id="Z1"),
    ]

    gaps_df = compare_to_peers(make_df(spark, rows))

    assert collect_sorted_tuples(gaps_df)[0] == ("Ardia", "Z0", 2023, 2, 15, 55, 1, 1)


def test_peer_comparison_uses_cfe_pct_only_as_validity_filter(spark):
    rows = [
        make_reading(at(0), *values, zone_id="a")
        for values in [(30, 1), (30, 2), (20, 99)]
    ]
    rows += [
        make_reading(at(0), 70, cfe_pct, zone_id="a")
        for cfe_pct in (None, math.nan, math.inf)
    ]
    rows += [
        make_reading(at(0), 80, 99, zone_id="a", landed_at=landed_at)
        for landed_at in (at(1), None)
    ]
    rows += [
        make_reading(at(0), *values, zone_id="b") for values in [(0.0, 1), (-0.0, 2)]
    ]
    rows += [make_reading(at(0), 500, None, zone_id="c")]

    gaps_df = compare_to_peers(make_df(spark, rows * 2))

    assert collect_sorted_tuples(gaps_df.drop("country", "year")) == [
        ("a", 1, 30, 0, 0, 1),
        ("b", 1, 0, 30, 1, 0),
    ]

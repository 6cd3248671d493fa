"""Tests for table storage and the incremental jobs that update stored tables."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridtally.operators import skew
from gridtally.plans.revisions.current import CurrentReadings
from gridtally.plans.revisions.refresh import AnnualVersions
from gridtally.sources.warehouse import FEED
from gridtally.storage.table import MERGE_FAN_IN, Table
from gridtally.storage.workspace import shared_folder
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_executed_plan,
    make_reading,
    settings_of,
    count_shuffled_rows,
    to_pandas,
    collect_sorted_tuples,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "k string, v int").coalesce(1)


def test_upsert_replaces_all_existing_rows_with_same_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"])
    table.replace(create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3)))
    snapshot_df = table.read()

    table.add(create_key_value_df(spark, ("a", 4), ("c", 5)))
    table.add(create_key_value_df(spark, ("c", 6), ("c", 7)))

    assert collect_sorted_tuples(table.read()) == [
        ("a", 4),
        ("b", 3),
        ("c", 6),
        ("c", 7),
    ]
    assert collect_sorted_tuples(
        Table(spark, str(tmp_path)).read()
    ) == collect_sorted_tuples(table.read())
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("a", 2), ("b", 3)]


def test_lookup_returns_current_rows_for_requested_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"])
    table.replace(
        create_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5))
    )
    assert "Join" not in get_executed_plan(table.read())
    table.add(create_key_value_df(spark, ("b", 6), ("c", 7)))

    matched_df = table.matching(
        create_key_value_df(spark, ("b", 0), ("b", 0), ("d", 0)), ["k"], span="k"
    )

    assert collect_sorted_tuples(matched_df) == [("b", 6), ("d", 4)]
    assert "GreaterThanOrEqual(k,b), LessThanOrEqual(k,d)" in get_executed_plan(
        matched_df
    )
    assert table.matching(create_key_value_df(spark), ["k"], span="k").isEmpty()


@pytest.mark.parametrize("key", [[], ["k"]])
def test_small_writes_are_compacted(spark, tmp_path, key):
    rows = [("ab"[i % 2], i) for i in range(MERGE_FAN_IN + 1)]
    for row in rows:
        Table(spark, str(tmp_path), key).add(
            create_key_value_df(spark, row), batch=row[1]
        )

    table = Table(spark, str(tmp_path), key)
    assert collect_sorted_tuples(table.read()) == sorted(rows[-2:] if key else rows)
    assert len(table.read().inputFiles()) == 2
    assert len(table.superseded()) == MERGE_FAN_IN
    assert table.progress() == {"batch": MERGE_FAN_IN}


@pytest.mark.parametrize("write", [Table.add, Table.replace])
def test_failed_write_leaves_table_unchanged_and_writable(spark, tmp_path, write):
    table = Table(spark, str(tmp_path), key=["k"])
    table.replace(create_key_value_df(spark, ("a", 1)), batch=0)

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write(
            table,
            create_key_value_df(spark, ("a", 0)).withColumn(
                "v", F.expr("int(1 div v)")
            ),
            batch=1,
        )
    assert (collect_sorted_tuples(table.read()), table.progress()) == (
        [("a", 1)],
        {"batch": 0},
    )

    write(table, create_key_value_df(spark, ("a", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_replace_preserves_unrelated_files_in_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")

    for value in (1, 2):
        Table(spark, str(tmp_path)).replace(create_key_value_df(spark, ("a", value)))

    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == [("a", 2)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_feed_merge_is_order_independent_and_idempotent(awkward, tmp_path):
    current_readings = CurrentReadings(awkward.spark, str(tmp_path))
    current_readings.rebuild(awkward.read())
    feed_df = awkward.read(FEED)

    current_readings.merge(feed_df.where("message_id % 2 = 0"))
    current_readings.merge(feed_df.where("message_id % 2 != 0"))
    before_replay = to_pandas(current_readings.read())
    current_readings.merge(feed_df)

    assert_same_rows(to_pandas(current_readings.read()), before_replay)
    expected = awkward.query("feed_upsert_readings")
    assert_same_rows(
        before_replay.drop(columns="action"), expected.drop(columns="action")
    )


def test_merge_join_does_not_reshuffle_deduplicated_messages(
    spark, tmp_path, monkeypatch
):
    plans, original_add = [], Table.add

    def capture_plan_and_add(table, df):
        plans.append(get_executed_plan(df))
        original_add(table, df)

    monkeypatch.setattr(Table, "add", capture_plan_and_add)
    current_readings = CurrentReadings(spark, str(tmp_path))
    current_readings.rebuild(make_df(spark, [make_reading(at(0)), make_reading(at(1))]))
    feed_rows = [
        make_reading(at(1), 1),
        make_reading(at(2), 2),
        make_reading(None),
        make_reading(zone_id=None),
    ]
    spark.catalog.clearCache()

    with settings_of(spark, NO_AUTOMATIC_BROADCAST):
        current_readings.merge(make_df(spark, feed_rows * 2, FEED))

    (left_join_input,) = re.findall(
        r"SortMergeJoin.*LeftOuter\n(?:.*Sort .*\n)?(.*)", plans[0]
    )
    assert "Shuffle" not in left_join_input
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert collect_sorted_tuples(current_readings.read(), "ci_direct", "action") == [
        (1, "updated"),
        (2, "inserted"),
        (100, "kept"),
    ]


def test_read_shuffles_only_zone_days_updated_by_feed(spark, tmp_path):
    current_readings = CurrentReadings(spark, str(tmp_path))
    current_readings.rebuild(
        make_df(
            spark,
            [
                make_reading(at(hour), zone_id=zone)
                for hour in range(240)
                for zone in "ab"
            ],
        )
    )
    current_readings.merge(
        make_df(
            spark, [make_reading(at(hour), 1, zone_id="a") for hour in (30, 300)], FEED
        )
    )

    with settings_of(spark, NO_AUTOMATIC_BROADCAST):
        assert count_shuffled_rows(current_readings.read()) == 24 + 2

    action_counts_df = current_readings.read().groupBy("action").count()
    assert collect_sorted_tuples(action_counts_df) == [
        ("inserted", 1),
        ("kept", 479),
        ("updated", 1),
    ]


def test_large_lookup_shuffles_only_requested_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gridtally.storage.table.is_small", lambda df: False)
    table = Table(spark, str(tmp_path), key=["k"], block=[F.substring("k", 1, 1)])
    table.replace(
        create_key_value_df(
            spark, *((f"{block}{n}", n) for block in "abcdef" for n in range(10))
        )
    )

    with settings_of(spark, NO_AUTOMATIC_BROADCAST):
        matched_df = table.matching(
            create_key_value_df(spark, ("a0", 0), ("f9", 0), ("f9", 0)), ["k"], span="k"
        )
        assert count_shuffled_rows(matched_df) <= 20 + 2

    assert collect_sorted_tuples(matched_df) == [("a0", 0), ("f9", 9)]


@pytest.mark.parametrize("n_buckets", [1, 8, 2**21])
def test_block_bucket_collisions_do_not_affect_results(
    spark, tmp_path, monkeypatch, n_buckets
):
    monkeypatch.setattr(skew, "MATCH_BUCKETS", n_buckets)
    table = Table(spark, str(tmp_path), key=["k"], block=[F.substring("k", 1, 1)])
    unchanged_rows = [(key, 0) for key in "cdefghijklmn"]
    table.replace(
        create_key_value_df(
            spark, ("a", 1), ("a", 1), ("ab", 2), (None, 3), ("", 4), *unchanged_rows
        )
    )

    table.add(create_key_value_df(spark))
    assert table.read().count() == 5 + len(unchanged_rows)
    table.add(create_key_value_df(spark, ("a", 5), ("b", 6), (None, 7)))
    table.add(create_key_value_df(spark, ("b", 8), ("b", 8), ("", 9)))

    assert [v for (v,) in collect_sorted_tuples(table.read(), "v")] == [0] * len(
        unchanged_rows
    ) + [2, 3, 5, 7, 8, 8, 9]
    assert collect_sorted_tuples(table.read(), "v") == collect_sorted_tuples(
        Table(spark, str(tmp_path)).read(), "v"
    )


def test_refresh_resumes_after_interruption_and_updates_latest_load(
    spark, tmp_path, monkeypatch
):
    landing_times = [datetime(2023, 2, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)]
    rows = [
        make_reading(at(n), 10 * n, landed_at=landed_at)
        for n, landed_at in enumerate(landing_times, start=1)
    ]
    original_add = Table.add

    def add_or_interrupt(table, df, **progress):
        if table.exists():
            raise KeyboardInterrupt
        return original_add(table, df, **progress)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "add", add_or_interrupt)
        AnnualVersions(spark, str(tmp_path)).refresh(make_df(spark, rows[:2]))
    annual_versions = AnnualVersions(spark, str(tmp_path))
    assert annual_versions.applied_loads() == [2023]

    for batch_rows in (rows[1:2], rows, rows):
        annual_versions.refresh(make_df(spark, batch_rows))

    assert annual_versions.applied_loads() == [2023, 2024]
    assert collect_sorted_tuples(
        annual_versions.versions(), "load_year", "n_new", "n_rows", "carbon_mean"
    ) == [
        (2023, 1, 1, 10),
        (2024, 2, 3, 20),
    ]


def test_late_file_with_same_or_earlier_timestamp_is_counted_once(spark, tmp_path):
    landing_times = [datetime(2024, 5, 1), datetime(2024, 5, 1), datetime(2023, 5, 1)]
    rows = [
        make_reading(
            at(n), 100 * n, file_path=f"/in/IT_{n}.parquet", landed_at=landed_at
        )
        for n, landed_at in enumerate(landing_times, start=1)
    ]
    annual_versions = AnnualVersions(spark, str(tmp_path))

    for batch_rows in (rows[:1], rows, rows):
        annual_versions.refresh(make_df(spark, batch_rows))

    assert collect_sorted_tuples(
        annual_versions.versions(), "load_year", "n_rows", "carbon_mean"
    ) == [(2024, 3, 200)]


def test_merge_scans_only_months_present_in_batch(spark, tmp_path):
    timestamps = [datetime(year, 6, 1) for year in range(2021, 2026)]
    current_readings = CurrentReadings(spark, str(tmp_path))
    current_readings.rebuild(make_df(spark, [make_reading(ts) for ts in timestamps]))
    pruned_file_contents = {
        path: path.read_bytes() for path in sorted(tmp_path.rglob("*.parquet"))[1:-1]
    }
    for path in pruned_file_contents:
        path.write_text("made up to fail if it is opened")

    current_readings.merge(
        make_df(
            spark,
            [make_reading(timestamps[0], 1), make_reading(timestamps[-1], 2)],
            FEED,
        )
    )

    for path, content in pruned_file_contents.items():
        path.write_bytes(content)
    assert len(pruned_file_contents) == 3
    assert [
        x for _, x in collect_sorted_tuples(current_readings.read(), "ts", "ci_direct")
    ] == [1, 100, 100, 100, 2]

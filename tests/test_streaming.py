"""Test that streaming jobs match batch results for any order or batching and recover from failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gridtally.sources.folders import stream_text_folder
from gridtally.sources.warehouse import CSV_LINES, FEED
from gridtally.streaming import monitors
from gridtally.streaming.landing import LiveIngest
from gridtally.streaming.means import LiveDailyMeans
from gridtally.streaming.monitors import LiveEpisodes, LiveEstimateErrors
from tests.support import (
    as_arrow,
    at,
    make_csv_row,
    make_reading,
    settings_of,
    to_pandas,
    collect_sorted_tuples,
    write_csv,
)


def write_landing_file(base_dir, table, rows) -> None:
    table_dir = base_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        as_arrow(rows, table), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def inject_failure_after(func):
    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    return wrapper


def test_late_message_is_stored_once_despite_failure_between_table_writes(
    spark, tmp_path
):
    late_message = make_reading(message_id=1, received_at=at(49))
    write_landing_file(
        tmp_path,
        FEED,
        [late_message, late_message, make_reading(message_id=2, received_at=at(48))],
    )
    failing_job = LiveDailyMeans(spark, str(tmp_path / "job"))
    failing_job.late.add = inject_failure_after(failing_job.late.add)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(FEED.stream(spark, str(tmp_path)))

    write_landing_file(tmp_path, FEED, [late_message])
    restarted_job = LiveDailyMeans(spark, str(tmp_path / "job"))
    daily_means_df = restarted_job.catch_up(FEED.stream(spark, str(tmp_path)))

    assert collect_sorted_tuples(daily_means_df, "n_on_time", "n_late") == [(1, 1)]
    assert collect_sorted_tuples(restarted_job.late.read(), "message_id") == [(1,)]


def test_pair_is_appended_once_despite_failure_after_message_write(spark, tmp_path):
    estimate = make_reading(message_id=1, received_at=at(1), data_estimated="true")
    write_landing_file(tmp_path, FEED, [estimate])
    failing_job = LiveEstimateErrors(spark, str(tmp_path / "job"))
    failing_job.catch_up(FEED.stream(spark, str(tmp_path)))
    write_landing_file(
        tmp_path,
        FEED,
        [estimate, make_reading(ci_direct=90, message_id=2, received_at=at(73))],
    )
    failing_job.messages.add = inject_failure_after(failing_job.messages.add)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(FEED.stream(spark, str(tmp_path)))

    write_landing_file(tmp_path, FEED, [estimate])
    pairs_df = LiveEstimateErrors.run(spark, str(tmp_path), str(tmp_path / "job"))

    assert collect_sorted_tuples(
        pairs_df, "estimate_id", "measurement_id", "abs_error"
    ) == [(1, 2, 10)]


def test_late_message_merges_episodes_and_rewrites_only_affected_week(spark, tmp_path):
    high_carbon_readings = [
        make_reading(at(hour), 500, message_id=hour) for hour in range(0, 600, 3)
    ]
    job = LiveEpisodes(spark, str(tmp_path / "job"))
    write_landing_file(
        tmp_path, FEED, high_carbon_readings[:100] + high_carbon_readings[101:]
    )
    assert job.catch_up(FEED.stream(spark, str(tmp_path))).count() == 2
    existing_files = set(job.table.read().inputFiles())

    write_landing_file(tmp_path, FEED, high_carbon_readings[99:101])
    episodes_df = job.catch_up(FEED.stream(spark, str(tmp_path)))

    assert collect_sorted_tuples(episodes_df, "start_ts", "end_ts", "n_messages") == [
        (at(0), at(597), 200)
    ]
    assert (
        spark.read.parquet(*set(job.table.read().inputFiles()) - existing_files).count()
        == 1
    )


def test_streaming_ingest_loads_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    job = LiveIngest(spark, str(tmp_path / "store"))
    write_csv(
        input_dir / "IT_a.csv",
        *(make_csv_row(carbon=str(line_no)) for line_no in range(2, 40)),
        "bad",
    )
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        job.catch_up(stream_text_folder(spark, str(input_dir)))
    write_csv(input_dir / "SE_b.csv", header="no header")

    ledger_df = job.catch_up(stream_text_folder(spark, str(input_dir)))

    assert collect_sorted_tuples(ledger_df, "is_refused", "n_loaded", "n_rejected") == [
        (False, 38, 1),
        (True, 0, 1),
    ]
    assert collect_sorted_tuples(job.readings.readings(), "line_no", "ci_direct") == [
        (n, n) for n in range(2, 40)
    ]
    assert collect_sorted_tuples(job.readings.quarantine(), "line_no", "line_text") == [
        (1, "no header"),
        (40, "bad"),
    ]


def test_job_preserves_session_config(spark, tmp_path):
    write_landing_file(tmp_path, FEED, [make_reading()])
    original_conf = spark.conf.getAll

    LiveEpisodes(spark, str(tmp_path / "job")).catch_up(
        FEED.stream(spark, str(tmp_path))
    )

    assert spark.conf.getAll == original_conf


def test_pairs_for_skewed_hour_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitors, "PAIRS_PER_SHARE", 100)
    write_landing_file(
        tmp_path,
        FEED,
        [make_reading(message_id=n, data_estimated=str(n < 60)) for n in range(100)],
    )

    pairs_df = LiveEstimateErrors.run(spark, str(tmp_path), str(tmp_path / "job"))

    expected = [
        (estimate_id, measurement_id)
        for estimate_id in range(60)
        for measurement_id in range(60, 100)
    ]
    assert collect_sorted_tuples(pairs_df, "estimate_id", "measurement_id") == expected
    rows_per_task = [pq.read_metadata(path).num_rows for path in pairs_df.inputFiles()]
    assert max(rows_per_task) <= len(expected) / 2

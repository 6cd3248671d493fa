"""Tests for time-series point exports and sinks."""

import io
import json
import re
import subprocess
import sys
import uuid
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from urllib.error import HTTPError

import pandas as pd
import pytest
from pyspark import cloudpickle

from gridtally.operators.stats import MEAN_COLUMNS, STATISTIC_COLUMNS
from gridtally.plans.ingest.backfill import backfill
from gridtally.plans.reports import monthly
from gridtally.sinks.http_points import HttpPointClient
from gridtally.sinks.points import ClientSink, FolderSink, Target
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_reading,
    collect_sorted_tuples,
)


def assert_lines_match_rows(points: pd.DataFrame, measurement: str, fields) -> None:
    for point in points.to_dict("records"):
        series_key, field_set, time_ns = point["line"].rsplit(" ", 2)
        tags = [
            f"zone_id={re.sub('([ ,=])', r'\\\1', z)}"
            for z in [point.get("zone_id")]
            if z
        ]
        assert series_key == ",".join([measurement, *tags])
        pairs = (pair.split("=") for pair in field_set.split(","))
        assert {name: float(text) for name, text in pairs} == {
            name: point[name] for name in fields
        }
        assert int(time_ns) == point["time_ns"]


def test_annual_points_are_timestamped_at_start_of_previous_year(warehouse):
    points = warehouse.query("annual_points_export")
    expected = warehouse.sql("""
        SELECT year, zone_id, epoch_us(make_date(year - 1, 1, 1)) * 1000 AS time_ns,
            avg(ci_direct) AS carbon_mean, min(ci_direct) AS carbon_min,
            max(ci_direct) AS carbon_max, avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min,
            max(cfe_pct) AS cfe_max
        FROM zone_rows WHERE year BETWEEN 1700 AND 2200 AND NOT contains(file_path, 'result')
        GROUP BY year, zone_id
    """)

    assert_same_rows(points.drop(columns="line"), expected)
    assert_lines_match_rows(points, "carbon_data", STATISTIC_COLUMNS)


def test_monthly_points_fall_back_to_epoch_for_invalid_dates(warehouse):
    points = warehouse.query("monthly_points_export")
    expected = warehouse.sql(r"""
        SELECT date,
            CASE WHEN regexp_full_match(date, '\d{4}_(0[1-9]|1[0-2])')
                AND date BETWEEN '1700' AND '2201'
                THEN epoch_ns(strptime(date, '%Y_%m')) ELSE 0 END AS time_ns,
            carbon_intensity AS carbon_mean, cfe AS cfe_mean
        FROM report_months WHERE kind = 'split'
    """)

    assert (expected["time_ns"] == 0).any()
    assert_same_rows(points.drop(columns="line"), expected)
    assert_lines_match_rows(points, "monthly_carbon_stats", MEAN_COLUMNS)


def test_hourly_points_cover_the_retention_period(warehouse):
    points = warehouse.query("hourly_points_retention")
    expected = warehouse.sql("""
        SELECT zone_id, epoch_us(ts) * 1000 AS time_ns, ci_direct, cfe_pct FROM readings
        WHERE ts >= TIMESTAMP '2025-01-01' - INTERVAL 730 DAY AND year < 2201
    """)

    assert_same_rows(points.drop(columns="line"), expected)
    assert_lines_match_rows(points, "carbon_hourly", ["cfe_pct", "ci_direct"])


def test_backfill_is_idempotent_and_upserts_points(spark, tmp_path):
    sink = FolderSink(spark, str(tmp_path))
    target = Target("hours")
    initial_df = make_df(spark, [make_reading(at(0), 1), make_reading(at(1), 2)])

    backfill(initial_df, sink, target)
    files_before = sorted(tmp_path.rglob("*"))
    backfill(initial_df, sink, target)
    assert sorted(tmp_path.rglob("*")) == files_before

    backfill(
        make_df(spark, [make_reading(at(1), 20), make_reading(at(2), 3)]), sink, target
    )
    assert collect_sorted_tuples(sink.read("hours"), "ci_direct") == [(1,), (3,), (20,)]


def test_expiry_uses_retention_set_at_target_creation(spark, tmp_path):
    readings = make_df(spark, [make_reading(at(hour), hour) for hour in (0, 1, 2)])

    backfill(readings, FolderSink(spark, str(tmp_path), now=at(25)), Target("hours", 1))
    assert collect_sorted_tuples(
        FolderSink(spark, str(tmp_path)).read("hours"), "ci_direct"
    ) == [(1,), (2,)]

    later_sink = FolderSink(
        spark, str(tmp_path), now=at(25) + timedelta(microseconds=1)
    )
    backfill(readings, later_sink, Target("hours", 0))
    assert collect_sorted_tuples(later_sink.read("hours"), "ci_direct") == [(2,)]


def test_expiry_rewrites_only_month_containing_cutoff(spark, tmp_path):
    days = [0, 40, 45, 70, 100]
    readings = make_df(spark, [make_reading(at(24 * day), day) for day in days])
    backfill(
        readings, FolderSink(spark, str(tmp_path), now=at(2400)), Target("hours", 100)
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    later_sink = FolderSink(spark, str(tmp_path), now=at(24 * 141))

    later_sink.expire("hours")
    later_sink.expire("hours")

    assert collect_sorted_tuples(later_sink.read("hours"), "ci_direct") == [
        (45,),
        (70,),
        (100,),
    ]
    (rewritten_file,) = set(tmp_path.rglob("*.parquet")) - files_before
    assert collect_sorted_tuples(
        spark.read.parquet(str(rewritten_file)), "ci_direct"
    ) == [(45,)]
    superseded_df = spark.read.parquet(*later_sink.superseded("hours"))
    assert collect_sorted_tuples(superseded_df, "ci_direct") == [(0,), (40,), (45,)]


def test_monthly_points_from_different_countries_do_not_collide(spark, tmp_path):
    readings = make_df(
        spark, [make_reading(), make_reading(ci_direct=5, file_path="/in/SE_a.csv")]
    )
    sink = FolderSink(spark, str(tmp_path))

    for country in ("IT", "SE"):
        monthly.export_points(
            monthly.means_from_table(readings, country), sink, country
        )

    assert [
        line.rsplit(",", 1)[0]
        for (line,) in collect_sorted_tuples(sink.read("Q2"), "line")
    ] == [
        "monthly_carbon_stats carbon_mean=100.0",
        "monthly_carbon_stats,country_code=SE carbon_mean=5.0",
    ]


def test_epoch_points_are_deduplicated_keeping_last(spark, tmp_path):
    monthly_means = spark.createDataFrame(
        [("n/a", 1.0, 2.0), ("?", 3.0, 4.0)],
        "date string, carbon_mean double, cfe_mean double",
    )
    sink = FolderSink(spark, str(tmp_path))

    assert monthly.export_points(monthly_means, sink).count() == 2
    assert collect_sorted_tuples(sink.read("Q2"), "line") == [
        ("monthly_carbon_stats carbon_mean=1.0,cfe_mean=2.0 0",)
    ]


def test_client_sink_writes_all_points_in_batches_from_executors(spark, tmp_path):
    @dataclass
    class FileClient:
        folder: Path

        def ensure_target(self, target):
            (self.folder / target.name).mkdir()

        def write(self, target, lines):
            (self.folder / target.name / uuid.uuid4().hex).write_text("\n".join(lines))

    readings = make_df(spark, [make_reading(at(hour)) for hour in range(25)])

    backfill(readings, ClientSink(FileClient(tmp_path), batch_size=10), Target("hours"))

    batches = [path.read_text().splitlines() for path in (tmp_path / "hours").iterdir()]
    assert max(map(len, batches)) <= 10
    assert len({line for batch in batches for line in batch}) == 25

    backfill(
        readings, ClientSink(FileClient(tmp_path)), Target("last_day", retention_days=1)
    )
    assert not any((tmp_path / "last_day").iterdir())


def make_stub_client(*responses):
    """Return a client with stubbed responses and a dummy token, plus its recorded requests."""
    requests, response_iter = [], iter(responses)

    def open_request(request, timeout):
        requests.append(request)
        response = next(response_iter)
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "refused", {}, io.BytesIO())
        return io.BytesIO(b"" if response is None else json.dumps(response).encode())

    return (
        HttpPointClient("http://db.invalid/", "grid", "made-up", 1, open_request),
        requests,
    )


@pytest.mark.parametrize("not_found", [404, {"buckets": []}])
def test_http_client_creates_a_missing_bucket(not_found):
    client, requests = make_stub_client(not_found, {"orgs": [{"id": "7"}]}, {})

    client.ensure_target(Target("hours", retention_days=2))

    assert json.loads(requests[-1].data) == {
        "orgID": "7",
        "name": "hours",
        "retentionRules": [{"type": "expire", "everySeconds": 172800}],
    }


def test_http_client_keeps_an_existing_bucket_and_posts_lines():
    client, requests = make_stub_client({"buckets": [{"name": "Q1"}]}, None)

    client.ensure_target(Target("Q1"))
    client.write(Target("Q1"), ["a x=1 0", "a x=2 1"])

    assert [request.get_method() for request in requests] == ["GET", "POST"]
    assert (
        requests[1].full_url
        == "http://db.invalid/api/v2/write?org=grid&bucket=Q1&precision=ns"
    )
    assert requests[1].data == b"a x=1 0\na x=2 1"
    assert requests[1].get_header("Authorization") == "Token made-up"
    assert "made-up" not in repr(client)


def test_http_client_propagates_authentication_error():
    client, _ = make_stub_client(401)

    with pytest.raises(HTTPError):
        client.ensure_target(Target("Q1"))


def test_http_client_unpickles_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        HttpPointClient("http://db.invalid", "grid", token="made-up")
    )
    script = "import pickle, sys; sys.modules['gridtally'] = None; "
    script += "print(pickle.load(sys.stdin.buffer).org)"

    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        capture_output=True,
        cwd=tmp_path,
        check=True,
    )

    assert result.stdout.strip() == b"grid"

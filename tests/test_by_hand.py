"""Test each query against hand-computed results, covering ties, boundaries and nulls."""

import math
from datetime import date, datetime

import pytest

from gridtally.queries import QUERIES
from gridtally.schema import FIELDS, HEADINGS, STANDARD_HEADER
from tests.support import at, make_csv_row, make_reading, write_warehouse

ZONE, FILE = "IT-N", "/landing/IT_north.parquet"
SWEDISH_FILE_PATH = "/landing/SE_a.parquet"
EARLIER = datetime(2023, 6, 1)
LATER = datetime(2024, 2, 1)
# Start of February as an hour offset for `at`.
FEBRUARY_START_HOUR = 744

CASES = {}


def register_case(
    name: str, columns: str, expected: list[tuple], readings=(), where="true", **tables
):
    CASES[name] = (
        columns.split(),
        expected,
        where,
        {"hourly_readings": list(readings), **tables},
    )


def make_hourly_readings(
    *values: float | None, start: float = 0, **fields
) -> list[dict]:
    """Build one reading per hour, skipping hours whose value is None."""
    return [
        make_reading(at(start + n), x, **fields)
        for n, x in enumerate(values)
        if x is not None
    ]


def make_monthly_readings(
    *values: float | None, year: int = 2023, **fields
) -> list[dict]:
    """Build one reading per month starting in January, skipping months whose value is None."""
    months = (
        (datetime(year + n // 12, n % 12 + 1, 1), x) for n, x in enumerate(values)
    )
    return [make_reading(month, x, **fields) for month, x in months if x is not None]


def lines(**lines_by_file: list[str]) -> list[dict]:
    return [
        {"file_path": f"/in/{name}.csv", "line_no": line_no, "line_text": text}
        for name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, start=3)
    ]


def converted(**overrides: str) -> dict:
    row = (
        dict(
            zip(
                (field.name for field in FIELDS), make_csv_row().split(","), strict=True
            )
        )
        | overrides
    )
    return {field.sanitised.lower(): row[field.name] for field in FIELDS} | {
        "file_path": SWEDISH_FILE_PATH
    }


register_case(
    "monthly_rankings_by_zone",
    "position month",
    [(1, "2023_06"), (2, "2023_02"), (3, "2023_03"), (4, "2023_05"), (5, "2023_01")],
    make_monthly_readings(1, 7, 7.0000001, 1, 3, 9),
    where="ranking = 'carbon_desc'",
)
register_case(
    "zone_league_table",
    "year zone_id place n_zones places_gained",
    [(2022, "a", 2, 2, None), (2022, "c", 1, 2, None)]
    + [(2023, "a", 1, 3, 1), (2023, "b", 1, 3, None), (2023, "c", 3, 3, -2)],
    [
        *make_monthly_readings(9, year=2022, zone_id="a"),
        *make_monthly_readings(1, year=2022, zone_id="c"),
    ]
    + [
        *make_monthly_readings(5, zone_id="a"),
        *make_monthly_readings(5.0000001, zone_id="b"),
        *make_monthly_readings(6, zone_id="c"),
    ],
)
register_case(
    "extreme_hours_by_country",
    "position zone_id ts",
    [
        (1, "A", at(1)),
        (2, ZONE, at(1)),
        (3, ZONE, at(2)),
        (4, ZONE, at(4)),
        (5, ZONE, at(3)),
    ],
    [
        *make_hourly_readings(1, 9, 9, 2, 3),
        *make_hourly_readings(None, 9, zone_id="A"),
        *make_hourly_readings(99, landed_at=EARLIER),
    ],
    where="ranking = 'carbon_desc'",
)
register_case(
    "calendar_rollup",
    "area_level zone_id period n_rows carbon_mean",
    [("all", "", "2023", 3, 40), ("country", "", "2023", 3, 40)]
    + [("zone", ZONE, "2023", 2, 15), ("zone", "B", "2023", 1, 90)],
    [
        *make_monthly_readings(10, 20),
        *make_monthly_readings(90, zone_id="B"),
        *make_monthly_readings(5, country=""),
    ],
    where="period = '2023'",
)
register_case(
    "local_hour_profile",
    "is_weekend local_hour n_rows carbon_mean",
    [(True, 23, 1, 10), (False, 0, 2, 25)],
    [
        *make_hourly_readings(10, 20, start=22),
        *make_hourly_readings(30, start=22.5),
        *make_hourly_readings(5, country="ardia"),
    ],
    countries=[{"country_code": "IT", "country": "Ardia", "utc_offset_minutes": 90}],
)
register_case(
    "country_percentiles",
    "country n_rows p05 p25 p50 p75 p95",
    [("Ardia", 4, 11.5, 17.5, 20, 30, 54), ("B", 1, 7, 7, 7, 7, 7)],
    [
        *make_hourly_readings(10, 20, 20, 60, math.nan),
        *make_hourly_readings(7, country="B"),
    ],
    where="measure = 'carbon'",
)
register_case(
    "intensity_duration_curve",
    "band_from n_readings n_at_or_above share_at_or_above",
    [(-25, 1, 5, 1), (0, 2, 4, 0.8), (25, 1, 2, 0.4), (100, 1, 1, 0.2)],
    make_hourly_readings(-1, 0, 24.99, 25, 100),
)
register_case(
    "carbon_cfe_relation",
    "zone_id slope intercept correlation",
    [(ZONE, -2, 200, -1), ("flat", 0, 7, None), ("upright", None, None, None)],
    [make_reading(at(0), 200 - 2 * cfe, cfe) for cfe in (10, 20, 60)]
    + [make_reading(at(0), 7, cfe, zone_id="flat") for cfe in (10, 20)]
    + make_hourly_readings(1, 2, zone_id="upright"),
)
register_case(
    "zone_vs_country_gap",
    "zone_id n_readings peer_carbon_mean n_cleanest n_dirtiest",
    [("a", 1, 25, 0, 0), ("b", 1, 25, 0, 0), ("c", 1, 10, 0, 1)]
    + [("calm", 2, 5.000005e17, 2, 0), ("spike", 2, 50.1, 0, 2)],
    [
        *make_hourly_readings(10, 99, zone_id="a"),
        *make_hourly_readings(10, zone_id="b"),
        *make_hourly_readings(40, zone_id="c"),
    ]
    + [
        *make_hourly_readings(50.1, 50.1, start=5, zone_id="calm"),
        *make_hourly_readings(1e12, 1e18, start=5, zone_id="spike"),
    ],
)
register_case(
    "country_hourly_comparison",
    "country_code n_times carbon_mean base_carbon_mean",
    [("SE", 2, 3.5, 20)],
    [
        *make_hourly_readings(10, 30, 99),
        *make_hourly_readings(1, 5, None, 77, file_path=SWEDISH_FILE_PATH),
    ]
    + make_hourly_readings(3, file_path=SWEDISH_FILE_PATH),
)
register_case(
    "year_over_year_change",
    "month carbon_last_year carbon_ratio carbon_year_to_date",
    [("2023_01", 0, None, 10), ("2023_02", None, None, 15), ("2023_03", 40, 1.5, 37.5)],
    [
        *make_monthly_readings(0, None, 40, year=2022),
        *make_monthly_readings(10, 20, 60),
        *make_monthly_readings(None, None, 60),
    ],
    where="month > '2023'",
)
register_case(
    "zone_carbon_trend",
    "zone_id n_months n_pairs carbon_per_year",
    [(ZONE, 5, 4, -15), ("new", 2, 0, None)],
    [
        *make_monthly_readings(100, 50, year=2021),
        *make_monthly_readings(90, year=2022),
        *make_monthly_readings(60, 50),
    ]
    + make_monthly_readings(1, 2, zone_id="new"),
)
register_case(
    "seasonal_decomposition",
    "month trend seasonal adjusted",
    [("2023_06", None, None, None), ("2023_07", 12, 10, 12), ("2024_07", None, 10, 40)],
    make_monthly_readings(34, *[10] * 5, 22, *[10] * 6, *[None] * 5, 50),
    where="month LIKE '%07' OR month = '2023_06'",
)
register_case(
    "cleanest_daily_window",
    "day start_ts slot_carbon_mean day_carbon_mean n_slots",
    [(date(2023, 1, 1), at(22), 2, 4, 3)],
    [
        *make_hourly_readings(8, 2, 2, 2, 2, 2, None, 0, start=21),
        *make_hourly_readings(0, start=21, landed_at=EARLIER),
    ],
)
register_case(
    "carbon_free_streaks",
    "start_ts end_ts n_hours cfe_min",
    [(at(-1), at(0), 2, 90), (at(2), at(2), 1, 100), (at(4), at(4), 1, 91)],
    [
        make_reading(at(hour), 1, cfe)
        for hour, cfe in {-1: 95, 0: 90, 1: 89.999, 2: 100, 4: 91}.items()
    ],
)
register_case(
    "steepest_ramps",
    "month n_ramps mean_abs_ramp max_ramp max_ramp_ts min_ramp min_ramp_ts",
    [("2023_02", 3, 6, 5, at(FEBRUARY_START_HOUR), -8, at(FEBRUARY_START_HOUR + 2))],
    make_hourly_readings(10, 15, 20, 12, None, 99, start=FEBRUARY_START_HOUR - 1),
)
register_case(
    "gap_filled_series",
    "ts ci_direct is_filled",
    [*((at(n), 10 * n, 0 < n < 7) for n in range(8)), (at(15), 1, False)],
    [
        *make_hourly_readings(0),
        *make_hourly_readings(70, start=7),
        *make_hourly_readings(1, start=15),
        *make_hourly_readings(5, start=11.5),
    ],
)
register_case(
    "rolling_day_means",
    "ts n_day carbon_day_mean n_week carbon_week_mean",
    [
        (at(0), 1, 10, 1, 10),
        (at(23), 2, 15, 2, 15),
        (at(24), 2, 40, 3, 30),
        (at(168), 1, 1, 3, 27),
    ],
    [
        *make_hourly_readings(10),
        *make_hourly_readings(20, 60, start=23),
        *make_hourly_readings(1, start=168),
        *make_hourly_readings(99, landed_at=EARLIER),
    ],
)
register_case(
    "dashboard_daily_series",
    "n_readings carbon_first carbon_last min_ts max_ts",
    [(5, 5, 9, at(21), at(20)), (1, 4, 4, at(24), at(24))],
    make_hourly_readings(5, 9, 1, 1, 9, 4, start=19),
)
register_case(
    "monthly_partials_store",
    "country_code month n_rows carbon_sum carbon_min carbon_max",
    [("IT", "2023_01", 2, 3, 1, 2), ("IT", "2023_02", 1, 4, 4, 4)]
    + [("unknown", "2023_01", 1, 8, 8, 8)],
    [
        *make_hourly_readings(1, 2, 4, start=FEBRUARY_START_HOUR - 2),
        *make_hourly_readings(8, file_path="/result/it_a.parquet"),
    ],
)
register_case(
    "annual_from_partials",
    "n_months n_zones n_rows carbon_mean",
    [(2, 2, 4, 30)],
    [
        *make_hourly_readings(10, 10, 10),
        *make_hourly_readings(90, start=FEBRUARY_START_HOUR, zone_id="B"),
        *make_hourly_readings(5, zone_id=""),
    ],
)
register_case(
    "monthly_restatements",
    "month n_inserted n_changed carbon_before carbon_after",
    [("2023_01", 0, 1, 20, 30), ("2023_02", 1, 0, None, 7)],
    [*make_hourly_readings(10, 20, 30), *make_monthly_readings(None, None, 5)],
    hourly_feed=[
        *make_hourly_readings(40, 20),
        *make_hourly_readings(0, start=2, received_at=EARLIER),
        *make_monthly_readings(None, 7, 5),
    ],
)
register_case(
    "annual_stats_as_of",
    "zone_id n_then carbon_then n_now carbon_now",
    [(ZONE, 1, 10, 2, 30), ("new", 0, None, 1, 5)],
    [
        *make_hourly_readings(10),
        *make_hourly_readings(20, 40, landed_at=LATER),
        *make_hourly_readings(5, zone_id="new", landed_at=LATER),
    ],
)
register_case(
    "annual_repeat_bias",
    "n_rows n_readings carbon_all_rows carbon_current",
    [(4, 2, 40, 20)],
    [
        *make_hourly_readings(10, 30),
        *make_hourly_readings(10),
        *make_hourly_readings(110, landed_at=EARLIER),
    ],
)
register_case(
    "superseded_files",
    "file_path n_usable n_current is_superseded",
    [(FILE, 2, 1, False), ("/old", 1, 0, True), ("/new", 1, 1, False)],
    [
        *make_hourly_readings(1, 2),
        *make_hourly_readings(9, file_path="/old", landed_at=EARLIER),
    ]
    + make_hourly_readings(0, math.inf, file_path="/new", landed_at=LATER),
)
register_case(
    "zone_name_history",
    "version zone_name valid_from valid_to n_times",
    [
        (1, "A", at(0), at(901), 2),
        (2, "B", at(901), at(902), 1),
        (3, "A", at(902), None, 1),
    ],
    [make_reading(at(hour), None, zone_name="A") for hour in (0, 900, 901, 902)]
    + [make_reading(at(901), zone_name="B"), make_reading(at(903), zone_name="")],
)
register_case(
    "csv_header_audit",
    "status has_bom n_missing n_lines n_repeated",
    [("standard", True, 0, 3, 1), ("rearranged", False, 0, 1, 0)]
    + [("incomplete", False, 2, 1, 0), ("absent", False, 11, 2, 1)],
    hourly_csv_lines=lines(
        a=["\N{BYTE ORDER MARK}" + STANDARD_HEADER, make_csv_row(), STANDARD_HEADER],
        b=[",".join(reversed(HEADINGS))],
        c=[",".join(HEADINGS[:9])],
        d=[make_csv_row(), make_csv_row()],
    ),
)
register_case(
    "report_mode_differences",
    "is_refused n_text carbon_text n_table carbon_table",
    [(False, 1, 10, 1, 20), (True, 1, 5, 0, None)],
    hourly_csv_lines=lines(
        a=[
            STANDARD_HEADER,
            make_csv_row("2023-02-30", "10"),
            make_csv_row(carbon="20", name='"N, S"'),
        ],
        b=[make_csv_row(), make_csv_row(carbon="5"), make_csv_row()],
    ),
)
register_case(
    "required_field_audit",
    "n_rows n_monthly n_annual_by_id n_annual_by_name n_monthly_strict carbon_mean_strict",
    [(4, 3, 2, 3, 2, 20), (1, 0, 0, 0, 0, None)],
    [
        *make_hourly_readings(10, zone_id=""),
        *make_hourly_readings(30, zone_name=" "),
        *make_hourly_readings(5, re_pct=math.nan),
    ]
    + [
        *make_hourly_readings(math.inf),
        make_reading(None, file_path=SWEDISH_FILE_PATH),
    ],
)
register_case(
    "implausible_readings",
    "rule n_broken n_rows first_ts last_ts",
    [("not_finite", 1, 5, None, None), ("percent_range", 2, 5, at(1), at(2.5))]
    + [("negative_intensity", 1, 5, at(1), at(1)), ("off_hour", 1, 5, at(2.5), at(2.5))]
    + [("renewable_above_cfe", 1, 5, at(2.5), at(2.5))]
    + [("direct_above_lifecycle", 1, 5, at(3), at(3))],
    [
        make_reading(at(0), 900, 100, re_pct=100),
        make_reading(None, math.inf),
        make_reading(at(1), -1, 100.1),
    ]
    + [make_reading(at(2.5), 0, -1), make_reading(at(3), 901, None)],
)
register_case(
    "coverage_gaps",
    "gap_start gap_end n_hours",
    [(at(-1), at(0), 2), (at(3), at(3), 1)],
    [
        *make_hourly_readings(1, start=-2),
        *make_hourly_readings(1, start=1.99),
        *make_hourly_readings(1, math.nan, 1, start=2),
    ],
)
register_case(
    "monthly_completeness",
    "month expected_hours covered_hours surplus_rows completeness",
    [
        ("2024_01", 744, 1, 1, 1 / 744),
        ("2024_02", 696, 0, 0, 0),
        ("2024_03", 744, 1, 0, 1 / 744),
    ],
    [
        *make_monthly_readings(1, None, 1, year=2024),
        make_reading(datetime(2024, 1, 1, 0, 30)),
    ],
)
register_case(
    "stuck_value_runs",
    "start_ts end_ts n_hours ci_direct",
    [(at(-3), at(2), 6, 0)],
    [
        *make_hourly_readings(*[0] * 6, *[1] * 5, None, 1, start=-3),
        make_reading(at(8), 1, 51),
    ],
)
register_case(
    "hour_of_day_outliers",
    "ci_direct typical spread",
    [(107, 100, 1)],
    [
        make_reading(at(24 * n), x)
        for n, x in enumerate([94, 99, 99, 99, 100, 100, 101, 101, 101, 107])
    ]
    + [make_reading(at(24 * n + 1), x) for n, x in enumerate([*[1] * 8, 999])],
)
register_case(
    "estimated_share_by_source",
    "source n_estimated n_measured n_unknown estimated_share top_method",
    [
        ("a", 2, 1, 0, 2 / 3, "X"),
        ("A", 1, 0, 0, 1, "y"),
        ("(none)", 0, 0, 1, None, None),
    ],
    [
        make_reading(
            data_source=" a;A;a;", data_estimated=" True", estimation_method="y"
        ),
        make_reading(data_source="a", data_estimated="true", estimation_method="X"),
        make_reading(data_source="a", data_estimated="FALSE", estimation_method="y"),
        make_reading(data_source=" ; ", data_estimated="unknown"),
    ],
)
register_case(
    "feed_delay_percentiles",
    "message n_zone_hours p50_hours p90_hours",
    [("first", 2, 1.5, 1.9), ("last", 2, 7, 11)],
    hourly_feed=[
        make_reading(at(ts), received_at=at(received))
        for ts, received in ((0, 1), (0, 12), (1, 3))
    ],
)
register_case(
    "converted_parquet_normalize",
    "ts zone_id ci_direct cfe_pct country_code",
    [(at(0), " z", -150, None, "SE"), (None, None, None, None, "SE")],
    hourly_converted=[
        converted(zone_id=" z", ci_direct=" -1.5e2 ", cfe_pct="12.5 %"),
        converted(
            ts="2023-02-30 00:00:00", zone_id="", ci_direct="NaN", cfe_pct="12,5"
        ),
    ],
)
register_case(
    "file_country_inventory",
    "country_code n_rows in_annual in_monthly country_files",
    [("IT", 2, True, True, 2), ("IT", 1, False, True, 2)]
    + [("unknown", 1, True, False, 2), ("unknown", 2, True, False, 2)],
    [
        make_reading(),
        make_reading(None),
        make_reading(file_path="/result/IT_a.parquet"),
    ],
    hourly_csv_lines=lines(it_Results=["x"], **{"IT-a": ["x", "x"]}),
)
register_case(
    "mixed_source_annual_stats",
    "n_typed n_csv n_converted carbon_mean carbon_min",
    [(1, 2, 1, 32, 9)],
    make_hourly_readings(10),
    hourly_csv_lines=lines(
        a=[STANDARD_HEADER, *[make_csv_row(carbon="9")] * 2], b=["?", make_csv_row()]
    ),
    hourly_converted=[converted(), converted(cfe_pct="n/a")],
)
register_case(
    "csv_parquet_reconciliation",
    "n_matched n_only_csv n_only_parquet",
    [(2, 1, 1)],
    [*make_hourly_readings(100, 5), *make_hourly_readings(100)],
    hourly_csv_lines=lines(
        a=[STANDARD_HEADER, make_csv_row(), make_csv_row(), make_csv_row(carbon="1e2")]
    ),
)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    columns, expected, where, tables = CASES[name]
    warehouse = write_warehouse(spark, tmp_path, **tables)

    actual = list(
        map(
            tuple, QUERIES[name](spark, warehouse.path).filter(where)[columns].collect()
        )
    )

    assert len(actual) == len(expected)
    for row in expected:
        assert (
            tuple(pytest.approx(x) if type(x) in (int, float) else x for x in row)
            in actual
        )


def test_rankings_match_top_and_bottom_five_of_full_monthly_report(sample):
    report = sample.query("monthly_report_parquet").sort_values("position")
    sections = {name: rows.iloc[:, 2:] for name, rows in report.groupby("section")}
    all_months = sections["full"]

    for name, column in (("carbon", "carbon_intensity"), ("cfe", "cfe")):
        highest = all_months.nlargest(5, column)
        lowest = all_months.nsmallest(5, column)
        assert sections[f"{name}_desc"].values.tolist() == highest.values.tolist()
        assert sections[f"{name}_asc"].values.tolist() == lowest.values.tolist()


def test_annual_mean_equals_hour_weighted_average_of_monthly_means(spark, tmp_path):
    rows = [
        make_reading(at(hour), hour % 997, hour % 89)
        for hour in range(8760, 8760 + 8784)
    ]
    warehouse = write_warehouse(spark, tmp_path, hourly_readings=rows)
    days_per_month = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

    monthly_means = warehouse.query("monthly_means").sort_values("date")
    (annual_stats,) = warehouse.query("annual_stats").to_dict("records")

    for column in ("carbon_mean", "cfe_mean"):
        assert (monthly_means[column] * days_per_month).sum() / 366 == pytest.approx(
            annual_stats[column]
        )

"""Edge-case test tables. All content, including the corrupted text, is synthetic."""

import math
import random
from datetime import datetime, timedelta

from gridtally.schema import FIELDS, HEADINGS, MEASURE_NAMES, STANDARD_HEADER
from tests.support import make_csv_row, make_reading

ZONES = {
    "IT": "Ardia",
    "IT ": "Ardia",
    "it": "Ardia",
    'a,"b"=c': "Ardia",
    "SE": "Borea",
    "～": "Borea",
    "\U0001f50c": "Borea",
    "XX": "Nowhere",
}
# Periods start just before the epoch, a DST transition, a leap day and two year boundaries.
PERIOD_STARTS = [
    datetime(1969, 12, 31, 9),
    datetime(2022, 2, 28, 20),
    datetime(2023, 2, 28, 0),
    datetime(2023, 3, 25, 22),
    datetime(2023, 12, 31, 0),
    datetime(2024, 2, 28, 0),
    datetime(2024, 12, 31, 13),
]
FILE_NAMES = [
    "IT_a.parquet",
    "IT_b (2).csv",
    "IT_result.parquet",
    "IT_Results.parquet",
    "SE_a.parquet",
    "SE_x/IT_nested.parquet",
    "SE_x/plain.parquet",
    "it_lower.parquet",
    "IT-hyphen.parquet",
    "IT_a.parquet.bak",
]
TIMES = [
    "",
    "n/a",
    "2023-02-30 00:00:00",
    "2024-02-29 23:59:59",
    "2023-03-26 02:30:00",
    "2023-01-01 24:00:00",
    "2023-01-01 00:00:60",
    "2023-01-01",
    "2023-1-1 0:0:0",
    " 2023-01-01 00:00:00",
    "2023-01-01 00:00:00 ",
    "2023-01-01 00:00:00.0",
    "2023-01-01T00:00:00Z",
    "01/02/2023 00:00",
    "٢٠٢٣-01-01 00:00:00",
    "0000-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "2023_05",
    "2023_13",
]
NUMBERS = [
    *(
        "",
        " ",
        "-",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "12.5 %",
        "1d",
        "0x10",
        "1_0",
        "1e",
    ),
    *("\t1", "١", "1 2", " 7.5 ", "+3", "-1", ".5", "5.", "1E2", "1.5e-3", "007"),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    readings = _make_readings(rng)
    return {
        "hourly_readings": readings,
        "hourly_feed": _make_feed(rng, readings),
        "hourly_csv_lines": _make_csv_lines(rng),
        "hourly_converted": _make_converted_rows(),
        "countries": [
            {
                "country_code": code,
                "country": name,
                "grid_area": "West",
                "utc_offset_minutes": offset,
            }
            for code, name, offset in [
                ("IT", "Ardia", 345),
                ("SE", "Borea", -570),
                ("ZZ", "Idle", 0),
            ]
        ],
    }


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for zone_id, country in ZONES.items():
        carbon, cfe, name = 0.0, 100.0, "North"
        months = [
            datetime(2021 + month // 12, month % 12 + 1, 15) for month in range(40)
        ]
        hours = [
            start + timedelta(hours=hour)
            for start in PERIOD_STARTS
            for hour in range(50)
        ]
        for ts in sorted(months + hours):
            if zone_id != "XX" and rng.random() < 0.3:
                carbon = rng.choice(
                    [-25.0, -0.5, 0.0, 25.0, 50.1, 399.99, 400.0, 612.3]
                )
                cfe = rng.choice([0.0, 89.99, 90.0, 95.5, 100.0, 104.5])
            if rng.random() < 0.05:
                name = rng.choice(["North", "North ", 'South, "Lower"', "Ré\nseau"])
            is_reported = zone_id in ("IT", "SE") or rng.random() < 0.85
            row = make_reading(
                ts, carbon, cfe, zone_id=zone_id, country=country, zone_name=name
            )
            rows += (
                [_add_delivery_fields(rng, row)]
                * is_reported
                * rng.choice([1, 1, 1, 2])
            )
    rows += [
        _corrupt_row(rng, _add_delivery_fields(rng, row))
        for row in rng.sample(rows, 700)
    ]
    rows += [
        make_reading(zone_id="SOLO"),
        make_reading(datetime(2300, 1, 1), zone_id="LATE"),
    ]
    rows += [make_reading(datetime(2023, 3, 1), 50.1)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _add_delivery_fields(rng: random.Random, row: dict) -> dict:
    return row | {
        "ci_lifecycle": 30 + 1.2 * row["ci_direct"],
        "re_pct": 0.8 * row["cfe_pct"],
        "file_path": f"/landing/{rng.choice(FILE_NAMES)}",
        "landed_at": datetime(rng.choice([2022, 2024, 2025]), rng.choice([1, 2]), 1),
        "data_source": rng.choice(["A", "A; B", "B;B ; ;a", " ; ", "\tA"]),
        "data_estimated": rng.choice(
            ["true", "false", "false", " True", "FALSE ", "unknown"]
        ),
        "estimation_method": rng.choice([None, "", "MODEL", "model", "Ölçü"]),
    }


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    field = rng.choice(FIELDS).name
    if field == "ts":
        offsets = [
            timedelta(minutes=30),
            timedelta(minutes=90),
            timedelta(microseconds=1),
        ]
        values = [None, *(row["ts"] + offset for offset in offsets)]
    elif field in MEASURE_NAMES:
        values = [None, math.nan, math.inf, -math.inf, -1.0, 9000.0, row[field] + 1]
    else:
        values = [None, "", " "]
    return row | {field: rng.choice(values)}


def _make_feed(rng: random.Random, readings: list[dict]) -> list[dict]:
    messages = []
    distinct_readings = list({id(row): row for row in readings}.values())
    for row in rng.sample(distinct_readings, 500):
        ts = row["ts"] and row["ts"] + timedelta(hours=rng.choice([0, 0, 3]))
        first_sent_at = rng.choice([row["landed_at"], ts or row["landed_at"]])
        for _ in range(rng.randint(1, 4)):
            delay = timedelta(
                hours=rng.choice([0, 3, 48, 72]), seconds=rng.choice([0, 0, 1])
            )
            overrides = {
                "ts": ts,
                "message_id": 3 * len(messages),
                "received_at": first_sent_at + delay,
                "ci_direct": rng.choice([row["ci_direct"], 400.0, 12.0]),
                "data_estimated": rng.choice(["true", " True", "false", "FALSE", None]),
            }
            messages.append(row | overrides)
    messages += rng.choices(messages, k=100)
    messages.append(
        make_reading(
            zone_id=None, message_id=-1, received_at=datetime(2025, 2, 4, 3, 0, 1)
        )
    )
    rng.shuffle(messages)
    return messages


def _make_csv_lines(rng: random.Random) -> list[dict]:
    valid_row = make_csv_row("2023-03-01 00:00:00", "50.1")
    body = [
        *(make_csv_row(time=time) for time in TIMES),
        *(make_csv_row(carbon=number) for number in NUMBERS),
        *(make_csv_row(cfe=number, zone=" ") for number in NUMBERS),
        *(
            make_csv_row(f"2022-{month:02}-01 00:00:00", str(month % 3))
            for month in range(1, 13)
        ),
        *(valid_row[:end] for end in range(0, len(valid_row), 4)),
        *(
            valid_row,
            valid_row,
            valid_row + ",",
            valid_row + '"',
            valid_row + '"cut',
            valid_row + '"a,"',
            valid_row + '""',
        ),
        *(
            "",
            "   ",
            "\t",
            "# note",
            ",,,,,,,,,,",
            STANDARD_HEADER,
            "\ufeff" + STANDARD_HEADER,
        ),
        *(
            make_csv_row(name=name)
            for name in ('"A, ""B"""', '"cut', "", '""', "a\\", 'mid"dle')
        ),
        *(
            make_csv_row(zone=""),
            make_csv_row(carbon='"12,5"'),
            valid_row.replace(",900,", ",,"),
        ),
        ",".join(f'"{field}"' for field in valid_row.split(",")),
    ]
    files = {
        "IT_plain.csv": [STANDARD_HEADER, *body],
        "IT_marked.csv": ["\ufeff" + STANDARD_HEADER, *body],
        "IT_result.csv": [STANDARD_HEADER, make_csv_row(carbon="777")],
        "IT_swapped.csv": [",".join(reversed(HEADINGS)), make_csv_row(carbon="555")],
        "IT_short.csv": [",".join(HEADINGS[:9]), valid_row],
        "IT_headless.csv": [
            valid_row,
            make_csv_row(carbon="333"),
            valid_row,
            STANDARD_HEADER,
        ],
        "IT_blank_first.csv": ["", STANDARD_HEADER, valid_row],
        "SE_only_header.csv": [STANDARD_HEADER],
        "SE_plain.csv": [
            STANDARD_HEADER,
            make_csv_row(zone="SE"),
            make_csv_row(zone="SE-2"),
        ],
        "export.csv": [STANDARD_HEADER, valid_row],
    }
    lines = [
        {
            "file_path": f"/landing/{name}",
            "line_no": 2 * index + len(name) % 3,
            "line_text": text,
        }
        for name, texts in files.items()
        for index, text in enumerate(texts)
    ]
    rng.shuffle(lines)
    return lines


def _make_converted_rows() -> list[dict]:
    column_names = [field.sanitised.lower() for field in FIELDS]
    lines = [make_csv_row(time=time) for time in TIMES] + [
        make_csv_row(carbon=x, cfe=x) for x in NUMBERS
    ]
    lines += [
        make_csv_row("2023-01-01 00:00:00\n", "1\n", zone=" ", name=""),
        make_csv_row(),
        make_csv_row(),
    ]
    rows = [dict(zip(column_names, line.split(","), strict=True)) for line in lines] + [
        {}
    ]
    return [
        row | {"file_path": f"/landing/{FILE_NAMES[index % len(FILE_NAMES)]}"}
        for index, row in enumerate(rows)
    ]

"""Test tables sampled from small pools of edge cases to force ties, duplicates and boundary values.

All rows, including the deliberately malformed CSV text, are synthetic.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, TRIP_COLUMNS
from tests.support import HEADER, TABLE_SCHEMAS, make_arrow_table, make_file_lines
from tests.support import trip as plain_trip

DAYS = [
    *(
        "0001-01-02",
        "1582-10-10",
        "1969-12-31",
        "2019-12-29",
        "2019-12-31",
        "2020-01-01",
    ),
    *(
        "2020-01-02",
        "2020-01-03",
        "2020-01-08",
        "2020-01-30",
        "2020-01-31",
        "2020-02-01",
    ),
    *(
        "2020-02-29",
        "2020-03-08",
        "2020-11-01",
        "2021-01-01",
        "2021-01-31",
        "9999-12-20",
    ),
]
SECONDS_OF_DAY = [
    0,
    1,
    150,
    300,
    301,
    5400,
    9000,
    9299.5,
    9600,
    43200,
    86100,
    86250,
    86399.999999,
]
DURATIONS = [None, -60, 0, 0.5, 1, 150, 300, 300, 3600, 43200, 86400, 86401]
PASSENGER_COUNTS = [None, None, None, -7, -1, 0, 0, 1, 1, 1, 1, 1, 1, 2, 3, 4, 6, 21]
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -0.5,
    -5.0,
    0.01,
    2.5,
    5.0,
    10.0,
    10.0,
]
AMOUNTS += [-10.0, 14.99, 15.0, 40.0, 40.01, 1e6, 1e19]
DISTANCES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    -0.0,
    0.0,
    0.99,
    1.0,
    1.5,
    2.99,
    3.0,
    10.0,
    1e19,
    2e19,
]
ZONE_IDS = [None, -4, 0, 1, 1, 1, 1, 2, 3, 999, 2**53, 2**53 + 1]
BAD_FIELDS = [
    *(
        "",
        "",
        " 1",
        "1 ",
        "+1",
        "1.",
        "1.00",
        "1e3",
        "-",
        "NaN",
        "\u0661",
        "1234567890",
    ),
    *('"2"', "-.5"),
    *(
        "2020-02-30 00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ),
    *(
        "2020-01-01",
        "2020-01-01T00:00:00",
        "2020-1-1 00:00:00",
        "2020-01-01 00:00:00.5",
        "1\u2028",
    ),
]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write every table as a directory of three Parquet files, and return the data directory."""
    rng = Random(seed)
    trips = _generate_trips(rng, 1500)
    tables = {
        "trips": trips,
        "trip_lines": _generate_csv_lines(rng, trips),
        "trip_feed": _generate_feed(rng, 700),
        "zones": _generate_zones(),
        "events": _generate_events(rng, 300),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(name, rows[part::3]), path)
    return str(data_dir)


def write_sparse_tables(data_dir: Path) -> str:
    """Write tables with one edge case on every other day, and return the data directory."""
    cases = [
        (-2, 7.0, 10),
        (None, 5.0, 10),
        (0, 0.0, 10),
        (1, -5.0, 10),
        (1, None, 10),
        (2, 9.0, 30),
        (3, 9.0, 24 * 60),
        (5, 9.0, 0),
        (1, 9.0, -10),
    ]
    trips, lines, feed = [], [HEADER], []
    for i, (passenger_count, amount, minutes) in enumerate(cases):
        pickup = datetime(2020, 1, 2 + 2 * i, 23, 30)
        trip_fields = {
            DROPOFF_COLUMN: pickup + timedelta(minutes=minutes),
            "trip_distance": 1.0,
        }
        loaded_at = pickup + timedelta(days=1)
        trips.append(
            plain_trip(
                pickup, passenger_count, amount, loaded_at=loaded_at, **trip_fields
            )
        )
        lines.append(
            ",".join(
                "" if value is None else str(value)
                for value in (pickup, passenger_count, amount)
            )
        )
        message_fields = {"message_id": i, "trip_id": i, "revision": 0, "voided": False}
        feed.append(
            trips[-1] | message_fields | {"sent_at": trip_fields[DROPOFF_COLUMN]}
        )
    tables = {
        "trips": trips,
        "trip_lines": make_file_lines(1, "a.csv", *lines),
        "trip_feed": feed,
    }
    for name, rows in (tables | {"zones": _generate_zones(), "events": []}).items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with no rows, and return the data directory."""
    for name in TABLE_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_timestamp(rng: Random) -> datetime:
    day = datetime.fromisoformat(rng.choice(DAYS))
    return day + timedelta(seconds=rng.choice(SECONDS_OF_DAY))


def _generate_trip(rng: Random) -> dict:
    pickup = _generate_timestamp(rng)
    duration = rng.choice(DURATIONS)
    pickup_day = datetime.combine(pickup.date(), datetime.min.time())
    return {
        **{
            name: rng.choice([None, -0.0, 0.0, 0.5]) for name in ("extra", "tip_amount")
        },
        "vendorid": rng.choice([None, 1, 1, 2, 3, 4, 5]),
        PICKUP_COLUMN: None if rng.random() < 0.04 else pickup,
        DROPOFF_COLUMN: (
            None if duration is None else pickup + timedelta(seconds=duration)
        ),
        "passenger_count": (
            None if pickup.day in (2, 29) else rng.choice(PASSENGER_COUNTS)
        ),
        "trip_distance": rng.choice(DISTANCES),
        "ratecodeid": rng.choice([None, 1, 2, 99]),
        "store_and_fwd_flag": rng.choice([None, "", "N", "n", "N "]),
        "pulocationid": rng.choice(ZONE_IDS),
        "dolocationid": rng.choice(ZONE_IDS),
        "payment_type": rng.choice([None, 1, 2]),
        "total_amount": rng.choice(AMOUNTS),
        "loaded_at": pickup_day
        + timedelta(hours=rng.choice([4, 24, 28, 28, 47, 48, 200])),
    }


def _generate_trips(rng: Random, num_trips: int) -> list[dict]:
    trips = [_generate_trip(rng) for _ in range(num_trips)]
    for original in rng.choices(trips[:200], k=num_trips // 3):
        amount = original["total_amount"]
        overrides = rng.choice(
            [
                {},
                {"loaded_at": original["loaded_at"] + timedelta(days=1)},
                {"total_amount": None if amount is None else -amount},
                {"store_and_fwd_flag": "Y"},
                {DROPOFF_COLUMN: None},
            ]
        )
        trips.append(original | overrides)
    return trips


def _generate_csv_field(rng: Random, value: object) -> str:
    if rng.random() < 0.04:
        return rng.choice(BAD_FIELDS)
    if isinstance(value, datetime):
        return value.isoformat(sep=" ", timespec="seconds")
    if isinstance(value, int):
        return f"{value % 1000 if value > 1000 else value}{rng.choice(['', '.0'])}"
    return "" if value is None else str(value)


def _generate_csv_lines(rng: Random, trips: list[dict]) -> list[dict]:
    all_columns = list(TRIP_COLUMNS)
    required_columns = [PICKUP_COLUMN, "passenger_count", "total_amount"]
    layouts = [
        ("a.csv", all_columns),
        (
            "b.csv",
            [column.upper() for column in rng.sample(all_columns, len(all_columns))],
        ),
        ("a.csv", [*all_columns, "airport_fee"]),
        ("A.csv", ["total_amount", *required_columns, "Passenger_Count", ""]),
        (
            "no count.csv",
            [PICKUP_COLUMN, DROPOFF_COLUMN, "trip_distance", "total_amount"],
        ),
        ("padded/ü%.csv", [f" {PICKUP_COLUMN}", "passenger_count", "total_amount"]),
        (
            "kelvin.csv",
            [PICKUP_COLUMN.replace("k", "\u212a"), "passenger_count", "total_amount"],
        ),
        ("", required_columns),
        ("withdrawn.csv", required_columns),
    ]
    rows = []
    for file_id, (file_name, header) in enumerate(layouts, start=2**33):
        lines = [",".join(header)]
        for _ in range(120):
            trip = rng.choice(trips[:300]) | {
                "passenger_count": rng.choice(PASSENGER_COUNTS)
            }
            line = ",".join(
                _generate_csv_field(rng, trip.get(column.strip().lower()))
                for column in header
            )
            malformed_lines = [
                None,
                "",
                " ",
                ",",
                line[:25],
                f"{line},",
                line + line,
                lines[0],
                "?," * 500,
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.15 else line)
        rows += make_file_lines(file_id, file_name, *lines)
    valid_line = "2020-01-01 10:00:00,1,5"
    return [
        *rows,
        *make_file_lines(2**34, "withdrawn.csv", ",".join(required_columns)),
        *make_file_lines(1, "null header.csv", None, valid_line),
        *make_file_lines(2, "empty header.csv", "", valid_line, "x"),
        *make_file_lines(
            2**35, "b.csv", "lost", ",".join(required_columns), valid_line
        )[1:],
        *make_file_lines(3, "only blanks.csv", "lost", "", None)[1:],
    ]


def _generate_feed(rng: Random, num_messages: int) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(2**40, 2**40 + num_messages), num_messages):
        trip = _generate_trip(rng)
        day = datetime.combine(
            (trip[PICKUP_COLUMN] or _generate_timestamp(rng)).date(),
            datetime.min.time(),
        )
        message = {
            "message_id": message_id,
            "sent_at": day + timedelta(hours=rng.choice([1, 12, 29.999, 30, 31, 100])),
            "trip_id": rng.choice(
                [7, rng.randrange(num_messages // 3), rng.randrange(num_messages)]
            ),
            "revision": rng.choice([0, 0, 0, 0, 1, 1, 3]),
            "voided": rng.random() < 0.15,
            **{
                name: trip[name]
                for name in (PICKUP_COLUMN, "passenger_count", "total_amount")
            },
            "pulocationid": trip["pulocationid"],
        }
        messages += [message] * rng.choice([1, 1, 1, 2, 5])
    return messages


def _generate_zones() -> list[dict]:
    boroughs = {-4: "Nord", 1: "Nord", 2: "nord ", 3: None, 5: "Süd", 2**53: "Unknown"}
    return [
        {
            "locationid": zone_id,
            "borough": borough,
            "zone_name": borough and f"{borough} Quay",
        }
        for zone_id, borough in boroughs.items()
    ]


def _generate_events(rng: Random, num_events: int) -> list[dict]:
    event_types = [None, "", "view", "View", "view ", "café", "cafe\u0301", "null"]
    return [
        {
            "event_id": rng.randrange(num_events),
            "ts": None if rng.random() < 0.05 else _generate_timestamp(rng),
            "event_type": rng.choice(event_types),
            "value": rng.choice(AMOUNTS),
        }
        for _ in range(num_events)
    ]

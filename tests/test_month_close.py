"""Tests for the month-end close, using CSV files with synthetic trips and malformed lines."""

from __future__ import annotations

import os
from datetime import date

import pytest

from ridemix.plans import month_close
from tests.support import HEADER, read_parquet_files, collect_sorted_rows

JANUARY = date(2020, 1, 15)

# Listed in arrival order.
FILES = {
    "first/a.csv": [HEADER, "2020-01-01 10:00:00,3,5", "junk"],
    "first/b.csv": [
        HEADER,
        *("2020-01-01 10:00:00,1,0", "", "2020-01-02 10:00:00,,7", "x,1,5", "1,2"),
    ],
    "second/a.csv": [
        "TOTAL_AMOUNT,passenger_count,tpep_pickup_datetime",
        "-0.0,1.0,2020-01-01 10:00:00",
        *["9,2,2020-01-01 11:00:00"] * 2,
        *("9,-2,2020-01-01 11:00:00", "9,2,2020-02-01 00:00:00", "9,2,"),
    ],
    "second/c.csv": ["tpep_pickup_datetime", "2020-01-03 10:00:00"],
}


@pytest.fixture
def delivery(tmp_path) -> str:
    for mtime_offset, (name, lines) in enumerate(FILES.items()):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        os.utime(path, (1_600_000_000 + mtime_offset,) * 2)
    return str(tmp_path / "in" / "*")


def test_reconciliation_covers_every_input_line(spark, delivery, tmp_path):
    output = tmp_path / "out"
    month_close.close_month(spark, delivery, str(output), JANUARY)
    assert [collect_sorted_rows(file) for file in read_parquet_files(output)] == [
        [(date(2020, 1, 1), 2, 0, 0, 50, 50, 0, 0)],
        [(date(2020, 1, 2), 1, 100, 0, 0, 0, 0, 0)],
    ]
    [reconciliation] = read_parquet_files(output / month_close.RECONCILIATION_FOLDER)
    assert [row[1:] for row in collect_sorted_rows(reconciliation)] == [
        ("a.csv", 2, 2, 0, 0, 0, 0),
        ("b.csv", 4, 0, 2, 0, 0, 2),
        ("a.csv", 6, 0, 0, 2, 3, 1),
        ("c.csv", 1, 0, 1, 0, 0, 0),
    ]
    [quarantine] = read_parquet_files(output / month_close.QUARANTINE_FOLDER)
    assert collect_sorted_rows(
        quarantine, "file_name", "line_no", "line_text", "reason"
    ) == [
        ("b.csv", 5, "x,1,5", "bad_value"),
        ("b.csv", 6, "1,2", "bad_field_count"),
        ("c.csv", 2, "2020-01-03 10:00:00", "bad_header"),
    ]
    with pytest.raises(FileExistsError):
        month_close.close_month(spark, delivery, str(output), JANUARY)


def test_nothing_is_published_if_reconciliation_fails(
    spark, delivery, tmp_path, monkeypatch
):
    reconcile = month_close._account
    monkeypatch.setattr(
        month_close, "_account", lambda *args: reconcile(*args).filter("published < 2")
    )
    with pytest.raises(ValueError, match="does not agree"):
        month_close.close_month(spark, delivery, str(tmp_path / "out"), JANUARY)
    assert not (tmp_path / "out").exists()

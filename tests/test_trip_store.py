"""Tests for compacting load partitions into monthly partitions and for trip version history."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from ridemix.functions.periods import DateRange
from ridemix.plans import trip_store, trip_versions, trip_versions_sql
from ridemix.sources.tables import TRIP_COLUMNS
from tests.support import (
    assert_same_table,
    get_file_mtimes,
    make_dataframe,
    group_rows,
    records,
    collect_sorted_rows,
    run_sql,
    stopped_before_commit,
    trip,
    get_write_task_metrics,
)

TRIPS = [
    *[trip("2020-01-05", amount=1.0, loaded_at="2020-01-06")] * 40,
    trip("2020-01-07", amount=2.0, loaded_at="2020-01-08"),
    trip(None, amount=3.0, loaded_at="2020-01-08"),
    trip("2020-02-01", amount=4.0, loaded_at="2020-02-29 23:59:59"),
    trip("2020-02-02", amount=5.0, loaded_at="2020-03-01"),
    trip("2020-02-03", amount=6.0, loaded_at="2020-09-01"),
]


@pytest.fixture
def store(spark, tmp_path) -> str:
    trip_store.store_loads(make_dataframe(spark, "trips", TRIPS), str(tmp_path))
    return str(tmp_path)


def corrupt_folder(tmp_path, partition: str) -> None:
    """Corrupt a partition's Parquet file so that any attempt to read it fails."""
    [path] = tmp_path.rglob(f"folder={partition}/*.parquet")
    path.write_text("not Parquet")


def test_compaction_is_atomic_and_idempotent(spark, store, tmp_path):
    columns = (*TRIP_COLUMNS, "loaded_at")
    expected = collect_sorted_rows(make_dataframe(spark, "trips", TRIPS), *columns)
    with stopped_before_commit():
        trip_store.compact_loads(spark, store, date(2020, 3, 1))
    assert (
        collect_sorted_rows(trip_store.stored_trips(spark, store), *columns) == expected
    )

    trip_store.compact_loads(spark, store, date(2020, 3, 1))
    mtimes_before = get_file_mtimes(tmp_path)
    trip_store.compact_loads(spark, store, date(2020, 3, 1))
    trips = trip_store.stored_trips(spark, store)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(trips, *columns) == expected
    assert len(trips.inputFiles()) == 5
    assert Counter(collect_sorted_rows(trips, "folder_kind", "folder_date")) == {
        ("month", None): 1,
        ("month", date(2020, 1, 1)): 41,
        ("month", date(2020, 2, 1)): 1,
        ("load", date(2020, 3, 1)): 1,
        ("load", date(2020, 9, 1)): 1,
    }


def test_prunes_partitions_for_other_months_and_later_loads(spark, store, tmp_path):
    trip_store.compact_loads(spark, store, date(2020, 3, 1))
    corrupt_folder(tmp_path, "month_2020-01-01")
    february_trips = trip_store.stored_trips(
        spark, store, DateRange.parse("2020-02-01..2020-02-02")
    )
    assert collect_sorted_rows(february_trips, "total_amount") == [(4,), (5,)]

    corrupt_folder(tmp_path, "load_2020-09-01")
    mtimes_before = get_file_mtimes(tmp_path)
    trip_store.compact_loads(spark, store, date(2020, 4, 1))
    [written_file] = get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    assert written_file.parent.name == "folder=month_2020-02-01"
    assert spark.read.parquet(str(written_file)).count() == 2


def test_compaction_splits_month_by_target_file_size(spark, store, tmp_path):
    target_bytes = max(path.stat().st_size for path in get_file_mtimes(tmp_path))
    trip_store.compact_loads(spark, store, date(2020, 3, 1), file_bytes=target_bytes)
    file_counts = Counter(path.parent.name for path in get_file_mtimes(tmp_path))
    assert (
        file_counts["folder=month_2020-01-01"],
        file_counts["folder=month_2020-02-01"],
    ) == (2, 1)


def test_compaction_uses_one_write_task_per_month(spark, tmp_path):
    trips = [
        trip(f"2020-{month:02d}-05") for month in range(1, 13) for _ in range(month)
    ]
    trip_store.store_loads(make_dataframe(spark, "trips", trips), str(tmp_path))
    task_metrics = get_write_task_metrics(
        spark, lambda: trip_store.compact_loads(spark, str(tmp_path), date(2022, 1, 1))
    )
    assert sorted(task_metrics) == [(month, 0) for month in range(1, 13)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_trips_as_of_returns_point_in_time_snapshot(spark, awkward_dir):
    history = trip_versions.trip_version_history(spark, awkward_dir)
    for as_of in (datetime(2020, 1, 2, 12), datetime(2021, 6, 1)):
        sent_messages = (
            row for row in records(awkward_dir, "trip_feed") if row["sent_at"] <= as_of
        )
        latest_messages = (
            max(messages, key=lambda row: (row["revision"], row["message_id"]))
            for messages in group_rows(sent_messages, "trip_id").values()
        )
        expected = sorted(
            (msg["trip_id"], msg["message_id"])
            for msg in latest_messages
            if not msg["voided"]
        )
        trips = trip_versions.trips_as_of(history, as_of)
        assert collect_sorted_rows(trips, "trip_id", "message_id") == expected != []


def test_history_matches_sql_when_skewed_trips_are_bucketed_by_minute(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(trip_versions, "_BUSY_TRIP_MESSAGES", 3)
    expected = run_sql(awkward_dir, trip_versions_sql.TRIP_VERSION_HISTORY)
    assert_same_table(trip_versions.trip_version_history(spark, awkward_dir), expected)

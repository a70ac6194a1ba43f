"""Tests for streaming job output across multiple micro-batches, crashes and restarts."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridemix.sources import versioned
from ridemix.sources.streams import stream_deliveries, stream_feed
from ridemix.sources.tables import PICKUP_COLUMN, load, table_path
from ridemix.streaming import (
    arrivals,
    arrivals_sql,
    corrections,
    corrections_sql,
    first_reports,
    first_reports_sql,
)
from ridemix.streaming.runner import open_output_table
from tests.support import (
    make_arrow_table,
    assert_same_table,
    get_file_mtimes,
    records,
    collect_sorted_rows,
    run_sql,
    settings,
    stopped_before_commit,
    write_csv_files,
)


def assert_table_matches_sql(
    spark, output: Path, table_name: str, data_dir: str, statement: str
) -> None:
    expected = run_sql(data_dir, statement)
    table = open_output_table(spark, str(output), table_name)
    actual = (
        corrections.current_trips(spark, str(output)) if table.is_log else table.read()
    )
    assert_same_table(actual.select(*expected.column_names), expected)


def append_feed_file(feed_dir: Path, messages: list[dict]) -> None:
    """Add a feed file with a later modification time than all existing files."""
    feed_dir.mkdir(exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    staging_path = feed_dir / ".landing"
    pq.write_table(make_arrow_table("trip_feed", messages), staging_path)
    os.utime(staging_path, (1_600_000_000 + file_index,) * 2)
    staging_path.rename(feed_dir / f"{file_index}.parquet")


def message(
    message_id: int, trip_id: int, revision: int, day: int | None, amount=None
) -> dict:
    """Build a trip message for the given day of January 2021, or a cancellation if day is None."""
    return {
        "message_id": message_id,
        "sent_at": "2021-02-01",
        "trip_id": trip_id,
        "revision": revision,
        "voided": day is None,
        PICKUP_COLUMN: day and f"2021-01-{day:02d}",
        "total_amount": amount,
    }


@pytest.mark.parametrize(
    ("start", "stop_at", "tables"),
    [
        (
            first_reports.start_daily_shares,
            4,
            {"shares": first_reports_sql.STREAM_DAILY_SHARE_EXTREMES},
        ),
        (
            first_reports.start_closed_days,
            6,
            {
                "shares": first_reports_sql.STREAM_CLOSED_DAY_SHARE,
                "late": first_reports_sql.STREAM_LATE_MESSAGES,
            },
        ),
        (
            corrections.start_trip_table,
            2,
            {"trips": corrections_sql.STREAM_TRIP_UPSERT},
        ),
        (
            corrections.start_corrected_shares,
            5,
            {"shares": corrections_sql.STREAM_CORRECTED_DAILY_SHARE},
        ),
    ],
)
def test_recovers_from_crash_in_second_batch(
    spark, awkward_dir, tmp_path, start, stop_at, tables
):
    feed = stream_feed(spark, table_path(awkward_dir, "trip_feed"), files_per_batch=1)
    with stopped_before_commit(stop_at):
        start(feed, str(tmp_path)).awaitTermination()
    start(feed, str(tmp_path)).awaitTermination()
    for table_name, statement in tables.items():
        assert_table_matches_sql(spark, tmp_path, table_name, awkward_dir, statement)


def test_borough_windows_resume_after_crash(spark, awkward_dir, tmp_path):
    feed = stream_feed(spark, table_path(awkward_dir, "trip_feed"), files_per_batch=1)
    zones = load(spark, awkward_dir, "zones")
    with stopped_before_commit(3):
        first_reports.start_borough_windows(
            feed, zones, str(tmp_path)
        ).awaitTermination()
    first_reports.start_borough_windows(feed, zones, str(tmp_path)).awaitTermination()
    statement = first_reports_sql.STREAM_SLIDING_BOROUGH_SHARE
    assert_table_matches_sql(spark, tmp_path, "windows", awkward_dir, statement)


def test_alerts_are_emitted_exactly_once_across_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    messages = records(awkward_dir, "trip_feed")
    messages.sort(key=lambda row: (row["sent_at"], row["message_id"]))
    for offset in range(0, len(messages), 400):
        append_feed_file(tmp_path / "feed", messages[offset : offset + 450])
    feed = stream_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
    output = tmp_path / "out"
    with stopped_before_commit(2):
        first_reports.start_record_alerts(feed, str(output)).awaitTermination()
    first_reports.start_record_alerts(feed, str(output)).awaitTermination()
    statement = first_reports_sql.STREAM_RECORD_AMOUNT_ALERTS
    assert_table_matches_sql(spark, output, "alerts", awkward_dir, statement)


def test_late_arriving_csv_files_are_counted_exactly_once(spark, awkward_dir, tmp_path):
    lines = records(awkward_dir, "trip_lines")
    landing_dir = tmp_path / "landing"

    def process_available_files() -> None:
        stream = stream_deliveries(spark, str(landing_dir), files_per_batch=6)
        arrivals.start_delivered_shares(
            stream, str(tmp_path / "out")
        ).awaitTermination()

    write_csv_files(landing_dir, [row for row in lines if row["file_name"] != "a.csv"])
    with stopped_before_commit(2):
        process_available_files()
    process_available_files()
    existing_paths = set(landing_dir.iterdir())
    write_csv_files(landing_dir, [row for row in lines if row["file_name"] == "a.csv"])
    for late_path in set(landing_dir.iterdir()) - existing_paths:
        os.utime(late_path, (1_000_000_000,) * 2)
    process_available_files()
    statement = arrivals_sql.STREAM_CSV_DAILY_SHARE
    assert_table_matches_sql(spark, tmp_path / "out", "shares", awkward_dir, statement)


def test_running_stream_updates_shares_and_drops_days_without_trips(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output = str(tmp_path / "out")
    jan_1, jan_2 = date(2021, 1, 1), date(2021, 1, 2)
    steps = [
        (
            [message(1, 7, 0, 1, 99.0), message(2, -(2**40), 0, 1, 5.0)],
            [(jan_1, 2, 99)],
        ),
        ([message(4, 7, 2, 2, 8.0)], [(jan_1, 1, 5), (jan_2, 1, 8)]),
        ([message(5, 7, 3, None), message(6, -(2**40), 1, None)], []),
        ([message(3, 7, 1, 1, 1.0), message(7, -(2**40), 1, 2, 6.0)], [(jan_2, 1, 6)]),
    ]
    feed_dir.mkdir()
    feed = stream_feed(spark, str(feed_dir))
    query = corrections.start_corrected_shares(feed, output, every="100 milliseconds")
    try:
        for messages, expected in steps:
            append_feed_file(feed_dir, messages)
            query.processAllAvailable()
            shares = open_output_table(spark, output, "shares").read()
            assert (
                collect_sorted_rows(shares, "date", "trips", "max_amount") == expected
            )
    finally:
        query.stop()


def test_correction_writes_only_affected_trip_and_date_partitions(spark, tmp_path):
    output = tmp_path / "out"
    append_feed_file(
        tmp_path / "feed", [message(i, i, 0, 1 + i % 30, 5.0) for i in range(3000)]
    )
    feed = stream_feed(spark, str(tmp_path / "feed"))
    corrections.start_corrected_shares(feed, str(output)).awaitTermination()
    mtimes_before = get_file_mtimes(output)
    append_feed_file(tmp_path / "feed", [message(9000, 0, 1, 9, 7.0)])
    corrections.start_corrected_shares(feed, str(output)).awaitTermination()
    written_files = {
        (path.parts[-5], path.parent.name, pq.read_metadata(path).num_rows)
        for path in get_file_mtimes(output).keys() - mtimes_before.keys()
    }
    assert written_files == {
        ("trips", "id_range=0", 1),
        ("amounts", "date=2021-01-01", 1),
        ("amounts", "date=2021-01-09", 2),
        ("shares", "date=2021-01-01", 1),
        ("shares", "date=2021-01-09", 1),
    }


def test_log_compaction_retains_cancellation_tombstones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PIECES", 2)
    for fields in [(1, 7, 0, 1), (3, 7, 2, None), (4, 8, 0, 1), (2, 7, 1, 2)]:
        append_feed_file(tmp_path / "feed", [message(*fields)])
    feed = stream_feed(spark, str(tmp_path / "feed"), 1)
    output = str(tmp_path / "out")
    corrections.start_trip_table(feed, output).awaitTermination()
    assert collect_sorted_rows(
        open_output_table(spark, output, "trips").read(), "message_id"
    ) == [(3,), (4,)]
    assert collect_sorted_rows(corrections.current_trips(spark, output), "trip_id") == [
        (8,)
    ]


def test_message_batch_writes_one_file_per_date(spark, tmp_path):
    append_feed_file(
        tmp_path / "feed", [message(i, i, 0, 1 + i % 30) for i in range(3000)]
    )
    feed = stream_feed(spark, str(tmp_path / "feed"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        first_reports.start_daily_shares(feed, str(tmp_path / "out")).awaitTermination()
    assert len(get_file_mtimes(tmp_path / "out" / "messages")) == 30


def test_daily_shares_ignore_duplicates_and_later_revisions(spark, tmp_path):
    first_report = message(1, 7, 0, 1, 5.0)
    for messages in (
        [first_report],
        [first_report, first_report],
        [message(2, 7, 1, None)],
    ):
        append_feed_file(tmp_path / "feed", messages)
    feed = stream_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
    first_reports.start_daily_shares(feed, str(tmp_path / "out")).awaitTermination()
    assert collect_sorted_rows(
        open_output_table(spark, str(tmp_path / "out"), "shares").read(), "trips"
    ) == [(1,)]


def test_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    table = open_output_table(spark, str(tmp_path / "out"), "trips", "id_range")
    with table.noting(batch=5):
        table.append(spark.range(1).selectExpr("id", "'0' AS id_range"))
    append_feed_file(tmp_path / "feed", [message(1, 7, 0, 1)])
    feed = stream_feed(spark, str(tmp_path / "feed"))
    with pytest.raises(StreamingQueryException, match="restored together"):
        corrections.start_trip_table(feed, str(tmp_path / "out")).awaitTermination()

"""Tests for jobs run with non-default parameters."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, time, timedelta

import pyarrow.parquet as pq
import pytest

from ridemix.plans import amounts, estimates, occupancy, rollups
from ridemix.sources.streams import stream_feed
from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, load
from ridemix.streaming import first_reports
from ridemix.streaming.runner import open_output_table
from tests.support import (
    make_arrow_table,
    make_dataframe,
    kept_trips,
    collect_sorted_rows,
    trip,
)


@pytest.mark.parametrize("wait_seconds", [1, 149, 299, 50_000, 86_400])
def test_poolable_share_matches_brute_force_for_each_wait(
    spark, awkward_dir, wait_seconds
):
    solo_trips = {
        (route, row[PICKUP_COLUMN], row[DROPOFF_COLUMN])
        for row in kept_trips(awkward_dir)
        if row["bucket"] == "1p"
        if None not in (route := (row["pulocationid"], row["dolocationid"]))
    }
    max_wait = timedelta(seconds=wait_seconds)
    solo_counts = Counter()
    poolable_counts = Counter()
    for route, pickup, _ in solo_trips:
        match_count = sum(
            other[0] == route and abs(other[1] - pickup) <= max_wait
            for other in solo_trips
        )
        solo_counts[pickup.date()] += 1
        poolable_counts[pickup.date()] += match_count > 1
    result = occupancy.poolable_share(load(spark, awkward_dir, "trips"), wait_seconds)
    assert collect_sorted_rows(result, "date", "solo_trips", "poolable_trips") == [
        (day, solo_counts[day], poolable_counts[day]) for day in sorted(solo_counts)
    ]


def test_peak_on_board_detects_sub_minute_peak(spark):
    rides = [
        ("10:00:00", "11:00:00", 3),
        ("12:00:10", "12:00:30", 2),
        ("12:00:20", "12:00:40", 2),
    ]
    trips = [
        trip(f"2020-01-01 {start}", count, **{DROPOFF_COLUMN: f"2020-01-01 {end}"})
        for start, end, count in rides
    ]
    assert collect_sorted_rows(
        occupancy.peak_on_board(make_dataframe(spark, "trips", trips))
    ) == [(date(2020, 1, 1), 4, datetime(2020, 1, 1, 12, 0, 20), 2)]


def test_outlier_trips_excludes_boundary_values(spark):
    trips = [
        trip("2020-01-01", 1, amount, trip_distance=1.0)
        for amount in (4.9, 5, 10, 20, 20.1)
    ]
    outliers = amounts.outlier_trips(make_dataframe(spark, "trips", trips), factor=2)
    assert collect_sorted_rows(outliers, "total_amount", "direction") == [
        (4.9, "low"),
        (20.1, "high"),
    ]


def test_shares_by_quarter(spark):
    trips = [
        trip("2020-01-01", 1),
        trip("2020-03-31 23:59:59", 2),
        trip("2020-04-01", 2),
    ]
    quarterly_shares = rollups.shares_by_grain(
        make_dataframe(spark, "trips", trips), "quarter"
    )
    assert collect_sorted_rows(quarterly_shares, "quarter_start", "percentage_2p") == [
        (date(2020, 1, 1), 50),
        (date(2020, 4, 1), 100),
    ]


@pytest.fixture
def feed(spark, tmp_path):
    """Return a stream of two messages with a 23:59 pickup, sent just before and exactly at 00:30."""
    base_message = {
        "trip_id": 1,
        "revision": 0,
        "voided": False,
        PICKUP_COLUMN: "2021-01-01 23:59:00",
    }
    messages = [
        base_message | {"message_id": 1, "sent_at": "2021-01-02 00:29:59"},
        base_message | {"message_id": 2, "sent_at": "2021-01-02 00:30:00"},
    ]
    pq.write_table(make_arrow_table("trip_feed", messages), tmp_path / "feed.parquet")
    return stream_feed(spark, str(tmp_path / "feed.parquet"))


def test_closed_days_use_custom_cutoff(spark, feed, tmp_path):
    output = str(tmp_path / "out")
    first_reports.start_closed_days(
        feed, output, cut_off=time(0, 30)
    ).awaitTermination()
    assert collect_sorted_rows(
        open_output_table(spark, output, "late").read(), "message_id"
    ) == [(2,)]


def test_sliding_windows_use_custom_duration_and_slide(spark, feed, tmp_path):
    output = str(tmp_path / "out")
    zones = make_dataframe(spark, "zones", [])
    first_reports.start_borough_windows(feed, zones, output, 30, 10).awaitTermination()
    assert collect_sorted_rows(
        open_output_table(spark, output, "windows").read(), "window_start", "trips"
    ) == [(datetime(2021, 1, 1, 23, minute), 2) for minute in (30, 40, 50)]


@pytest.mark.parametrize(
    ("job", "parameter"),
    [
        (amounts.histogram, 0),
        (amounts.outlier_trips, 0.5),
        (amounts.top_trips, 0),
        (amounts.trimmed_extremes, 0.5),
        (estimates.sampled_shares, 1.5),
        (occupancy.poolable_share, 0),
        (rollups.shares_by_grain, "fortnight"),
    ],
)
def test_rejects_invalid_parameters(spark, job, parameter):
    with pytest.raises(ValueError, match="must"):
        job(make_dataframe(spark, "trips", []), parameter)

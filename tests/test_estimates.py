"""Check that approximate aggregations stay within their stated error bounds of exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ridemix.plans import estimates
from ridemix.sources.tables import PICKUP_COLUMN, RIDE_KEY_COLUMNS
from tests.support import (
    KNOWN_LABELS,
    group_rows,
    kept_trips,
    get_monthly_amounts,
    records,
    collect_sorted_rows,
)


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    groups = get_monthly_amounts(data_dir)
    rows = collect_sorted_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for month, bucket, trip_count, *quantiles in rows:
        amounts = groups[month, bucket]
        rank_error = 0.001 * trip_count + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_error
                <= probability * trip_count
                <= max_rank + rank_error
            )


def test_distinct_trips_are_within_five_percent(spark, data_dir):
    ride_keys = defaultdict(list)
    for row in records(data_dir, "trips"):
        if row[PICKUP_COLUMN]:
            day = row[PICKUP_COLUMN].date()
            starts = {
                "day": day,
                "month": day.replace(day=1),
                "year": day.replace(day.year, 1, 1),
            }
            for period in starts.items():
                ride_keys[period].append(tuple(row[name] for name in RIDE_KEY_COLUMNS))
    rows = collect_sorted_rows(estimates.approx_distinct_trips(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in ride_keys.items()
    )
    for grain, start, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(ride_keys[grain, start])), rel=0.05, abs=2
        )


def test_sketch_size_is_bounded_for_high_cardinality_day(spark, tmp_path):
    key_exprs = (f"id AS {name}" for name in RIDE_KEY_COLUMNS if name != PICKUP_COLUMN)
    trips_df = spark.range(500_000).selectExpr(
        f"timestamp_ntz'2020-01-01' AS {PICKUP_COLUMN}", *key_exprs
    )
    estimates.write_day_sketches(trips_df, str(tmp_path / "out"))
    sketches_df = spark.read.parquet(str(tmp_path / "out"))
    assert len(sketches_df.first().sketch) < 17_000
    assert estimates.distinct_trips(
        sketches_df
    ).first().distinct_trips == pytest.approx(500_000, 0.05)


def test_sampled_shares_are_within_sampling_error(spark, data_dir):
    trips_by_month = group_rows(kept_trips(data_dir), "month")
    rows = collect_sorted_rows(estimates.sampled_monthly_share(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (*key, len(group)) for key, group in trips_by_month.items()
    )
    for month, trip_count, sample_size, *shares in rows:
        assert abs(sample_size - trip_count / 10) <= 3 + 2 * math.sqrt(trip_count)
        counts = Counter(row["bucket"] for row in trips_by_month[month,])
        exact_shares = [
            100 * counts[label] / trip_count for label in ("null", *KNOWN_LABELS)
        ]
        if sample_size:
            assert shares == pytest.approx(
                exact_shares, abs=0.01 + 300 / math.sqrt(sample_size)
            )
        else:
            assert shares == [None] * 6

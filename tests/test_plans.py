"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from ridemix.functions.periods import JANUARY_2020, DateRange
from ridemix.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from ridemix.plans import (
    amounts,
    cleaning,
    daily,
    estimates,
    loading,
    occupancy,
    quality,
    rollups,
    zones,
)
from ridemix.plans.share_jobs import read_input_trips
from ridemix.sources.deliveries import validate_lines
from ridemix.sources.tables import PICKUP_COLUMN, load, read_table, table_path
from tests.support import (
    HEADER,
    NO_BROADCAST_CONF,
    make_file_lines,
    make_dataframe,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield explain


def test_date_range_scan_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(daily.trips_in_date_range(spark, sample_dir), "formatted")
    assert f"GreaterThanOrEqual({PICKUP_COLUMN},2020-01-01T00:00)" in plan
    assert f"LessThan({PICKUP_COLUMN},2020-02-01T00:00)" in plan
    assert (
        f"struct<{PICKUP_COLUMN}:timestamp_ntz,passenger_count:int,total_amount:double>"
        in plan
    )


def test_date_range_prunes_month_partitions(spark, tmp_path):
    days = ("2020-01-09", "2020-01-10", "2020-02-10")
    lines = make_file_lines(
        1, "a.csv", HEADER, *(f"{day} 10:00:00,1,5" for day in days)
    )
    loading.load_files(make_dataframe(spark, "trip_lines", lines), str(tmp_path))
    # Corrupt the February partition so the read fails unless it is pruned.
    for path in tmp_path.rglob("pickup_month=2020-02-01/*.parquet"):
        path.write_text("not Parquet")
    date_range = DateRange.parse("2020-01-10..2020-01-31")
    trips = daily.trips_within(read_table(spark, str(tmp_path)), date_range)
    assert collect_sorted_rows(trips, "date") == [(date_range.first,)]


def test_csv_lines_are_partially_aggregated_before_single_shuffle(
    spark, sample_dir, plan_of
):
    trips = read_input_trips(spark, table_path(sample_dir, "trip_lines"), JANUARY_2020)
    plan = plan_of(daily.shares_and_extremes(trips))
    [exchange_child] = re.findall(r" Exchange .*\n(.*)", plan)
    assert "HashAggregate" in exchange_child and "partial_count" in exchange_child


def test_validate_lines_avoids_shuffle_and_stays_under_jit_limit(
    spark, sample_dir, plan_of
):
    validated_lines = validate_lines(load(spark, sample_dir, "trip_lines"))
    assert " Exchange " not in plan_of(validated_lines)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(validated_lines, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize(
    "run",
    [
        amounts.daily_amount_quantiles,
        amounts.daily_extreme_trips,
        amounts.zone_top_trips,
        cleaning.daily_extremes_net_of_refunds,
        cleaning.daily_share_without_repeats,
        daily.daily_share_long,
        occupancy.daily_peak_passengers_on_board,
        occupancy.poolable_solo_trips,
        quality.daily_share_anomalies,
        quality.trip_column_profile,
        rollups.share_rollup_by_period,
        rollups.vendor_payment_share_totals,
        zones.borough_flow_share,
        zones.zone_daily_share_gap_filled,
        zones.zone_rolling_week_share,
    ],
)
def test_trips_are_aggregated_before_any_shuffle(spark, sample_dir, plan_of, run):
    plan = plan_of(run(spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    scan_offsets = [
        match.start()
        for match in re.finditer(rf"FileScan parquet \[[^\]]*{PICKUP_COLUMN}", plan)
    ]
    assert scan_offsets
    for offset in scan_offsets:
        assert "Aggregate" in plan[plan.rindex(" Exchange ", 0, offset) : offset]


def test_refund_matching_does_not_shuffle_non_candidate_rows(spark, sample_dir):
    report = cleaning.daily_extremes_net_of_refunds(spark, sample_dir)
    assert (
        0
        < count_shuffled_rows(spark, report.collect)
        < load(spark, sample_dir, "trips").count() / 3
    )


def test_sampling_does_not_explode_counts_into_rows(spark, sample_dir, plan_of):
    assert "Generate" not in plan_of(estimates.sampled_monthly_share(spark, sample_dir))


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of):
    facts = spark.range(10)
    with settings(spark, NO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: "1000"}):
        for length, expected_join in (
            (10, "BroadcastHashJoin"),
            (1000, "SortMergeJoin"),
        ):
            lookup = facts.selectExpr("id", f"repeat('x', {length}) AS name")
            assert expected_join in plan_of(LookupTable(lookup, ["id"]).join(facts))

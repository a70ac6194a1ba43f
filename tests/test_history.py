"""Tests for the output of the trip history jobs, including after interruptions and reruns."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridemix.operators.wide import TooManyColumnsError
from ridemix.plans import export, history, history_sql, quality, zones
from ridemix.sources import sinks
from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, load, table_path
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    get_file_mtimes,
    read_parquet_files,
    make_dataframe,
    group_rows,
    records,
    collect_sorted_rows,
    run_sql,
    settings,
    stopped_before_commit,
    trip,
    get_write_task_metrics,
)


def test_backfill_resumes_without_rewriting_published_months(
    spark, awkward_dir, tmp_path
):
    trips = load(spark, awkward_dir, "trips")
    output = str(tmp_path)
    with stopped_before_commit(6):
        history.backfill(trips, output)
    published_months = history.list_published_months(spark, output)
    months_df = (
        history.read_published_days(spark, output).select("pickup_month").distinct()
    )
    assert len(published_months) == months_df.count() == 5
    mtimes_before = [
        get_file_mtimes(tmp_path / f"pickup_month={month}")
        for month in published_months
    ]

    history.backfill(trips, output)
    expected = run_sql(awkward_dir, history_sql.MONTHLY_SHARE_BACKFILL)
    assert_same_table(history.read_published_days(spark, output), expected)
    assert [
        get_file_mtimes(tmp_path / f"pickup_month={month}")
        for month in published_months
    ] == mtimes_before
    assert spark.read.parquet(output).count() == expected.num_rows
    for partition_dir in tmp_path.glob("pickup_month=*"):
        files = read_parquet_files(partition_dir)
        days = pa.concat_tables(files)["date"].to_pylist()
        assert days == sorted(days)
        assert len(files) == min(len(days), 2)


def test_backfill_skips_open_month(spark, tmp_path):
    trips = make_dataframe(
        spark, "trips", [trip("2020-01-31 23:59:59"), trip("2020-02-01")]
    )
    history.backfill(trips, str(tmp_path), open_month=date(2020, 2, 15))
    assert history.list_published_months(spark, str(tmp_path)) == ["2020-01-01"]


def test_backfill_is_idempotent_for_extreme_years(spark, tmp_path):
    trips = spark.sql(f"""
        SELECT make_timestamp_ntz(year, 5, 17, 10, 0, 0) AS {PICKUP_COLUMN}, 1 AS passenger_count
        FROM VALUES (-3), (0), (2020), (12020) AS years(year)
    """)
    history.backfill(trips, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    history.backfill(trips, str(tmp_path))
    days = history.read_published_days(spark, str(tmp_path)).selectExpr(
        "year(pickup_month)", "trips"
    )
    assert collect_sorted_rows(days) == [(-3, 1), (0, 1), (2020, 1), (12020, 1)]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_zone_table_supports_many_zones(spark):
    zones_df = make_dataframe(
        spark, "zones", ({"locationid": zone} for zone in range(1001))
    )
    trips = make_dataframe(spark, "trips", [trip("2020-01-05", pulocationid=1000)])
    table = zones.wide_zone_table(trips, zones_df).toArrow()
    assert table.num_columns == 1 + 3 * 1002
    assert collect_sorted_rows(
        table, "percentage_zone_999", "percentage_zone_1000"
    ) == [(0, 100)]


def test_loads_are_applied_exactly_once_across_interruptions_and_reruns(
    spark, awkward_dir, tmp_path
):
    trips = load(spark, awkward_dir, "trips")
    table_dir = str(tmp_path)
    history.apply_loads(trips, table_dir, loaded_before=datetime.min)
    history.apply_loads(trips, table_dir, loaded_before=datetime(2020, 1, 3, 4))
    with stopped_before_commit():
        history.apply_loads(trips, table_dir)
    history.apply_loads(trips, table_dir)
    history.apply_loads(trips, table_dir)
    assert_same_table(
        history.read_upserted_shares(spark, table_dir, since=history.FIRST_PUBLICATION),
        run_sql(awkward_dir, history_sql.DAILY_SHARE_LATE_TRIP_UPSERT),
    )


def test_late_arriving_trip_rewrites_only_its_partition(spark, tmp_path):
    trips = [trip("2020-01-05"), trip("2020-02-05")]
    history.apply_loads(make_dataframe(spark, "trips", trips), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    late_trip = trip("2020-01-05", 2, loaded_at="2021-06-02")
    history.apply_loads(
        make_dataframe(spark, "trips", [*trips, late_trip]), str(tmp_path)
    )
    new_files = get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    assert {path.parent.name for path in new_files} == {"pickup_month=2020-01-01"}


def test_monthly_tables_have_independent_schemas(spark, tmp_path):
    trips = [trip("2020-01-05", None), trip("2020-02-05", 0), trip("2020-03-05", 7)]
    history.write_monthly_tables(
        make_dataframe(spark, "trips", trips), str(tmp_path / "out")
    )
    months = sorted((tmp_path / "out").glob("pickup_month=*"))
    assert [
        [file.num_columns for file in read_parquet_files(month)] for month in months
    ] == [[4], [7], [28]]


def test_monthly_tables_enforce_column_limit_before_writing(spark, tmp_path):
    trips = make_dataframe(
        spark, "trips", [trip("2020-01-05"), trip("2020-02-05", 1001)]
    )
    with pytest.raises(TooManyColumnsError):
        history.write_monthly_tables(trips, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_export_is_sorted_lossless_and_correctly_indexed(spark, data_dir, tmp_path):
    export.export_trips(spark, table_path(data_dir, "trips"), str(tmp_path / "out"))
    files = read_parquet_files(tmp_path / "out")
    exported = pa.concat_tables(files)
    source_rows = [row for row in records(data_dir, "trips") if row[PICKUP_COLUMN]]
    assert_same_rows(
        collect_sorted_rows(exported), [tuple(row.values()) for row in source_rows]
    )
    assert exported[PICKUP_COLUMN].to_pylist() == sorted(
        row[PICKUP_COLUMN] for row in source_rows
    )
    assert len(files) == (8 if source_rows else 1)

    row_locations = (
        {"date": time.date(), "time": time, "file": file_number}
        for file_number, file in enumerate(files, start=1)
        for time in file[PICKUP_COLUMN].to_pylist()
    )
    index = collect_sorted_rows(export.build_export_index(spark, str(tmp_path / "out")))
    assert index == [
        (
            day,
            len(group),
            group[0]["time"],
            group[-1]["time"],
            group[0]["file"],
            group[-1]["file"],
        )
        for (day,), group in group_rows(row_locations, "date").items()
    ]
    assert all(earlier[-1] <= later[-2] for earlier, later in pairwise(index))


def test_export_balances_files_despite_duplicate_skew(spark, tmp_path):
    start = datetime(2020, 1, 1)
    trips = [trip(start + timedelta(minutes=minute)) for minute in range(2000)]
    pq.write_table(
        make_arrow_table("trips", trips + [trips[700]] * 2000),
        tmp_path / "trips.parquet",
    )
    export.export_trips(spark, str(tmp_path / "trips.parquet"), str(tmp_path / "out"))
    row_counts = [file.num_rows for file in read_parquet_files(tmp_path / "out")]
    assert len(row_counts) == 8
    assert max(row_counts) < 1.5 * min(row_counts)


def test_large_export_limits_rows_per_sort_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_SORT", 250, raising=False)
    times = [
        datetime(2020, 1, 1) + timedelta(minutes=i * 37 % 3000) for i in range(3000)
    ]
    trips = [trip(time, amount=float(i)) for i, time in enumerate(times)]
    trips += [trips[700]] * 3000
    source = tmp_path / "trips.parquet"
    output = tmp_path / "out"
    pq.write_table(make_arrow_table("trips", [*trips, trip(None)]), source)
    small_splits_conf = {
        "parquet.block.size": "1000",
        "spark.sql.files.maxPartitionBytes": "4000",
    }
    with settings(spark, small_splits_conf):
        task_metrics = get_write_task_metrics(
            spark, lambda: export.export_trips(spark, str(source), str(output))
        )
    assert (
        max(row_count for row_count, sort_memory in task_metrics if sort_memory)
        < 1.5 * 250
    )

    files = read_parquet_files(output)
    exported = pa.concat_tables(files)
    row_counts = [file.num_rows for file in files]
    assert collect_sorted_rows(exported) == collect_sorted_rows(
        make_arrow_table("trips", trips)
    )
    assert exported[PICKUP_COLUMN].to_pylist() == sorted(
        row[PICKUP_COLUMN] for row in trips
    )
    assert [path.name[:10] for path in sorted(output.glob("*.parquet"))] == [
        f"part-{file_number:05d}" for file_number in range(8)
    ]
    assert max(row_counts) < 1.5 * min(row_counts)


def test_quarantined_trips_list_all_failed_checks(spark, tmp_path):
    trips = [
        trip("2020-01-01"),
        trip(None, None, float("nan")),
        trip("2088-01-01", -1, -5.0, **{DROPOFF_COLUMN: "2020-01-01"}),
    ]
    quality.validate_loads(
        make_dataframe(spark, "trips", trips), str(tmp_path / "faulty")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "faulty")), "faults"
    ) == [
        (["future_pickup", "ends_before_start", "negative_count", "negative_amount"],),
        (["no_pickup", "unknown_count", "no_amount"],),
    ]


def test_zone_table_orders_columns_other_first_then_by_zone_id(spark):
    zones_df = make_dataframe(
        spark, "zones", [{"locationid": zone} for zone in (10, 2)]
    )
    table = zones.wide_zone_table(
        make_dataframe(spark, "trips", [trip("2020-01-01")]), zones_df
    )
    assert table.columns[0::3] == ["date", "min_other", "min_zone_2", "min_zone_10"]

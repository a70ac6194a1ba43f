"""End-to-end tests for the publishing jobs, from CSV input to output tables."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridemix.functions.periods import JANUARY_2020, JANUARY_2021, DateRange
from ridemix.operators.wide import TooManyColumnsError, unpivot_counts
from ridemix.plans import share_jobs
from tests.support import (
    HEADER,
    make_arrow_table,
    read_parquet_files,
    collect_sorted_rows,
    trip,
)

# Synthetic trips covering a day with every bucket, a day with gaps in its passenger counts, days
# with only null or zero counts, and timestamps on both sides of each January boundary.
TRIPS = f"""{HEADER}
2020-01-01 00:00:00,,5.0
2020-01-01 13:00:00,,7.0
2020-01-01 01:00:00,0,1.5
2020-01-01 02:00:00,1,10.0
2020-01-01 03:00:00,1,-3.0
2020-01-01 04:00:00,2,8.0
2020-01-01 04:10:00,3,8.5
2020-01-01 05:00:00,4,20.0
2020-01-01 05:10:00,4,25.0
2020-01-01 06:00:00,5,30.0
2020-01-01 07:00:00,6,40.0
2020-01-02 00:10:00,1,4.0
2020-01-02 00:20:00,1,
2020-01-02 00:30:00,9,6.0
2020-01-02 00:40:00,-3,99.0
2020-01-04 00:10:00,,4.0
2020-01-05 00:10:00,0,4.0
2020-01-31 23:59:59,2,4.0
2020-02-01 00:00:00,20,4.0
2019-12-31 23:59:59,2,4.0
"""
JOBS = [
    share_jobs.publish_shares,
    share_jobs.publish_extremes,
    share_jobs.publish_every_count,
    share_jobs.publish_every_count_sql,
    share_jobs.publish_report,
]


@pytest.fixture
def delivery(tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(TRIPS)
    return path


@pytest.fixture
def publish(spark, delivery, tmp_path):
    def run_job(job, date_range=JANUARY_2020, replace=False) -> pa.Table:
        job(spark, str(delivery), str(tmp_path / "out"), date_range, replace)
        return pa.concat_tables(read_parquet_files(tmp_path / "out"))

    return run_job


@pytest.mark.parametrize("job", JOBS)
def test_writes_two_date_sorted_files_and_overwrites_only_on_request(
    publish, tmp_path, job
):
    days = [date(2019, 12, 31), date(2020, 1, 1), date(2020, 1, 2)]
    expected = (
        [f"{day:%d.%m.%Y}" for day in days]
        if job is share_jobs.publish_report
        else days
    )
    assert publish(job, DateRange(days[0], days[-1]))["date"].to_pylist() == expected
    assert [file.num_rows > 0 for file in read_parquet_files(tmp_path / "out")] == [
        True,
        True,
    ]
    with pytest.raises(FileExistsError):
        publish(job)
    assert publish(job, JANUARY_2021, replace=True).num_rows == 0


def test_shares_bucket_null_counts_and_exclude_negative_counts(publish):
    assert collect_sorted_rows(publish(share_jobs.publish_shares)) == [
        (date(2020, 1, 1), 18.18, 9.09, 18.18, 9.09, 9.09, 36.36),
        (date(2020, 1, 2), 0, 0, 66.67, 0, 0, 33.33),
        (date(2020, 1, 4), 100, 0, 0, 0, 0, 0),
        (date(2020, 1, 5), 0, 100, 0, 0, 0, 0),
        (date(2020, 1, 31), 0, 0, 0, 100, 0, 0),
    ]


def test_extremes_cover_open_ended_bucket_and_are_zero_for_empty_buckets(publish):
    table = publish(share_jobs.publish_extremes)
    assert collect_sorted_rows(
        table, "date", "maxPnull", "maxP1", "minP1", "maxPG3", "minPG3"
    )[:2] == [
        (date(2020, 1, 1), 7, 10, -3, 40, 20),
        (date(2020, 1, 2), 0, 4, 4, 6, 6),
    ]


def test_pivots_every_passenger_count_up_to_max_in_date_range(publish):
    table = publish(share_jobs.publish_every_count)
    columns_by_count = [(f"percentage_{n}p", f"maxP{n}", f"minP{n}") for n in range(10)]
    assert table.column_names == ["date", "percentage_null", "maxPnull", "minPnull"] + [
        name for names in columns_by_count for name in names
    ]
    assert set(collect_sorted_rows(table, *columns_by_count[8])) == {(0, 0, 0)}


def test_sql_job_views_remain_queryable(spark, publish):
    table = publish(share_jobs.publish_every_count_sql)
    assert table.schema.field("percentage_9p").type == pa.decimal128(6, 2)
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM daily_share_every_count")
    ) == collect_sorted_rows(table)
    joined = spark.sql("""
        SELECT trips, percentage_1p
        FROM daily_count_totals JOIN daily_share_every_count USING (date)
        WHERE date = '2020-01-02' AND passenger_count = 1
    """)
    assert collect_sorted_rows(joined) == [(2, Decimal("66.67"))]


def test_rates_are_sorted_by_date_and_null_without_passengers(spark, delivery):
    report = share_jobs.passenger_rate_report(
        spark, str(delivery), JANUARY_2020
    ).toArrow()
    assert report.num_columns == 1 + 3 * (9 + 2)
    assert [day.day for day in report["date"].to_pylist()] == [1, 2, 4, 5, 31]
    assert report["trips_per_100_passengers_1p"].to_pylist() == [
        7.69,
        25,
        None,
        None,
        0,
    ]


@pytest.mark.parametrize(
    "job", [share_jobs.publish_every_count, share_jobs.publish_every_count_sql]
)
def test_pivot_enforces_passenger_count_limit_of_1000(delivery, publish, tmp_path, job):
    delivery.write_text(f"{HEADER}\n2020-01-01 10:00:00,1001,5")
    with pytest.raises(TooManyColumnsError, match="1001"):
        publish(job)
    assert not (tmp_path / "out").exists()

    delivery.write_text(f"{HEADER}\n2020-01-01 10:00:00,1000,5")
    table = publish(job)
    assert table.num_columns == 1 + 3 * (1000 + 2)
    assert collect_sorted_rows(
        table, "percentage_999p", "percentage_1000p", "minP1000"
    ) == [(0, 100, 5)]


def test_rates_reject_passenger_count_above_limit(spark, delivery):
    delivery.write_text(f"{HEADER}\n2020-01-01 10:00:00,999999999,5")
    with pytest.raises(TooManyColumnsError):
        share_jobs.passenger_rate_report(spark, str(delivery), JANUARY_2020)


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (["2020-01-02 10:00:00,-2,7"], [(2, "null", 0, None, None)]),
        (
            ["2020-01-01 10:00:00,1,5", "2020-01-02 10:00:00,-2,7"],
            [
                *(
                    (1, "0", 0, None, None),
                    (1, "1", 100, 5, 5),
                    (1, "null", 0, None, None),
                ),
                *(
                    (2, "0", 0, None, None),
                    (2, "1", 0, None, None),
                    (2, "null", 0, None, None),
                ),
            ],
        ),
    ],
)
def test_rates_include_days_with_only_negative_counts(spark, delivery, lines, expected):
    delivery.write_text("\n".join([HEADER, *lines]))
    report = share_jobs.passenger_rate_report(spark, str(delivery), JANUARY_2020)
    rows = collect_sorted_rows(unpivot_counts(report, "trips_per_100_passengers"))
    assert [(day.day, *values) for day, *values in rows] == expected


@pytest.fixture
def quoted(tmp_path):
    """Write TRIPS with every field quoted and an extra first column containing commas and quotes."""
    with (tmp_path / "quoted.csv").open("w", newline="") as file:
        rows = (['Quay "7", Nord', *line.split(",")] for line in TRIPS.splitlines())
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(rows)
    return str(tmp_path / "quoted.csv")


@pytest.mark.parametrize("job", JOBS)
def test_quoted_and_unquoted_csv_produce_same_table(
    spark, publish, quoted, tmp_path, job
):
    job(spark, quoted, str(tmp_path / "twin"), JANUARY_2020, standard_csv=True)
    assert (
        collect_sorted_rows(pa.concat_tables(read_parquet_files(tmp_path / "twin")))
        == collect_sorted_rows(publish(job))
        != []
    )


def test_quoted_and_unquoted_csv_produce_same_rates(spark, delivery, quoted):
    quoted_report = share_jobs.passenger_rate_report(
        spark, quoted, JANUARY_2020, standard_csv=True
    )
    unquoted_report = share_jobs.passenger_rate_report(
        spark, str(delivery), JANUARY_2020
    )
    assert collect_sorted_rows(quoted_report) == collect_sorted_rows(unquoted_report)


@pytest.mark.parametrize(
    ("name", "standard_csv"),
    [
        ("trips.parquet", False),
        ("trips.parquet", True),
        ("other.csv", True),
        ("empty.csv", True),
    ],
)
def test_rejects_invalid_input_without_writing_output(
    spark, tmp_path, name, standard_csv
):
    pq.write_table(
        make_arrow_table("trips", [trip("2020-01-05")]), tmp_path / "trips.parquet"
    )
    (tmp_path / "other.csv").write_text("zone,borough\n1,Nord\n")
    (tmp_path / "empty.csv").touch()
    paths = (str(tmp_path / name), str(tmp_path / "out"))
    with pytest.raises(ValueError, match=f"{name} is no .*CSV"):
        share_jobs.publish_shares(
            spark, *paths, JANUARY_2020, standard_csv=standard_csv
        )
    assert not (tmp_path / "out").exists()

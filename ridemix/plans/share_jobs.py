"""Publishing jobs that aggregate delivered CSV files into a daily table in two Parquet files.

Each job takes a delivery path (see :mod:`ridemix.sources.deliveries`), an output path and a pickup
date range. Output files are sorted by date. A job fails if the output already exists, unless
``replace`` is set. With ``standard_csv``, the input is read as standard CSV: fields and column
names may be quoted, and all files must have the same header.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format

from ridemix.functions.periods import JANUARY_2020, JANUARY_2021, DateRange
from ridemix.operators.wide import unpivot_counts
from ridemix.plans import daily, every_count
from ridemix.sources.deliveries import read_raw_lines, parse_trips
from ridemix.sources.sinks import output_folder, write_ordered
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import (
    PICKUP_COLUMN,
    SHARE_COLUMNS,
    TRIP_SCHEMA,
    read_csv,
    table_path,
)

OUTPUT_FILES = 2
REPORT_DATE_FORMAT = "dd.MM.yyyy"


def read_input_trips(
    spark: SparkSession,
    input_path: str,
    dates: DateRange,
    standard_csv: bool = False,
    with_amount: bool = True,
) -> DataFrame:
    """Read the input trips, filtered to the given pickup date range."""
    columns = SHARE_COLUMNS if with_amount else (PICKUP_COLUMN, "passenger_count")
    if standard_csv:
        trips = read_csv(spark, input_path, TRIP_SCHEMA, required=columns)
        return trips.select(*columns).filter(dates.holds(PICKUP_COLUMN))
    return parse_trips(read_raw_lines(spark.read, input_path), columns, dates)


def publish_shares(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dates: DateRange,
    replace: bool = False,
    standard_csv: bool = False,
) -> None:
    """Publish each day's percentage of trips with unknown, 0, 1, 2, 3 and 4 or more passengers."""
    with output_folder(spark, output_path, replace) as output_dir:
        trips = read_input_trips(
            spark, input_path, dates, standard_csv, with_amount=False
        )
        write_ordered(daily.shares(trips), output_dir, ["date"], OUTPUT_FILES)


def publish_extremes(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dates: DateRange,
    replace: bool = False,
    standard_csv: bool = False,
) -> None:
    """Publish daily shares and min/max amounts per bucket, using 0 for empty buckets."""
    with output_folder(spark, output_path, replace) as output_dir:
        trips = read_input_trips(spark, input_path, dates, standard_csv)
        daily_shares = daily.shares_and_extremes(trips, fill_empty=0.0)
        write_ordered(daily_shares, output_dir, ["date"], OUTPUT_FILES)


def publish_every_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dates: DateRange,
    replace: bool = False,
    standard_csv: bool = False,
) -> None:
    """Publish daily shares and min/max amounts for each passenger count up to the observed maximum."""
    with output_folder(spark, output_path, replace) as output_dir:
        trips = read_input_trips(spark, input_path, dates, standard_csv)
        daily_shares = every_count.every_count_shares(trips)
        write_ordered(daily_shares, output_dir, ["date"], OUTPUT_FILES)


def publish_every_count_sql(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dates: DateRange,
    replace: bool = False,
    standard_csv: bool = False,
) -> None:
    """Publish the per-passenger-count table with decimal percentages; its SQL views stay registered."""
    with output_folder(spark, output_path, replace) as output_dir:
        trips = read_input_trips(spark, input_path, dates, standard_csv)
        daily_shares = every_count.register_views(trips)
        write_ordered(daily_shares, output_dir, ["date"], OUTPUT_FILES)


def query_views(
    spark: SparkSession,
    input_path: str,
    dates: DateRange,
    query: str,
    standard_csv: bool = False,
) -> DataFrame:
    """Run SQL over the views ``daily_count_totals`` and ``daily_share_every_count``."""
    every_count.register_views(read_input_trips(spark, input_path, dates, standard_csv))
    return spark.sql(query)


def publish_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dates: DateRange,
    replace: bool = False,
    standard_csv: bool = False,
) -> None:
    """Publish a human-readable report with day-first dates and five integer percentages."""
    with output_folder(spark, output_path, replace) as output_dir:
        trips = read_input_trips(
            spark, input_path, dates, standard_csv, with_amount=False
        )
        report = daily.compute_integer_percentages(trips).withColumns(
            {"day": col("date"), "date": date_format("date", REPORT_DATE_FORMAT)}
        )
        write_ordered(report, output_dir, ["day"], OUTPUT_FILES, leave_out=["day"])


def passenger_rate_report(
    spark: SparkSession, input_path: str, dates: DateRange, standard_csv: bool = False
) -> DataFrame:
    """Compute daily trips per 100 passengers and min/max amounts for each passenger count."""
    trips = read_input_trips(spark, input_path, dates, standard_csv)
    return every_count.trips_per_100_passengers(trips)


def _run_job_and_read_output(
    job: Callable[..., None], spark: SparkSession, data_dir: str, dates: DateRange
) -> DataFrame:
    output_path = scratch_path(spark, job.__name__)
    job(spark, table_path(data_dir, "trip_lines"), output_path, dates)
    return spark.read.parquet(output_path)


def daily_passenger_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily shares for January 2020 and return the output table."""
    return _run_job_and_read_output(publish_shares, spark, data_dir, JANUARY_2020)


def daily_share_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily shares and min/max amounts for January 2020 and return the output table."""
    return _run_job_and_read_output(publish_extremes, spark, data_dir, JANUARY_2020)


def daily_share_every_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the January 2020 per-passenger-count table and return one row per date and bucket."""
    return unpivot_counts(
        _run_job_and_read_output(publish_every_count, spark, data_dir, JANUARY_2020)
    )


def daily_share_every_count_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the January 2020 table using the SQL views and return one row per date and bucket."""
    return unpivot_counts(
        _run_job_and_read_output(publish_every_count_sql, spark, data_dir, JANUARY_2020)
    )


def daily_share_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the human-readable report for January 2021 and return the output table."""
    return _run_job_and_read_output(publish_report, spark, data_dir, JANUARY_2021)


def daily_trips_per_100_passengers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per 100 passengers for January 2020, by date and bucket."""
    wide_report = passenger_rate_report(
        spark, table_path(data_dir, "trip_lines"), JANUARY_2020
    )
    return unpivot_counts(wide_report, every_count.PER_100_PASSENGERS)

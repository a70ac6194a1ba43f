"""Daily passenger shares across the six fixed buckets, and their underlying tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from ridemix.functions.buckets import KNOWN_COUNT_BUCKETS, bucket_label
from ridemix.functions.numbers import percentage
from ridemix.functions.periods import JANUARY_2020, DateRange
from ridemix.operators.tally import amount_extremes
from ridemix.plans.common import (
    VALID_PASSENGER_COUNT_FILTER,
    KNOWN_SHARES_AGG,
    SHARES,
    SHARES_AND_EXTREMES_AGG,
    filter_valid_count_trips,
    get_trips_with_pickup_date,
    day_percentage,
    build_pickup_date_filter,
    trip_count,
    filter_known_count_trips,
)
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import SHARE_COLUMNS, load


def trips_within(trips: DataFrame, dates: DateRange) -> DataFrame:
    """Return the individual trips in a date range, with their pickup date and bucket."""
    trips_in_range = get_trips_with_pickup_date(trips).filter(
        build_pickup_date_filter(trips, dates)
    )
    return trips_in_range.select("date", *SHARE_COLUMNS, bucket_label())


def count_stats(trips: DataFrame) -> DataFrame:
    """Aggregate trips and min/max amounts by day and passenger count, including invalid counts."""
    return (
        get_trips_with_pickup_date(trips)
        .groupBy("date", "passenger_count")
        .agg(trip_count(), *amount_extremes())
    )


def bucket_counts(trips: DataFrame) -> DataFrame:
    """Count daily trips per bucket, along with total trips and total known passengers."""
    passengers = F.sum("passenger_count").alias("passengers")
    return SHARES.by(filter_valid_count_trips(trips), "date", also=[passengers])


def shares(trips: DataFrame) -> DataFrame:
    """Compute the daily percentage of trips with unknown, 0, 1, 2, 3 and 4+ passengers."""
    return SHARES.by(filter_valid_count_trips(trips), "date").select(
        "date", *SHARES.wide()
    )


def shares_and_extremes(trips: DataFrame, fill_empty: float | None = None) -> DataFrame:
    """Compute each bucket's daily percentage and min/max amounts.

    For a bucket with no amounts, both the min and the max default to ``fill_empty``.
    """
    daily_stats = SHARES_AND_EXTREMES_AGG.by(filter_valid_count_trips(trips), "date")
    return daily_stats.select("date", *SHARES_AND_EXTREMES_AGG.wide(fill_empty))


def shares_from_stats(stats: DataFrame, fill_empty: float | None = None) -> DataFrame:
    """Build the :func:`shares_and_extremes` table using only stored :func:`count_stats` output."""
    daily_stats = SHARES_AND_EXTREMES_AGG.of_totals(
        stats.filter(VALID_PASSENGER_COUNT_FILTER), "date"
    )
    return daily_stats.select("date", *SHARES_AND_EXTREMES_AGG.wide(fill_empty))


def compute_integer_percentages(trips: DataFrame) -> DataFrame:
    """Compute daily integer percentages for the five known buckets, excluding null counts."""
    percentage_columns = (
        percentage(bucket.count_column, "trips", decimals=0)
        .cast("int")
        .alias(bucket.percentage_column)
        for bucket in KNOWN_COUNT_BUCKETS
    )
    return KNOWN_SHARES_AGG.by(filter_known_count_trips(trips), "date").select(
        "date", *percentage_columns
    )


def long_shares(trips: DataFrame) -> DataFrame:
    """Compute the daily share and cumulative share of each observed passenger count.

    The long format has a fixed schema, so outliers cannot add columns. The cumulative share
    excludes null passenger counts.
    """
    is_unknown = isnull("passenger_count")
    counts = (
        filter_valid_count_trips(trips)
        .groupBy("date", "passenger_count")
        .agg(trip_count())
        .withColumn("known", when(is_unknown, 0).otherwise(col("trips")))
    )
    cumulative_share = percentage(
        "sum(known) OVER (PARTITION BY date ORDER BY passenger_count)",
        "sum(known) OVER (PARTITION BY date)",
    )
    return counts.select(
        "date",
        "passenger_count",
        "trips",
        day_percentage(),
        when(~is_unknown, cumulative_share).alias("cumulative_percentage"),
    )


def trips_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the January 2020 trips with their pickup date and bucket."""
    return trips_within(load(spark, data_dir, "trips"), JANUARY_2020)


def daily_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and min/max amounts by day and passenger count over all stored trips."""
    return count_stats(load(spark, data_dir, "trips"))


def daily_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip counts per bucket over all stored trips."""
    return bucket_counts(load(spark, data_dir, "trips"))


def daily_share_extremes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table of daily shares and min/max amounts over all stored trips."""
    return shares_and_extremes(load(spark, data_dir, "trips"))


def daily_share_from_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write aggregates by day and passenger count, then build the published wide table from them."""
    path = scratch_path(spark, "count-stats")
    count_stats(load(spark, data_dir, "trips")).write.parquet(path)
    return shares_from_stats(spark.read.parquet(path), fill_empty=0.0)


def daily_share_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger count's daily share and cumulative share over all stored trips."""
    return long_shares(load(spark, data_dir, "trips"))

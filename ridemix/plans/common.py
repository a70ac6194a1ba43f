"""Filters and aggregations shared by all trip reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull, to_date, trunc

from ridemix.functions.buckets import (
    KNOWN_COUNT_BUCKETS,
    PASSENGER_BUCKETS,
    bucket_label,
)
from ridemix.functions.numbers import is_finite, percentage
from ridemix.functions.periods import DateRange
from ridemix.operators.tally import BucketAggregator
from ridemix.sources.tables import PICKUP_COLUMN

SHARES = BucketAggregator(PASSENGER_BUCKETS)
SHARES_AND_EXTREMES_AGG = BucketAggregator(PASSENGER_BUCKETS, amount="total_amount")
KNOWN_SHARES_AGG = BucketAggregator(KNOWN_COUNT_BUCKETS)

# Negative passenger counts are data entry errors.
VALID_PASSENGER_COUNT_FILTER = "passenger_count IS NULL OR passenger_count >= 0"


def get_trips_with_pickup_date(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup time and add the pickup ``date`` column."""
    return trips.filter(isnotnull(PICKUP_COLUMN)).withColumn(
        "date", to_date(PICKUP_COLUMN)
    )


def filter_valid_count_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a pickup ``date`` and a null or non-negative passenger count."""
    return get_trips_with_pickup_date(trips).filter(VALID_PASSENGER_COUNT_FILTER)


def filter_known_count_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a pickup ``date`` and a non-null, non-negative passenger count."""
    return get_trips_with_pickup_date(trips).filter("passenger_count >= 0")


def filter_valid_amount_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips with a finite amount, adding ``pickup_month`` and ``bucket``."""
    return (
        filter_valid_count_trips(trips)
        .filter(is_finite("total_amount"))
        .withColumns({"pickup_month": pickup_month(), "bucket": bucket_label()})
    )


def build_pickup_date_filter(trips: DataFrame, date_range: DateRange) -> Column:
    """Build a pickup date predicate that also prunes partitions on month-partitioned tables."""
    if "pickup_month" not in trips.columns:
        return date_range.holds(PICKUP_COLUMN)
    month_range = date_range.whole_months()
    partition_filter = month_range.holds("pickup_month")
    return (
        partition_filter
        if month_range == date_range
        else partition_filter & date_range.holds(PICKUP_COLUMN)
    )


def pickup_month() -> Column:
    """Truncate ``date`` to the first day of its month, aliased as ``pickup_month``."""
    return trunc("date", "month").alias("pickup_month")


def trip_count(alias: str = "trips") -> Column:
    """Return a row count aggregate."""
    return count("*").alias(alias)


def day_percentage(count_column: str = "trips", alias: str = "percentage") -> Column:
    """Return a count as a percentage of the daily total, for tables with few rows per ``date``."""
    return percentage(
        count_column, f"sum({count_column}) OVER (PARTITION BY date)"
    ).alias(alias)

"""Passenger share rollups at different time grains and with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, grouping_id, lit, try_divide

from ridemix.functions.periods import explode_periods, period_start
from ridemix.operators.tally import amount_extremes
from ridemix.plans.common import (
    SHARES,
    SHARES_AND_EXTREMES_AGG,
    filter_valid_count_trips,
)
from ridemix.sources.tables import PICKUP_COLUMN, load


def shares_by_grain(trips: DataFrame, grain: str = "hour") -> DataFrame:
    """Compute shares and overall min/max amounts per minute, hour, day, week, month, quarter or year."""
    period_column = f"{grain}_start"
    period = period_start(PICKUP_COLUMN, grain).alias(period_column)
    aggregates = SHARES.by(
        filter_valid_count_trips(trips), period, also=amount_extremes()
    )
    return aggregates.select(
        period_column, "trips", *SHARES.wide(), "max_amount", "min_amount"
    )


def weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute passenger shares by weekday (1 is Monday) and hour.

    ``lift`` is a bucket's share in that hour divided by its share of all trips.
    """
    weekday = (F.weekday("date") + 1).alias("weekday")
    hour = F.hour(PICKUP_COLUMN).alias("pickup_hour")
    hourly_shares = SHARES.by(filter_valid_count_trips(trips), weekday, hour).select(
        "weekday",
        "pickup_hour",
        col("trips").alias("hour_trips"),
        SHARES.long(keep_empty=True),
    )
    bucket_window = Window.partitionBy("bucket")
    overall_share = F.sum("trips").over(bucket_window) / F.sum("hour_trips").over(
        bucket_window
    )
    return (
        hourly_shares.withColumn(
            "lift", try_divide(col("trips") / col("hour_trips"), overall_share)
        )
        .filter(col("trips") > 0)
        .drop("hour_trips")
    )


def period_rollup(trips: DataFrame) -> DataFrame:
    """Roll up daily aggregates into shares and min/max amounts by day, week, month and year."""
    return (
        SHARES_AND_EXTREMES_AGG.by(filter_valid_count_trips(trips), "date")
        .select("*", explode_periods("date", ("day", "week", "month", "year")))
        .groupBy("grain", "period_start")
        .agg(*SHARES_AND_EXTREMES_AGG.merge())
        .select("grain", "period_start", SHARES_AND_EXTREMES_AGG.long())
    )


def vendor_payment_totals(trips: DataFrame) -> DataFrame:
    """Compute shares by vendor and payment type with all subtotals.

    ``grouped_by`` distinguishes a subtotal from a group whose vendor or payment type is null.
    """
    grouping_labels = array(*map(lit, ("vendor_payment", "vendor", "payment", "all")))
    return (
        SHARES.by(filter_valid_count_trips(trips), "vendorid", "payment_type")
        .cube("vendorid", "payment_type")
        .agg(
            get(grouping_labels, grouping_id().cast("int")).alias("grouped_by"),
            *SHARES.merge(),
        )
        .select("grouped_by", "vendorid", "payment_type", "trips", *SHARES.wide())
    )


def hourly_passenger_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly passenger shares."""
    return shares_by_grain(load(spark, data_dir, "trips"), "hour")


def weekday_hour_share_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger shares and their lift by weekday and hour."""
    return weekly_profile(load(spark, data_dir, "trips"))


def share_rollup_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger shares and min/max amounts by day, week, month and year."""
    return period_rollup(load(spark, data_dir, "trips"))


def vendor_payment_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger shares by vendor and payment type, with subtotals."""
    return vendor_payment_totals(load(spark, data_dir, "trips"))

"""Daily shares after deduplicating trips or netting out refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from ridemix.functions.buckets import bucket_label
from ridemix.functions.numbers import finite_or_null
from ridemix.operators.joins import mark_possible_matches
from ridemix.operators.tally import amount_extremes
from ridemix.plans.common import filter_valid_count_trips, day_percentage, trip_count
from ridemix.sources.tables import RIDE_KEY_COLUMNS, TRIP_COLUMNS, load


def shares_without_repeats(trips: DataFrame) -> DataFrame:
    """Compute daily shares after deduplicating on all 18 trip columns."""
    return (
        filter_valid_count_trips(trips.groupBy(*TRIP_COLUMNS).agg(trip_count("copies")))
        .groupBy("date", bucket_label())
        .agg(trip_count(), F.sum(col("copies") - 1).alias("repeats_dropped"))
        .select("*", day_percentage())
    )


def net_of_refunds(trips: DataFrame) -> DataFrame:
    """Compute daily shares and min/max amounts after each refund cancels one matching trip.

    A refund has a negative amount and matches a record with the same ride key and passenger count
    and the opposite amount. Matching records are interchangeable, so they need not be paired row
    by row: the number of pairs is the smaller of the refund and charge counts. Only candidate
    matches are grouped by ride. The rest are aggregated by day and bucket before the shuffle.
    """
    amount = finite_or_null("total_amount")
    records = filter_valid_count_trips(trips).select(
        "*", bucket_label(), F.abs(amount).alias("price")
    )
    match_keys = [*RIDE_KEY_COLUMNS, "passenger_count", "price"]
    refund_keys_df = records.filter(col("total_amount") < 0).select(*match_keys)
    candidate_keys = (
        when(col("may_match"), col(name)).alias(f"_{name}") for name in match_keys
    )
    ride_stats = (
        mark_possible_matches(records, match_keys, refund_keys_df, "may_match")
        .groupBy("date", "bucket", *candidate_keys)
        .agg(
            trip_count("records"),
            count_if(amount < 0).alias("refunds"),
            *amount_extremes("price"),
        )
    )
    refunds = col("refunds")
    charges = col("records") - refunds
    matched_pairs = least(refunds, charges)
    count_columns = ("trips", "cancelled", "unmatched_refunds")
    return (
        ride_stats.groupBy("date", "bucket")
        .agg(
            F.sum(charges - matched_pairs).alias("trips"),
            F.sum(matched_pairs).alias("cancelled"),
            F.sum(refunds - matched_pairs).alias("unmatched_refunds"),
            F.max(when(charges > refunds, col("max_amount"))).alias("max_amount"),
            F.min(when(charges > refunds, col("min_amount"))).alias("min_amount"),
        )
        .select(
            "date",
            "bucket",
            *count_columns,
            day_percentage(),
            "max_amount",
            "min_amount",
        )
    )


def daily_share_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily passenger shares over all stored trips, counting duplicates once."""
    return shares_without_repeats(load(spark, data_dir, "trips"))


def daily_extremes_net_of_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily shares and min/max amounts over all stored trips, net of refunds."""
    return net_of_refunds(load(spark, data_dir, "trips"))

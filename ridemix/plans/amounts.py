"""Trip amount reports: revenue, highest- and lowest-priced trips, quantiles and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, try_divide, when

from ridemix.functions.numbers import (
    floor_to_multiple,
    is_finite,
    is_positive,
    percentage,
)
from ridemix.operators.clipping import sigma_clip
from ridemix.operators.joins import LookupTable
from ridemix.operators.ranking import top_k_distinct
from ridemix.operators.running import exact_quantiles, running_total
from ridemix.operators.tally import amount_extremes
from ridemix.plans.common import (
    get_trips_with_pickup_date,
    pickup_month,
    filter_valid_amount_trips,
    trip_count,
)
from ridemix.sources.tables import PICKUP_COLUMN, load


def revenue_shares(trips: DataFrame) -> DataFrame:
    """Compute each bucket's share of daily revenue and its amount per trip and per passenger."""
    revenue = col("revenue")
    daily_revenue = F.sum(revenue).over(Window.partitionBy("date"))
    return (
        filter_valid_amount_trips(trips)
        .filter(col("total_amount") > 0)
        .groupBy("date", "bucket")
        .agg(
            trip_count("paid_trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("passenger_count").alias("passengers"),
        )
        .select(
            "date",
            "bucket",
            "paid_trips",
            "revenue",
            (revenue / daily_revenue * 100).alias("revenue_percentage"),
            (revenue / col("paid_trips")).alias("amount_per_trip"),
            try_divide(revenue, "passengers").alias("amount_per_passenger"),
        )
    )


def extreme_trips(trips: DataFrame) -> DataFrame:
    """Return the trips with the max and min amount per day and bucket.

    Ties are broken by pickup time, pickup zone, dropoff zone and passenger count, ascending with
    nulls last. ``tied_trips`` counts the trips with that amount. The max and min are aggregated
    first and joined back to the trips, because two scans are much cheaper than one full sort.
    """
    keys = ["date", "bucket"]
    tie_breakers = (PICKUP_COLUMN, "pulocationid", "dolocationid", "passenger_count")
    sort_key = struct(
        *(part for name in tie_breakers for part in (isnull(name), col(name)))
    )
    valid_df = filter_valid_amount_trips(trips)
    extremes_lookup = LookupTable(valid_df.groupBy(*keys).agg(*amount_extremes()), keys)
    unpivot_expr = expr(
        "stack(2, 'dearest', max_amount, 'cheapest', min_amount) AS (kind, extreme)"
    )
    return (
        extremes_lookup.join(valid_df)
        .filter("total_amount IN (max_amount, min_amount)")
        .select("*", unpivot_expr)
        .filter("total_amount = extreme")
        .groupBy(*keys, "kind", "total_amount")
        .agg(F.min(sort_key).alias("trip"), trip_count("tied_trips"))
        .select(
            *keys,
            "kind",
            "total_amount",
            *(f"trip.{name}" for name in tie_breakers),
            "tied_trips",
        )
    )


def top_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` trips by amount per pickup zone and month, after deduplication."""
    candidates_df = (
        get_trips_with_pickup_date(trips)
        .filter(isnotnull("pulocationid") & is_finite("total_amount"))
        .withColumn("pickup_month", pickup_month())
    )
    keys = ["pulocationid", "pickup_month"]
    tie_breakers = [PICKUP_COLUMN, "dolocationid", "passenger_count"]
    return top_k_distinct(candidates_df, keys, "total_amount", tie_breakers, k)


def amount_quantiles(trips: DataFrame) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of the amount per day and bucket."""
    percents = {"p05": 5, "p50": 50, "p95": 95}
    quantiles_df = exact_quantiles(
        filter_valid_amount_trips(trips), ["date", "bucket"], "total_amount", percents
    )
    return quantiles_df.withColumnRenamed("size", "trips")


def histogram(trips: DataFrame, bin_width: float = 5.0) -> DataFrame:
    """Compute a histogram of amounts per month and bucket, with a cumulative percentage."""
    keys = ["pickup_month", "bucket"]
    bin_start = floor_to_multiple("total_amount", bin_width).alias("bin_start")
    bins_df = (
        filter_valid_amount_trips(trips).groupBy(*keys, bin_start).agg(trip_count())
    )
    return running_total(bins_df, keys, "bin_start", ["trips"]).select(
        *bins_df.columns,
        percentage("running_trips", "total_trips").alias("cumulative_percentage"),
    )


def outlier_trips(trips: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return trips whose amount is over ``factor`` times above or below their peer group's median.

    A peer group consists of trips with the same pickup month and distance in whole miles.
    """
    if not factor >= 1:
        raise ValueError(f"factor must be at least 1, got {factor}")
    amount = col("total_amount")
    median = col("median_amount")
    trip_cols = (PICKUP_COLUMN, "passenger_count", "trip_distance", "total_amount")
    peer_keys = ["pickup_month", "miles"]
    valid_df = (
        get_trips_with_pickup_date(trips)
        .filter(is_positive(amount) & is_positive("trip_distance"))
        .select(
            *trip_cols,
            pickup_month(),
            floor_to_multiple("trip_distance", 1).alias("miles"),
        )
    )
    medians_df = exact_quantiles(
        valid_df, peer_keys, "total_amount", {"median_amount": 50}
    )
    direction = when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    return (
        LookupTable(medians_df, peer_keys)
        .join(valid_df)
        .select(
            *trip_cols, median, col("size").alias("peers"), direction.alias("direction")
        )
        .filter(isnotnull("direction"))
    )


def trimmed_extremes(trips: DataFrame, sigmas: float = 5.0) -> DataFrame:
    """Compute the max, min and mean amount per month and bucket after iterative sigma clipping."""
    clipped_df = sigma_clip(
        filter_valid_amount_trips(trips),
        ["pickup_month", "bucket"],
        "total_amount",
        sigmas,
    )
    return clipped_df.withColumnsRenamed(
        {
            "kept": "kept_trips",
            "dropped": "dropped_trips",
            "max": "max_amount",
            "min": "min_amount",
            "mean": "mean_amount",
        }
    )


def daily_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's share of daily revenue."""
    return revenue_shares(load(spark, data_dir, "trips"))


def daily_extreme_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-priced trip per day and bucket."""
    return extreme_trips(load(spark, data_dir, "trips"))


def zone_top_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trips by amount per pickup zone and month."""
    return top_trips(load(spark, data_dir, "trips"))


def daily_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 5th, 50th and 95th percentile amounts per day and bucket."""
    return amount_quantiles(load(spark, data_dir, "trips"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly histogram of amounts per bucket, with a bin width of 5."""
    return histogram(load(spark, data_dir, "trips"))


def amount_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips priced over four times above or below the monthly median for their distance."""
    return outlier_trips(load(spark, data_dir, "trips"))


def trimmed_amount_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly max and min amounts after clipping at five standard deviations."""
    return trimmed_extremes(load(spark, data_dir, "trips"))

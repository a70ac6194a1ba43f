"""Approximate aggregations with stated error bounds, for when exact results are not required."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from ridemix.functions.buckets import bucket_label
from ridemix.functions.numbers import fingerprint
from ridemix.functions.periods import explode_periods
from ridemix.operators.sampling import sampled_counts
from ridemix.plans.common import (
    SHARES,
    filter_valid_count_trips,
    get_trips_with_pickup_date,
    pickup_month,
    filter_valid_amount_trips,
    trip_count,
)
from ridemix.sources.sinks import output_folder, write_table
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import RIDE_KEY_COLUMNS, load

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 registers: at most 16 kB per day, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def estimated_quantiles(trips: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate amount quantiles per month and bucket, with relative rank error <= ``rank_error``."""
    approx_quantiles = percentile_approx(
        "total_amount", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_valid_amount_trips(trips)
        .groupBy("pickup_month", "bucket")
        .agg(trip_count(), approx_quantiles.alias("amounts"))
        .withColumns(
            {name: get("amounts", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("amounts")
    )


def write_day_sketches(
    trips: DataFrame, output_path: str, replace: bool = False
) -> None:
    """Write each day's record count and a HyperLogLog sketch of its distinct rides."""
    sketch = hll_sketch_agg(fingerprint(*RIDE_KEY_COLUMNS), SKETCH_PRECISION).alias(
        "sketch"
    )
    with output_folder(trips.sparkSession, output_path, replace) as output_dir:
        write_table(
            get_trips_with_pickup_date(trips)
            .groupBy("date")
            .agg(trip_count("records"), sketch),
            output_dir,
        )


def distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct rides per day, month and year by merging the daily sketches."""
    return (
        sketches.select(
            explode_periods("date", ("day", "month", "year")), "records", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trips"),
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return routes that account for at least ``min_share`` of their passenger bucket's trips.

    The counts are exact. There are far fewer routes than trips, so partial aggregation before the
    shuffle is cheaper than a heavy-hitter sketch.
    """
    route_counts = (
        filter_valid_count_trips(trips)
        .dropna(subset=["pulocationid", "dolocationid"])
        .groupBy(bucket_label(), "pulocationid", "dolocationid")
        .agg(trip_count("estimated_trips"))
    )
    bucket_totals = route_counts.groupBy("bucket").agg(
        F.sum("estimated_trips").alias("bucket_trips")
    )
    return route_counts.join(broadcast(bucket_totals), "bucket").filter(
        col("estimated_trips") >= col("bucket_trips") * min_share
    )


def sampled_shares(trips: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Estimate monthly passenger shares from a reproducible random sample, with exact trip totals."""
    bucketed_trips = filter_valid_count_trips(trips).select(
        pickup_month(), bucket_label()
    )
    sample_count_aggs = (
        expr(f"sum(if(bucket = '{bucket.label}', drawn, 0)) AS {bucket.count_column}")
        for bucket in SHARES.buckets
    )
    monthly_counts = (
        sampled_counts(bucketed_trips, bucketed_trips.columns, fraction, seed)
        .groupBy("pickup_month")
        .agg(
            F.sum("size").alias("all_trips"),
            F.sum("drawn").alias("trips"),
            *sample_count_aggs,
        )
    )
    return monthly_counts.select(
        "pickup_month",
        col("all_trips").alias("trips"),
        col("trips").alias("sampled_trips"),
        *SHARES.wide(),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per month and bucket over all stored trips."""
    return estimated_quantiles(load(spark, data_dir, "trips"))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sketches and use them to estimate distinct rides per day, month and year."""
    path = scratch_path(spark, "day-sketches")
    write_day_sketches(load(spark, data_dir, "trips"), path)
    return distinct_trips(spark.read.parquet(path))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.5% of their bucket's trips."""
    return frequent_routes(load(spark, data_dir, "trips"))


def sampled_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly passenger shares from a reproducible 10% sample of trips."""
    return sampled_shares(load(spark, data_dir, "trips"))

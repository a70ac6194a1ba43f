"""Daily wide tables with columns for every passenger count from 0 to the observed maximum.

The schema depends on the data, so the maximum count must be known before the query is planned.
To scan the trips only once, they are aggregated by day and passenger count and checkpointed. The
checkpointed totals provide both the maximum count and the input to the pivot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from ridemix.functions.numbers import percentage
from ridemix.operators.tally import amount_extremes
from ridemix.operators.wide import build_count_layout, pivot_wide
from ridemix.plans.common import (
    filter_valid_count_trips,
    get_trips_with_pickup_date,
    day_percentage,
    pickup_month,
    trip_count,
)
from ridemix.plans.daily import count_stats
from ridemix.sources.storage import materialize_with_metrics
from ridemix.sources.tables import load

TOTALS_VIEW = "daily_count_totals"
RESULT_VIEW = "daily_share_every_count"
PER_100_PASSENGERS = "trips_per_100_passengers"

_RESULT_VIEW_QUERY = """
    WITH shares AS (
        SELECT date, coalesce(passenger_count, -1) AS slot, max_amount, min_amount,
               (20000 * trips + sum(trips) OVER day) DIV (2 * sum(trips) OVER day) AS hundredths
        FROM {totals}
        WINDOW day AS (PARTITION BY date)
    )
    SELECT date, {columns}
    FROM shares
    PIVOT (
        max(hundredths) AS hundredths, max(max_amount) AS max_amount, min(min_amount) AS min_amount
        FOR slot IN ({slots})
    )
"""


def checkpoint_with_max_count(totals: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the checkpointed totals and their maximum passenger count (``None`` if unknown)."""
    totals, metrics = materialize_with_metrics(
        totals, greatest=F.max("passenger_count")
    )
    return totals, metrics["greatest"]


def pivot_shares(
    totals: DataFrame, max_count: int | None, *extra_keys: str
) -> DataFrame:
    """Pivot totals by day and passenger count to wide format, filling missing values with 0."""
    long_df = totals.select("*", day_percentage())
    layout = build_count_layout(max_count)
    return pivot_wide(
        long_df, ["date", *extra_keys], "passenger_count", layout, ("0D", "0D", "0D")
    )


def every_count_shares(trips: DataFrame) -> DataFrame:
    """Compute the daily percentage and min/max amounts for every passenger count."""
    return pivot_shares(
        *checkpoint_with_max_count(count_stats(filter_valid_count_trips(trips)))
    )


def register_views(trips: DataFrame) -> DataFrame:
    """Register the totals and the wide table as temporary views, and return the wide table.

    ``daily_count_totals`` has one row per day and passenger count. ``daily_share_every_count`` is
    the wide table built from it, with ``decimal(6,2)`` percentages.
    """
    spark = trips.sparkSession
    totals, max_count = checkpoint_with_max_count(
        count_stats(filter_valid_count_trips(trips))
    )
    pivot_values, columns = [], []
    for passenger_count, (share_column, max_column, min_column) in build_count_layout(
        max_count
    ).items():
        pivot_value = "-1" if passenger_count is None else str(passenger_count)
        pivot_values.append(pivot_value)
        columns += [
            f"CAST(coalesce(`{pivot_value}_hundredths`, 0) * 0.01 AS DECIMAL(6, 2)) AS {share_column}",
            f"coalesce(`{pivot_value}_max_amount`, 0D) AS {max_column}",
            f"coalesce(`{pivot_value}_min_amount`, 0D) AS {min_column}",
        ]
    totals.createOrReplaceTempView(TOTALS_VIEW)
    query = _RESULT_VIEW_QUERY.format(
        totals=TOTALS_VIEW, columns=", ".join(columns), slots=", ".join(pivot_values)
    )
    spark.sql(query).createOrReplaceTempView(RESULT_VIEW)
    return spark.table(RESULT_VIEW)


def trips_per_100_passengers(trips: DataFrame) -> DataFrame:
    """Compute trips per 100 daily passengers for each day and passenger count, sorted by date.

    These are rates, not shares, and do not add up to 100. Negative counts reduce the daily
    passenger total but get no columns. Rates are null when the daily total is 0 or null, and
    min/max amounts are null for a passenger count with no amounts.
    """
    passenger_count = col("passenger_count")
    clamped_count = (
        when(passenger_count < 0, -1)
        .otherwise(passenger_count)
        .alias("passenger_count")
    )
    totals, max_count = checkpoint_with_max_count(
        get_trips_with_pickup_date(trips)
        .groupBy("date", clamped_count)
        .agg(
            trip_count(), F.sum(passenger_count).alias("passengers"), *amount_extremes()
        )
    )
    layout = build_count_layout(max_count, PER_100_PASSENGERS)
    long_df = totals.withColumn(
        "passengers", F.sum("passengers").over(Window.partitionBy("date"))
    ).withColumn("percentage", percentage("trips", "passengers"))
    defaults = ("if(passengers != 0, 0D, NULL)", "NULL", "NULL")
    wide_df = pivot_wide(
        long_df, ["date", "passengers"], "passenger_count", layout, defaults
    )
    return wide_df.drop("passengers").orderBy("date")


def count_range(trips: DataFrame) -> DataFrame:
    """Compute each month's maximum passenger count and the width and sparsity of its wide table."""
    counts = (
        filter_valid_count_trips(trips)
        .groupBy(pickup_month(), "passenger_count")
        .agg(trip_count())
    )
    possible_counts = coalesce(F.max("passenger_count").cast("long") + 1, lit(0))
    return counts.groupBy("pickup_month").agg(
        F.max("passenger_count").alias("max_count"),
        coalesce(max_by("trips", "passenger_count"), lit(0)).alias("trips_at_max"),
        (possible_counts - count("passenger_count")).alias("unseen_counts"),
        (1 + 3 * (possible_counts + 1)).alias("wide_columns"),
    )


def monthly_passenger_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's maximum passenger count and table width over all stored trips."""
    return count_range(load(spark, data_dir, "trips"))

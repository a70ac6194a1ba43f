"""Daily share reports for arbitrary columns and tables, by numeric band or category value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, to_date

from ridemix.functions.buckets import bands
from ridemix.functions.numbers import percentage
from ridemix.operators.joins import LookupTable
from ridemix.operators.tally import BucketAggregator, amount_extremes
from ridemix.plans.common import get_trips_with_pickup_date
from ridemix.sources.storage import materialize
from ridemix.sources.tables import load

DISTANCE_EDGES = (0.0, 1.0, 3.0, 10.0)


def band_shares(
    trips: DataFrame,
    column: str = "trip_distance",
    edges: Sequence[float] = DISTANCE_EDGES,
) -> DataFrame:
    """Compute the daily share and max/min amount per band of ``column``, including empty bands."""
    aggregator = BucketAggregator(bands(column, edges), amount="total_amount")
    daily_df = aggregator.by(get_trips_with_pickup_date(trips), "date")
    return daily_df.select("date", aggregator.long(keep_empty=True)).withColumnRenamed(
        "bucket", "band"
    )


def category_shares(
    records: DataFrame, time: str, category: str, amount: str
) -> DataFrame:
    """Compute the daily share and max/min amount per category value for any timestamped records.

    The category may have high cardinality, so daily totals are joined back rather than computed
    over a window, which would put all of a day's values in a single task.
    """
    category_totals_df = materialize(
        records.filter(isnotnull(time))
        .groupBy(to_date(time).alias("date"), category)
        .agg(count("*").alias("records"), *amount_extremes(amount))
    )
    daily_totals_df = category_totals_df.groupBy("date").agg(
        F.sum("records").alias("day_records")
    )
    share = percentage("records", "day_records").alias("percentage")
    return (
        LookupTable(daily_totals_df, ["date"])
        .join(category_totals_df)
        .select("date", category, "records", share, "max_amount", "min_amount")
    )


def daily_distance_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share and max/min amount per trip distance band."""
    return band_shares(load(spark, data_dir, "trips"))


def event_type_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share and max/min value per event type."""
    return category_shares(load(spark, data_dir, "events"), "ts", "event_type", "value")

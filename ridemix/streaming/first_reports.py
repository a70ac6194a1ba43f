"""Streaming metrics from each trip's first meter report. See ``corrections`` for later revisions.

Each job takes the feed as a streaming DataFrame; see :mod:`ridemix.streaming.runner` for the output
directory and ``every``. New messages in each micro-batch are aggregated separately and merged into
the output table's totals. No watermark is used, because messages count however late they arrive.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, window
from pyspark.sql.streaming import StreamingQuery

from ridemix.functions.buckets import bucket_label
from ridemix.functions.numbers import is_finite
from ridemix.functions.periods import start_of_day, period_start, seconds
from ridemix.operators.joins import LookupTable
from ridemix.operators.ranking import find_new_maxima
from ridemix.operators.tally import amount_extremes, merged_extremes, sum_columns
from ridemix.plans.common import (
    SHARES,
    filter_valid_count_trips,
    day_percentage,
    pickup_month,
    trip_count,
)
from ridemix.plans.zones import UNKNOWN_BOROUGH
from ridemix.sources.storage import scratch_path
from ridemix.sources.streams import stream_feed
from ridemix.sources.tables import PICKUP_COLUMN, load, table_path
from ridemix.sources.versioned import VersionedTable
from ridemix.streaming.runner import (
    start_table_updates,
    start_deduplicated_table_updates,
    open_output_table,
)

CUTOFF_TIME = time(6)

_DAY_AND_BUCKET = ("date", "bucket")


def filter_first_reports(feed: DataFrame) -> DataFrame:
    """Return the non-voided first reports (revision 0) of valid trips, including redeliveries."""
    return filter_valid_count_trips(feed.filter("revision = 0 AND NOT voided"))


def start_daily_shares(
    feed: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``shares`` table: trips, percentage and min/max amounts per day and bucket."""

    def merge_batch(table: VersionedTable, batch_df: DataFrame) -> None:
        agg_df = batch_df.groupBy("date", bucket_label()).agg(
            trip_count(), *amount_extremes()
        )
        merge_exprs = [*sum_columns("trips"), *merged_extremes()]
        totals_df = table.merged_with(
            agg_df.select("*", pickup_month()), _DAY_AND_BUCKET, merge_exprs
        )
        metrics = ("trips", day_percentage(), "max_amount", "min_amount")
        table.overwrite_partitions(
            totals_df.select(*_DAY_AND_BUCKET, *metrics, "pickup_month")
        )

    reports_df = filter_first_reports(feed).select(
        "message_id", "date", "passenger_count", "total_amount"
    )
    shares_table = open_output_table(
        feed.sparkSession, output_path, "shares", "pickup_month"
    )
    return start_deduplicated_table_updates(
        reports_df, output_path, {shares_table: merge_batch}, every
    )


def start_borough_windows(
    feed: DataFrame,
    zones: DataFrame,
    output_path: str,
    length_minutes: int = 60,
    step_minutes: int = 15,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``windows`` table: shares per borough over sliding pickup-time windows.

    Trips are pre-aggregated per slide interval, so only aggregates fan out to overlapping windows.
    """
    if not 0 < step_minutes <= length_minutes or length_minutes % step_minutes:
        raise ValueError("a window must last a whole number of steps")
    window_duration = f"{length_minutes} minutes"
    slide_duration = f"{step_minutes} minutes"
    borough_lookup = LookupTable(
        zones.selectExpr("locationid AS pulocationid", "borough"), ["pulocationid"]
    )
    keys = ("window_start", "borough")

    def merge_batch(table: VersionedTable, batch_df: DataFrame) -> None:
        enriched_df = borough_lookup.join(batch_df, "left").fillna(
            UNKNOWN_BOROUGH, ["borough"]
        )
        agg_df = (
            SHARES.by(
                enriched_df,
                window(PICKUP_COLUMN, slide_duration).alias("step"),
                "borough",
            )
            .groupBy(window("step.start", window_duration, slide_duration), "borough")
            .agg(*SHARES.merge())
            .withColumn("window_start", col("window.start"))
            .withColumn("month", period_start("window_start", "month"))
            .drop("window")
        )
        totals_df = table.merged_with(agg_df, keys, SHARES.merge())
        table.overwrite_partitions(
            totals_df.select(
                *keys, "trips", *SHARES.wide(), *SHARES.count_columns, "month"
            )
        )

    required_columns = (
        "message_id",
        "date",
        PICKUP_COLUMN,
        "passenger_count",
        "pulocationid",
    )
    reports_df = filter_first_reports(feed).select(*required_columns)
    windows_table = open_output_table(
        feed.sparkSession, output_path, "windows", "month"
    )
    return start_deduplicated_table_updates(
        reports_df, output_path, {windows_table: merge_batch}, every
    )


def start_closed_days(
    feed: DataFrame,
    output_path: str,
    cut_off: time = CUTOFF_TIME,
    every: str | None = None,
) -> StreamingQuery:
    """Close each day at ``cut_off`` the next morning, treating reports sent from then on as late.

    The ``shares`` table holds on-time trip counts, their percentage and late trip counts per day
    and bucket. Late messages are routed to the ``late`` table. Lateness depends only on
    ``sent_at``, so a replay produces the same tables as the live run.
    """
    cutoff_offset = seconds(
        ((24 + cut_off.hour) * 60 + cut_off.minute) * 60 + cut_off.second
    )
    is_late = col("sent_at") >= start_of_day("date") + cutoff_offset

    def merge_batch(table: VersionedTable, batch_df: DataFrame) -> None:
        agg_df = (
            batch_df.groupBy("date", bucket_label())
            .agg(
                count_if(~is_late).alias("trips"), count_if(is_late).alias("late_trips")
            )
            .select("*", pickup_month())
        )
        totals_df = table.merged_with(
            agg_df, _DAY_AND_BUCKET, sum_columns("trips", "late_trips")
        )
        table.overwrite_partitions(totals_df.select(*agg_df.columns, day_percentage()))

    def append_late_messages(table: VersionedTable, batch_df: DataFrame) -> None:
        table.append(batch_df.filter(is_late).select(*feed.columns, pickup_month()))

    updates = {
        open_output_table(
            feed.sparkSession, output_path, "shares", "pickup_month"
        ): merge_batch,
        open_output_table(
            feed.sparkSession, output_path, "late", "pickup_month"
        ): append_late_messages,
    }
    return start_deduplicated_table_updates(
        filter_first_reports(feed), output_path, updates, every
    )


def start_record_alerts(
    feed: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Append each trip that sets a new maximum amount for its day and bucket to ``alerts``.

    The feed must arrive ordered by ``sent_at`` and ``message_id``. Existing alerts are the only
    state: the latest per day and bucket holds the running maximum, which no redelivery can exceed.
    """

    def append_alerts(table: VersionedTable, batch_df: DataFrame) -> None:
        alerts_df = find_new_maxima(
            batch_df, _DAY_AND_BUCKET, ["sent_at", "message_id"], "total_amount"
        )
        if table.exists:
            grouped_history = table.read(table.partitions_of(batch_df)).groupBy(
                *_DAY_AND_BUCKET
            )
            current_max_df = grouped_history.agg(
                F.max("total_amount").alias("standing")
            )
            alerts_df = (
                alerts_df.join(current_max_df, list(_DAY_AND_BUCKET), "left")
                .filter("standing IS NULL OR total_amount > standing")
                .withColumn("previous_max", greatest("previous_max", "standing"))
            )
        table.append(
            alerts_df.select("*", pickup_month()).select(
                *batch_df.columns, "previous_max"
            )
        )

    candidates_df = (
        filter_first_reports(feed)
        .filter(is_finite("total_amount"))
        .select(
            "message_id",
            "sent_at",
            "date",
            bucket_label(),
            "total_amount",
            pickup_month(),
        )
    )
    alerts_table = open_output_table(
        feed.sparkSession, output_path, "alerts", "pickup_month"
    )
    return start_table_updates(
        candidates_df, output_path, {alerts_table: append_alerts}, every
    )


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, table_path(data_dir, "trip_feed"))


def stream_daily_share_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into daily shares and min/max amounts, and return the final table."""
    output_path = scratch_path(spark, "live-shares")
    start_daily_shares(
        _read_feed_stream(spark, data_dir), output_path
    ).awaitTermination()
    return open_output_table(spark, output_path, "shares").read().drop("pickup_month")


def stream_sliding_borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into borough shares over one-hour sliding windows, and return all windows."""
    zones = load(spark, data_dir, "zones")
    output_path = scratch_path(spark, "borough-windows")
    start_borough_windows(
        _read_feed_stream(spark, data_dir), zones, output_path
    ).awaitTermination()
    return (
        open_output_table(spark, output_path, "windows")
        .read()
        .drop(*SHARES.count_columns, "month")
    )


def stream_closed_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with a 06:00 next-day cutoff and return the daily shares."""
    output_path = scratch_path(spark, "closed-days")
    start_closed_days(
        _read_feed_stream(spark, data_dir), output_path
    ).awaitTermination()
    return open_output_table(spark, output_path, "shares").read().drop("pickup_month")


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with a 06:00 next-day cutoff and return the late messages."""
    output_path = scratch_path(spark, "closed-days")
    start_closed_days(
        _read_feed_stream(spark, data_dir), output_path
    ).awaitTermination()
    return open_output_table(spark, output_path, "late").read().drop("pickup_month")


def stream_record_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return all alerts for new maximum amounts."""
    output_path = scratch_path(spark, "record-alerts")
    start_record_alerts(
        _read_feed_stream(spark, data_dir), output_path
    ).awaitTermination()
    return open_output_table(spark, output_path, "alerts").read().drop("pickup_month")

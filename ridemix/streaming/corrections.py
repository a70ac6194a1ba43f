"""Apply corrections and cancellations to maintain current trip state and daily shares.

The ``trips`` table is a changelog. Each micro-batch appends only messages that supersede a trip's
current state. Cancellations are kept as tombstones so that a late-arriving older message cannot
restore a trip. Both reads and periodic compaction select the latest message per trip. The changelog
is partitioned by ranges of ``trip_id``, the only field a correction never changes, so a batch only
needs to scan the partitions that contain its trip IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ridemix.functions.buckets import bucket_label
from ridemix.functions.numbers import finite_or_null
from ridemix.operators.joins import LookupTable
from ridemix.operators.tally import amount_extremes, sum_columns
from ridemix.plans.common import filter_valid_count_trips, day_percentage
from ridemix.sources.storage import scratch_path
from ridemix.sources.streams import stream_feed
from ridemix.sources.tables import SHARE_COLUMNS, table_path
from ridemix.sources.versioned import VersionedTable
from ridemix.streaming.runner import start_table_updates, open_output_table

# Blocks of 2^22 IDs map round-robin to 1,024 partitions. Existing tables depend on both values.
_ID_BLOCK_BITS = 22
_NUM_ID_PARTITIONS = 1024

_STATE_COLUMNS = ("message_id", "revision", *SHARE_COLUMNS, "pulocationid")
_MESSAGE_COLUMNS = (*_STATE_COLUMNS, "voided")


def start_trip_table(
    feed: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``trips`` changelog, from which :func:`current_trips` reads each trip's state.

    The latest message is determined by revision, then message ID, regardless of arrival order.
    """
    trips_table = open_output_table(feed.sparkSession, output_path, "trips", "id_range")
    return start_table_updates(
        feed.select("trip_id", *_MESSAGE_COLUMNS),
        output_path,
        {trips_table: _append_to_changelog},
        every,
    )


def current_trips(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the latest state of each trip in the changelog, excluding cancelled trips."""
    changelog_df = open_output_table(spark, output_path, "trips").read()
    return (
        _get_latest_messages(changelog_df.select("trip_id", *_MESSAGE_COLUMNS))
        .filter("NOT voided")
        .drop("voided")
    )


def start_corrected_shares(
    feed: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``trips`` changelog and the ``shares`` table of metrics per day and bucket.

    Min/max aggregates do not support retractions, so the ``amounts`` table tracks trip counts per
    day, bucket and amount. A batch updates ``amounts`` and ``shares`` only for the dates that its
    trips are added to or removed from.
    """
    spark = feed.sparkSession
    trips_table = open_output_table(spark, output_path, "trips", "id_range")
    amounts_table = open_output_table(spark, output_path, "amounts", "date")
    shares_table = open_output_table(spark, output_path, "shares", "date")

    def update_amount_counts(table: VersionedTable, _messages: DataFrame) -> None:
        deltas_df = _compute_count_deltas(trips_table.last_written())
        counts_df = table.merged_with(
            deltas_df, ["bucket", "total_amount"], sum_columns("trips")
        )
        table.overwrite_partitions(
            counts_df.filter("trips > 0"), table.partitions_of(deltas_df)
        )

    def recompute_shares(table: VersionedTable, _messages: DataFrame) -> None:
        affected_dates = table.partitions_of(
            _compute_count_deltas(trips_table.last_written())
        )
        shares_df = (
            amounts_table.read(affected_dates)
            .groupBy("date", "bucket")
            .agg(*sum_columns("trips"), *amount_extremes())
            .select(
                "date", "bucket", "trips", day_percentage(), "max_amount", "min_amount"
            )
        )
        table.overwrite_partitions(shares_df, also_clear=affected_dates)

    updates = {
        trips_table: _append_to_changelog,
        amounts_table: update_amount_counts,
        shares_table: recompute_shares,
    }
    return start_table_updates(
        feed.select("trip_id", *_MESSAGE_COLUMNS), output_path, updates, every
    )


def _append_to_changelog(table: VersionedTable, messages: DataFrame) -> None:
    """Append messages that supersede all prior ones, storing the previous state in ``replaced``."""
    latest_df = _get_latest_messages(messages).withColumn(
        "id_range", _trip_id_partition()
    )
    message = struct(*_MESSAGE_COLUMNS)
    changes_df = latest_df.withColumn("replaced", when(lit(False), message))
    if table.exists:
        key = col("trip_id")
        batch_lookup = LookupTable(
            latest_df,
            ["trip_id"],
            low=F.min(key),
            high=F.max(key),
            ranges=collect_set("id_range"),
        )
        min_id, max_id, id_ranges = (
            batch_lookup.figures[name] for name in ("low", "high", "ranges")
        )
        candidates_df = (
            table.read(id_ranges)
            .filter(key.between(min_id, max_id))
            .select(key, *_MESSAGE_COLUMNS)
        )
        existing_df = _get_latest_messages(
            batch_lookup.join(candidates_df, "left_semi")
        ).select(key, message.alias("replaced"))
        is_newer = "(revision, message_id) > (replaced.revision, replaced.message_id)"
        joined_df = batch_lookup.rows.join(existing_df, "trip_id", "left")
        changes_df = joined_df.filter(f"replaced IS NULL OR {is_newer}")
    table.append(changes_df, resolve=_get_latest_messages)


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each trip, by revision and then message ID."""
    message = struct(*messages.drop("trip_id").columns)
    latest_message = max_by(message, struct("revision", "message_id")).alias("message")
    return (
        messages.groupBy("trip_id").agg(latest_message).select("trip_id", "message.*")
    )


def _compute_count_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute the net change in ``trips`` per day, bucket and amount from changelog rows."""
    states_df = changes_df.withColumn("stated", struct(*_MESSAGE_COLUMNS)).selectExpr(
        "stack(2, 1, stated, -1, replaced) AS (trips, state)"
    )
    return (
        filter_valid_count_trips(
            states_df.select("trips", "state.*").filter("NOT voided")
        )
        .groupBy(
            "date", bucket_label(), finite_or_null("total_amount").alias("total_amount")
        )
        .agg(*sum_columns("trips"))
    )


def _trip_id_partition() -> Column:
    return pmod(shiftright("trip_id", _ID_BLOCK_BITS), lit(_NUM_ID_PARTITIONS)).cast(
        "string"
    )


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trips from the streaming feed and return the final state of each trip."""
    feed = stream_feed(spark, table_path(data_dir, "trip_feed"))
    output_path = scratch_path(spark, "current-trips")
    start_trip_table(feed, output_path).awaitTermination()
    return current_trips(spark, output_path)


def stream_corrected_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into corrected daily shares and min/max amounts, and return the result."""
    feed = stream_feed(spark, table_path(data_dir, "trip_feed"))
    output_path = scratch_path(spark, "corrected-shares")
    start_corrected_shares(feed, output_path).awaitTermination()
    return open_output_table(spark, output_path, "shares").read()

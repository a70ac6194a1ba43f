"""Trip version history (SCD Type 2) for reproducing past reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from ridemix.functions.periods import period_start, timestamp_ntz_literal
from ridemix.operators.joins import LookupTable
from ridemix.sources.sinks import output_folder
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import SHARE_COLUMNS, load

_STATE_COLUMNS = ("voided", *SHARE_COLUMNS, "pulocationid")
_SLICE_KEYS = ["trip_id", "minute"]

# Trips with more messages than this are treated as skewed: split by minute and sorted in parallel.
_BUSY_TRIP_MESSAGES = 100_000


def write_version_history(
    trip_feed: DataFrame, output_path: str, replace: bool = False
) -> None:
    """Write one row per message that was ever a trip's current version, with its validity interval.

    The current version is the message with the highest revision sent so far, with ties broken by
    the highest message id. ``valid_from`` is inclusive, and ``valid_to`` is exclusive or null.
    Messages, including redeliveries, are deduplicated by trip and timestamp before sorting.
    """
    with output_folder(trip_feed.sparkSession, output_path, replace) as output_dir:
        _versions(trip_feed).write.parquet(output_dir)


def _versions(feed: DataFrame) -> DataFrame:
    """Build the version history, splitting skewed trips into one slice per minute.

    Other trips form a single slice. Per-slice aggregates carry state across slice boundaries.
    """
    message_counts = feed.groupBy("trip_id").count()
    skewed_trips = LookupTable(
        message_counts.filter(col("count") > _BUSY_TRIP_MESSAGES), ["trip_id"]
    )
    skewed_messages, all_messages = (
        _deduplicate_by_trip_and_time(skewed_trips.join(feed, how))
        for how in ("inner", "left")
    )

    trip_window = Window.partitionBy("trip_id").orderBy("minute")
    preceding_window = trip_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_max_message = F.max(F.max("message")).over(preceding_window).alias("to_beat")
    prior_max_lookup = LookupTable(
        skewed_messages.groupBy(*_SLICE_KEYS).agg(prior_max_message), _SLICE_KEYS
    )
    slice_boundaries = (
        _filter_superseding_messages(prior_max_lookup.join(skewed_messages))
        .groupBy(*_SLICE_KEYS)
        .agg(
            F.sum(count("*"))
            .over(preceding_window)
            .cast("int")
            .alias("versions_before"),
            lead(F.min("valid_from")).over(trip_window).alias("next_from"),
        )
    )
    effective_messages = _filter_superseding_messages(
        prior_max_lookup.join(all_messages, "left")
    )
    versions = (
        LookupTable(slice_boundaries, _SLICE_KEYS)
        .join(effective_messages, "left")
        .fillna({"versions_before": 0})
    )
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy("valid_from")
    return versions.select(
        "trip_id",
        (col("versions_before") + row_number().over(slice_window)).alias("version"),
        "valid_from",
        coalesce(lead("valid_from").over(slice_window), "next_from").alias("valid_to"),
        *(f"message.{name}" for name in ("message_id", "revision", *_STATE_COLUMNS)),
    )


def _deduplicate_by_trip_and_time(feed: DataFrame) -> DataFrame:
    """Return the highest-ranking ``message`` per trip and timestamp, with its slice keys."""
    minute = when(isnotnull("count"), period_start("sent_at", "minute")).alias("minute")
    max_message = F.max(struct("revision", "message_id", *_STATE_COLUMNS)).alias(
        "message"
    )
    return feed.groupBy("trip_id", minute, col("sent_at").alias("valid_from")).agg(
        max_message
    )


def _filter_superseding_messages(messages: DataFrame) -> DataFrame:
    running_max = F.max("message").over(
        Window.partitionBy(*_SLICE_KEYS).orderBy("valid_from")
    )
    return messages.withColumn("highest", greatest("to_beat", running_max)).filter(
        "message = highest"
    )


def trips_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Return the non-voided trips in a :func:`write_version_history` table as of ``instant``."""
    as_of = timestamp_ntz_literal(instant)
    is_effective = (col("valid_from") <= as_of) & coalesce(
        as_of < col("valid_to"), lit(True)
    )
    return history.filter(is_effective & ~col("voided")).drop("voided")


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of all trips in the feed."""
    output_path = scratch_path(spark, "trip-versions")
    write_version_history(load(spark, data_dir, "trip_feed"), output_path)
    return spark.read.parquet(output_path)

"""Incrementally update daily shares and min/max amounts as CSV files land in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from ridemix.plans.common import (
    SHARES_AND_EXTREMES_AGG,
    filter_valid_count_trips,
    pickup_month,
)
from ridemix.sources.deliveries import parse_trips
from ridemix.sources.storage import materialize, scratch_path
from ridemix.sources.streams import stream_deliveries
from ridemix.sources.tables import table_path
from ridemix.sources.versioned import VersionedTable
from ridemix.streaming.runner import start_table_updates, open_output_table


def start_delivered_shares(
    arrivals: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``shares`` table: wide-format daily shares and min/max amounts over all files.

    Each row also stores its aggregation state in ``tally``. Every micro-batch is aggregated
    separately and merged into that state, so no file is read in more than one batch.
    """
    shares_table = open_output_table(
        arrivals.sparkSession, output_path, "shares", "pickup_month"
    )
    return start_table_updates(
        arrivals, output_path, {shares_table: _merge_file_batch}, every
    )


def _merge_file_batch(table: VersionedTable, lines: DataFrame) -> None:
    daily_df = SHARES_AND_EXTREMES_AGG.by(
        filter_valid_count_trips(parse_trips(lines)), "date"
    )
    if table.exists:
        daily_df = materialize(daily_df)
        existing_df = table.read(table.partitions_of(daily_df.select(pickup_month())))
        combined_df = daily_df.unionByName(existing_df.select("date", "tally.*"))
        daily_df = combined_df.groupBy("date").agg(*SHARES_AND_EXTREMES_AGG.merge())
    agg_state = struct(*daily_df.drop("date").columns).alias("tally")
    table.overwrite_partitions(
        daily_df.select(
            "date",
            *SHARES_AND_EXTREMES_AGG.wide(fill_empty=0.0),
            agg_state,
            pickup_month(),
        )
    )


def stream_csv_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered files into daily shares and min/max amounts, and return the final table."""
    lines_df = stream_deliveries(spark, table_path(data_dir, "trip_lines"))
    output_path = scratch_path(spark, "delivered-shares")
    start_delivered_shares(lines_df, output_path).awaitTermination()
    return (
        open_output_table(spark, output_path, "shares")
        .read()
        .drop("tally", "pickup_month")
    )

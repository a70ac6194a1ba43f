"""Shared utilities for streaming jobs: checkpoints, triggers and exactly-once table updates.

A job stores its tables and its Spark checkpoint in one output directory, and resumes when
restarted on that directory. With ``trigger_interval`` (such as ``"1 minute"``) it keeps polling;
without it, the job stops once it has processed all available input.

These jobs accept arbitrarily late messages, so no watermark could ever evict anything from Spark's
state store, and the whole history would stay on the executors. Each micro-batch is merged into
partitioned tables instead, where untouched partitions add no processing cost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ridemix.operators.joins import LookupTable
from ridemix.sources.versioned import VersionedTable

TableUpdateFn = Callable[[VersionedTable, DataFrame], None]


def open_output_table(
    spark: SparkSession, output_path: str, name: str, partition_by: str | None = None
) -> VersionedTable:
    """Open the named table in a streaming job's output directory."""
    return VersionedTable(spark, f"{output_path}/{name}", partition_by)


def start_table_updates(
    stream_df: DataFrame,
    output_path: str,
    updates: Mapping[VersionedTable, TableUpdateFn],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to the given tables in order.

    Each update makes one change to its table, which is committed with the batch ID. When Spark
    replays a batch after a restart, tables that have already committed it are skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for table, update_fn in updates.items():
            last_batch_id = table.progress.get("batch", -1)
            if last_batch_id not in (batch_id - 1, batch_id):
                raise RuntimeError(
                    f"the checkpoint in {output_path} is at batch {batch_id}, but a table beside it "
                    f"at batch {last_batch_id}; they must be kept or restored together"
                )
            if last_batch_id < batch_id:
                with table.noting(batch=batch_id):
                    update_fn(table, batch)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_deduplicated_table_updates(
    messages_df: DataFrame,
    output_path: str,
    updates: Mapping[VersionedTable, TableUpdateFn],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_table_updates`, but deduplicate messages within and across batches.

    Messages need ``message_id`` and ``date`` columns. Each batch's new messages are first appended
    to the ``messages`` table, and the updates read them from there, including on batch replay.
    """
    messages_table = open_output_table(
        messages_df.sparkSession, output_path, "messages", "date"
    )

    def with_new_messages(update_fn: TableUpdateFn) -> TableUpdateFn:
        return lambda table, _batch: update_fn(table, messages_table.last_written())

    downstream_updates = {
        table: with_new_messages(update_fn) for table, update_fn in updates.items()
    }
    return start_table_updates(
        messages_df,
        output_path,
        {messages_table: _append_new_messages} | downstream_updates,
        trigger_interval,
    )


def _append_new_messages(table: VersionedTable, batch: DataFrame) -> None:
    """Append the messages that are not already in the table.

    A redelivered message is an exact duplicate row, so only the batch's date partitions and ID
    range are scanned.
    """
    new_df = batch.distinct()
    if table.exists:
        key = col("message_id")
        batch_keys = LookupTable(
            batch.select(key).distinct(),
            ["message_id"],
            low=F.min(key),
            high=F.max(key),
        )
        existing_df = table.read(table.partitions_of(batch)).select(key)
        in_range_df = existing_df.filter(
            key.between(batch_keys.figures["low"], batch_keys.figures["high"])
        )
        new_df = new_df.join(
            batch_keys.join(in_range_df, "left_semi"), "message_id", "left_anti"
        )
    table.append(new_df)

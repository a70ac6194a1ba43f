"""Export the stored trips sorted by pickup time, for consumers that read files sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, regexp_extract, to_date

from ridemix.plans.common import trip_count
from ridemix.sources.sinks import output_folder, write_ordered
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import PICKUP_COLUMN, read_table, table_path


def export_trips(
    spark: SparkSession,
    trips_path: str,
    output_path: str,
    files: int = 8,
    replace: bool = False,
) -> None:
    """Write all stored trips with a pickup time as ``files`` Parquet files, in pickup order.

    Ties are broken by the row index in the source file. This allows a skewed timestamp to be split
    across files and keeps the split deterministic when a task is retried.
    """
    with output_folder(spark, output_path, replace) as output_dir:
        trips = read_table(spark, trips_path).withColumn(
            "_place", col("_metadata.row_index")
        )
        valid_trips = trips.filter(isnotnull(PICKUP_COLUMN))
        sort_keys = [PICKUP_COLUMN, "_place"]
        write_ordered(
            valid_trips,
            output_dir,
            sort_keys,
            files,
            leave_out=["_place"],
            row_count=valid_trips.count(),
        )


def build_export_index(spark: SparkSession, export_path: str) -> DataFrame:
    """Index an export by pickup date, with the trip count, pickup time range and file range.

    Files are numbered from 1 in file name order.
    """
    file_number = regexp_extract("file_name", r"^part-(\d+)", 1).cast("int") + 1
    return (
        spark.read.parquet(export_path)
        .groupBy(
            to_date(PICKUP_COLUMN).alias("date"),
            col("_metadata.file_name").alias("file_name"),
        )
        .agg(
            trip_count(),
            F.min(PICKUP_COLUMN).alias("first"),
            F.max(PICKUP_COLUMN).alias("last"),
        )
        .groupBy("date")
        .agg(
            F.sum("trips").alias("trips"),
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
            F.min(file_number).alias("first_file"),
            F.max(file_number).alias("last_file"),
        )
    )


def trips_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips as eight sorted files and return the date-to-file index."""
    output_path = scratch_path(spark, "trip-export")
    export_trips(spark, table_path(data_dir, "trips"), output_path)
    return build_export_index(spark, output_path)

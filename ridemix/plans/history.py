"""Jobs that backfill and incrementally update the historical share tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    ntile,
    to_date,
    when,
)

from ridemix.functions.buckets import PASSENGER_BUCKETS, bucket_label
from ridemix.functions.periods import (
    date_literal,
    merge_month_ranges,
    period_start,
    timestamp_ntz_literal,
)
from ridemix.operators.tally import amount_extremes, merged_extremes, sum_columns
from ridemix.operators.wide import (
    MEASURES,
    build_count_layout,
    unpivot_counts,
    layout_columns,
)
from ridemix.plans.common import (
    SHARES,
    filter_valid_count_trips,
    day_percentage,
    build_pickup_date_filter,
    pickup_month,
    trip_count,
)
from ridemix.plans.daily import bucket_counts, count_stats
from ridemix.plans.every_count import pivot_shares, checkpoint_with_max_count
from ridemix.sources.sinks import output_folder
from ridemix.sources.storage import StoragePath, materialize_with_metrics, scratch_path
from ridemix.sources.tables import PICKUP_COLUMN, load
from ridemix.sources.versioned import VersionedTable

FIRST_PUBLICATION = datetime(2020, 2, 2)

_MONTH_PARTITION_GLOB = "pickup_month=*"
_PUBLISHED_MARKER = "_PUBLISHED"


def backfill(
    trips: DataFrame, output_path: str, open_month: date | None = None
) -> None:
    """Publish daily shares for all unpublished months, partitioned by month.

    Each partition has two files in date order and counts as published once its marker file exists.
    All missing months are computed in a single scan that excludes published months. A partition
    left without a marker by an interrupted run is moved to a hidden directory and rebuilt.

    Published months are immutable. ``open_month`` is any date in the first month that is still
    receiving data; that month and all later ones are skipped.
    """
    spark = trips.sparkSession
    output_dir = StoragePath(spark, output_path)
    trips = _exclude_months(trips, list_published_months(spark, output_path))
    if open_month is not None:
        trips = trips.filter(
            to_date(PICKUP_COLUMN) < date_literal(open_month.replace(day=1))
        )
    month_half = ntile(2).over(Window.partitionBy("pickup_month").orderBy("date"))
    daily_shares = bucket_counts(trips).select(
        "date", pickup_month(), "trips", *SHARES.wide()
    )

    # Task 0 writes the first half of every month and task 1 the second, so file names sort by date.
    staging_dir = output_dir.fresh_child(".draft-")
    (
        daily_shares.withColumn("half", month_half - 1)
        .repartitionById(2, "half")
        .drop("half")
        .sortWithinPartitions("pickup_month", "date")
        .write.partitionBy("pickup_month")
        .parquet(staging_dir.uri)
    )
    for name in staging_dir.names(_MONTH_PARTITION_GLOB):
        partition_dir = output_dir / name
        if partition_dir.exists():
            partition_dir.move_to(partition_dir.hidden_sibling("unfinished"))
        (staging_dir / name).move_to(partition_dir)
        (partition_dir / _PUBLISHED_MARKER).create()
    staging_dir.remove()


def list_published_months(spark: SparkSession, output_path: str) -> list[str]:
    """List the start dates of the months published by :func:`backfill`.

    Dates are returned as strings because a clock reset can produce a year outside Python's
    supported date range.
    """
    output_dir = StoragePath(spark, output_path)
    return [
        name.partition("=")[2]
        for name in output_dir.names(_MONTH_PARTITION_GLOB)
        if (output_dir / f"{name}/{_PUBLISHED_MARKER}").exists()
    ]


def _exclude_months(trips: DataFrame, months: list[str]) -> DataFrame:
    """Filter out whole months, using date ranges where possible to allow predicate pushdown."""
    parseable_months = [
        month for month in months if not month.startswith(("+", "-", "0000"))
    ]
    for date_range in merge_month_ranges(map(date.fromisoformat, parseable_months)):
        trips = trips.filter(~build_pickup_date_filter(trips, date_range))
    if out_of_range_months := set(months).difference(parseable_months):
        trips = trips.filter(
            ~period_start(PICKUP_COLUMN, "month")
            .cast("string")
            .isin(out_of_range_months)
        )
    return trips


def read_published_days(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the daily rows of all months published by :func:`backfill`."""
    share_columns = [bucket.percentage_column for bucket in PASSENGER_BUCKETS]
    column_types = {"date": "date", "pickup_month": "date", "trips": "bigint"}
    column_types |= dict.fromkeys(share_columns, "double")
    months = list_published_months(spark, output_path)
    return (
        spark.read.schema(
            ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
        )
        .option("basePath", output_path)
        .parquet(*(f"{output_path}/pickup_month={month}" for month in months))
        .select(*column_types)
    )


def apply_loads(
    trips: DataFrame, table_path: str, loaded_before: datetime | None = None
) -> None:
    """Incrementally upsert unprocessed loads into a daily share table.

    Only new loads are aggregated, and their totals are merged into the affected month partitions.
    The watermark (the time of the last applied load) is committed together with the rows, so
    reruns and restarts never double-count a trip. A load must be complete before it is applied;
    use ``loaded_before`` to exclude incomplete loads.
    """
    table = VersionedTable(trips.sparkSession, table_path, partition_by="pickup_month")
    if watermark := table.progress.get("applied_through"):
        trips = trips.filter(
            col("loaded_at") > timestamp_ntz_literal(datetime.fromisoformat(watermark))
        )
    if loaded_before is not None:
        trips = trips.filter(col("loaded_at") < timestamp_ntz_literal(loaded_before))
    new_totals, metrics = materialize_with_metrics(
        filter_valid_count_trips(trips)
        .groupBy("date", bucket_label())
        .agg(
            trip_count(),
            *amount_extremes(),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select("*", pickup_month()),
        last_load=F.max("last_loaded_at").cast("string"),
    )
    if table.exists and metrics["last_load"] is None:
        return
    merge_aggs = [
        *sum_columns("trips"),
        *merged_extremes(),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    ]
    merged_totals = table.merged_with(new_totals, ["date", "bucket"], merge_aggs)
    with table.noting(applied_through=metrics["last_load"]):
        table.overwrite_partitions(
            merged_totals.select(*new_totals.columns, day_percentage())
        )


def read_upserted_shares(
    spark: SparkSession, table_path: str, since: datetime
) -> DataFrame:
    """Read the table maintained by :func:`apply_loads` and add each day's upsert status.

    ``day_status`` is ``kept``, ``inserted`` or ``updated``, based on loads at or after ``since``.
    """
    date_window = Window.partitionBy("date")
    status = (
        when(
            F.max("last_loaded_at").over(date_window) < timestamp_ntz_literal(since),
            "kept",
        )
        .when(
            F.min("first_loaded_at").over(date_window) >= timestamp_ntz_literal(since),
            "inserted",
        )
        .otherwise("updated")
    )
    daily_shares = VersionedTable(spark, table_path).read()
    return daily_shares.select(
        "date", "bucket", "trips", *MEASURES, status.alias("day_status")
    )


def write_monthly_tables(
    trips: DataFrame, output_path: str, replace: bool = False
) -> None:
    """Write one wide table per month, with columns up to that month's maximum passenger count.

    The trips are scanned once. Months with the same schema are written together.
    """
    with output_folder(trips.sparkSession, output_path, replace) as output_dir:
        totals, max_count = checkpoint_with_max_count(
            count_stats(filter_valid_count_trips(trips))
        )
        monthly_max_count = F.max("passenger_count").over(
            Window.partitionBy("pickup_month")
        )
        totals_with_width = totals.select("*", pickup_month()).withColumn(
            "width", coalesce(monthly_max_count, lit(-1))
        )
        wide_df, metrics = materialize_with_metrics(
            pivot_shares(
                totals_with_width, max_count, "pickup_month", "width"
            ).repartition("pickup_month"),
            widths=collect_set("width"),
        )
        for width in metrics["widths"] or [-1]:
            columns = layout_columns(build_count_layout(width))
            output_df = wide_df.filter(f"width = {width}").selectExpr(
                "date", *columns, "pickup_month"
            )
            output_df.write.partitionBy("pickup_month").parquet(
                output_dir, mode="append"
            )


def combined_monthly_tables(spark: SparkSession, tables_path: str) -> DataFrame:
    """Read all monthly wide tables and unpivot them to one row per date and bucket.

    Buckets missing from a month's schema have ``in_month_table`` set to false and all measures 0.
    """
    if StoragePath(spark, tables_path).names(_MONTH_PARTITION_GLOB):
        reader = spark.read.option("mergeSchema", True)
    else:
        null_bucket_ddl = ", ".join(
            f"{name} double" for name in build_count_layout(None)[None]
        )
        reader = spark.read.schema(f"date date, {null_bucket_ddl}")
    long_df = unpivot_counts(reader.parquet(tables_path))
    return long_df.withColumn("in_month_table", isnotnull("percentage")).fillna(
        0.0, list(MEASURES)
    )


def monthly_share_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily shares for every month and return the published rows."""
    output_path = scratch_path(spark, "monthly-shares")
    backfill(load(spark, data_dir, "trips"), output_path)
    return read_published_days(spark, output_path)


def daily_share_late_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish loads from before 2 February 2020, upsert the later loads and return the table."""
    trips = load(spark, data_dir, "trips")
    table_path = scratch_path(spark, "daily-shares")
    apply_loads(trips, table_path, loaded_before=FIRST_PUBLICATION)
    apply_loads(trips, table_path)
    return read_upserted_shares(spark, table_path, since=FIRST_PUBLICATION)


def monthly_wide_tables_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly wide tables and read them back as a single long-format table."""
    tables_path = scratch_path(spark, "monthly-tables")
    write_monthly_tables(load(spark, data_dir, "trips"), tables_path)
    return combined_monthly_tables(spark, tables_path)

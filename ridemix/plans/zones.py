"""Passenger shares by zone and borough.

Trips are always aggregated before zone lookup joins or window functions. This avoids data skew,
since each zone has one row per day regardless of its trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    last,
    struct,
    unix_date,
    when,
)

from ridemix.functions.buckets import bucket_label
from ridemix.functions.numbers import percentage
from ridemix.functions.periods import (
    JANUARY_2020,
    JANUARY_2021,
    DateRange,
    date_literal,
)
from ridemix.operators.tally import amount_extremes
from ridemix.operators.wide import Layout, build_value_layout, unpivot_long, pivot_wide
from ridemix.plans.common import (
    SHARES,
    SHARES_AND_EXTREMES_AGG,
    filter_valid_count_trips,
    get_trips_with_pickup_date,
    day_percentage,
    build_pickup_date_filter,
    pickup_month,
    trip_count,
)
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import PICKUP_COLUMN, load

UNKNOWN_BOROUGH = "Unknown"


def zone_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute daily shares and min/max amounts per pickup zone, with its name and borough if known."""
    zone_lookup = zones.select(
        col("locationid").alias("pulocationid"), "borough", "zone_name"
    )
    return (
        SHARES_AND_EXTREMES_AGG.by(
            filter_valid_count_trips(trips), "date", "pulocationid"
        )
        .join(zone_lookup, "pulocationid", "left")
        .select("date", *zone_lookup.columns, "trips", *SHARES_AND_EXTREMES_AGG.wide())
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly passenger shares for each pair of pickup and dropoff boroughs."""
    boroughs = zones.select("locationid", "borough")
    group_keys = ["pickup_month", "pickup_borough", "dropoff_borough"]
    return (
        SHARES.by(
            filter_valid_count_trips(trips),
            pickup_month(),
            "pulocationid",
            "dolocationid",
        )
        .join(boroughs.toDF("pulocationid", "pickup_borough"), "pulocationid", "left")
        .join(boroughs.toDF("dolocationid", "dropoff_borough"), "dolocationid", "left")
        .fillna(UNKNOWN_BOROUGH, ["pickup_borough", "dropoff_borough"])
        .groupBy(*group_keys)
        .agg(*SHARES.merge())
        .select(*group_keys, "trips", *SHARES.wide())
    )


def gap_filled_shares(
    trips: DataFrame, zones: DataFrame, dates: DateRange
) -> DataFrame:
    """Compute shares for each zone in ``zones`` and day in ``dates``, forward-filling days without trips.

    ``as_of`` is the date the shares were observed. It can be arbitrarily far before the range.
    """
    # Clamp earlier dates to the start of the range and keep the latest to seed the forward fill.
    daily_counts = struct(col("date").alias("as_of"), "trips", *SHARES.count_columns)
    trips_through_end = filter_valid_count_trips(trips).filter(
        col("date") <= date_literal(dates.last)
    )
    observed_counts = (
        SHARES.by(trips_through_end, col("pulocationid").alias("locationid"), "date")
        .groupBy(
            "locationid", greatest("date", date_literal(dates.first)).alias("date")
        )
        .agg(F.max(daily_counts).alias("tally"))
    )
    fill_window = Window.partitionBy("locationid").orderBy("date")
    same_day_trips = when(col("as_of") == col("date"), col("trips")).otherwise(0)
    return (
        zones.select("locationid", explode(dates.days()).alias("date"))
        .join(observed_counts, ["locationid", "date"], "left")
        .withColumn("tally", last("tally", ignorenulls=True).over(fill_window))
        .select("locationid", "date", "tally.*")
        .select(
            "locationid", "date", same_day_trips.alias("trips"), "as_of", *SHARES.wide()
        )
    )


def rolling_week_shares(trips: DataFrame) -> DataFrame:
    """Compute each zone's rolling shares over the current and six preceding calendar days."""
    week_window = (
        Window.partitionBy("pulocationid")
        .orderBy(unix_date("date"))
        .rangeBetween(-6, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(week_window) for name in ("trips", *SHARES.count_columns)
    }
    return (
        SHARES.by(
            filter_valid_count_trips(trips).filter(isnotnull("pulocationid")),
            "pulocationid",
            "date",
        )
        .withColumns(
            {**rolling_sums, "active_days": count("*").over(week_window).cast("int")}
        )
        .select("pulocationid", "date", "trips", "active_days", *SHARES.wide())
        .withColumnRenamed("trips", "week_trips")
    )


def compare_periods(trips: DataFrame, before: DateRange, after: DateRange) -> DataFrame:
    """Compute each zone's shares in two periods and the change in percentage points."""

    def compute_zone_share(count_column: str) -> Column:
        return percentage(
            count_column, f"sum({count_column}) OVER (PARTITION BY pulocationid)"
        )

    return (
        filter_valid_count_trips(trips)
        .filter(
            build_pickup_date_filter(trips, before)
            | build_pickup_date_filter(trips, after)
        )
        .filter(isnotnull("pulocationid"))
        .groupBy("pulocationid", bucket_label())
        .agg(
            count_if(before.holds(PICKUP_COLUMN)).alias("trips_before"),
            count_if(after.holds(PICKUP_COLUMN)).alias("trips_after"),
        )
        .withColumns(
            {
                "percentage_before": compute_zone_share("trips_before"),
                "percentage_after": compute_zone_share("trips_after"),
            }
        )
        .withColumn(
            "change_points",
            F.round(col("percentage_after") - col("percentage_before"), 2),
        )
    )


def build_zone_layout(zones: DataFrame) -> Layout:
    """Build the column layout of the wide zone table, with three columns per zone in ``zones``."""
    zone_rows = zones.select("locationid").collect()
    return build_value_layout((zone.locationid for zone in zone_rows), prefix="zone_")


def wide_zone_table(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pivot daily shares and min/max amounts by pickup zone, grouping unmatched zones together."""
    layout = build_zone_layout(zones)
    zone_ids_sql = ", ".join(
        "NULL" if zone_id is None else str(zone_id) for zone_id in layout
    )
    zone_id = when(expr(f"pulocationid IN ({zone_ids_sql})"), col("pulocationid"))
    daily_shares = (
        get_trips_with_pickup_date(trips)
        .groupBy("date", zone_id.alias("locationid"))
        .agg(trip_count(), *amount_extremes())
        .select("*", day_percentage())
    )
    return pivot_wide(
        daily_shares, ["date"], "locationid", layout, defaults=("0D", "NULL", "NULL")
    )


def zone_daily_share_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shares and min/max amounts per pickup zone."""
    return zone_shares(load(spark, data_dir, "trips"), load(spark, data_dir, "zones"))


def borough_flow_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly passenger shares by pickup and dropoff borough."""
    return borough_flows(load(spark, data_dir, "trips"), load(spark, data_dir, "zones"))


def zone_daily_share_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled shares for every zone and day in January 2020."""
    trips = load(spark, data_dir, "trips")
    zones = load(spark, data_dir, "zones")
    return gap_filled_shares(trips, zones, JANUARY_2020)


def zone_rolling_week_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's rolling seven-day shares."""
    return rolling_week_shares(load(spark, data_dir, "trips"))


def zone_year_over_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's shares in January 2021 with January 2020."""
    return compare_periods(load(spark, data_dir, "trips"), JANUARY_2020, JANUARY_2021)


def daily_zone_share_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide zone table and return it unpivoted to one row per date and zone."""
    zones = load(spark, data_dir, "zones")
    path = scratch_path(spark, "zone-table")
    wide_zone_table(load(spark, data_dir, "trips"), zones).write.parquet(path)
    return unpivot_long(
        spark.read.parquet(path), ["date"], "locationid", build_zone_layout(zones)
    )

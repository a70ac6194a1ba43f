"""Trip data quality checks: violations per load, column profiles, outages and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    when,
)

from ridemix.functions.buckets import bucket_label
from ridemix.functions.numbers import finite_or_null, is_finite
from ridemix.functions.periods import period_start
from ridemix.plans.common import (
    SHARES,
    filter_valid_count_trips,
    day_percentage,
    trip_count,
)
from ridemix.sources.sinks import output_folder, write_table
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, TRIP_COLUMNS, load


def build_quality_checks() -> dict[str, Column]:
    """Return named conditions for the violations that distort shares and min/max values.

    A condition that evaluates to null is not a violation.
    """
    return {
        "no_pickup": isnull(PICKUP_COLUMN),
        "future_pickup": col(PICKUP_COLUMN) > col("loaded_at"),
        "ends_before_start": col(DROPOFF_COLUMN) < col(PICKUP_COLUMN),
        "unknown_count": isnull("passenger_count"),
        "negative_count": col("passenger_count") < 0,
        "no_amount": isnull(finite_or_null("total_amount")),
        "negative_amount": is_finite("total_amount") & (col("total_amount") < 0),
    }


def faulty_trips(trips: DataFrame) -> DataFrame:
    """Return the rows that fail any quality check, listing all failed checks in ``faults``."""
    violations = [when(check, name) for name, check in build_quality_checks().items()]
    invalid_trips = trips.filter(isnotnull(coalesce(*violations)))
    return invalid_trips.withColumn("faults", array_compact(array(*violations)))


def count_violations_by_load(trips: DataFrame) -> DataFrame:
    """Count the rows that fail each check, and those that pass all checks, per nightly load."""
    checks = build_quality_checks()
    is_clean = isnull(coalesce(*(when(check, True) for check in checks.values())))
    return trips.groupBy(to_date("loaded_at").alias("load_date")).agg(
        trip_count(),
        *(count_if(check).alias(name) for name, check in checks.items()),
        count_if(is_clean).alias("clean"),
    )


def validate_loads(
    trips: DataFrame, quarantine_path: str, replace: bool = False
) -> DataFrame:
    """Quarantine invalid rows and return the violation counts per load."""
    with output_folder(trips.sparkSession, quarantine_path, replace) as folder:
        write_table(faulty_trips(trips), folder)
    return count_violations_by_load(trips)


def column_profile(trips: DataFrame) -> DataFrame:
    """Profile numeric columns by pickup month: missing count, exact distinct count, min and max."""
    month = period_start(PICKUP_COLUMN, "month").alias("pickup_month")

    def profile_columns(*types: str) -> DataFrame:
        columns = [
            name for name, data_type in TRIP_COLUMNS.items() if data_type in types
        ]
        value = finite_or_null(col("value").cast("double"))
        column_name = get(array(*map(lit, columns)), "position").alias("column_name")
        return (
            trips.select(month, *columns)
            .select(
                "pickup_month", posexplode(array(*columns)).alias("position", "value")
            )
            .groupBy("pickup_month", "position", "value")
            .count()
            .groupBy("pickup_month", column_name)
            .agg(
                F.sum("count").alias("trips"),
                F.sum(when(isnull(value), col("count")).otherwise(0)).alias(
                    "missing_values"
                ),
                count(value).alias("distinct_values"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )

    # Profile integers separately, because distinct large integers can cast to the same double.
    return profile_columns("int", "bigint").unionByName(profile_columns("double"))


def restatements(trips: DataFrame) -> DataFrame:
    """Return the originally published and current shares for each day with late-arriving trips.

    Shares are published the following day, so a trip is late if it was loaded any later than that.
    """
    is_on_time = datediff(to_date("loaded_at"), "date") <= 1
    late_trips = col("final_trips") - col("first_trips")
    return (
        filter_valid_count_trips(trips)
        .groupBy("date", bucket_label())
        .agg(count_if(is_on_time).alias("first_trips"), trip_count("final_trips"))
        .select(
            "*",
            day_percentage("first_trips", "first_percentage"),
            day_percentage("final_trips", "final_percentage"),
            F.sum(late_trips).over(Window.partitionBy("date")).alias("day_late_trips"),
        )
        .filter(col("day_late_trips") > 0)
        .drop("day_late_trips")
    )


def share_anomalies(
    trips: DataFrame, history_days: int = 28, threshold: float = 3.29
) -> DataFrame:
    """Find days on which a bucket's share deviates significantly from its trailing baseline.

    ``score`` is the binomial z-score of the bucket's trip count against ``usual_share``. The
    default threshold corresponds to a two-sided significance level of 0.001.
    """
    history_window = (
        Window.partitionBy("bucket")
        .orderBy(unix_date("date"))
        .rangeBetween(-history_days, -1)
    )
    baseline_share = col("usual_share")
    expected = col("day_trips") * baseline_share
    z_score = try_divide(col("trips") - expected, sqrt(expected * (1 - baseline_share)))
    return (
        SHARES.by(filter_valid_count_trips(trips), "date")
        .select("date", SHARES.long(keep_empty=True), col("trips").alias("day_trips"))
        .withColumn(
            "usual_share",
            F.sum("trips").over(history_window)
            / F.sum("day_trips").over(history_window),
        )
        .withColumn("score", z_score)
        .filter(F.abs("score") > threshold)
        .drop("percentage")
    )


def count_outages(trips: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which most of a vendor's trips have no passenger count."""
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(Window.partitionBy("vendorid").orderBy("date"))
    return (
        filter_valid_count_trips(trips)
        .filter(isnotnull("vendorid"))
        .groupBy("vendorid", "date")
        .agg(trip_count(), count_if(isnull("passenger_count")).alias("unknown"))
        .filter(col("unknown") * 2 > col("trips"))
        .withColumn("run", unix_date("date") - row_number)
        .groupBy("vendorid", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("days"),
            F.sum("trips").alias("trips"),
            F.sum("unknown").alias("unknown_count_trips"),
        )
        .drop("run")
    )


def trip_quality_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trips and count the violations in each nightly load."""
    return validate_loads(
        load(spark, data_dir, "trips"), scratch_path(spark, "faulty-trips")
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly profile of the numeric trip columns."""
    return column_profile(load(spark, data_dir, "trips"))


def daily_share_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving trips changed the originally published daily shares."""
    return restatements(load(spark, data_dir, "trips"))


def daily_share_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose passenger shares deviate from the previous four weeks."""
    return share_anomalies(load(spark, data_dir, "trips"))


def missing_count_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a vendor failed to record passenger counts."""
    return count_outages(load(spark, data_dir, "trips"))

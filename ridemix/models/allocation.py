"""Estimate daily passenger shares with no unknown bucket, using expectation-maximisation (EM).

Each trip with an unknown passenger count is allocated across the five known buckets in proportion
to the day's shares multiplied by its zone's weight for each bucket. The shares are then
re-estimated from that allocation and the process repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from ridemix.functions.buckets import KNOWN_COUNT_BUCKETS
from ridemix.operators.joins import null_safe_join
from ridemix.plans.common import KNOWN_SHARES_AGG, SHARES, filter_valid_count_trips
from ridemix.sources.storage import materialize
from ridemix.sources.tables import load

_KNOWN_COUNT_COLUMNS = KNOWN_SHARES_AGG.count_columns
_BUCKET_INDICES = range(len(_KNOWN_COUNT_COLUMNS))


def allocate_unknown_counts(
    trips: DataFrame, iterations: int = 20, zones_per_row: int = 10_000
) -> DataFrame:
    """Return daily percentages for the five known buckets after allocating unknown-count trips.

    Trips are scanned once and aggregated by day and zone. Days are independent, so with at most
    ``zones_per_row`` zones, each day is collected into one row and EM runs within that row. With
    more zones, a day spans multiple rows and each iteration requires a join and an aggregation.
    """
    day_zone_counts = materialize(
        SHARES.by(filter_valid_count_trips(trips), "date", "pulocationid")
    )
    zone_counts = day_zone_counts.groupBy("pulocationid").agg(*SHARES.merge())
    totals = zone_counts.agg(count("*").alias("zones"), *SHARES.merge()).first()
    rows_per_day = max(1, -(-totals.zones // zones_per_row))

    weights = array(
        *(
            (col(name) + 1) / ((totals[name] or 0) + totals.zones)
            for name in _KNOWN_COUNT_COLUMNS
        )
    )
    unknown_counts = (
        null_safe_join(
            day_zone_counts.filter("pnull > 0"),
            zone_counts.select("pulocationid", weights.alias("weights")),
            ["pulocationid"],
        )
        .groupBy(
            "date", pmod(xxhash64("pulocationid"), lit(rows_per_day)).alias("part")
        )
        .agg(collect_list(struct("pnull", "weights")).alias("zones"))
    )
    days = (
        day_zone_counts.groupBy("date")
        .agg(*SHARES.merge())
        .join(unknown_counts, "date", "left")
    )
    iterate = _iterate_in_place if rows_per_day == 1 else _iterate_by_joins
    return iterate(days, iterations).select(
        "date",
        "trips",
        col("pnull").alias("unknown_trips"),
        *(
            (100 * col("shares")[index]).alias(bucket.percentage_column)
            for index, bucket in enumerate(KNOWN_COUNT_BUCKETS)
        ),
    )


def _iterate_in_place(days: DataFrame, iterations: int) -> DataFrame:
    steps = array_repeat(lit(0), iterations)
    return days.withColumn(
        "shares",
        aggregate(
            steps,
            _uniform_shares(),
            lambda shares, _: _update_shares(_allocate_unknown_trips(shares)),
        ),
    )


def _iterate_by_joins(days: DataFrame, iterations: int) -> DataFrame:
    day_columns = ["date", "trips", *SHARES.count_columns]
    days = materialize(days)
    daily_shares = (
        days.select(*day_columns).distinct().withColumn("shares", _uniform_shares())
    )
    allocated_totals = array(
        *(F.sum(col("allotted")[index]) for index in _BUCKET_INDICES)
    )
    for _ in range(iterations):
        daily_shares = materialize(
            days.join(daily_shares.select("date", "shares"), "date")
            .withColumn("allotted", _allocate_unknown_trips(col("shares")))
            .groupBy(*day_columns)
            .agg(_update_shares(allocated_totals).alias("shares"))
        )
    return daily_shares


def _uniform_shares() -> Column:
    return array_repeat(lit(1 / len(_KNOWN_COUNT_COLUMNS)), len(_KNOWN_COUNT_COLUMNS))


def _allocate_unknown_trips(shares: Column) -> Column:
    """E-step: return the per-bucket allocation of the unknown-count trips in a row's ``zones``."""
    zeros = array_repeat(lit(0.0), len(_KNOWN_COUNT_COLUMNS))

    def add_zone(acc: Column, zone: Column) -> Column:
        weighted_shares = [
            shares[index] * zone["weights"][index] for index in _BUCKET_INDICES
        ]
        scale = zone["pnull"] / sum(weighted_shares)
        return array(
            *(acc[index] + weighted_shares[index] * scale for index in _BUCKET_INDICES)
        )

    return coalesce(aggregate("zones", zeros, add_zone), zeros)


def _update_shares(allocated_counts: Column) -> Column:
    """M-step: divide each bucket's known plus allocated trips by the day's total trips."""
    return zip_with(
        array(*_KNOWN_COUNT_COLUMNS),
        allocated_counts,
        lambda known, allocated: (known + allocated) / col("trips"),
    )


def unknown_count_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily passenger shares with unknown-count trips allocated to the known buckets."""
    return allocate_unknown_counts(load(spark, data_dir, "trips"))

"""Trip overlap analysis: peak concurrent passengers and poolable solo trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
    window,
)

from ridemix.functions.numbers import percentage
from ridemix.functions.periods import start_of_day, seconds
from ridemix.operators.joins import LookupTable
from ridemix.operators.tally import sum_columns
from ridemix.plans.common import trip_count
from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, load

SECONDS_PER_DAY = 24 * 60 * 60

_OCCUPANCY_COLUMNS = ("passengers", "cabs")


def peak_on_board(trips: DataFrame) -> DataFrame:
    """Return each day's peak occupancy, when it first occurred, and the active trip count then.

    Trips are active from pickup (inclusive) to dropoff (exclusive), and count only if they have
    passengers and last at most 24 hours. A first pass finds the few minutes that could contain a
    day's peak. Only their pickup and dropoff events are sorted, in parallel by minute.
    """
    deltas = _compute_occupancy_deltas(trips)
    minute_window = Window.partitionBy("minute").orderBy("instant")
    running_totals = {
        name: col(f"{name}_before") + F.sum(name).over(minute_window)
        for name in _OCCUPANCY_COLUMNS
    }
    earliest_peak = F.min(struct(-col("passengers"), "instant", *_OCCUPANCY_COLUMNS))
    return (
        LookupTable(_find_candidate_peak_minutes(deltas), ["minute"])
        .join(deltas)
        .groupBy("minute", "instant", "passengers_before", "cabs_before", "reached")
        .agg(*sum_columns(*_OCCUPANCY_COLUMNS))
        .withColumns(running_totals)
        .filter("passengers >= reached AND passengers > 0")
        .groupBy(to_date("instant").alias("date"))
        .agg(earliest_peak.alias("peak"))
        .select("date", "peak.passengers", "peak.instant", "peak.cabs")
        .toDF("date", "peak_passengers", "peak_at", "trips_at_peak")
    )


def _compute_occupancy_deltas(trips: DataFrame) -> DataFrame:
    """Return signed changes in active passengers and cabs, with their timestamp and minute.

    A trip that crosses midnight gets an extra pickup event at midnight, so that each day's running
    total can start from zero.
    """
    duration = col(DROPOFF_COLUMN) - col(PICKUP_COLUMN)
    valid_trips = trips.filter(
        (col("passenger_count") > 0)
        & (col(DROPOFF_COLUMN) > col(PICKUP_COLUMN))
        & (duration <= seconds(SECONDS_PER_DAY))
    )
    midnight = when(
        start_of_day(DROPOFF_COLUMN) > col(PICKUP_COLUMN), start_of_day(DROPOFF_COLUMN)
    )
    event_times = posexplode(array(DROPOFF_COLUMN, PICKUP_COLUMN, midnight)).alias(
        "step", "instant"
    )
    cab_delta = when(col("step") == 0, -1).otherwise(1)
    return (
        valid_trips.select("passenger_count", event_times)
        .filter(isnotnull("instant"))
        .select(
            "instant",
            window("instant", "1 minute")["start"].alias("minute"),
            (col("passenger_count") * cab_delta).alias("passengers"),
            cab_delta.alias("cabs"),
        )
    )


def _find_candidate_peak_minutes(deltas: DataFrame) -> DataFrame:
    """Return the minutes that may contain a daily peak, with their opening occupancy counts.

    ``reached``, the day's highest end-of-minute passenger count, is a lower bound on the peak. A
    minute is pruned if it stays below that bound even with all its pickups and no dropoffs.
    """
    day_window = Window.partitionBy(to_date("minute"))
    running_window = day_window.orderBy("minute")
    opening_totals = {
        f"{name}_before": F.sum(name).over(running_window) - col(name)
        for name in _OCCUPANCY_COLUMNS
    }
    return (
        deltas.groupBy("minute")
        .agg(
            *sum_columns(*_OCCUPANCY_COLUMNS),
            F.sum(greatest("passengers", lit(0))).alias("boarded"),
        )
        .withColumns(opening_totals)
        .withColumn(
            "reached",
            F.max(col("passengers_before") + col("passengers")).over(day_window),
        )
        .filter("boarded > 0 AND passengers_before + boarded >= reached")
        .select("minute", *opening_totals, "reached")
    )


def poolable_share(trips: DataFrame, wait_seconds: int = 300) -> DataFrame:
    """Return the daily share of solo trips with another on the same route within ``wait_seconds``.

    To avoid a self-join, pickups are bucketed into slots of ``wait_seconds``. Trips in the same
    slot are always poolable; a trip alone in its slot is compared with the previous and next slots.
    """
    if not 1 <= wait_seconds <= SECONDS_PER_DAY:
        raise ValueError(
            f"wait_seconds must lie in 1..{SECONDS_PER_DAY}, got {wait_seconds}"
        )
    max_wait = seconds(wait_seconds)
    route_keys = ["pulocationid", "dolocationid"]
    slot = call_function(
        "div", col(PICKUP_COLUMN) - start_of_day(PICKUP_COLUMN), max_wait
    )
    slots = (
        trips.filter(col("passenger_count") == 1)
        .dropna(subset=[*route_keys, PICKUP_COLUMN])
        .select(*route_keys, PICKUP_COLUMN, DROPOFF_COLUMN)
        .distinct()
        .groupBy(*route_keys, to_date(PICKUP_COLUMN).alias("date"), slot.alias("slot"))
        .agg(
            trip_count(),
            F.min(PICKUP_COLUMN).alias("first"),
            F.max(PICKUP_COLUMN).alias("last"),
        )
    )

    # The window is partitioned by route and day, so copy slots near midnight to the adjacent day.
    earliest = col("first") - max_wait
    latest = col("last") + max_wait
    search_days = sequence(*(unix_date(to_date(bound)) for bound in (earliest, latest)))
    route_day_window = Window.partitionBy(*route_keys, "visited_day").orderBy("first")
    is_poolable = (
        (col("trips") > 1)
        | (lag("last").over(route_day_window) >= earliest)
        | (lead("first").over(route_day_window) <= latest)
    )
    return (
        slots.withColumn("visited_day", explode(search_days))
        .withColumn("poolable", when(is_poolable, col("trips")).otherwise(0))
        .filter(col("visited_day") == unix_date("date"))
        .groupBy("date")
        .agg(
            F.sum("trips").alias("solo_trips"),
            F.sum("poolable").alias("poolable_trips"),
        )
        .withColumn("percentage", percentage("poolable_trips", "solo_trips"))
    )


def daily_peak_passengers_on_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent passengers for each day."""
    return peak_on_board(load(spark, data_dir, "trips"))


def poolable_solo_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of solo trips with another on the same route within five minutes."""
    return poolable_share(load(spark, data_dir, "trips"))

"""Forecast daily passenger shares from the recent level and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    median,
    row_number,
    sequence,
    weekday,
)

from ridemix.functions.buckets import KNOWN_COUNT_BUCKETS
from ridemix.functions.periods import JANUARY_2021, DateRange
from ridemix.models.training import split_by_date
from ridemix.plans.common import KNOWN_SHARES_AGG, filter_known_count_trips
from ridemix.sources.tables import load

# Exponential decay half-lives, in weeks, for the recent level and weekly seasonality.
LEVEL_HALF_LIFE = 4
SEASONALITY_HALF_LIFE = 26

# Prior strengths: the trips a weekday needs for its own data to weigh as much as the prior.
_SEASONALITY_PRIOR_TRIPS = 200
_LEVEL_PRIOR_TRIPS = 2000


def forecast_shares(trips: DataFrame, dates: DateRange) -> DataFrame:
    """Forecast the five known buckets' percentages for each date, using trips before the range.

    Each weekday's forecast is the exponentially weighted mean of its past daily shares. Weekdays
    with few trips are shrunk towards a prior: the recent share across all weekdays, multiplied by
    that weekday's long-term seasonal factor. The result is empty if there is no history.
    """
    history, _ = split_by_date(filter_known_count_trips(trips), dates.first)
    target_window = Window.partitionBy("target")
    long_term_share = col("lasting") / F.sum("lasting").over(target_window)
    recent_share = col("recent") / F.sum("recent").over(target_window)
    seasonal_factor = (
        col("own_lasting") / long_term_share + _SEASONALITY_PRIOR_TRIPS
    ) / (F.sum("own_lasting").over(target_window) + _SEASONALITY_PRIOR_TRIPS)
    weight = col("own_recent") + _LEVEL_PRIOR_TRIPS * recent_share * seasonal_factor
    numerators = {
        bucket.percentage_column: f"100 * sum(if(bucket = '{bucket.label}', weight, 0))"
        for bucket in KNOWN_COUNT_BUCKETS
    }
    target_dates = F.filter(dates.days(), lambda day: weekday(day) == col("target"))
    return (
        _aggregate_weekday_history(_normalize_history(history))
        .withColumn("weight", weight)
        .groupBy("target")
        .agg(
            *(
                (expr(sql) / F.sum("weight")).alias(name)
                for name, sql in numerators.items()
            )
        )
        .select(explode(target_dates).alias("date"), *numerators)
    )


def _normalize_history(history: DataFrame) -> DataFrame:
    """Return daily ``trips`` per bucket, rescaled to the median volume for that weekday.

    This prevents a day with a spike in records from outweighing other days.
    """
    weekday_window = Window.partitionBy("weekday")
    return (
        KNOWN_SHARES_AGG.by(history, "date")
        .withColumn("weekday", weekday("date"))
        .withColumn(
            "weeks_back", row_number().over(weekday_window.orderBy(desc("date"))) - 1
        )
        .withColumn("scale", median("trips").over(weekday_window) / col("trips"))
        .select("weekday", "weeks_back", "scale", KNOWN_SHARES_AGG.long())
        .withColumn("trips", col("trips") * col("scale"))
    )


def _aggregate_weekday_history(daily_counts: DataFrame) -> DataFrame:
    """Compute long-term and recent time-decayed trip counts per ``target`` weekday and bucket.

    Counts are summed over all days and, in the ``own_`` columns, over the target weekday only.
    Every day contributes to all seven weekdays, so even one without history gets a forecast.
    """
    agg_exprs = []
    for name, half_life in (
        ("lasting", SEASONALITY_HALF_LIFE),
        ("recent", LEVEL_HALF_LIFE),
    ):
        decayed_trips = f"trips * pow(0.5, weeks_back / {half_life})"
        agg_exprs += [
            f"sum({decayed_trips}) AS {name}",
            f"sum(if(weekday = target, {decayed_trips}, 0)) AS own_{name}",
        ]
    return (
        daily_counts.withColumn("target", explode(sequence(lit(0), lit(6))))
        .groupBy("target", "bucket")
        .agg(*map(expr, agg_exprs))
    )


def daily_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily passenger shares for January 2021."""
    return forecast_shares(load(spark, data_dir, "trips"), JANUARY_2021)

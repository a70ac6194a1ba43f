"""DuckDB SQL for the daily tables."""

from ridemix.plans.common_sql import (
    DATED_TRIPS,
    DAY_PERCENTAGE,
    MIN_MAX_AMOUNT_AGGS,
    VALID_COUNT_TRIPS,
    percent,
    wide_columns,
)

TRIPS_IN_DATE_RANGE = f"""
    SELECT date, tpep_pickup_datetime, passenger_count, total_amount, bucket
    FROM {DATED_TRIPS} WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
"""

DAILY_COUNT_STATS = f"""
    SELECT date, passenger_count, count(*) AS trips, {MIN_MAX_AMOUNT_AGGS} FROM {DATED_TRIPS} GROUP BY ALL
"""

DAILY_BUCKET_COUNTS = f"""
    SELECT date,
           count(*) FILTER (WHERE bucket = 'null') AS pnull,
           count(*) FILTER (WHERE bucket = 'zero') AS p0,
           count(*) FILTER (WHERE bucket = '1p') AS p1,
           count(*) FILTER (WHERE bucket = '2p') AS p2,
           count(*) FILTER (WHERE bucket = '3p') AS p3,
           count(*) FILTER (WHERE bucket = '4p_plus') AS pg3,
           count(*) AS trips,
           sum(passenger_count)::BIGINT AS passengers
    FROM {VALID_COUNT_TRIPS} GROUP BY date
"""

DAILY_SHARE_EXTREMES_HISTORY = f"""
    SELECT date, {wide_columns(extremes=True)} FROM {VALID_COUNT_TRIPS} GROUP BY date
"""

DAILY_SHARE_FROM_COUNT_STATS = f"""
    SELECT date, {wide_columns(extremes=True, empty="0")} FROM {VALID_COUNT_TRIPS} GROUP BY date
"""

_RUNNING_SHARE = percent(
    "sum(count(passenger_count)) OVER (PARTITION BY date ORDER BY passenger_count)",
    "sum(count(passenger_count)) OVER (PARTITION BY date)",
)

DAILY_SHARE_LONG = f"""
    SELECT date, passenger_count, count(*) AS trips, {DAY_PERCENTAGE},
           CASE WHEN passenger_count IS NOT NULL THEN {_RUNNING_SHARE} END AS cumulative_percentage
    FROM {VALID_COUNT_TRIPS} GROUP BY date, passenger_count
"""

"""DuckDB SQL for daily shares by distance band and by category."""

from ridemix.plans.common_sql import (
    DATED_TRIPS,
    DAY_PERCENTAGE,
    MIN_MAX_AMOUNT_AGGS,
    percent,
)

DAILY_DISTANCE_BAND_SHARE = f"""
    WITH banded AS (
        SELECT date, total_amount,
               CASE WHEN trip_distance IS NULL OR NOT isfinite(trip_distance) OR trip_distance < 0
                        THEN 'unknown'
                    WHEN trip_distance < 1 THEN 'under_1'
                    WHEN trip_distance < 3 THEN '1_to_3'
                    WHEN trip_distance < 10 THEN '3_to_10'
                    ELSE '10_plus' END AS band
        FROM {DATED_TRIPS}
    ),
    grid AS (
        SELECT date, count(*) AS day_trips,
               unnest(['under_1', '1_to_3', '3_to_10', '10_plus', 'unknown']) AS band
        FROM banded GROUP BY date
    )
    SELECT date, band, count(banded.band) AS trips,
           {percent("count(banded.band)", "day_trips")} AS percentage, {MIN_MAX_AMOUNT_AGGS}
    FROM grid LEFT JOIN banded USING (date, band)
    GROUP BY date, band, day_trips
"""

EVENT_TYPE_DAILY_SHARE = f"""
    SELECT date, event_type, count(*) AS records, {DAY_PERCENTAGE}, {MIN_MAX_AMOUNT_AGGS}
    FROM (SELECT ts::DATE AS date, event_type, value AS total_amount FROM events)
    WHERE date IS NOT NULL
    GROUP BY date, event_type
"""

"""DuckDB SQL for passenger shares by zone and borough."""

from ridemix.plans.common_sql import (
    DATED_TRIPS,
    DAY_PERCENTAGE,
    MIN_MAX_AMOUNT_AGGS,
    VALID_COUNT_TRIPS,
    percent,
    wide_columns,
)

ZONE_DAILY_SHARE_EXTREMES = f"""
    SELECT date, pulocationid, borough, zone_name, count(*) AS trips, {wide_columns(extremes=True)}
    FROM {VALID_COUNT_TRIPS} LEFT JOIN zones ON locationid = pulocationid
    GROUP BY date, pulocationid, borough, zone_name
"""

BOROUGH_FLOW_SHARE = f"""
    SELECT pickup_month,
           coalesce(origin.borough, 'Unknown') AS pickup_borough,
           coalesce(destination.borough, 'Unknown') AS dropoff_borough,
           count(*) AS trips, {wide_columns()}
    FROM {VALID_COUNT_TRIPS}
    LEFT JOIN zones AS origin ON origin.locationid = pulocationid
    LEFT JOIN zones AS destination ON destination.locationid = dolocationid
    GROUP BY 1, 2, 3
"""

ZONE_DAILY_SHARE_GAP_FILLED = f"""
    WITH known AS (
        SELECT pulocationid, count(*) AS known_trips, date AS as_of, {wide_columns()}
        FROM {VALID_COUNT_TRIPS} GROUP BY pulocationid, date
    ),
    grid AS (SELECT locationid, DATE '2020-01-01' + unnest(range(31))::INTEGER AS date FROM zones)
    SELECT locationid, date, CASE WHEN as_of = date THEN known_trips ELSE 0 END AS trips,
           known.* EXCLUDE (pulocationid, known_trips)
    FROM grid ASOF LEFT JOIN known ON locationid = pulocationid AND date >= as_of
"""

ZONE_ROLLING_WEEK_SHARE = f"""
    SELECT last_day.pulocationid, last_day.date, count(*) AS week_trips,
           count(DISTINCT trip.date)::INTEGER AS active_days, {wide_columns()}
    FROM (SELECT DISTINCT pulocationid, date FROM {VALID_COUNT_TRIPS}) AS last_day
    JOIN {VALID_COUNT_TRIPS} AS trip ON trip.pulocationid = last_day.pulocationid
                       AND trip.date BETWEEN last_day.date - 6 AND last_day.date
    GROUP BY 1, 2
"""

ZONE_YEAR_OVER_YEAR_SHARE = f"""
    SELECT *,
           {percent("trips_before", "sum(trips_before) OVER same_zone")} AS percentage_before,
           {percent("trips_after", "sum(trips_after) OVER same_zone")} AS percentage_after,
           round(percentage_after - percentage_before, 2) AS change_points
    FROM (
        SELECT pulocationid, bucket,
               count(*) FILTER (WHERE year(date) = 2020) AS trips_before,
               count(*) FILTER (WHERE year(date) = 2021) AS trips_after
        FROM {VALID_COUNT_TRIPS}
        WHERE pulocationid IS NOT NULL AND pickup_month IN (DATE '2020-01-01', DATE '2021-01-01')
        GROUP BY ALL
    )
    WINDOW same_zone AS (PARTITION BY pulocationid)
"""

DAILY_ZONE_SHARE_WIDE = f"""
    WITH seen AS (
        SELECT date, locationid, {DAY_PERCENTAGE}, {MIN_MAX_AMOUNT_AGGS}
        FROM {DATED_TRIPS} LEFT JOIN zones ON locationid = pulocationid
        GROUP BY date, locationid
    ),
    grid AS (
        SELECT date, unnest(list_prepend(NULL, (SELECT list(locationid) FROM zones))) AS locationid
        FROM (SELECT DISTINCT date FROM seen)
    )
    SELECT grid.*, coalesce(percentage, 0) AS percentage, max_amount, min_amount
    FROM grid
    LEFT JOIN seen ON seen.date = grid.date AND seen.locationid IS NOT DISTINCT FROM grid.locationid
"""

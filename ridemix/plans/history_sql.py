"""DuckDB SQL for the historical share tables."""

from ridemix.plans.common_sql import (
    DAY_PERCENTAGE,
    MIN_MAX_AMOUNT_AGGS,
    VALID_COUNT_TRIPS,
    build_bucket_stats_sql,
    wide_columns,
)

MONTHLY_SHARE_BACKFILL = f"""
    SELECT date, pickup_month, count(*) AS trips, {wide_columns()}
    FROM {VALID_COUNT_TRIPS} GROUP BY date, pickup_month
"""

DAILY_SHARE_LATE_TRIP_UPSERT = f"""
    SELECT * FROM ({build_bucket_stats_sql(VALID_COUNT_TRIPS)})
    JOIN (
        SELECT date, CASE count(*) FILTER (WHERE loaded_at < TIMESTAMP '2020-02-02')
                         WHEN count(*) THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated'
                     END AS day_status
        FROM {VALID_COUNT_TRIPS} GROUP BY date
    ) USING (date)
"""

MONTHLY_WIDE_TABLES_UNION = f"""
    WITH seen AS (
        SELECT date, passenger_count, {DAY_PERCENTAGE}, {MIN_MAX_AMOUNT_AGGS},
               coalesce(max(passenger_count) OVER (PARTITION BY pickup_month), -1) AS month_top,
               coalesce(max(passenger_count) OVER (), -1) AS top
        FROM {VALID_COUNT_TRIPS} GROUP BY date, pickup_month, passenger_count
    ),
    grid AS (
        SELECT date, month_top, unnest(list_prepend(NULL, range(top + 1))) AS slot
        FROM (SELECT DISTINCT date, month_top, top FROM seen)
    )
    SELECT grid.date, coalesce(slot::VARCHAR, 'null') AS bucket,
           coalesce(percentage, 0) AS percentage,
           coalesce(max_amount, 0) AS max_amount, coalesce(min_amount, 0) AS min_amount,
           slot IS NULL OR slot <= grid.month_top AS in_month_table
    FROM grid LEFT JOIN seen ON seen.date = grid.date AND passenger_count IS NOT DISTINCT FROM slot
"""

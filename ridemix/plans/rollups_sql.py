"""DuckDB SQL for passenger share rollups at different time grains and with subtotals."""

from ridemix.plans.common_sql import (
    MIN_MAX_AMOUNT_AGGS,
    VALID_COUNT_TRIPS,
    percent,
    wide_columns,
)

HOURLY_PASSENGER_SHARE = f"""
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips,
           {wide_columns()}, {MIN_MAX_AMOUNT_AGGS}
    FROM {VALID_COUNT_TRIPS} GROUP BY 1
"""

WEEKDAY_HOUR_SHARE_PROFILE = f"""
    SELECT *, {percent("trips", "sum(trips) OVER same_hour")} AS percentage,
           (trips / sum(trips) OVER same_hour)
               / (sum(trips) OVER (PARTITION BY bucket) / sum(trips) OVER ()) AS lift
    FROM (
        SELECT isodow(date)::INTEGER AS weekday, hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
               bucket, count(*) AS trips
        FROM {VALID_COUNT_TRIPS} GROUP BY ALL
    )
    WINDOW same_hour AS (PARTITION BY weekday, pickup_hour)
"""

SHARE_ROLLUP_BY_PERIOD = f"""
    SELECT grain, period_start, bucket, count(*) AS trips,
           {percent("count(*)", "sum(count(*)) OVER same_period")} AS percentage, {MIN_MAX_AMOUNT_AGGS}
    FROM (
        SELECT *, date_trunc(grain, date)::DATE AS period_start
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM {VALID_COUNT_TRIPS})
    )
    GROUP BY grain, period_start, bucket
    WINDOW same_period AS (PARTITION BY grain, period_start)
"""

VENDOR_PAYMENT_SHARE_TOTALS = f"""
    SELECT CASE grouping(vendorid, payment_type)
               WHEN 0 THEN 'vendor_payment' WHEN 1 THEN 'vendor' WHEN 2 THEN 'payment' ELSE 'all'
           END AS grouped_by,
           vendorid, payment_type, count(*) AS trips, {wide_columns()}
    FROM {VALID_COUNT_TRIPS} GROUP BY CUBE (vendorid, payment_type) HAVING count(*) > 0
"""

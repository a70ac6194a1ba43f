"""DuckDB reference queries for the trip amount reports."""

from ridemix.plans.common_sql import DATED_TRIPS, VALID_AMOUNT_TRIPS, percent

DAILY_REVENUE_SHARE = f"""
    SELECT date, bucket, count(*) AS paid_trips, sum(total_amount) AS revenue,
           100 * revenue / sum(revenue) OVER (PARTITION BY date) AS revenue_percentage,
           revenue / paid_trips AS amount_per_trip,
           revenue / nullif(sum(passenger_count), 0) AS amount_per_passenger
    FROM {VALID_AMOUNT_TRIPS} WHERE total_amount > 0 GROUP BY date, bucket
"""

DAILY_EXTREME_TRIPS = f"""
    SELECT date, bucket, kind, total_amount, tpep_pickup_datetime, pulocationid, dolocationid,
           passenger_count,
           count(*) OVER (PARTITION BY date, bucket, kind, total_amount) AS tied_trips
    FROM (SELECT *, unnest(['dearest', 'cheapest']) AS kind FROM {VALID_AMOUNT_TRIPS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date, bucket, kind
        ORDER BY CASE kind WHEN 'dearest' THEN -total_amount ELSE total_amount END,
                 tpep_pickup_datetime, pulocationid NULLS LAST, dolocationid NULLS LAST,
                 passenger_count NULLS LAST
    )
"""

ZONE_TOP_TRIPS = f"""
    SELECT pulocationid, pickup_month,
           (row_number() OVER (
               PARTITION BY pulocationid, pickup_month
               ORDER BY total_amount DESC, tpep_pickup_datetime, dolocationid NULLS LAST,
                        passenger_count NULLS LAST
           ))::INTEGER AS place,
           total_amount, tpep_pickup_datetime, dolocationid, passenger_count
    FROM (
        SELECT DISTINCT pulocationid, pickup_month, total_amount, tpep_pickup_datetime,
                        dolocationid, passenger_count
        FROM {DATED_TRIPS} WHERE pulocationid IS NOT NULL AND isfinite(total_amount)
    )
    QUALIFY place <= 10
"""

DAILY_AMOUNT_QUANTILES = f"""
    SELECT date, bucket, trips,
           amounts[(5 * trips + 99) // 100] AS p05,
           amounts[(50 * trips + 99) // 100] AS p50,
           amounts[(95 * trips + 99) // 100] AS p95
    FROM (
        SELECT date, bucket, count(*) AS trips, list(total_amount ORDER BY total_amount) AS amounts
        FROM {VALID_AMOUNT_TRIPS} GROUP BY date, bucket
    )
"""

AMOUNT_HISTOGRAM = f"""
    SELECT *, {percent("sum(trips) OVER up_to_bin", "sum(trips) OVER all_bins")}
                  AS cumulative_percentage
    FROM (
        SELECT pickup_month, bucket, floor(total_amount / 5) * 5 AS bin_start, count(*) AS trips
        FROM {VALID_AMOUNT_TRIPS} GROUP BY ALL
    )
    WINDOW all_bins AS (PARTITION BY pickup_month, bucket),
           up_to_bin AS (PARTITION BY pickup_month, bucket ORDER BY bin_start)
"""

AMOUNT_OUTLIER_TRIPS = f"""
    SELECT tpep_pickup_datetime, passenger_count, trip_distance, total_amount,
           quantile_disc(total_amount, 0.5) OVER peer_group AS median_amount,
           count(*) OVER peer_group AS peers,
           CASE WHEN total_amount > 4 * median_amount THEN 'high'
                WHEN total_amount < median_amount / 4 THEN 'low' END AS direction
    FROM {DATED_TRIPS}
    WHERE isfinite(total_amount) AND total_amount > 0
      AND isfinite(trip_distance) AND trip_distance > 0
    WINDOW peer_group AS (PARTITION BY pickup_month, floor(trip_distance))
    QUALIFY direction IS NOT NULL
"""

"""DuckDB SQL equivalents of the final outputs of the first-report streaming jobs."""

from ridemix.plans.common_sql import build_bucket_stats_sql, kept, percent, wide_columns

_FIRST_REPORTS = kept(
    "(SELECT DISTINCT * FROM trip_feed WHERE revision = 0 AND NOT voided)"
)

STREAM_DAILY_SHARE_EXTREMES = build_bucket_stats_sql(_FIRST_REPORTS)

STREAM_SLIDING_BOROUGH_SHARE = f"""
    SELECT date_trunc('hour', tpep_pickup_datetime)
               + to_minutes(15 * (minute(tpep_pickup_datetime) // 15 - back)) AS window_start,
           coalesce(borough, 'Unknown') AS borough, count(*) AS trips, {wide_columns()}
    FROM (SELECT *, unnest(range(4)) AS back FROM {_FIRST_REPORTS})
    LEFT JOIN zones ON locationid = pulocationid
    GROUP BY 1, 2
"""

STREAM_CLOSED_DAY_SHARE = f"""
    SELECT *, {percent("trips", "sum(trips) OVER (PARTITION BY date)")} AS percentage
    FROM (
        SELECT date, bucket,
               count(*) FILTER (WHERE sent_at < date + INTERVAL 30 HOURS) AS trips,
               count(*) FILTER (WHERE sent_at >= date + INTERVAL 30 HOURS) AS late_trips
        FROM {_FIRST_REPORTS} GROUP BY date, bucket
    )
"""

STREAM_LATE_MESSAGES = f"""
    SELECT * EXCLUDE (date, pickup_month, bucket)
    FROM {_FIRST_REPORTS} WHERE sent_at >= date + INTERVAL 30 HOURS
"""

STREAM_RECORD_AMOUNT_ALERTS = f"""
    SELECT message_id, sent_at, date, bucket, total_amount,
           max(total_amount) OVER (
               PARTITION BY date, bucket ORDER BY sent_at, message_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS previous_max
    FROM {_FIRST_REPORTS} WHERE isfinite(total_amount)
    QUALIFY previous_max IS NULL OR total_amount > previous_max
"""

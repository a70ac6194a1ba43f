"""DuckDB SQL equivalents of the final outputs of the streaming jobs that apply corrections."""

from ridemix.plans.common_sql import build_bucket_stats_sql, kept

STREAM_TRIP_UPSERT = """
    SELECT trip_id, message_id, revision, tpep_pickup_datetime, passenger_count, total_amount,
           pulocationid
    FROM trip_feed
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC, message_id DESC) = 1
        AND NOT voided
"""

STREAM_CORRECTED_DAILY_SHARE = build_bucket_stats_sql(kept(f"({STREAM_TRIP_UPSERT})"))

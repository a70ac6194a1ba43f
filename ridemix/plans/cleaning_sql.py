"""DuckDB SQL for daily shares after deduplicating trips or netting out refunds."""

from ridemix.plans.common_sql import FINITE_AMOUNT, COLUMNS, VALID_COUNT_TRIPS, percent

_SHARE = percent("trips", "sum(trips) OVER (PARTITION BY date)")

DAILY_SHARE_WITHOUT_REPEATS = f"""
    SELECT *, {_SHARE} AS percentage
    FROM (
        SELECT date, bucket, count(*) FILTER (WHERE copy = 1) AS trips,
               count(*) FILTER (WHERE copy > 1) AS repeats_dropped
        FROM (SELECT *, row_number() OVER (PARTITION BY {COLUMNS}) AS copy FROM {VALID_COUNT_TRIPS})
        GROUP BY date, bucket
    )
"""

_TRIP_KEY_COLUMNS = """vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                passenger_count, abs(amount)"""

DAILY_EXTREMES_NET_OF_REFUNDS = f"""
    WITH signed AS (
        SELECT *, {FINITE_AMOUNT} AS amount, coalesce(amount < 0, false) AS refund FROM {VALID_COUNT_TRIPS}
    ),
    queued AS (SELECT *, row_number() OVER (PARTITION BY {_TRIP_KEY_COLUMNS}, refund) AS turn FROM signed),
    matched AS (
        SELECT *, count(*) OVER (PARTITION BY {_TRIP_KEY_COLUMNS}, turn) = 2 AS paired FROM queued
    ),
    counted AS (
        SELECT date, bucket,
               count(*) FILTER (WHERE NOT refund AND NOT paired) AS trips,
               count(*) FILTER (WHERE refund AND paired) AS cancelled,
               count(*) FILTER (WHERE refund AND NOT paired) AS unmatched_refunds,
               max(amount) FILTER (WHERE NOT refund AND NOT paired) AS max_amount,
               min(amount) FILTER (WHERE NOT refund AND NOT paired) AS min_amount
        FROM matched GROUP BY date, bucket
    )
    SELECT date, bucket, trips, cancelled, unmatched_refunds, {_SHARE} AS percentage,
           max_amount, min_amount
    FROM counted
"""

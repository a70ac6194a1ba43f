"""DuckDB SQL for the monthly range of passenger counts."""

from ridemix.plans.common_sql import VALID_COUNT_TRIPS

MONTHLY_PASSENGER_COUNT_RANGE = f"""
    SELECT pickup_month, max_count,
           count(*) FILTER (WHERE passenger_count = max_count) AS trips_at_max,
           coalesce(max_count::BIGINT + 1 - count(DISTINCT passenger_count), 0) AS unseen_counts,
           coalesce(1 + 3 * (max_count::BIGINT + 2), 4) AS wide_columns
    FROM (SELECT *, max(passenger_count) OVER (PARTITION BY pickup_month) AS max_count FROM {VALID_COUNT_TRIPS})
    GROUP BY pickup_month, max_count
"""

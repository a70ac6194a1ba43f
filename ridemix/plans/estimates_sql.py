"""DuckDB SQL for frequent routes. The other estimates are tested against their error bounds."""

from ridemix.plans.common_sql import VALID_COUNT_TRIPS

APPROX_FREQUENT_ROUTES = f"""
    SELECT bucket, pulocationid, dolocationid, count(*) AS estimated_trips,
           (sum(count(*)) OVER (PARTITION BY bucket))::BIGINT AS bucket_trips
    FROM {VALID_COUNT_TRIPS} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY bucket, pulocationid, dolocationid
    QUALIFY 200 * estimated_trips >= bucket_trips
"""

"""DuckDB SQL for the trip data quality checks."""

from ridemix.plans.common_sql import (
    ALL_BUCKETS,
    FINITE_AMOUNT,
    COLUMN_TYPES,
    VALID_COUNT_TRIPS,
    percent,
)

_QUALITY_CHECKS = {
    "no_pickup": "tpep_pickup_datetime IS NULL",
    "future_pickup": "tpep_pickup_datetime > loaded_at",
    "ends_before_start": "tpep_dropoff_datetime < tpep_pickup_datetime",
    "unknown_count": "passenger_count IS NULL",
    "negative_count": "passenger_count < 0",
    "no_amount": f"{FINITE_AMOUNT} IS NULL",
    "negative_amount": f"{FINITE_AMOUNT} < 0",
}
_VIOLATION_COUNTS = [
    f"count(*) FILTER (WHERE {check}) AS {name}"
    for name, check in _QUALITY_CHECKS.items()
]

TRIP_QUALITY_BY_LOAD = f"""
    SELECT loaded_at::DATE AS load_date, count(*) AS trips,
           {", ".join(_VIOLATION_COUNTS)},
           count(*) FILTER (WHERE ({" OR ".join(_QUALITY_CHECKS.values())}) IS NOT TRUE) AS clean
    FROM trips GROUP BY 1
"""

TRIP_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           '{name}' AS column_name, count(*) AS trips, count(*) - count(cell) AS missing_values,
           count(DISTINCT cell) AS distinct_values,
           min(cell)::DOUBLE AS min_value, max(cell)::DOUBLE AS max_value
    FROM (SELECT *, CASE WHEN isfinite({name}::DOUBLE) THEN {name} END AS cell FROM trips)
    GROUP BY 1
    """
    for name, sql_type in COLUMN_TYPES.items()
    if sql_type not in ("TIMESTAMP", "VARCHAR")
)

DAILY_SHARE_RESTATEMENT = f"""
    SELECT *,
           {percent("first_trips", "sum(first_trips) OVER same_day")} AS first_percentage,
           {percent("final_trips", "sum(final_trips) OVER same_day")} AS final_percentage
    FROM (
        SELECT date, bucket, count(*) FILTER (WHERE loaded_at::DATE <= date + 1) AS first_trips,
               count(*) AS final_trips
        FROM {VALID_COUNT_TRIPS}
        WHERE date IN (SELECT date FROM {VALID_COUNT_TRIPS} WHERE loaded_at::DATE > date + 1)
        GROUP BY date, bucket
    )
    WINDOW same_day AS (PARTITION BY date)
"""

DAILY_SHARE_ANOMALIES = f"""
    WITH days AS (
        SELECT date, count(*) AS day_trips, unnest({ALL_BUCKETS}) AS bucket
        FROM {VALID_COUNT_TRIPS} GROUP BY date
    ),
    cells AS (
        SELECT date, bucket, count(trip.date) AS trips, day_trips
        FROM days LEFT JOIN {VALID_COUNT_TRIPS} AS trip USING (date, bucket)
        GROUP BY date, bucket, day_trips
    ),
    compared AS (
        SELECT today.*, sum(past.trips) / sum(past.day_trips) AS usual_share
        FROM cells AS today
        JOIN cells AS past ON past.bucket = today.bucket
                          AND past.date BETWEEN today.date - 28 AND today.date - 1
        GROUP BY ALL
    )
    SELECT *, (trips - day_trips * usual_share)
                  / sqrt(day_trips * usual_share * (1 - usual_share)) AS score
    FROM compared WHERE usual_share > 0 AND usual_share < 1 AND abs(score) > 3.29
"""

MISSING_COUNT_STREAKS = f"""
    WITH bad AS (
        SELECT vendorid, date, count(*) AS trips, count(*) - count(passenger_count) AS missing
        FROM {VALID_COUNT_TRIPS} WHERE vendorid IS NOT NULL GROUP BY vendorid, date HAVING missing > trips / 2
    ),
    marked AS (
        SELECT *, CASE WHEN lag(date) OVER vendor IS DISTINCT FROM date - 1 THEN date END AS opens
        FROM bad WINDOW vendor AS (PARTITION BY vendorid ORDER BY date)
    )
    SELECT vendorid, first_date, max(date) AS last_date, count(*)::INTEGER AS days,
           sum(trips)::BIGINT AS trips, sum(missing)::BIGINT AS unknown_count_trips
    FROM (SELECT *, max(opens) OVER (PARTITION BY vendorid ORDER BY date) AS first_date FROM marked)
    GROUP BY vendorid, first_date
"""

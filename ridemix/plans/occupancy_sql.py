"""DuckDB SQL for peak concurrent passengers and poolable solo trips."""

from ridemix.plans.common_sql import percent

DAILY_PEAK_PASSENGERS_ON_BOARD = """
    WITH rides AS (
        SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, passenger_count
        FROM trips
        WHERE passenger_count > 0 AND dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOURS
    ),
    instants AS (
        SELECT pickup AS instant FROM rides UNION SELECT dropoff::DATE::TIMESTAMP FROM rides
    )
    SELECT instant::DATE AS date, sum(passenger_count)::BIGINT AS peak_passengers,
           instant AS peak_at, count(*) AS trips_at_peak
    FROM instants JOIN rides ON pickup <= instant AND instant < dropoff
    GROUP BY instant
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY peak_passengers DESC, instant) = 1
"""

POOLABLE_SOLO_TRIPS = f"""
    WITH solo AS (
        SELECT DISTINCT pulocationid, dolocationid, tpep_pickup_datetime AS pickup,
                        tpep_dropoff_datetime
        FROM trips
        WHERE passenger_count = 1 AND pickup IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    ),
    searched AS (
        SELECT pickup::DATE AS date, count(*) OVER (
            PARTITION BY pulocationid, dolocationid ORDER BY epoch_us(pickup)
            RANGE BETWEEN 300000000 PRECEDING AND 300000000 FOLLOWING
        ) AS near
        FROM solo
    )
    SELECT date, count(*) AS solo_trips, count(*) FILTER (WHERE near > 1) AS poolable_trips,
           {percent("poolable_trips", "solo_trips")} AS percentage
    FROM searched GROUP BY date
"""

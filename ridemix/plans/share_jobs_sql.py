"""DuckDB SQL for the results of the publishing jobs."""

from __future__ import annotations

from ridemix.plans.common_sql import (
    PARSED_CSV_TRIPS,
    MIN_MAX_AMOUNT_AGGS,
    build_dated_trips_sql,
    kept,
    percent,
    wide_columns,
)

_JANUARY_2020_TRIPS = f"(SELECT * FROM {build_dated_trips_sql(PARSED_CSV_TRIPS)} WHERE pickup_month = DATE '2020-01-01')"
_VALID_COUNT_TRIPS = f"(SELECT * FROM {_JANUARY_2020_TRIPS} WHERE bucket IS NOT NULL)"


def _build_every_count_sql(source: str, measures: str) -> str:
    return f"""
        WITH rides AS MATERIALIZED (SELECT date, passenger_count, total_amount FROM {source}),
        days AS (
            SELECT date, count(*) AS day_trips, sum(passenger_count) AS passengers
            FROM rides GROUP BY date
        ),
        grid AS (
            SELECT days.*, unnest(list_prepend(
                NULL, range(coalesce((SELECT max(passenger_count) FROM rides), -1) + 1)
            )) AS slot
            FROM days
        ),
        totals AS (
            SELECT date, passenger_count, count(*) AS trips, {MIN_MAX_AMOUNT_AGGS} FROM rides GROUP BY ALL
        )
        SELECT grid.date, coalesce(slot::VARCHAR, 'null') AS bucket, {measures}
        FROM grid
        LEFT JOIN totals ON totals.date = grid.date AND passenger_count IS NOT DISTINCT FROM slot
    """


_SHARE = percent("coalesce(trips, 0)", "day_trips")
_ZERO_FILLED_EXTREMES = (
    "coalesce(max_amount, 0) AS max_amount, coalesce(min_amount, 0) AS min_amount"
)
_INTEGER_PERCENTAGES = ", ".join(
    "({})::INTEGER AS percentage_{}".format(
        percent(f"count(*) FILTER (WHERE bucket = '{label}')", "count(*)", decimals=0),
        label,
    )
    for label in ("zero", "1p", "2p", "3p", "4p_plus")
)

DAILY_PASSENGER_SHARE_JOB = (
    f"SELECT date, {wide_columns()} FROM {_VALID_COUNT_TRIPS} GROUP BY date"
)

DAILY_SHARE_EXTREMES_JOB = f"""
    SELECT date, {wide_columns(extremes=True, empty="0")} FROM {_VALID_COUNT_TRIPS} GROUP BY date
"""

DAILY_SHARE_EVERY_COUNT_JOB = _build_every_count_sql(
    _VALID_COUNT_TRIPS, f"{_SHARE} AS percentage, {_ZERO_FILLED_EXTREMES}"
)

DAILY_SHARE_EVERY_COUNT_SQL_JOB = _build_every_count_sql(
    _VALID_COUNT_TRIPS,
    f"({_SHARE})::DECIMAL(6, 2) AS percentage, {_ZERO_FILLED_EXTREMES}",
)

DAILY_TRIPS_PER_100_PASSENGERS_JOB = _build_every_count_sql(
    _JANUARY_2020_TRIPS,
    percent("coalesce(trips, 0)", "passengers")
    + " AS trips_per_100_passengers, max_amount, min_amount",
)

DAILY_SHARE_REPORT_JOB = f"""
    SELECT strftime(tpep_pickup_datetime, '%d.%m.%Y') AS date, {_INTEGER_PERCENTAGES}
    FROM {kept(PARSED_CSV_TRIPS)}
    WHERE pickup_month = DATE '2021-01-01' AND passenger_count IS NOT NULL
    GROUP BY 1
"""

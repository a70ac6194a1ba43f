"""DuckDB SQL for the expected output of the ingestion jobs."""

from ridemix.plans.common_sql import (
    COLUMNS,
    PARSED_CSV_TRIPS,
    MIN_MAX_AMOUNT_AGGS,
    build_dated_trips_sql,
)
from ridemix.plans.inspection_sql import VALIDATED_LINES

CSV_LOAD_TRIPS = (
    f"SELECT file_id, line_no, {COLUMNS} FROM {VALIDATED_LINES} WHERE finding = 'good'"
)

CSV_QUARANTINED_LINES = f"""
    SELECT file_id, line_no, line_text, finding AS reason
    FROM {VALIDATED_LINES} JOIN trip_lines USING (file_id, line_no) WHERE finding != 'good'
"""

CSV_REPLACE_REISSUED_FILES = f"""
    SELECT file_name, date, file_id, count(*) AS trips,
           count(*) - count(passenger_count) AS unknown_count_trips, {MIN_MAX_AMOUNT_AGGS}
    FROM (SELECT file_name, max(file_id) AS file_id FROM trip_lines WHERE line_no = 1 GROUP BY 1)
    JOIN {build_dated_trips_sql(PARSED_CSV_TRIPS)} USING (file_id)
    GROUP BY file_name, date, file_id
"""

_MATCH_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
)
_TRIP_JOIN_CONDITION = " AND ".join(
    f"trips.{name} IS NOT DISTINCT FROM sent.{name}" for name in _MATCH_COLUMNS
)

MERGE_CSV_INTO_TRIPS = f"""
    WITH sent AS (
        SELECT * FROM {build_dated_trips_sql(PARSED_CSV_TRIPS)}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {", ".join(_MATCH_COLUMNS)} ORDER BY file_id DESC, line_no DESC
        )
    ),
    merged AS (
        SELECT coalesce(trips.tpep_pickup_datetime::DATE, sent.date) AS date,
               coalesce(sent.passenger_count, trips.passenger_count) AS passenger_count,
               coalesce(trips.total_amount, sent.total_amount) AS total_amount,
               trips.loaded_at IS NULL AS is_new, trips.passenger_count AS old_count
        FROM trips FULL JOIN sent ON {_TRIP_JOIN_CONDITION}
    )
    SELECT date, passenger_count, count(*) AS trips, count(*) FILTER (WHERE is_new) AS inserted,
           count(*) FILTER (WHERE NOT is_new AND old_count IS DISTINCT FROM passenger_count)
               AS updated,
           {MIN_MAX_AMOUNT_AGGS}
    FROM merged GROUP BY date, passenger_count
"""

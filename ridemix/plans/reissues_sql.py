"""DuckDB SQL for the changes between consecutive versions of delivered files."""

from ridemix.plans.common_sql import PARSED_CSV_TRIPS, build_dated_trips_sql

_MATCH_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
)
_TRIP_KEY = ", ".join(_MATCH_COLUMNS)


def _build_line_count_sql(file_id_column: str, columns: tuple[str, ...]) -> str:
    match_condition = " AND ".join(
        f"sent.{name} IS NOT DISTINCT FROM stated.{name}" for name in columns
    )
    return f"(SELECT count(*) FROM sent WHERE sent.file_id = stated.{file_id_column} AND {match_condition})"


CSV_REISSUE_CHANGES = f"""
    WITH files AS (SELECT file_id, file_name FROM trip_lines WHERE line_no = 1),
    issues AS (
        SELECT later.file_id, max(earlier.file_id) AS previous_file_id
        FROM files AS later JOIN files AS earlier USING (file_name)
        WHERE earlier.file_id < later.file_id
        GROUP BY later.file_id
    ),
    sent AS MATERIALIZED (SELECT file_id, {_TRIP_KEY}, passenger_count FROM {build_dated_trips_sql(PARSED_CSV_TRIPS)}),
    stated AS (
        SELECT DISTINCT issues.*, {_TRIP_KEY}, passenger_count
        FROM issues JOIN sent ON sent.file_id IN (issues.file_id, previous_file_id)
    )
    SELECT *,
           {_build_line_count_sql("previous_file_id", (*_MATCH_COLUMNS, "passenger_count"))} AS old_lines,
           {_build_line_count_sql("file_id", (*_MATCH_COLUMNS, "passenger_count"))} AS new_lines,
           CASE WHEN {_build_line_count_sql("previous_file_id", _MATCH_COLUMNS)} = 0 THEN 'added'
                WHEN {_build_line_count_sql("file_id", _MATCH_COLUMNS)} = 0 THEN 'withdrawn'
                ELSE 'amended' END AS change
    FROM stated WHERE old_lines != new_lines
"""

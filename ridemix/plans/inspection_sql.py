"""DuckDB SQL for the CSV validation and schema inference reports."""

from ridemix.plans.common_sql import COLUMN_TYPES, PARSED_CSV_TRIPS, readable

_REQUIRED_COLUMNS = "['tpep_pickup_datetime', 'passenger_count', 'total_amount']"
_PARSE_ERROR_CONDITION = " OR ".join(
    f"({name}_text != '' AND {name} IS NULL)" for name in COLUMN_TYPES
)

VALIDATED_LINES = f"""(
    SELECT *,
           CASE WHEN list_has_all(names, {_REQUIRED_COLUMNS}) IS NOT TRUE THEN 'bad_header'
                WHEN len(fields) != len(names) THEN 'bad_field_count'
                WHEN {_PARSE_ERROR_CONDITION} THEN 'bad_value'
                WHEN tpep_pickup_datetime_text = '' THEN 'no_pickup'
                ELSE 'good' END AS finding
    FROM {PARSED_CSV_TRIPS}
)"""

CSV_VALIDATE_FILES = f"""
    SELECT file_id, count(finding) AS data_lines,
           count(*) FILTER (WHERE finding = 'bad_header') AS bad_header,
           count(*) FILTER (WHERE finding = 'bad_field_count') AS bad_field_count,
           count(*) FILTER (WHERE finding = 'bad_value') AS bad_value,
           count(*) FILTER (WHERE finding = 'no_pickup') AS no_pickup,
           count(*) FILTER (WHERE finding = 'good') AS good_lines,
           min(tpep_pickup_datetime::DATE) FILTER (WHERE finding = 'good') AS first_date,
           max(tpep_pickup_datetime::DATE) FILTER (WHERE finding = 'good') AS last_date
    FROM (SELECT DISTINCT file_id FROM trip_lines) LEFT JOIN {VALIDATED_LINES} USING (file_id)
    GROUP BY file_id
"""

CSV_INFER_SCHEMA = f"""
    WITH cells AS (
        SELECT file_id, line_no, len(fields) AS width, unnest(fields) AS cell,
               generate_subscripts(fields, 1)::INTEGER AS field_no
        FROM (
            SELECT *, string_split(line_text, ',') AS fields FROM trip_lines WHERE line_text != ''
        )
    ),
    counted AS (
        SELECT file_id, field_no, header.cell AS column_name,
               count(*) FILTER (WHERE line.cell != '') AS filled_fields,
               count(*) FILTER (WHERE line.cell = '') AS empty_fields,
               count(*) FILTER (WHERE regexp_full_match(line.cell, '-?[0-9]{{1,9}}')) AS ints,
               count({readable("line.cell", "DOUBLE")}) AS doubles,
               count({readable("line.cell", "TIMESTAMP")}) AS times
        FROM (SELECT * FROM cells WHERE line_no = 1) AS header
        LEFT JOIN (SELECT * FROM cells WHERE line_no > 1) AS line USING (file_id, width, field_no)
        GROUP BY 1, 2, 3
    )
    SELECT file_id, field_no, column_name,
           CASE filled_fields WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN doubles THEN 'double'
                              WHEN times THEN 'timestamp' ELSE 'string' END AS inferred_type,
           filled_fields, empty_fields
    FROM counted
"""

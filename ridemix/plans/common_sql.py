"""Shared DuckDB SQL fragments for the reference queries that tests compare the jobs against.

The reference queries favour clarity over scalability and are independent of the library's
implementation.
"""

from __future__ import annotations

_BUCKET_LABELS = {
    "null": "null",
    "zero": "0",
    "1p": "1",
    "2p": "2",
    "3p": "3",
    "4p_plus": "G3",
}

COLUMN_TYPES = {
    "vendorid": "BIGINT",
    "tpep_pickup_datetime": "TIMESTAMP",
    "tpep_dropoff_datetime": "TIMESTAMP",
    "passenger_count": "INTEGER",
    "trip_distance": "DOUBLE",
    "ratecodeid": "INTEGER",
    "store_and_fwd_flag": "VARCHAR",
    "pulocationid": "BIGINT",
    "dolocationid": "BIGINT",
    "payment_type": "INTEGER",
    "fare_amount": "DOUBLE",
    "extra": "DOUBLE",
    "mta_tax": "DOUBLE",
    "tip_amount": "DOUBLE",
    "tolls_amount": "DOUBLE",
    "improvement_surcharge": "DOUBLE",
    "total_amount": "DOUBLE",
    "congestion_surcharge": "DOUBLE",
}
COLUMNS = ", ".join(COLUMN_TYPES)

FINITE_AMOUNT = "CASE WHEN isfinite(total_amount) THEN total_amount END"
MIN_MAX_AMOUNT_AGGS = (
    f"max({FINITE_AMOUNT}) AS max_amount, min({FINITE_AMOUNT}) AS min_amount"
)
ALL_BUCKETS = str(list(_BUCKET_LABELS))


def percent(part: str, total: str, decimals: int = 2) -> str:
    """Build SQL for ``100 * part / total`` using integer division, rounding half away from zero."""
    dividend = f"({part})::HUGEINT * {10 ** (2 + decimals)}"
    divisor = f"nullif(abs({total}), 0)::HUGEINT"
    rounded_quotient = f"({dividend} // {divisor} + (2 * ({dividend} % {divisor}) >= {divisor})::INTEGER)"
    return f"(sign({total}) * {rounded_quotient})::DOUBLE / {10**decimals}"


DAY_PERCENTAGE = (
    percent("count(*)", "sum(count(*)) OVER (PARTITION BY date)") + " AS percentage"
)


def wide_columns(extremes: bool = False, empty: str = "NULL") -> str:
    """Build the select list of the six bucket percentages, optionally with min/max amounts."""
    columns = []
    for label, suffix in _BUCKET_LABELS.items():
        bucket_filter = f"FILTER (WHERE bucket = '{label}')"
        columns.append(
            f"{percent(f'count(*) {bucket_filter}', 'count(*)')} AS percentage_{label}"
        )
        if extremes:
            columns += [
                f"coalesce({agg}({FINITE_AMOUNT}) {bucket_filter}, {empty}) AS {agg}P{suffix}"
                for agg in ("max", "min")
            ]
    return ", ".join(columns)


def build_dated_trips_sql(source: str) -> str:
    """Build a subquery that keeps rows with a pickup time and adds date, month and bucket."""
    return f"""(
        SELECT *,
               tpep_pickup_datetime::DATE AS date,
               date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
               CASE WHEN passenger_count IS NULL THEN 'null'
                    WHEN passenger_count = 0 THEN 'zero'
                    WHEN passenger_count > 3 THEN '4p_plus'
                    WHEN passenger_count > 0 THEN passenger_count || 'p' END AS bucket
        FROM {source} WHERE tpep_pickup_datetime IS NOT NULL
    )"""


def kept(source: str) -> str:
    """Build a subquery of rows with a pickup date, excluding negative passenger counts."""
    return f"(SELECT * FROM {build_dated_trips_sql(source)} WHERE bucket IS NOT NULL)"


DATED_TRIPS = build_dated_trips_sql("trips")
VALID_COUNT_TRIPS = kept("trips")
VALID_AMOUNT_TRIPS = f"(SELECT * FROM {VALID_COUNT_TRIPS} WHERE isfinite(total_amount))"


def build_bucket_stats_sql(source: str) -> str:
    """Build a query for the trip count, percentage and min/max amounts per date and bucket."""
    return f"""
        SELECT date, bucket, count(*) AS trips, {DAY_PERCENTAGE}, {MIN_MAX_AMOUNT_AGGS}
        FROM {source} GROUP BY date, bucket
    """


def readable(raw_field: str, sql_type: str) -> str:
    """Build SQL that parses a CSV field, yielding null unless it fully matches the type's format."""
    if sql_type == "VARCHAR":
        return f"nullif({raw_field}, '')"
    if sql_type == "TIMESTAMP":
        cast_expr = f"try_cast({raw_field} AS TIMESTAMP)"
        format_check = (
            f"length({raw_field}) = 19 AND {cast_expr}::VARCHAR = {raw_field}"
        )
    elif sql_type == "DOUBLE":
        cast_expr = f"try_cast({raw_field} AS DOUBLE)"
        format_check = (
            rf"regexp_full_match({raw_field}, '-?([0-9]{{1,15}}(\.[0-9]+)?|\.[0-9]+)')"
        )
    else:
        cast_expr = f"try_cast({raw_field} AS {sql_type})"
        format_check = rf"regexp_full_match({raw_field}, '-?[0-9]{{1,9}}(\.0)?')"
    return f"CASE WHEN {format_check} THEN {cast_expr} END"


DATA_LINES = """(
    SELECT line.file_id, line.line_no, string_split(line.line_text, ',') AS fields,
           string_split(lower(regexp_replace(header.line_text, '[^ -~]', '?', 'g')), ',') AS names
    FROM trip_lines AS line
    LEFT JOIN trip_lines AS header ON header.file_id = line.file_id AND header.line_no = 1
    WHERE line.line_no > 1 AND line.line_text != ''
)"""

_RAW_FIELD_EXPRS = (
    f"fields[list_position(names, '{name}')] AS {name}_text" for name in COLUMN_TYPES
)
_TYPED_FIELD_EXPRS = (
    f"{readable(f'{name}_text', sql_type)} AS {name}"
    for name, sql_type in COLUMN_TYPES.items()
)
PARSED_CSV_TRIPS = f"""(
    SELECT *, {", ".join(_TYPED_FIELD_EXPRS)} FROM (SELECT *, {", ".join(_RAW_FIELD_EXPRS)} FROM {DATA_LINES})
)"""

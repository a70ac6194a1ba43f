"""DuckDB SQL equivalent of the CSV streaming job's final output."""

from ridemix.plans.common_sql import PARSED_CSV_TRIPS, kept, wide_columns

STREAM_CSV_DAILY_SHARE = f"""
    SELECT date, {wide_columns(extremes=True, empty="0")} FROM {kept(PARSED_CSV_TRIPS)} GROUP BY date
"""

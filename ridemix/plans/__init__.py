"""Batch jobs and reports.

Each module defines functions over DataFrames and paths, followed by entry points of the form
``name(spark, data_dir)`` that run them with default parameters on a directory of tables.
``<module>_sql.py`` holds the equivalent DuckDB queries used by the tests.
"""

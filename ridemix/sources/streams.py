"""Structured Streaming file sources for landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ridemix.sources.deliveries import read_raw_lines
from ridemix.sources.storage import StoragePath
from ridemix.sources.tables import SCHEMAS

# By default, Spark ignores newly arrived files that are over a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream taxi meter messages from the Parquet files at ``path`` in file arrival order."""
    reader = _create_stream_reader(spark, files_per_batch).schema(SCHEMAS["trip_feed"])
    return reader.parquet(_to_stream_path(spark, path))


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from the CSV files, or Parquet files of CSV lines, that land at ``path``.

    Each CSV file must arrive atomically: moved into place, or with all lines in one Parquet file.
    """
    return read_raw_lines(
        _create_stream_reader(spark, files_per_batch), _to_stream_path(spark, path)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return spark.readStream.options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark can only stream directories and globs."""
    source = StoragePath(spark, path)
    if not source.is_file():
        return path
    parent, _, name = source.uri.rpartition("/")
    return f"{parent}/[{name[0]}]{name[1:]}"

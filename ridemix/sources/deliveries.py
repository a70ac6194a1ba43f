"""Read and parse delivered CSV files with per-file headers.

Spark's CSV reader maps all files by position using one header, so it cannot handle fleets that
order, spell or omit columns differently. This module reads the files as text lines, split across
tasks as usual, and joins each line to the field positions parsed from its file's header.

A delivery is either raw CSV files (a file, directory or glob) or a *line table*: Parquet
with ``file_id``, ``file_name``, ``line_no`` and ``line_text``, at a path ending in ``.parquet``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftleft,
    size,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from ridemix.functions.fields import field_at, parse_header, parse_field, split_fields
from ridemix.functions.periods import DateRange
from ridemix.operators.joins import LookupTable
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import PICKUP_COLUMN, SCHEMAS, SHARE_COLUMNS, TRIP_COLUMNS

# Reasons for rejecting a data line, in the order they are checked.
REJECT_REASONS = ("bad_header", "bad_field_count", "bad_value", "no_pickup")

# Matches the trip records in a line table, excluding headers and empty lines.
IS_DATA_LINE = "line_no > 1 AND line_text != ''"

# Up to this many fields are extracted individually; for more, splitting the whole line is faster.
_FEW_FIELDS_THRESHOLD = 5

_PATH_HASH_BITS = 31


def read_raw_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of a delivery as a batch or streaming DataFrame for :func:`parse_trips`.

    Lines from CSV files are not numbered, which avoids an intermediate copy; see :func:`read_lines`.
    """
    if _is_line_table(path):
        if isinstance(reader, DataFrameReader):
            _require_line_columns(reader.parquet(path), path)
        return reader.schema(SCHEMAS["trip_lines"]).parquet(path)
    return reader.text(path).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def read_lines(
    spark: SparkSession, path: str, known_files: DataFrame | None = None
) -> DataFrame:
    """Read a delivery as a line table.

    A CSV file's id combines its modification time in seconds with a hash of its path, so it is
    stable across runs and higher for later deliveries. Files whose ``file_id`` appears in
    ``known_files`` are not opened. Alternatively, a directory can supply ids and names through the
    partition layout ``file_id=<id>/file_name=<name>/``.
    """
    if _is_line_table(path):
        return read_raw_lines(spark.read, path)
    raw_lines = spark.read.text(path)
    if {"file_id", "file_name"} <= set(raw_lines.columns):
        raw_lines = spark.read.schema(
            "value string, file_id bigint, file_name string"
        ).text(path)
        return _add_line_numbers(raw_lines, col("file_id"), col("file_name"))
    if known_files is not None:
        all_files = (
            spark.read.format("binaryFile").load(path).select("path", _build_file_id())
        )
        new_files = all_files.join(
            known_files.select("file_id"), "file_id", "left_anti"
        ).collect()
        # Escape glob characters, since Spark treats every path as a glob pattern.
        raw_lines = spark.read.text(
            [re.sub(r"([][{}*?\\])", r"\\\1", file.path) for file in new_files]
        )
    return _add_line_numbers(raw_lines, _build_file_id(), col("_metadata.file_name"))


def _build_file_id() -> Column:
    mtime_seconds = unix_seconds("_metadata.file_modification_time")
    path_hash = pmod(xxhash64("_metadata.file_path"), lit(1 << _PATH_HASH_BITS))
    return (shiftleft(mtime_seconds, _PATH_HASH_BITS) + path_hash).alias("file_id")


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file in a line table."""
    return lines.filter(col("line_no") == 1)


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header, null and empty lines from a line table."""
    return lines.filter(IS_DATA_LINE)


def parse_trips(
    lines: DataFrame,
    columns: Sequence[str] = SHARE_COLUMNS,
    dates: DateRange | None = None,
) -> DataFrame:
    """Add typed trip columns to each line, dropping lines without a pickup time.

    Parsing is permissive: missing, empty and malformed fields become null, and extra fields are
    ignored. Only ``columns`` are parsed, and they must include the pickup time. If ``dates`` is
    given, lines are filtered by pickup date before parsing.
    """
    if _has_line_numbers(lines):
        raw_fields = _locate_fields(data_lines(lines), get_header_lines(lines), columns)
    else:
        # Headers have no parseable pickup time, so they are dropped with the other invalid lines.
        raw_fields = _locate_fields(lines, _extract_valid_headers(lines), columns)
    if dates is not None:
        raw_fields = raw_fields.filter(dates.holds_text(f"{PICKUP_COLUMN}_text"))
    parsed_lines = _parse_fields(raw_fields, columns)
    return parsed_lines.select(*lines.columns, *columns).filter(
        isnotnull(PICKUP_COLUMN)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the 18 typed trip columns and ``reason`` to each data line of a line table.

    Validation is strict: ``reason`` is the first of :data:`REJECT_REASONS` that applies, or
    null for a valid line.
    """
    columns = list(TRIP_COLUMNS)
    parsed_lines = _parse_fields(
        _locate_fields(data_lines(lines), get_header_lines(lines), columns), columns
    )
    has_required_columns = " AND ".join(f"{name}_at > 0" for name in SHARE_COLUMNS)
    has_malformed_value = " OR ".join(
        f"({name} IS NULL AND {name}_text != '')" for name in columns
    )
    reason = (
        when(expr(f"({has_required_columns}) IS NOT TRUE"), "bad_header")
        .when(size("fields") != col("header_fields"), "bad_field_count")
        .when(expr(has_malformed_value), "bad_value")
        .when(isnull(PICKUP_COLUMN), "no_pickup")
    )
    return parsed_lines.select(*lines.columns, *columns, reason.alias("reason"))


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _require_line_columns(df: DataFrame, path: str) -> None:
    if missing := {"file_id", "file_name", "line_no", "line_text"}.difference(
        df.columns
    ):
        raise ValueError(
            f"{path} is no table of CSV lines: it lacks {', '.join(sorted(missing))}"
        )


def _has_line_numbers(lines: DataFrame) -> bool:
    return "line_no" in lines.columns


def _locate_fields(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each column's header position ``<name>_at`` (0 if missing) and raw value ``<name>_text``."""
    field_positions = headers.select(
        "file_id", parse_header("line_text").alias("names")
    ).selectExpr(
        "file_id",
        "size(names) AS header_fields",
        *(f"int(array_position(names, '{name}')) AS {name}_at" for name in columns),
    )
    lines_with_positions = LookupTable(field_positions, ["file_id"]).join(lines, "left")
    if len(columns) <= _FEW_FIELDS_THRESHOLD:
        text_columns = {
            f"{name}_text": field_at("line_text", f"{name}_at") for name in columns
        }
        return lines_with_positions.withColumns(text_columns)
    return lines_with_positions.withColumn(
        "fields", split_fields("line_text")
    ).selectExpr(
        "*", *(f"get(fields, {name}_at - 1) AS {name}_text" for name in columns)
    )


def _parse_fields(raw_fields: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the raw field values into typed columns.

    The columns pass through a one-row generator that acts as an optimiser barrier. Otherwise Spark
    would duplicate the parsing expressions in every filter on them, and the generated code for all
    18 columns would be a single method too large for the JVM to compile.
    """
    typed_columns = {
        name: parse_field(f"{name}_text", TRIP_COLUMNS[name]) for name in columns
    }
    return raw_fields.withColumns(typed_columns).selectExpr(
        *raw_fields.columns, f"inline(array(struct({', '.join(columns)})))"
    )


def _extract_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each CSV file, or null if it lacks the pickup column name.

    Nulling all other lines lets partial aggregation reduce each file split to one or two rows.
    """
    header_candidate = when(
        lower("line_text").contains(PICKUP_COLUMN), col("line_text")
    )
    return (
        lines.filter(col("block_start") == 0)
        .select("file_id", header_candidate.alias("line_text"))
        .withColumn("position", monotonically_increasing_id())
        .groupBy("file_id", "line_text")
        .agg(F.min("position").alias("position"))
        .groupBy("file_id")
        .agg(min_by("line_text", "position").alias("line_text"))
    )


def _add_line_numbers(
    raw_lines: DataFrame, file_id: Column, file_name: Column
) -> DataFrame:
    """Number the lines of CSV files using per-block offsets, without sorting or shuffling the lines.

    Positions are materialised first, because Spark may choose different split boundaries when it
    rereads the files with a different number of executors.
    """
    staging_path = scratch_path(raw_lines.sparkSession, "csv-lines")
    lines_with_positions = raw_lines.select(
        file_id.alias("file_id"),
        file_name.alias("file_name"),
        xxhash64("_metadata.file_path").alias("path_hash"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    lines_with_positions.write.parquet(staging_path)
    staged_lines = raw_lines.sparkSession.read.schema(
        lines_with_positions.schema
    ).parquet(staging_path)

    file_window = Window.partitionBy("file_id")
    preceding_line_count = F.sum("lines").over(
        file_window.orderBy("block_start")
    ) - col("lines")
    line_offset = when(
        F.min("path_hash").over(file_window) == F.max("path_hash").over(file_window),
        preceding_line_count - col("first_position") + 1,
    ).otherwise(raise_error("two files have the same id; deliver one of them again"))
    block_offsets = (
        staged_lines.groupBy("file_id", "path_hash", "block_start")
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .select("path_hash", "block_start", line_offset.alias("shift"))
    )
    return (
        LookupTable(block_offsets, ["path_hash", "block_start"])
        .join(staged_lines)
        .selectExpr("file_id", "file_name", "position + shift AS line_no", "line_text")
    )

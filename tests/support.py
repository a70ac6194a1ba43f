"""Shared helpers for building small test tables and comparing results."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ridemix.operators.joins import BROADCAST_LIMIT_SETTING
from ridemix.sources.storage import StoragePath
from ridemix.sources.tables import PICKUP_COLUMN, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
TABLE_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}
HEADER = "tpep_pickup_datetime,passenger_count,total_amount"
KNOWN_LABELS = ("zero", "1p", "2p", "3p", "4p_plus")
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build the named table in Arrow. Missing columns are null; timestamps may be ISO strings."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLE_SCHEMAS[table_name].split(", "))
    )

    def coerce_value(column: str, value: Any) -> Any:
        is_timestamp_str = isinstance(value, str) and pa.types.is_timestamp(
            schema.field(column).type
        )
        return datetime.fromisoformat(value) if is_timestamp_str else value

    typed_rows = [
        {column: coerce_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def trip(
    pickup: Any, count: int | None = 1, amount: float | None = 10.0, **overrides: Any
) -> dict:
    """Build one row of the ``trips`` table."""
    defaults = {
        "loaded_at": "2021-06-01",
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
    }
    return {
        **defaults,
        PICKUP_COLUMN: pickup,
        "passenger_count": count,
        "total_amount": amount,
        **overrides,
    }


def make_file_lines(file_id: int, file_name: str, *lines: str | None) -> list[dict]:
    """Build the ``trip_lines`` rows for one file."""
    return [
        {
            "file_id": file_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            relation_type = "TABLE" if path.stem in TABLE_SCHEMAS else "VIEW"
            conn.execute(
                f"CREATE {relation_type} {path.stem} AS SELECT * FROM '{files}'"
            )
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a float tolerance since summation order can vary."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def records(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read all rows of a table in ``data_dir`` as dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def get_bucket_label(count: int | None) -> str | None:
    """Return the bucket label for a passenger count, or None if the count is negative."""
    if count is None:
        return "null"
    return None if count < 0 else KNOWN_LABELS[min(count, 4)]


def kept_trips(data_dir: str) -> list[dict]:
    """Return trips with a pickup time and a bucket, adding ``date``, ``month`` and ``bucket``."""
    return [
        row | {"date": day, "month": day.replace(day=1), "bucket": bucket}
        for row in records(data_dir, "trips")
        if row[PICKUP_COLUMN] and (bucket := get_bucket_label(row["passenger_count"]))
        for day in [row[PICKUP_COLUMN].date()]
    ]


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the given key columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def get_monthly_amounts(data_dir: str) -> dict[tuple, list[float]]:
    """Return the finite amounts for each month and bucket, in ascending order."""
    trips = (row for row in kept_trips(data_dir) if row["total_amount"] is not None)
    valid_trips = (row for row in trips if math.isfinite(row["total_amount"]))
    groups = group_rows(valid_trips, "month", "bucket")
    return {
        key: sorted(row["total_amount"] for row in rows) for key, rows in groups.items()
    }


def write_csv_files(output_dir: Path, lines: Iterable[dict]) -> None:
    """Write line records to one CSV file per ``file_id``, leaving missing and null lines blank."""
    output_dir.mkdir(exist_ok=True)
    for (file_id,), rows in group_rows(lines, "file_id").items():
        text_by_line = {row["line_no"]: row["line_text"] for row in rows}
        content = "".join(
            f"{text_by_line.get(i + 1) or ''}\n" for i in range(max(text_by_line))
        )
        (output_dir / f"{file_id}.csv").write_text(content, encoding="utf-8")


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stopped_before_commit(number: int = 1) -> Iterator[None]:
    """Crash the enclosed job just before it creates its n-th version file or marker file."""
    original_create = StoragePath.create
    call_counter = itertools.count(1)

    def create_or_crash(path: StoragePath, text: str = "") -> StoragePath:
        if next(call_counter) == number:
            raise SimulatedCrash("stopped by the test")
        return original_create(path, text)

    with (
        mock.patch.object(StoragePath, "create", create_or_crash),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ),
    ):
        yield


def read_parquet_files(directory: Path) -> list[pa.Table]:
    """Read each Parquet file in ``directory``, ordered by file name."""
    return [pq.ParquetFile(path).read() for path in sorted(directory.glob("*.parquet"))]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = spark.conf.getAll
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changes:
            spark.conf.unset(key)
            if key in original_conf:
                spark.conf.set(key, original_conf[key])


def count_shuffled_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def get_write_task_metrics(
    spark: SparkSession, action: Callable[[], Any]
) -> list[tuple[int, int]]:
    """Run ``action`` and return (rows written, peak sort memory in bytes) for each write task."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    task_lists = (
        sc.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
    )
    task_metrics = (
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return [
        (rows_written, metrics.peakExecutionMemory())
        for metrics in task_metrics
        if (rows_written := metrics.outputMetrics().recordsWritten())
    ]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def _row_sort_key(row: Sequence) -> list[tuple]:
    def value_sort_key(value: Any) -> tuple:
        if value is None:
            return (0,)
        return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)

    return [value_sort_key(value) for value in row]

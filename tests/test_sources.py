"""Tests for CSV readers, output sinks and versioned tables."""

from __future__ import annotations

import gzip
import os
from datetime import datetime
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from ridemix.sources import versioned
from ridemix.sources.deliveries import read_raw_lines, parse_trips, read_lines
from ridemix.sources.sinks import output_folder, write_ordered
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import (
    SCHEMAS,
    SHARE_COLUMNS,
    TRIP_COLUMNS,
    load,
    read_csv,
    read_table,
)
from ridemix.sources.versioned import VersionedTable
from tests.support import (
    HEADER,
    SimulatedCrash,
    read_parquet_files,
    records,
    collect_sorted_rows,
    settings,
    stopped_before_commit,
    write_csv_files,
)

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_csv_files_and_line_table_parse_to_same_trips(spark, awkward_dir, tmp_path):
    write_csv_files(tmp_path, records(awkward_dir, "trip_lines"))
    columns = list(TRIP_COLUMNS)
    expected = collect_sorted_rows(
        parse_trips(load(spark, awkward_dir, "trip_lines"), columns), *columns
    )
    with settings(spark, SMALL_PARTITION_CONF):
        lines = read_raw_lines(spark.read, str(tmp_path))
        assert (
            collect_sorted_rows(parse_trips(lines, columns), *columns) == expected != []
        )


def test_handles_line_endings_bom_and_compression(spark, tmp_path):
    text = f"{HEADER}\n2020-01-01 10:00:00,2,7.5"
    (tmp_path / "plain.csv").write_text(text)
    (tmp_path / "windows.csv").write_text(
        text + "\n", encoding="utf-8-sig", newline="\r\n"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "empty.csv").touch()
    trips = parse_trips(read_raw_lines(spark.read, str(tmp_path)))
    assert (
        collect_sorted_rows(trips, *SHARE_COLUMNS)
        == [(datetime(2020, 1, 1, 10), 2, 7.5)] * 3
    )


def test_numbers_lines_across_splits_and_orders_files_by_mtime(spark, tmp_path):
    files = {
        "old.csv": ["x" * (number % 90) for number in range(400)],
        "new.csv": ["a", "", "b"],
    }
    for mtime_offset, (name, lines) in enumerate(files.items()):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        os.utime(tmp_path / name, (1_600_000_000 + mtime_offset,) * 2)
    with settings(spark, SMALL_PARTITION_CONF):
        rows = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert [row[1:] for row in rows] == [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == rows


def test_read_csv_matches_columns_by_name_or_infers_schema(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text('Total_Amount,note,passenger_count\n"7.5","a, ""b""",2.0\n,,2.5\n')
    df = read_csv(spark, str(path), SCHEMAS["trips"])
    assert df.dtypes == [("passenger_count", "int"), ("total_amount", "double")]
    assert collect_sorted_rows(df) == [(None, None), (2, 7.5)]
    assert collect_sorted_rows(read_csv(spark, str(path))) == [
        (None, None, 2.5),
        (7.5, 'a, "b"', 2.0),
    ]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("passenger_count,total_amount\n1,5\n")
    (tmp_path / "two.csv").write_text("total_amount,passenger_count\n5,1\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        read_csv(spark, str(tmp_path), SCHEMAS["trips"]).collect()


def test_failed_overwrite_preserves_existing_output(spark, tmp_path):
    output = str(tmp_path / "out")
    spark.range(3).write.parquet(output)
    with pytest.raises(SimulatedCrash), output_folder(
        spark, output, replace=True
    ) as staging_dir:
        spark.range(9).write.parquet(staging_dir)
        raise SimulatedCrash
    assert spark.read.parquet(output).count() == 3


def test_overwrite_backs_up_existing_output(spark, tmp_path):
    output = tmp_path / "out"
    output.mkdir()
    (output / "notes.txt").write_text("kept")
    with output_folder(spark, str(output), replace=True) as staging_dir:
        spark.range(9).write.parquet(staging_dir)
    assert spark.read.parquet(str(output)).count() == 9
    assert [
        path.read_text() for path in tmp_path.glob(".out.replaced-*/notes.txt")
    ] == ["kept"]


@pytest.mark.parametrize(("size", "files"), [(0, 1), (1, 1), (2, 2), (3, 2), (1000, 2)])
def test_write_ordered_sorts_rows_across_files(spark, tmp_path, size, files):
    write_ordered(spark.range(size).repartition(5), str(tmp_path / "out"), ["id"], 2)
    written_files = read_parquet_files(tmp_path / "out")
    assert len(written_files) == files
    assert [
        value for file in written_files for value in file["id"].to_pylist()
    ] == list(range(size))


@pytest.mark.parametrize(("size", "files"), [(0, 1), (1, 1), (2, 2), (3, 2), (1000, 2)])
def test_write_ordered_handles_overestimated_row_count(spark, tmp_path, size, files):
    df = spark.range(size).repartition(5)
    write_ordered(df, str(tmp_path / "out"), ["id"], 2, row_count=10_000_000)
    written_files = read_parquet_files(tmp_path / "out")
    assert len(written_files) == files
    assert [
        value for file in written_files for value in file["id"].to_pylist()
    ] == list(range(size))


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch_path(mock_spark, "job").startswith("hdfs:///shared/ridemix/job-")
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "job")


class TestVersionedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: spark.createDataFrame(
            list(pairs), "value int, part string"
        )

    @pytest.fixture
    def table(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), "part")
        table.append(rows((1, "a"), (2, "b"), (3, None), (4, "_side")))
        return table

    def test_hidden_partitions_are_read_only_when_requested(
        self, spark, tmp_path, table
    ):
        assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [
            (1, "a"),
            (2, "b"),
            (3, None),
        ]
        assert collect_sorted_rows(table.read(["_side", "absent"])) == [(4, "_side")]

    def test_overwrite_from_same_table_preserves_other_partitions(self, table):
        table.overwrite_partitions(table.read(["a"]).withColumn("value", lit(9)), ["b"])
        assert collect_sorted_rows(table.read()) == [(3, None), (9, "a")]

    def test_crash_before_commit_leaves_rows_and_progress_unchanged(
        self, spark, tmp_path, table, rows
    ):
        with stopped_before_commit(), table.noting(step=2):
            table.overwrite_partitions(rows((8, "a"), (9, "c")))
        reopened = VersionedTable(spark, str(tmp_path))
        assert collect_sorted_rows(reopened.read()) == [(1, "a"), (2, "b"), (3, None)]
        assert reopened.progress == {}
        assert len(reopened.unused_folders()) == 1

    def test_rejects_concurrent_writer(self, spark, tmp_path, table, rows):
        concurrent_writer = VersionedTable(spark, str(tmp_path))
        table.append(rows((5, "a")))
        with pytest.raises(FileExistsError):
            concurrent_writer.append(rows((6, "a")))

    def test_last_written_excludes_compacted_rows(self, table, rows, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_PIECES", 2)
        for value in (5, 6, 7):
            table.append(rows((value, "a")))
            assert collect_sorted_rows(table.last_written()) == [(value, "a")]
        assert collect_sorted_rows(table.read(["a"]), "value") == [
            (1,),
            (5,),
            (6,),
            (7,),
        ]
        assert len(table.read(["a"]).inputFiles()) == 2

    def test_writer_removes_only_its_own_expired_files(
        self, spark, tmp_path, table, rows, monkeypatch
    ):
        monkeypatch.setattr(versioned, "RETAINED_VERSIONS", 0)
        previous_run_dirs = [
            *(tmp_path / "data").iterdir(),
            *(tmp_path / "_side").iterdir(),
        ]
        new_writer = VersionedTable(spark, str(tmp_path))
        for value in (5, 6, 7):
            new_writer.overwrite_partitions(
                rows((value, "a")), [*table.partitions, "_side"]
            )
        assert collect_sorted_rows(new_writer.read()) == [(7, "a")]
        assert new_writer.unused_folders() == [
            f"file:{folder}" for folder in previous_run_dirs
        ]

"""Tests for the loading jobs across multiple runs, including reruns and interruptions."""

from __future__ import annotations

import os

import pytest

from ridemix.plans import loading, loading_sql
from ridemix.sources import versioned
from ridemix.sources.tables import TRIP_COLUMNS, load, read_table
from tests.support import (
    HEADER,
    NO_BROADCAST_CONF,
    assert_same_table,
    make_file_lines,
    get_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    settings,
    count_shuffled_rows,
    stopped_before_commit,
    trip,
)


def test_lines_are_loaded_or_quarantined_exactly_once_despite_interruptions(
    spark, awkward_dir, tmp_path
):
    lines = load(spark, awkward_dir, "trip_lines")
    table_dir = str(tmp_path)
    loading.load_files(lines.filter("file_name IN ('a.csv', 'kelvin.csv')"), table_dir)
    rows_before = collect_sorted_rows(loading.loaded_trips(spark, table_dir))
    with stopped_before_commit():
        loading.load_files(lines, table_dir)
    assert collect_sorted_rows(loading.loaded_trips(spark, table_dir)) == rows_before

    loading.load_files(lines, table_dir)
    loading.load_files(lines, table_dir)
    accepted = run_sql(awkward_dir, loading_sql.CSV_LOAD_TRIPS)
    rejected = run_sql(awkward_dir, loading_sql.CSV_QUARANTINED_LINES)
    assert_same_table(loading.loaded_trips(spark, table_dir), accepted)
    assert_same_table(loading.quarantined_lines(spark, table_dir), rejected)
    assert any(tmp_path.rglob("pickup_month=2020-01-01/*.parquet"))


def test_touched_or_moved_file_is_not_reloaded(spark, tmp_path):
    table_dir = str(tmp_path / "table")

    def write_and_load(folder: str, mtime_offset: int, amount: int) -> list[tuple]:
        path = tmp_path / folder / "a [1] %.csv"
        path.parent.mkdir(exist_ok=True)
        # The last line is intentionally malformed.
        path.write_text(f"{HEADER}\n2020-01-01 10:00:00,1,{amount}\njunk")
        os.utime(path, (1_600_000_000 + mtime_offset,) * 2)
        loading.load_delivery(spark, str(path.parent), table_dir)
        return collect_sorted_rows(
            spark.read.parquet(f"{table_dir}/data"), "total_amount"
        )

    for folder, mtime_offset in [("in", 0), ("in", 0), ("in", 1), ("moved", 1)]:
        assert write_and_load(folder, mtime_offset, amount=5) == [(5,)]
    assert write_and_load("in", 2, amount=6) == [(5,), (6,)]
    assert loading.quarantined_lines(spark, table_dir).count() == 2


FILE_VERSIONS = {
    1: ("a.csv", "2020-01-01 10:00:00,1,5", "2020-01-02 10:00:00,1,6"),
    2: ("b.csv", "2020-01-01 11:00:00,2,7"),
    3: ("a.csv", "2020-01-01 10:00:00,3,8"),
    4: ("b.csv",),
    5: ("c.csv", "2020-01-03 11:00:00,,9", "2020-01-03 11:00:00,,9"),
}


def store_file_version(spark, table_dir: str, file_id: int) -> None:
    file_name, *lines = FILE_VERSIONS[file_id]
    rows = make_file_lines(file_id, file_name, HEADER, *lines)
    loading.store_issues(make_dataframe(spark, "trip_lines", rows), table_dir)


@pytest.mark.parametrize("order", [(1, 2, 5, 3, 4, 3), (4, 3, 2, 5, 1)])
def test_latest_file_versions_are_used_regardless_of_load_order(spark, tmp_path, order):
    for file_id in order:
        store_file_version(spark, str(tmp_path), file_id)
    trips = loading.issued_trips(spark, str(tmp_path))
    assert collect_sorted_rows(trips, "file_name", "file_id", "total_amount") == [
        ("a.csv", 3, 8),
        ("c.csv", 5, 9),
        ("c.csv", 5, 9),
    ]


def test_new_file_version_does_not_rewrite_other_files(spark, tmp_path):
    store_file_version(spark, str(tmp_path), 5)
    existing_files = set(loading.issued_trips(spark, str(tmp_path)).inputFiles())
    store_file_version(spark, str(tmp_path), 1)
    store_file_version(spark, str(tmp_path), 3)
    assert existing_files < set(loading.issued_trips(spark, str(tmp_path)).inputFiles())


def test_compaction_drops_superseded_file_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PIECES", 2)
    for file_id in (1, 3, 2):
        store_file_version(spark, str(tmp_path), file_id)
    assert collect_sorted_rows(
        versioned.VersionedTable(spark, str(tmp_path)).read(), "file_id"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        loading.issued_trips(spark, str(tmp_path)), "file_id"
    ) == [(2,), (3,)]
    with pytest.raises(ValueError, match="issued-trips"):
        read_table(spark, str(tmp_path))


def test_manifest_stays_small_with_many_file_names(spark, tmp_path):
    lines = spark.range(10_000).selectExpr(
        "id AS file_id",
        "id || '.csv' AS file_name",
        f"stack(2, 1L, '{HEADER}', 2L, '2020-01-01 10:00:00,1,5') AS (line_no, line_text)",
    )
    loading.store_issues(lines, str(tmp_path))
    [manifest_path] = (tmp_path / "_versions").glob("*.json")
    assert manifest_path.stat().st_size < 3000
    assert loading.issued_trips(spark, str(tmp_path)).count() == 10_000


def test_merge_does_not_shuffle_target_rows_that_cannot_match(
    spark, sample_dir, tmp_path
):
    lines = make_dataframe(
        spark,
        "trip_lines",
        make_file_lines(1, "a.csv", HEADER, "2020-01-01 10:00:00,3,5"),
    )
    trips = load(spark, sample_dir, "trips")
    with settings(spark, NO_BROADCAST_CONF):
        shuffled_rows = count_shuffled_rows(
            spark, lambda: loading.merge_files(trips, lines, str(tmp_path))
        )
    assert 0 < shuffled_rows < 50
    assert read_table(spark, str(tmp_path)).count() == trips.count() + 1


class TestMerge:
    STORED = (
        trip("2020-01-01 10:00:00", 1, 5.0),
        trip("2020-01-01 10:00:00", 4, 5.0),
        trip("2020-01-01 11:00:00", 2, None),
        trip("2020-03-01 10:00:00", 1, 8.0),
        trip(None, 1, 9.0),
    )
    LINES = (
        "2020-01-01 10:00:00,3,5",
        "2020-01-01 10:00:00,4,5.00",
        "2020-01-01 11:00:00,,",
        "2020-02-01 12:00:00,6,7",
        ",5,9",
    )
    MERGED = (
        (None, 2, "stored"),
        (5, 4, "stored"),
        (5, 4, "updated"),
        (7, 6, "inserted"),
        (8, 1, "stored"),
        (9, 1, "stored"),
    )

    @pytest.fixture
    def merge(self, spark, tmp_path):
        def run_merge(*lines: str) -> None:
            source_df = make_dataframe(
                spark, "trip_lines", make_file_lines(1, "a.csv", HEADER, *lines)
            )
            loading.merge_files(
                make_dataframe(spark, "trips", self.STORED), source_df, str(tmp_path)
            )

        run_merge(*self.LINES)
        return run_merge

    @pytest.fixture
    def content(self, spark, tmp_path):
        columns = ("total_amount", "passenger_count", "origin")
        return lambda: tuple(
            collect_sorted_rows(read_table(spark, str(tmp_path)), *columns)
        )

    def test_merge_is_idempotent(self, spark, tmp_path, merge, content):
        assert content() == self.MERGED
        assert set(TRIP_COLUMNS) < set(read_table(spark, str(tmp_path)).columns)
        merge(*self.LINES)
        assert content() == self.MERGED

    def test_interrupted_merge_leaves_table_unchanged(self, merge, content):
        with stopped_before_commit():
            merge("2020-01-01 10:00:00,2,5", "2020-03-01 10:00:00,2,8")
        assert content() == self.MERGED

    def test_incremental_merge_rewrites_only_affected_partitions(
        self, tmp_path, merge, content
    ):
        mtimes_before = get_file_mtimes(tmp_path)
        merge("2020-03-01 10:00:00,2,8")
        assert set(content()) ^ set(self.MERGED) == {
            (8, 1, "stored"),
            (8, 2, "updated"),
        }
        new_files = get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
        assert {path.parent.name for path in new_files} == {"pickup_month=2020-03-01"}

"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from ridemix import cli
from tests.support import HEADER, read_parquet_files, collect_sorted_rows

JANUARY_ARGS = ("--dates", "2020-01-01..2020-01-31")


@pytest.fixture
def delivery(tmp_path):
    """Create a directory with one CSV of synthetic trips; the last row is deliberately truncated."""
    lines = [
        HEADER,
        "2020-01-01 10:00:00,1,5",
        "2020-01-02 10:00:00,2,70",
        "2020-01-03 10:",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "trips.csv").write_text("\n".join(lines))
    return tmp_path / "in"


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert f"usage: ridemix {command}" in capsys.readouterr().out


def test_reversed_date_range_is_a_usage_error():
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "shares",
                "--input",
                "a",
                "--output",
                "b",
                "--dates",
                "2020-02-01..2020-01-01",
            ]
        )


def test_overwriting_output_requires_replace_flag(run, delivery, tmp_path, capsys):
    command = (
        "shares",
        "--input",
        delivery,
        "--output",
        tmp_path / "out",
        *JANUARY_ARGS,
    )
    assert run(*command) == 0
    assert run(*command) == 1
    assert "already exists" in capsys.readouterr().err
    assert run(*command, "--replace") == 0
    assert [file.num_rows for file in read_parquet_files(tmp_path / "out")] == [1, 1]


def test_custom_sql_query_runs_against_views(run, delivery, capsys):
    query = "SELECT sum(maxP1 + maxP2) AS both FROM daily_share_every_count"
    assert run("sql", "--input", delivery, *JANUARY_ARGS, "--query", query) == 0
    assert "|75.0|" in capsys.readouterr().out


def test_missing_input_is_reported(run, tmp_path, capsys):
    assert run("per-100-passengers", "--input", tmp_path / "absent", *JANUARY_ARGS) == 1
    assert "does not exist" in capsys.readouterr().err


def test_reports_and_exports_read_loaded_table(run, delivery, tmp_path, capsys):
    table_path = tmp_path / "table"
    assert run("load", "--lines", delivery, "--table", table_path) == 0
    assert run("quarantine", "--table", table_path) == 0
    assert "bad_field_count" in capsys.readouterr().out
    assert run("histogram", "--trips", table_path, "--bin-width", "50") == 0
    assert "|2020-01-01  |2p    |50.0 " in capsys.readouterr().out
    assert (
        run(
            "export",
            "--trips",
            table_path,
            "--output",
            tmp_path / "export",
            "--files",
            "2",
        )
        == 0
    )
    assert [file.num_rows for file in read_parquet_files(tmp_path / "export")] == [1, 1]


def test_saves_report_from_standard_csv_file(spark, run, delivery, tmp_path):
    options = (
        "--column",
        "total_amount",
        "--edges",
        "0",
        "10",
        "--save",
        tmp_path / "out",
    )
    assert run("bands", "--trips", delivery / "trips.csv", *options) == 0
    saved_df = spark.read.parquet(str(tmp_path / "out")).filter("trips > 0")
    assert collect_sorted_rows(saved_df, "date", "band") == [
        (date(2020, 1, 1), "under_10"),
        (date(2020, 1, 2), "10_plus"),
    ]


def test_stream_processes_available_files_and_exits(run, delivery, tmp_path, capsys):
    assert (
        run("stream-files", "--arrivals", delivery, "--output", tmp_path / "live") == 0
    )
    assert run("show", "--path", tmp_path / "live" / "shares") == 0
    assert "2020-01-02" in capsys.readouterr().out

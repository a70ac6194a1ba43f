"""Check every standard query that has a SQL equivalent against DuckDB's result for that SQL."""

from __future__ import annotations

import importlib
import itertools
import pkgutil
from collections.abc import Callable

import pytest

from ridemix import plans, streaming
from tests.support import NO_BROADCAST_CONF, assert_same_table, run_sql, settings


def discover_sql_test_cases() -> dict[str, tuple[Callable, str]]:
    """Pair each SQL constant ``<module>_sql.NAME`` with the function ``<module>.name``."""
    cases = {}
    modules = (
        pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
        for pkg in (plans, streaming)
    )
    for module_info in itertools.chain(*modules):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "common_sql"
        ):
            statements = vars(importlib.import_module(module_info.name))
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            cases |= {
                name: (query_fn, statements[name.upper()])
                for name, query_fn in vars(query_module).items()
                if name.upper() in statements
                and getattr(query_fn, "__module__", "") == query_module.__name__
            }
    return cases


SQL_TEST_CASES = discover_sql_test_cases()


@pytest.mark.parametrize("name", SQL_TEST_CASES)
def test_result_matches_sql(spark, data_dir, name):
    query_fn, reference_sql = SQL_TEST_CASES[name]
    assert_same_table(query_fn(spark, data_dir), run_sql(data_dir, reference_sql))


@pytest.mark.parametrize("name", SQL_TEST_CASES)
def test_result_matches_sql_with_edge_cases_isolated_by_day(spark, sparse_dir, name):
    query_fn, reference_sql = SQL_TEST_CASES[name]
    assert_same_table(query_fn(spark, sparse_dir), run_sql(sparse_dir, reference_sql))


@pytest.mark.parametrize(
    "name",
    [
        "amount_outlier_trips",
        "csv_load_trips",
        "csv_replace_reissued_files",
        "daily_extreme_trips",
        "daily_peak_passengers_on_board",
        "daily_share_extremes_job",
        "event_type_daily_share",
        "merge_csv_into_trips",
        "zone_top_trips",
    ],
)
def test_result_matches_sql_with_broadcast_joins_disabled(spark, awkward_dir, name):
    query_fn, reference_sql = SQL_TEST_CASES[name]
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_table(
            query_fn(spark, awkward_dir), run_sql(awkward_dir, reference_sql)
        )

"""Validate each query against its reference SQL definition, executed in DuckDB.

A single query on small data leaves most cores idle, so the selected checks for each data folder
run concurrently, and each test reports the result of its own check.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from offerlens.catalog import get_query_registry
from offerlens.definitions import load_sql_definitions
from offerlens.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    write_folder,
)

QUERIES = get_query_registry()
SQL = load_sql_definitions()
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL]
QUERIES_REQUIRING_RECORDS = {
    "load_latest_snapshots",
    "report_from_snapshots",
    "publish_market_report",
    "publish_folder_reports",
}


def check(spark, folder, name):
    result = QUERIES[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_same_rows(result, run_sql(folder, SQL[name]))


def check_empty(spark, folder, name):
    if name in QUERIES_REQUIRING_RECORDS:
        with pytest.raises(ValueError, match="(?i)no "):
            QUERIES[name](spark, folder)
    elif name in SQL:
        check(spark, folder, name)
    else:
        assert QUERIES[name](spark, folder).collect() == []


def run_checks(request, spark, folder, check_fn=check):
    """Run checks for selected tests using this fixture; return completed futures by query name."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                inheritable_thread_target(spark)(check_fn), spark, str(folder), name
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_collected(request, spark, data_root):
    return run_checks(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_folder):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_checks(request, spark, awkward_folder)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return run_checks(
        request, spark, write_folder(tmp_path_factory.mktemp("empty")), check_empty
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_collected_data(on_collected, name):
    on_collected[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data_with_skewed_keys(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty, name):
    on_empty[name].result()

"""Tests that every query with a SQL equivalent returns the same rows, column names and types as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airtraffic.queries.catalog import discover_queries, get_query_sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import write_data_dir

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Small queries mostly wait, so they start up front and run concurrently."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(results, request, name, folder):
    expected = run_sql(request.getfixturevalue(folder), get_query_sql(QUERIES[name]))
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_dataset(awkward_dir, name):
    assert run_sql(awkward_dir, get_query_sql(QUERIES[name])).num_rows > 0

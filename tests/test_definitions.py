"""Compare each query with its reference SQL on sample, messy and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playframe.catalog import discover_queries, load_sql_files
from tests.support import assert_same_rows, data_dir, definition, connect_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in load_sql_files()]

pytestmark = pytest.mark.filterwarnings("ignore::playframe.errors.NoDataWarning")


@pytest.fixture(scope="module")
def folders(messy_dir, empty_dir):
    return {"sample": data_dir("sf0.001"), "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries. Small Spark jobs mostly wait, so run them concurrently."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    result = results[name, data].result()
    with connect_duckdb(folders[data]) as connection:
        assert_same_rows(connection, result, definition(name))
    assert len(result) > 0 or data != "messy"


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, data
):
    assert len(results[name, data].result()) == 0

"""Run every query on the sample, edge-case and empty stores, comparing with its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fareloom.cli import QUERIES
from fareloom.queries import expected
from tests.support import compare

STORES = ("sample_store", "awkward_store", "empty_store")


def _run_query(spark, name, store):
    result_df = QUERIES[name](spark, store)
    return result_df.columns, result_df.collect()


@pytest.fixture(scope="module", params=STORES)
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, store):
    """Run the selected queries concurrently, because on small data each one leaves most cores idle."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(_run_query, spark, name, store)
            for name in sorted(query_names)
        }


@pytest.fixture(scope="module")
def connection(store):
    with compare.connect(store) as conn:
        yield conn


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & expected.names()))
def test_query_matches_reference_sql(name, results, connection):
    compare.assert_matches_sql(*results[name].result(), connection, name)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - expected.names()))
def test_query_without_reference_sql_has_no_duplicates_or_nans(name, results):
    _, rows = results[name].result()
    assert len(set(rows)) == len(rows)
    assert all(value == value for row in rows for value in row)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_rows_for_non_empty_store(name, results, store, empty_store):
    assert store == empty_store or results[name].result()[1]

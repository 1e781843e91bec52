"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches, data_dir, run_sql
from tillhouse.queries.index import get_all_queries
from tillhouse.queries.sql import list_sql_queries, get_query_sql

SURROGATE_KEYS = {"stream_load_facts": ["sale_item_key"]}
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module")
def settings(spark, spread_spark, awkward_dir):
    return {
        "delivered": (spark, data_dir("sf0.001")),
        "awkward": (spread_spark, awkward_dir),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Start the selected cases concurrently up front, since tiny Spark jobs are latency-bound."""

    def run_query(name, delivery):
        return get_all_queries()[name](*settings[delivery]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["delivery"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("delivery", ["delivered", "awkward"])
def test_query_matches_reference_sql(results, settings, name, delivery):
    expected = run_sql(settings[delivery][1], get_query_sql(name))
    assert_matches(
        results[name, delivery].result(), expected, SURROGATE_KEYS.get(name, ())
    )

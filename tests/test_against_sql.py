"""Test that every query with equivalent SQL returns exactly the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.catalog import all_queries, get_equivalent_sql
from tests.comparison import assert_matches_sql
from tests.fleet import generate_messy_fleet, write_tables

QUERIES = {
    name: query for name, query in all_queries().items() if get_equivalent_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, slicing_spark, sample_dir, tmp_path_factory):
    """Run the selected cases concurrently, since one query on tables this small leaves most cores idle."""
    inputs = {
        "sample": (spark, sample_dir(0.01)),
        "messy": (
            slicing_spark,
            write_tables(
                tmp_path_factory.mktemp("messy"), **generate_messy_fleet(seed=1)
            ),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def compare(name, tables):
        session, data_dir = inputs[tables]
        row_count = assert_matches_sql(
            QUERIES[name](session, data_dir), QUERIES[name], data_dir
        )
        assert row_count > 0 or tables == "empty"

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()

"""Test that queries match their plain SQL equivalents on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.plain_sql import load_sql_queries
from daybook.plans.publish import EmptyZoneError
from daybook.registry import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = load_sql_queries()
WITHOUT_SQL = QUERIES.keys() - SQL_STATEMENTS.keys()
CASES = [
    (name, data)
    for data in ("sample_dir", "awkward_dir", "empty_dir")
    for name in SQL_STATEMENTS
    if (name, data) != ("refresh_bronze_table", "empty_dir")
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, because one small job leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(compare, name, request.getfixturevalue(data))
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL - {"warehouse_inventory"}))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_bronze_refresh_raises_on_empty_zone(spark, empty_dir):
    with pytest.raises(EmptyZoneError):
        QUERIES["refresh_bronze_table"](spark, empty_dir)

"""Test that every query with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbledger import plain_sql
from curbledger.discovery import discover_queries
from tests.comparing import assert_matches_sql

EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in plain_sql.names()
}

# Together, these queries cover every field of every source table.
SOURCE_READERS = (
    "silver_closures_daily",
    "silver_street_segments",
    "business_attributes",
    "gold_payout_assignment",
    "gold_payout_precision",
)


@pytest.fixture(scope="module")
def messy_results(spark, messy_city, impact_computed_once, request):
    """Yield a future per selected query. Small jobs mostly sit idle, so they run concurrently."""

    def run_query(name):
        return EXACT_QUERIES[name](spark, messy_city).toArrow()

    dependent_tests = (
        test for test in request.session.items if "messy_results" in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in dependent_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_query, name) for name in reversed(query_names)}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_messy_data(messy_results, messy_city, name):
    result = messy_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, name, messy_city)


@pytest.mark.parametrize("name", SOURCE_READERS)
def test_matches_reference_sql_on_sample_data_without_ansi_mode(
    spark, sample_city, configure, name
):
    configure({"spark.sql.ansi.enabled": "false"})
    assert_matches_sql(
        EXACT_QUERIES[name](spark, sample_city).toArrow(), name, sample_city
    )

"""Tests that compare each query with its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from martworks.catalogue import QUERIES
from tests.comparing import assert_matches_sql

# These queries are checked against brute force or evaluated on held-out rows in their own packages' tests.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_renters",
    "approx_hot_keys",
    "approx_price_quantiles",
    "city_price_levels",
    "city_price_segments",
    "customer_fuzzy_matches",
    "fine_payment_model",
    "missing_price_estimates",
    "place_rank",
    "rental_demand_forecast",
}
QUERIES_WITH_ORDERED_WINDOWS = [
    "car_cost_history_merge",
    "car_profitability",
    "check_licence_validity",
    "door_dimensions_build",
    "fines_to_rentals",
    "fleet_utilization",
    "peak_concurrent_rentals",
    "rent_billing_audit",
    "rent_rate_as_of",
    "rents_outside_licence",
]


def check(spark, name, folder):
    query = QUERIES[name]
    sql_module = import_module(query.__module__.replace(".queries", ".sql"))
    assert_matches_sql(query(spark, folder), getattr(sql_module, name.upper()), folder)


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def comparisons(request, spark):
    """Check all selected queries on one dataset, concurrently to save time, and return completed futures by name."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in query_names}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_ORDERED_WINDOWS)
def test_slicing_hot_keys_does_not_change_results(
    spark, name, odd_tables, small_slices
):
    check(spark, name, odd_tables)

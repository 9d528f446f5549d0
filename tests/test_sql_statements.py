"""Test that every query with reference SQL returns the same result as that SQL run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from shelfscope.registry import discover_queries, get_query_sql
from tests.support import (
    assert_same_rows,
    run_duckdb,
    large_table_plans,
    rows,
    sorted_rows,
)

QUERIES = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}
SURROGATE_KEYS = {"brand_id", "category_id", "product_id", "price_obs_id"}
ORDERED_QUERIES = {
    "reports.brand_stockouts",
    "reports.category_pricing",
    "reports.daily_trend",
    "reports.latest_snapshot",
    "reports.most_promoted_categories",
    "reports.most_volatile_products",
    "reports.price_movers",
    "reports.price_trend",
    "reports.price_volatility",
    "reports.promo_by_category",
    "reports.stockout_by_brand",
    "reports.worst_stocked_brands",
}
CASES = {
    "sample": "sample",
    "awkward": "awkward",
    "shuffled": "awkward",
    "empty": "empty",
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    """Return a dataset path and futures for the selected queries, run concurrently to save time."""
    folder = request.getfixturevalue(CASES[request.param])
    plan_context = (
        large_table_plans(spark) if request.param == "shuffled" else nullcontext()
    )
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["case"] == request.param
    }

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    with plan_context, ThreadPoolExecutor(4) as pool:
        return folder, {
            name: pool.submit(run_query, name) for name in sorted(selected_queries)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(case, name):
    folder, futures = case
    actual = futures[name].result()
    expected = run_duckdb(folder, get_query_sql(QUERIES[name]))
    extra_columns = set(actual.column_names) - set(expected.column_names)
    assert extra_columns <= SURROGATE_KEYS
    actual = actual.drop_columns(list(extra_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    collect_rows = rows if name in ORDERED_QUERIES else sorted_rows
    assert_same_rows(collect_rows(actual), collect_rows(expected))

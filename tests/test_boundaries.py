"""Test boundary conditions of the additional reports and audits against hand-computed results."""

from __future__ import annotations

import json
import math

import pytest

from shelfscope.audits import queries as audits
from shelfscope.masterdata import queries as masterdata
from shelfscope.reports import queries as reports
from tests.support import (
    amount,
    assert_same_rows,
    make_timestamp,
    make_date_row,
    day,
    make_fact,
    listing,
    make_observation,
    product,
    make_dimensions,
    sorted_rows,
)

CATEGORY_PAIR = ("Home", "Lights")


@pytest.fixture
def answer(spark, tables):
    """Provide a function that runs a query and returns its sorted rows.

    The input is three default products, the given facts and any table overrides.
    """

    def run_query(query, facts=(), **overrides) -> list[tuple]:
        rows_by_table = make_dimensions(product(1), product(2), product(3)) | overrides
        return sorted_rows(
            query(spark, tables(**rows_by_table, fact_price_history=list(facts)))
        )

    return run_query


def make_sale_fact(key: int, day_number: int, price: float) -> tuple:
    return make_fact(key, day_number, price, on_sale=True)


def test_rolling_window_spans_exactly_30_days(answer):
    actual = answer(
        reports.rolling_volatility,
        [make_fact(1, 1, 10), make_fact(1, 30, 30), make_fact(1, 31, 30)],
    )
    expected = [
        (1, 10.0, 10, 10, None),
        (2, 20.0, 10, 30, 50 * math.sqrt(2)),
        (2, 30.0, 30, 30, 0.0),
    ]
    assert_same_rows([row[2:] for row in actual], expected)


def test_guardrails_round_percentile_ranks_up_and_bounds_are_inclusive(answer):
    baseline = [make_fact(1, day_number, day_number) for day_number in range(1, 22)]
    recent = [
        make_fact(1, 22, 2),
        make_fact(1, 23, 1.99),
        make_fact(1, 24, 20),
        make_fact(1, 51, 20.01),
        make_fact(1, 25, 0),
    ]
    assert answer(reports.price_guardrails, baseline + recent) == [
        ("k1", 2, 20, 4, 1, 1)
    ]


def test_pricing_discipline_flags_only_values_strictly_above_overall(answer):
    facts = [make_fact(1, 1, 10), make_sale_fact(1, 2, 30)]
    assert [row[-1] for row in answer(reports.pricing_discipline, facts)] == [False]
    two_categories = {
        "dim_category": [(1, *CATEGORY_PAIR), (2, "Tools", "Hand")],
        "dim_product": [product(1), product(2, category=2)],
    }
    actual = answer(
        reports.pricing_discipline,
        [*facts, make_fact(2, 1, 5), make_fact(2, 2, 5)],
        **two_categories,
    )
    expected = [
        (*CATEGORY_PAIR, 1, 50 * math.sqrt(2), 50.0, True),
        ("Tools", "Hand", 1, 0.0, 0.0, False),
    ]
    assert_same_rows(actual, expected)


def test_promo_period_spans_date_gaps_and_equal_price_counts_as_recovered(answer):
    facts = [
        make_fact(1, 1, 10),
        make_sale_fact(1, 2, 8),
        make_sale_fact(1, 9, 7),
        make_fact(1, 10, 10),
        make_sale_fact(1, 11, 6),
    ]
    assert answer(reports.promo_spells, facts) == [
        ("k1", day(2), day(9), 2, 7, 10, 10, True),
        ("k1", day(11), day(11), 1, 6, 10, None, None),
    ]


def test_genuine_discount_is_below_30_day_low_including_sale_prices(answer):
    facts = [
        make_fact(1, 1, 10),
        make_sale_fact(1, 31, 9),
        make_fact(1, 32, 10),
        make_sale_fact(1, 33, 9),
    ]
    facts += [make_fact(2, 1, 10), make_sale_fact(2, 32, 1)]
    assert answer(reports.promo_claims, facts) == [("Acme", 2, 1, 50.0)]


def test_price_above_list_counts_as_negative_discount(answer):
    facts = [
        make_sale_fact(1, 1, 5),
        make_sale_fact(1, 2, 10),
        make_sale_fact(1, 3, 12),
        make_sale_fact(1, 4, 0),
    ]
    assert_same_rows(
        answer(reports.discount_depth, facts),
        [(*CATEGORY_PAIR, True, 3, 1, 3, 10.0, 50.0)],
    )


def test_weekly_movers_end_week_on_sunday_and_break_ties_by_sku(answer):
    facts = [
        make_fact(1, 3, 99),
        make_fact(1, 4, 10),
        make_fact(1, 10, 8),
        make_fact(1, 11, 99),
    ]
    facts += [
        make_fact(2, 5, 1),
        make_fact(2, 6, 3),
        make_fact(3, 4, 5),
        make_fact(3, 10, 5),
    ]
    assert answer(reports.weekly_movers, facts) == [
        ("Home", day(4), 1, "k1", 10, 8, -2),
        ("Home", day(4), 2, "k2", 1, 3, 2),
    ]


def test_weekdays_come_from_date_dimension(answer):
    facts = [
        make_sale_fact(1, 1, 5),
        make_fact(2, 1, 5),
        make_sale_fact(1, 2, 5),
        make_sale_fact(1, 4, 5),
    ]
    actual = answer(
        reports.weekday_promotions,
        facts,
        dim_date=[make_date_row(day(n)) for n in (1, 2)],
    )
    assert actual == [
        (*CATEGORY_PAIR, None, None, None, None, 50.0, 100.0, None, 100.0, 50.0)
    ]


def test_rollups_weight_by_fact_count_and_count_distinct_products_per_period(answer):
    facts = [
        make_sale_fact(1, 31, 10),
        make_fact(1, 32, 20),
        make_fact(1, 33, 30),
        make_fact(2, 32, 60, in_stock=False),
    ]
    totals = (2, 4, 30.0, 25.0, 25.0)
    hierarchy = answer(reports.hierarchy_rollup, facts)
    assert len(hierarchy) == 5 and hierarchy[-1] == ("total", None, None, None, *totals)
    assert ("sku", *CATEGORY_PAIR, "k2", 1, 1, 60.0, 0.0, 100.0) in hierarchy
    dates = [make_date_row(day(day_number)) for day_number in (31, 32, 33)]
    calendar = answer(reports.calendar_rollup, facts, dim_date=dates)
    assert [row[3:7] for row in calendar[:4]] == [
        (1, 3, 1, 1),
        (2, 4, 2, 3),
        (1, None, 1, 1),
        (2, None, 2, 3),
    ]
    assert calendar[4:] == [("Acme", "year", 2024, None, None, *totals)]


def test_stockouts_can_start_or_end_history_and_span_missing_days(answer):
    stockout_days = [(1, 1), (1, 5), (1, 7), (2, 1), (2, 9)]
    facts = [
        make_fact(1, 6, 5),
        *(
            make_fact(key, day_number, 5, in_stock=False)
            for key, day_number in stockout_days
        ),
    ]
    assert answer(reports.repeat_stockouts, facts) == [
        ("k1", "Acme", 2, 3, 2, day(7), True)
    ]


def test_coverage_expects_product_only_between_first_and_last_observation(answer):
    facts = [make_fact(1, 1, 5), make_fact(1, 3, 5), make_fact(77, 3, 5)]
    assert answer(
        audits.snapshot_coverage, facts, dim_date=[make_date_row(day(2))]
    ) == [
        (day(1), 1, 1, 0, False),
        (day(2), 1, 0, 1, True),
        (day(3), 2, 2, 0, False),
    ]


def test_exactly_half_or_twice_median_is_not_an_outlier(answer):
    facts = [
        make_fact(1, day_number, price)
        for day_number, price in enumerate([4.99, 5, 9, 11, 20, 20.01])
    ]
    facts += [make_fact(2, 1, 0), make_fact(2, 2, 0), make_fact(2, 3, 50)]
    actual = [row[2:] for row in answer(audits.price_outliers, facts)]
    assert actual == [(amount(4.99), False, 10.0), (amount(20.01), False, 10.0)]


def test_feed_rows_are_classified_by_first_matching_rule(answer):
    daily_prices = [
        (None, 1, None),
        ("k1", 1, None),
        ("k1", 1, 6),
        ("k1", 2, 6),
        ("k1", 2, 7),
        ("k1", 2, 6),
    ]
    feed = [make_observation(seq, 1, *row) for seq, row in enumerate(daily_prices)]
    existing_facts = [make_fact(1, 1, 5)]
    feed = [*feed, feed[4]]
    assert answer(audits.batch_validation, existing_facts, observations=feed) == [
        (1, 7, 1, 1, 1, 3, 1, True)
    ]
    assert answer(audits.replay_conflicts, existing_facts, observations=feed) == [
        ("k1", day(1), 5, True, 1, 6, 6),
        ("k1", day(2), 6, False, 1, 7, 7),
    ]


def test_providers_are_compared_on_first_priced_response(answer):
    def make_response(seq: int, sku: str, body: dict, status: int = 200) -> tuple:
        return seq, 1, sku, day(1), status, json.dumps(body), make_timestamp(1)

    sku_prices = [("k1", None), ("k1", 5), ("k1", 9), ("k2", 5)]
    landing_tables = {
        "price_responses": [
            make_response(seq, sku, {"products": [{"salePrice": price}]})
            for seq, (sku, price) in enumerate(sku_prices)
        ],
        "generic_responses": [
            make_response(1, "k1", {"price": 7, "availability": "instock"}),
            make_response(2, "k3", {"price": 7}, status=400),
        ],
    }
    assert answer(audits.source_agreement, **landing_tables) == [
        (day(1), 1, 0, 1, 1, 0, 2)
    ]
    assert [row[:2] for row in answer(audits.refetch_list, **landing_tables)] == [
        ("k3", day(1))
    ]


def test_catalog_drift_compares_first_row_per_sku_with_exact_null_safe_equality(answer):
    catalog = [
        listing(1, "k1", list_price=None),
        listing(2, "k1", "Saw"),
        listing(3, "k2", "lamp"),
    ]
    existing_products = [
        product(1, list_price=None),
        product(2, list_price=None),
        product(3),
    ]
    assert answer(
        masterdata.catalog_drift, dim_product=existing_products, catalog_rows=catalog
    ) == [
        ("k2", "changed", True, False, False, True, None, 10),
        ("k3", "removed", None, None, None, None, 10, None),
    ]


def test_churn_counts_exits_after_30_inactive_days_and_ignores_first_day_entries(
    answer,
):
    facts = [
        make_fact(1, 4, 5),
        make_fact(1, 41, 5),
        make_fact(2, 5, 5),
        make_fact(2, 11, 5),
        make_fact(3, 4, 5),
        make_fact(3, 12, 5),
    ]
    actual = answer(reports.assortment_churn, facts)
    assert actual == [("Home", day(4), 1, 0), ("Home", day(11), 0, 1)]


def test_stickiness_compares_regular_prices_and_skips_sale_days(answer):
    facts = [
        make_fact(1, 1, 10),
        make_sale_fact(1, 2, 5),
        make_fact(1, 4, 10),
        make_fact(1, 5, 12),
        make_fact(1, 9, 9),
    ]
    assert_same_rows(
        answer(reports.price_stickiness, facts), [(*CATEGORY_PAIR, 3, 1, 1, 4.0, 22.5)]
    )


def test_promo_stockouts_count_only_next_day_stockouts(answer):
    facts = [
        make_sale_fact(1, 1, 5),
        make_fact(1, 2, 5, in_stock=False),
        make_sale_fact(1, 3, 5),
    ]
    facts += [
        make_fact(1, 5, 5, in_stock=False),
        make_fact(2, 1, 5),
        make_fact(2, 2, 5),
    ]
    facts += [make_fact(2, 3, 5, in_stock=False)]
    assert answer(reports.promo_stockouts, facts) == [("Acme", 1, 100.0, 2, 50.0, 2.0)]


def test_alias_must_match_exactly_one_existing_sku(answer):
    existing_products = [product(1, "k1"), product(2, "7"), product(3, "07")]
    skus = [" K1", " K1", "k1", "007", "k2"]
    feed = [make_observation(seq, 1, sku, seq, 5) for seq, sku in enumerate(skus)]
    actual = answer(
        audits.sku_aliases, dim_product=existing_products, observations=feed
    )
    assert actual == [(" K1", "k1", 2, day(1))]

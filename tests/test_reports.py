"""Test the reports on price histories small enough to verify by hand."""

from __future__ import annotations

import pytest

from shelfscope.reports import availability, movers, overview, promotions
from shelfscope.reports.volatility import price_volatility
from shelfscope.schemas import FACTS
from shelfscope.sources.warehouse import read_star
from tests.support import (
    amount,
    day,
    make_fact,
    product,
    rows,
    make_dimensions,
    sorted_rows,
)


@pytest.fixture
def star(spark, tables):
    """Build a star schema with five products.

    Two lamps share a name, the saw has one fact, the drill's first price is 0 and the rake has
    no facts.
    """
    path = tables(
        dim_brand=[(1, "Acme"), (2, "Borel"), (3, "Corvo")],
        dim_category=[
            (1, "Home", "Lights"),
            (2, "Tools", "Hand"),
            (3, "Tools", "Power"),
        ],
        dim_product=[
            product(1),
            product(2),
            product(3, name="Saw", brand=2, category=2),
            product(4, name="Drill", brand=2, category=3),
            product(5, name="Rake", brand=3, category=2),
        ],
        fact_price_history=[
            *(
                make_fact(1, 1, 100),
                make_fact(1, 2, 90, on_sale=True),
                make_fact(1, 4, 80, on_sale=True),
            ),
            *(
                make_fact(2, 1, 20.01),
                make_fact(2, 2, 20.01, in_stock=False),
                make_fact(2, 4, 30),
            ),
            make_fact(3, 1, 50, in_stock=False),
            *(make_fact(4, 1, 0, on_sale=True), make_fact(4, 4, 10)),
        ],
    )
    return read_star(spark, path)


def test_latest_snapshot_excludes_products_not_observed_on_latest_date(star):
    snapshot_df = overview.latest_snapshot(star).select("sku", "price")
    assert rows(snapshot_df) == [("k1", 80), ("k2", 30), ("k4", 10)]


def test_price_movers_rank_by_absolute_change_and_preserve_sign(star):
    assert rows(
        movers.price_movers(star).select("sku", "abs_change", "pct_change")
    ) == [
        ("k1", -20, -20.0),
        ("k4", 10, None),
        ("k2", amount(9.99), 49.9),
        ("k3", 0, 0.0),
    ]


def test_means_and_rates_are_weighted_by_fact_count(star):
    assert rows(promotions.category_pricing(star)) == [
        ("Tools", "Power", 1, 5.0, 50.0),
        ("Home", "Lights", 2, 56.67, 33.3),
        ("Tools", "Hand", 1, 50.0, 0.0),
    ]
    assert rows(availability.brand_stockouts(star)) == [
        ("Borel", 33.3, 3),
        ("Acme", 16.7, 6),
    ]


def test_product_with_single_fact_has_null_volatility_and_ranks_last(star):
    ranking_df = price_volatility(star).select("sku", "volatility_pct")
    assert rows(ranking_df) == [("k4", 141.4), ("k2", 24.7), ("k1", 11.1), ("k3", None)]


def test_right_censored_stockout_is_at_risk_only_while_observed(spark, tables):
    stock_states = {1: "+-+", 2: "+---+", 3: "+---", 4: "--+"}
    facts = [
        make_fact(key, day_number, 5, in_stock=state == "+")
        for key, series in stock_states.items()
        for day_number, state in enumerate(series)
    ]
    star = read_star(
        spark,
        tables(
            **make_dimensions(*map(product, stock_states)), fact_price_history=facts
        ),
    )
    curve = sorted_rows(availability.compute_restock_curve(star))
    assert curve == [("Acme", 1, 3, 1, pytest.approx(2 / 3)), ("Acme", 3, 1, 1, 0.0)]

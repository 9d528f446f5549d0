"""Test the audits on boundary conditions and on a warehouse with constraint violations."""

from __future__ import annotations

from shelfscope.audits import queries
from tests.support import (
    day,
    make_fact,
    make_observation,
    product,
    rows,
    make_dimensions,
    sorted_rows,
)


def test_counts_every_constraint_violation_type(spark, tables):
    location = tables(
        dim_brand=[
            (1, "Acme"),
            (1, "acme"),
            (2, "Acme"),
            (3, None),
            (4, None),
            (5, ""),
        ],
        dim_category=[(1, "Home", "Lights"), (2, "Home", None), (3, "Home", None)],
        dim_product=[
            product(1, list_price=None),
            product(2, "k1", brand=None, category=9),
        ],
        fact_price_history=[make_fact(1, 1, 5)] * 3 + [make_fact(7, 1, None)],
    )
    actual = sorted_rows(queries.constraint_violations(spark, location))
    assert len(actual) == 39
    assert [row for row in actual if row[-1]] == [
        ("dim_brand", "not_null", "brand_name", 2),
        ("dim_brand", "unique", "brand_id", 1),
        ("dim_brand", "unique", "brand_name", 1),
        ("dim_category", "not_null", "subcategory", 2),
        ("dim_product", "foreign_key", "category_id", 1),
        ("dim_product", "not_null", "brand_id", 1),
        ("dim_product", "unique", "sku", 1),
        ("fact_price_history", "foreign_key", "date_id", 4),
        ("fact_price_history", "foreign_key", "product_id", 1),
        ("fact_price_history", "not_null", "price", 1),
        ("fact_price_history", "unique", "price_obs_id", 2),
        ("fact_price_history", "unique", "product_id,date_id", 2),
    ]


def test_suspect_prices_use_latest_prior_positive_price_as_reference(spark, tables):
    daily_prices = [(1, 999), (5, 5), (5, 20), (5, 4.99), (5, 20.01), (5, 0), (6, 20)]
    location = tables(
        **make_dimensions(product(1)),
        fact_price_history=[
            make_fact(1, 1, 10),
            make_fact(1, 2, 0),
            make_fact(1, 5, 100),
        ],
        observations=[
            make_observation(seq, 1, "k1", *row) for seq, row in enumerate(daily_prices)
        ]
        * 2,
    )
    outliers_df = queries.suspect_prices(spark, location).select(
        "seq", "reference_date"
    )
    assert sorted_rows(outliers_df) == [
        (3, day(1)),
        (4, day(1)),
        (5, day(1)),
        (6, day(5)),
    ]


def test_history_gaps_count_only_priced_days_within_gap_as_fillable(spark, tables):
    daily_prices = [(0, 5), (1, 5), (2, 5), (2, 6), (3, None), (5, 5), (6, 5), (7, 5)]
    location = tables(
        **make_dimensions(product(1)),
        fact_price_history=[make_fact(1, 1, 5), make_fact(1, 6, 5)],
        observations=[
            make_observation(seq, 1, "k1", *row) for seq, row in enumerate(daily_prices)
        ],
    )
    assert rows(queries.history_gaps(spark, location)) == [("k1", day(2), day(5), 4, 2)]

"""Test late-arriving product recovery, activity flags and the tables refreshed after each load."""

from __future__ import annotations

import statistics

import pytest

from shelfscope.plans import maintenance
from shelfscope.reports.promotions import promo_spells
from shelfscope.schemas import CATALOG_ROWS, DATES, FACTS, OBSERVATIONS, PRODUCTS
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import Warehouse
from tests.support import (
    amount,
    day,
    make_fact,
    listing,
    make_observation,
    product,
    rows,
    make_dimensions,
    sorted_rows,
)


def test_recovery_resumes_after_failure_between_product_insert_and_fact_merge(
    spark, tables, monkeypatch
):
    landing_path = tables(
        **make_dimensions(product(1)),
        fact_price_history=[make_fact(2, 9, 99)],
        catalog_rows=[listing(1, "k1"), listing(2, "late", "Oar", "Borel")],
        observations=[
            make_observation(1, 1, "late", 1, 5),
            make_observation(2, 1, "k1", 2, 6),
        ],
    )
    warehouse = Warehouse(spark, landing_path).clone()
    landing_dfs = [
        read_table(spark, landing_path, table) for table in (CATALOG_ROWS, OBSERVATIONS)
    ]

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(maintenance, "merge_readings", raise_storage_error)
        maintenance.recover_unknown_skus(warehouse, *landing_dfs)

    recovered_df = maintenance.recover_unknown_skus(warehouse, *landing_dfs)
    assert rows(recovered_df) == [("late", "Oar", 1, day(1), day(1), amount(5))]
    assert maintenance.recover_unknown_skus(warehouse, *landing_dfs).isEmpty()
    assert warehouse.read(FACTS).count() == 2
    assert rows(warehouse.read(DATES).select("date_id")) == [(day(1),)]


def test_update_activity_sets_and_clears_flags_without_changing_other_columns(
    spark, tables
):
    path = tables(
        **make_dimensions(product(1, active=False), product(2), product(3)),
        fact_price_history=[
            make_fact(1, 11, 5, in_stock=False),
            make_fact(2, 10, 5),
            make_fact(9, 40, 5),
        ],
    )
    warehouse = Warehouse(spark, path).clone()
    expected = [product(1), product(2, active=False), product(3, active=False)]
    for expected_changes in (3, 0):
        report_df = maintenance.update_activity(warehouse)
        assert report_df.filter("was_active != is_active").count() == expected_changes
        assert sorted_rows(warehouse.read(PRODUCTS)) == expected

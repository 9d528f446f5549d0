"""Test that approximate reports stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfscope.audits.feeds import find_heavy_hitter_skus
from shelfscope.registry import read_sql_file
from shelfscope.reports import sketches
from shelfscope.schemas import FACTS, OBSERVATIONS, PRODUCTS
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import read_star
from tests.support import day, run_duckdb, rows, make_dimensions, sorted_rows

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample", "awkward", "empty"], indirect=True
)


@pytest.fixture
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def categorised_facts(folder: str) -> list[dict]:
    return run_duckdb(folder, read_sql_file("reports", "categorised_facts")).to_pylist()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_datasets
def test_distinct_counts(spark, folder):
    groups = defaultdict(list)
    for fact in categorised_facts(folder):
        for month in (fact["date_id"].replace(day=1), None):
            groups[fact["category"], month].append(fact)
    expected = {
        group: (
            len(facts),
            *(
                approx_count(len({f[col] for f in facts}))
                for col in ("product_id", "price")
            ),
        )
        for group, facts in groups.items()
    }
    estimates = rows(sketches.estimate_distinct_counts(read_star(spark, folder)))
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_distinct_counts_above_sketch_capacity_are_accurate_and_deterministic(
    spark, tables
):
    count, key = 200_000, F.col("product_id")
    products_df = spark.range(count).toDF("product_id")
    fact_columns = {
        "date_id": F.lit(day(1)),
        "price": key / 100,
        "in_stock": key % 2 == 0,
    }
    facts_df = products_df.withColumns(fact_columns)
    products_df = products_df.withColumn("category_id", F.lit(1))
    star = read_star(spark, tables(**make_dimensions())).replacing(
        {PRODUCTS: products_df, FACTS: facts_df}
    )
    estimates = sorted_rows(sketches.estimate_distinct_counts(star))
    assert [row[2:] for row in estimates] == [
        (count, approx_count(count), approx_count(count))
    ] * 2
    repartitioned = star.replacing({FACTS: facts_df.repartition(3)})
    assert sorted_rows(sketches.estimate_distinct_counts(repartitioned)) == estimates
    reach = rows(sketches.estimate_stockout_reach(star))
    assert reach == [("Home", day(1), approx_count(count), approx_count(count // 2))]


@parametrize_datasets
def test_price_bands(spark, folder):
    groups = defaultdict(list)
    for fact in categorised_facts(folder):
        month = fact["date_id"].replace(day=1)
        groups[fact["category"], fact["subcategory"], month].append(fact["price"])
    bands = {
        row[:3]: row[3:]
        for row in rows(sketches.estimate_price_bands(read_star(spark, folder)))
    }
    assert bands.keys() == groups.keys()
    for group, (count, *quantiles) in bands.items():
        prices = sorted(groups[group])
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert price in prices
            assert bisect_left(prices, price) <= (probability + 0.01) * count + 1
            assert bisect_right(prices, price) >= (probability - 0.01) * count - 1


@parametrize_datasets
def test_stockout_reach(spark, folder):
    observed = defaultdict(set)
    out_of_stock = defaultdict(set)
    for fact in categorised_facts(folder):
        for products in (observed,) if fact["in_stock"] else (observed, out_of_stock):
            products[fact["category"], fact["date_id"].toordinal()].add(
                fact["product_id"]
            )

    def expected_reach(products, category, last_day):
        days = range(last_day - 29, last_day + 1)
        return approx_count(
            len(
                {
                    key
                    for ordinal in days
                    for key in products.get((category, ordinal), ())
                }
            )
        )

    actual = rows(sketches.estimate_stockout_reach(read_star(spark, folder)))
    expected = {
        group: (expected_reach(observed, *group), expected_reach(out_of_stock, *group))
        for group in observed
    }
    assert {(row[0], row[1].toordinal()): row[2:] for row in actual} == expected


def assert_heavy_hitters_within_bounds(feed_df) -> None:
    counts = Counter(sku for (sku,) in rows(feed_df.select("sku").dropna()))
    total = counts.total()
    reported = rows(find_heavy_hitter_skus(feed_df))
    assert {sku for sku in counts if counts[sku] >= total / 1000} <= {
        row[0] for row in reported
    }
    for sku, estimate, total_rows in reported:
        assert total_rows == total
        assert (
            counts[sku] >= total / 2000 and abs(estimate - counts[sku]) <= total / 2000
        )


@parametrize_datasets
def test_heavy_hitter_skus(spark, folder):
    assert_heavy_hitters_within_bounds(read_table(spark, folder, OBSERVATIONS))


def test_heavy_hitter_skus_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    heavy_bucket = row_id % 1000
    light_bucket = row_id % 2100
    sku = (
        F.when(heavy_bucket < 20, -heavy_bucket)
        .when(light_bucket < 120, -light_bucket - 1000)
        .otherwise(row_id)
    )
    assert_heavy_hitters_within_bounds(
        spark.range(420_000).select(sku.cast("string").alias("sku"))
    )

"""Report entry points, each taking a SparkSession and a warehouse location.

The ``sql`` folder has DuckDB equivalents of the non-approximate reports, which the tests use as
reference implementations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.reports import (
    availability,
    history,
    movers,
    overview,
    promotions,
    rollups,
    sketches,
    volatility,
)
from shelfscope.sources.warehouse import read_star


def flat_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the facts denormalized with their product, brand and category."""
    return overview.build_flat_history(read_star(spark, location))


def latest_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Return the catalog snapshot for the latest date."""
    return overview.latest_snapshot(read_star(spark, location))


def current_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's latest price and stock status, with their age in days."""
    return overview.current_prices(read_star(spark, location))


def assortment_churn(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of product entries and exits per category and week."""
    return overview.compute_assortment_churn(read_star(spark, location))


def history_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return observation, product and day counts for facts with matching dimension rows."""
    return overview.history_profile(read_star(spark, location))


def dimension_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row counts of the brand, category and product dimensions."""
    return overview.row_counts(read_star(spark, location))


def price_movers(spark: SparkSession, location: str) -> DataFrame:
    """Return the 15 products with the largest absolute price change."""
    return movers.price_movers(read_star(spark, location))


def weekly_movers(spark: SparkSession, location: str) -> DataFrame:
    """Return the 15 largest price moves per category and week."""
    return movers.weekly_movers(read_star(spark, location))


def first_and_last_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return every fact with its product's earliest and latest price."""
    return movers.first_and_last_prices(read_star(spark, location))


def price_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per price change."""
    return movers.find_price_changes(read_star(spark, location))


def price_stickiness(spark: SparkSession, location: str) -> DataFrame:
    """Return the frequency and size of regular price changes per subcategory."""
    return movers.compute_price_stickiness(read_star(spark, location))


def price_volatility(spark: SparkSession, location: str) -> DataFrame:
    """Return price statistics per product, most volatile first."""
    return volatility.price_volatility(read_star(spark, location))


def most_volatile_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the five products with the highest price volatility."""
    return volatility.most_volatile_products(read_star(spark, location))


def rolling_volatility(spark: SparkSession, location: str) -> DataFrame:
    """Return the rolling 30-day price volatility per product and observation date."""
    return volatility.rolling_volatility(read_star(spark, location))


def price_guardrails(spark: SparkSession, location: str) -> DataFrame:
    """Return a proposed price floor and ceiling per product, with breaches in the last 30 days."""
    return volatility.price_guardrails(read_star(spark, location))


def pricing_discipline(spark: SparkSession, location: str) -> DataFrame:
    """Flag subcategories whose volatility and on-sale rate both exceed the catalog average."""
    return volatility.compute_pricing_discipline(read_star(spark, location))


def category_pricing(spark: SparkSession, location: str) -> DataFrame:
    """Return the product count, mean price and on-sale rate per subcategory."""
    return promotions.category_pricing(read_star(spark, location))


def promo_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the dashboard's on-sale rate per subcategory."""
    return promotions.promo_by_category(read_star(spark, location))


def most_promoted_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return the five subcategories with the highest on-sale rate."""
    return promotions.most_promoted_categories(read_star(spark, location))


def promo_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return each sale period with its length, minimum price and the prices before and after."""
    return promotions.promo_spells(read_star(spark, location))


def discount_depth(spark: SparkSession, location: str) -> DataFrame:
    """Return discounts from list price by subcategory and sale status."""
    return promotions.compute_discount_depth(read_star(spark, location))


def promo_claims(spark: SparkSession, location: str) -> DataFrame:
    """Count, per brand, the sales that start below the minimum price of the previous 30 days."""
    return promotions.promo_claims(read_star(spark, location))


def weekday_promotions(spark: SparkSession, location: str) -> DataFrame:
    """Return the on-sale rate by subcategory and day of the week."""
    return promotions.compute_weekday_promotions(read_star(spark, location))


def brand_stockouts(spark: SparkSession, location: str) -> DataFrame:
    """Return the stock-out rate and observation count per brand."""
    return availability.brand_stockouts(read_star(spark, location))


def stockout_by_brand(spark: SparkSession, location: str) -> DataFrame:
    """Return the dashboard's stock-out rate per brand."""
    return availability.stockout_by_brand(read_star(spark, location))


def worst_stocked_brands(spark: SparkSession, location: str) -> DataFrame:
    """Return the five brands with the highest stock-out rate."""
    return availability.worst_stocked_brands(read_star(spark, location))


def promo_stockouts(spark: SparkSession, location: str) -> DataFrame:
    """Return each brand's next-day stock-out rate on sale and off sale, and the resulting lift."""
    return availability.compute_promo_stockouts(read_star(spark, location))


def repeat_stockouts(spark: SparkSession, location: str) -> DataFrame:
    """Return the products that went out of stock more than once."""
    return availability.find_repeat_stockouts(read_star(spark, location))


def restock_curve(spark: SparkSession, location: str) -> DataFrame:
    """Return the survival curve of stock-out duration in days for each brand."""
    return availability.compute_restock_curve(read_star(spark, location))


def filled_days(spark: SparkSession, location: str) -> DataFrame:
    """Return a forward-filled daily series per product."""
    return history.forward_fill_days(read_star(spark, location))


def hierarchy_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Return scorecards at the catalog, category, subcategory and SKU levels."""
    return rollups.build_hierarchy_rollup(read_star(spark, location))


def calendar_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Return brand scorecards by year, quarter and month."""
    return rollups.build_calendar_rollup(read_star(spark, location))


def distinct_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate distinct product and price counts per category and month."""
    return sketches.estimate_distinct_counts(read_star(spark, location))


def price_bands(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate p10, p50 and p90 prices per subcategory and month."""
    return sketches.estimate_price_bands(read_star(spark, location))


def stockout_reach(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate distinct counts of out-of-stock products over a trailing 30-day window."""
    return sketches.estimate_stockout_reach(read_star(spark, location))

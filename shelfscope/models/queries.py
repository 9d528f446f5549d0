"""Model queries, each taking a SparkSession and a directory with the warehouse and landed input.

Metrics are logged; call the underlying model function to get them as values. The ``sql`` directory
holds DuckDB reference queries that the tests use to check which rows each model must cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.models import (
    forecast,
    new_products,
    price_index,
    regime_shifts,
    sale_detection,
    segments,
    stockout_risk,
)
from shelfscope.schemas import CATALOG_ROWS
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import read_star


def stockout_risks(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's day-ahead stock-out risk for the last 14 days."""
    return stockout_risk.stockout_risk(read_star(spark, location)).predictions


def sale_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return the predicted sale probability for each price in the last 14 days."""
    return sale_detection.sale_scores(read_star(spark, location)).predictions


def price_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's forecast and actual price for the last week of the history."""
    return forecast.price_forecast(read_star(spark, location)).predictions


def suggested_categories(spark: SparkSession, location: str) -> DataFrame:
    """Predict a category for each new catalog product from its name."""
    catalog_df = read_table(spark, location, CATALOG_ROWS)
    return new_products.suggest_categories(
        read_star(spark, location), catalog_df
    ).predictions


def estimated_list_prices(spark: SparkSession, location: str) -> DataFrame:
    """Estimate a list price for each new catalog product from its name, brand and category."""
    catalog_df = read_table(spark, location, CATALOG_ROWS)
    return new_products.estimate_list_prices(
        read_star(spark, location), catalog_df
    ).predictions


def pricing_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster products into four segments by volatility, promotions and stock-outs."""
    return segments.pricing_segments(read_star(spark, location)).predictions


def price_regime_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Return the dates on which a product's regular price moved to a new level."""
    return regime_shifts.detect_regime_shifts(read_star(spark, location))


def fixed_effects_index(spark: SparkSession, location: str) -> DataFrame:
    """Return a catalog-wide daily price index that controls for assortment changes."""
    return price_index.compute_fixed_effects_index(read_star(spark, location))

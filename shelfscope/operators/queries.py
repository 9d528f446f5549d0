"""Queries for inspecting individual steps of the catalog build and the loads.

Each takes a SparkSession and a directory with the warehouse and landed input. The ``sql``
directory holds equivalent DuckDB reference queries that the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import readings, search
from shelfscope.schemas import CATALOG_ROWS, OBSERVATIONS, PRODUCTS
from shelfscope.sources.responses import read_search_pages
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import Warehouse, read_star

_HIT_COLUMNS = ("term", "seq", "hit_position", "sku")


def search_hits(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per product on each valid search page."""
    return _read_search_hits(spark, location).withColumn(
        "path", F.array_join("path", " > ")
    )


def dearest_hits(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 hits by sale price for each search term."""
    ranked_df = search.dearest_hits(_read_search_hits(spark, location))
    return ranked_df.select(
        "term", "hit_rank", "seq", "hit_position", "sku", "sale_price"
    )


def priced_hits(spark: SparkSession, location: str) -> DataFrame:
    """Return the search hits that have a SKU and a sale price."""
    return search.filter_priced_hits(_read_search_hits(spark, location)).select(
        *_HIT_COLUMNS, "sale_price"
    )


def earliest_hits(spark: SparkSession, location: str) -> DataFrame:
    """Return the first priced hit for each SKU across all search terms."""
    return search.get_first_hit_per_sku(priced_hits(spark, location))


def hit_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Return the category and subcategory derived from each search hit's path."""
    return search.with_hierarchy(_read_search_hits(spark, location)).select(
        *_HIT_COLUMNS, "category", "subcategory"
    )


def hit_listings(spark: SparkSession, location: str) -> DataFrame:
    """Return each priced search hit mapped to the catalog columns."""
    priced_df = search.filter_priced_hits(_read_search_hits(spark, location))
    return search.with_catalog_columns(priced_df).select(
        *_HIT_COLUMNS, "product_name", "brand", "category", "subcategory", "list_price"
    )


def keyed_observations(spark: SparkSession, location: str) -> DataFrame:
    """Return the landed observations of known SKUs with their ``product_id``."""
    observations_df = read_table(spark, location, OBSERVATIONS).select(
        *readings.READING_COLUMNS
    )
    keyed_df = readings.with_product_key(
        observations_df, Warehouse(spark, location).read(PRODUCTS)
    )
    return keyed_df.select(*readings.READING_COLUMNS, "product_id")


def unknown_skus(spark: SparkSession, location: str) -> DataFrame:
    """Return the landed observations a load skips because their SKU matches no product."""
    observations_df = read_table(spark, location, OBSERVATIONS)
    return readings.find_unknown_skus(
        observations_df, Warehouse(spark, location).read(PRODUCTS)
    )


def _read_search_hits(spark: SparkSession, location: str) -> DataFrame:
    return search.extract_search_hits(read_search_pages(spark, location))

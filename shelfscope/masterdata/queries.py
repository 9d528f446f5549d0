"""Master data queries, each taking a Spark session and the warehouse and input data directory.

The ``sql`` folder has DuckDB reference versions of the exact (non-fuzzy) queries for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.masterdata import category_tree, drift, duplicates, relistings
from shelfscope.operators.ranking import get_first_per_key
from shelfscope.operators.search import extract_search_hits
from shelfscope.schemas import CATALOG_ROWS, SUPPLIER_LISTINGS
from shelfscope.sources.responses import SEARCH
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import read_star


def catalog_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return the differences between the latest catalog and the stored products."""
    return drift.detect_catalog_drift(
        read_star(spark, location), _read_catalog(spark, location)
    )


def relisted_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group SKUs that are linked by listings with the same brand and name."""
    return relistings.group_relisted_skus(
        read_star(spark, location), _read_catalog(spark, location)
    )


def duplicate_listings(spark: SparkSession, location: str) -> DataFrame:
    """Find new catalog products that duplicate a stored product despite different wording."""
    return duplicates.find_duplicate_listings(
        read_star(spark, location), _read_catalog(spark, location)
    )


def supplier_matches(spark: SparkSession, location: str) -> DataFrame:
    """Fuzzy-match supplier listings to stored products."""
    listings = read_table(spark, location, SUPPLIER_LISTINGS)
    return duplicates.match_listings(
        read_star(spark, location), get_first_per_key(listings, ["sku"])
    )


def category_closure(spark: SparkSession, location: str) -> DataFrame:
    """Return every ancestor-descendant pair in the retailer's category hierarchy."""
    return category_tree.build_category_closure(
        extract_search_hits(SEARCH.read(spark, location))
    )


def _read_catalog(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, CATALOG_ROWS)

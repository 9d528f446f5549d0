"""Transform parsed search responses into catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import title_case
from shelfscope.operators.ranking import get_first_per_key, get_top_n_per_group

# Catalog limits, and defaults for when the retailer provides no brand or category.
HITS_PER_TERM = 20
MAX_NAME_LENGTH = 120
DEFAULT_BRAND = "Unknown"
DEFAULT_CATEGORY = "Sporting Goods"


def extract_search_hits(pages_df: DataFrame) -> DataFrame:
    """Explode valid pages to one row per product. ``path`` lists non-empty categories, root first."""
    hits_df = pages_df.select(
        "term", "seq", F.posexplode("payload.products").alias("position", "hit")
    )
    category_names = F.coalesce("hit.categoryPath.name", F.array())
    return hits_df.select(
        "term",
        "seq",
        F.col("position").alias("hit_position"),
        F.col("hit.sku").alias("sku"),
        F.col("hit.name").alias("name"),
        F.col("hit.salePrice").alias("sale_price"),
        F.col("hit.regularPrice").alias("regular_price"),
        F.col("hit.manufacturer").alias("manufacturer"),
        F.filter(category_names, lambda name: name != "").alias("path"),
    )


def dearest_hits(hits_df: DataFrame, hits_per_term: int = HITS_PER_TERM) -> DataFrame:
    """Return the top ``hits_per_term`` hits by sale price for each term, with their ``hit_rank``."""
    order_by = [F.desc_nulls_last("sale_price"), "seq", "hit_position"]
    return get_top_n_per_group(hits_df, ["term"], order_by, hits_per_term, "hit_rank")


def filter_priced_hits(hits_df: DataFrame) -> DataFrame:
    """Keep hits that have a non-empty SKU and a non-zero sale price."""
    return hits_df.filter((F.col("sku") != "") & (F.col("sale_price") != 0))


def get_first_hit_per_sku(hits_df: DataFrame) -> DataFrame:
    """Deduplicate hits by SKU across all terms, keeping the first in arrival order."""
    return get_first_per_key(hits_df, ["sku"], ["seq", "hit_position"])


def with_hierarchy(hits_df: DataFrame) -> DataFrame:
    """Add ``category`` (the level below the store's root) and ``subcategory`` (the leaf level)."""
    category = F.coalesce(F.get("path", 1), F.get("path", 0), F.lit(DEFAULT_CATEGORY))
    subcategory = F.coalesce(
        F.try_element_at("path", F.lit(-1)), title_case(F.col("term"))
    )
    return hits_df.withColumns({"category": category, "subcategory": subcategory})


def with_catalog_columns(hits_df: DataFrame) -> DataFrame:
    """Add the catalog columns to each hit, treating empty strings and zero prices as missing."""
    return with_hierarchy(hits_df).withColumns(
        {
            "product_name": F.coalesce(
                F.substring("name", 1, MAX_NAME_LENGTH), F.lit("")
            ),
            "brand": F.coalesce(
                F.nullif("manufacturer", F.lit("")), F.lit(DEFAULT_BRAND)
            ),
            "list_price": F.coalesce(F.nullifzero("regular_price"), "sale_price"),
        }
    )

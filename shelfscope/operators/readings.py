"""Transformations on readings, the schema all sources use for a SKU's daily price and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.measures import null_to_false
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.ranking import get_first_per_key

READING_COLUMNS = ("seq", "run_id", "sku", "date_id", "price", "in_stock", "on_sale")
SKU_DAY_KEY = ["sku", "date_id"]
PRODUCT_DAY_KEY = ["product_id", "date_id"]


def fill_null_flags(readings_df: DataFrame) -> DataFrame:
    """Replace null stock and sale flags with false."""
    return readings_df.withColumns(
        {flag: null_to_false(flag) for flag in ("in_stock", "on_sale")}
    )


def get_first_priced_readings(
    readings_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the first reading with a price for each known SKU and day, with its ``product_id``.

    Deduplicating before the join prevents skew from hot SKUs.
    """
    deduped_df = get_first_per_key(
        readings_df.filter(F.col("price").isNotNull()), SKU_DAY_KEY
    )
    return fill_null_flags(deduped_df).join(
        products_df.select("sku", "product_id"), "sku"
    )


def with_product_key(
    readings_df: DataFrame, products_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``product_id`` to readings of known SKUs; a left join also keeps unmatched readings."""
    return lookup_join(readings_df, products_df.select("sku", "product_id"), "sku", how)


def find_unknown_skus(readings_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the distinct readings whose SKU is null or not in the product dimension."""
    unmatched_df = lookup_join(
        readings_df.select(*READING_COLUMNS),
        products_df.select("sku"),
        "sku",
        "left_anti",
    )
    return unmatched_df.select(*READING_COLUMNS).distinct()

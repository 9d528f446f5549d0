"""Detect differences between the latest catalog and the stored products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ranking import get_first_per_key
from shelfscope.operators.star import StarSchema


def detect_catalog_drift(star: StarSchema, catalog: DataFrame) -> DataFrame:
    """Return the added, removed and changed SKUs. A load would only apply the additions."""

    def build_listing_struct(brand_col: str) -> Column:
        brand_name = F.col(brand_col).alias("brand")
        return F.struct(
            "product_name", brand_name, "category", "subcategory", "list_price"
        )

    stored, listed = F.col("stored"), F.col("listed")

    def has_changed(field: str) -> Column:
        in_both = stored.isNotNull() & listed.isNotNull()
        return F.when(in_both, ~stored[field].eqNullSafe(listed[field]))

    change_type = (
        F.when(stored.isNull(), "added")
        .when(listed.isNull(), "removed")
        .otherwise("changed")
    )
    listings = get_first_per_key(catalog, ["sku"]).select(
        "sku", build_listing_struct("brand").alias("listed")
    )
    return (
        star.listed_products()
        .select("sku", build_listing_struct("brand_name").alias("stored"))
        .join(listings, "sku", "full")
        .filter(~stored.eqNullSafe(listed))
        .select(
            "sku",
            change_type.alias("change"),
            has_changed("product_name").alias("name_changed"),
            has_changed("brand").alias("brand_changed"),
            (has_changed("category") | has_changed("subcategory")).alias(
                "category_changed"
            ),
            has_changed("list_price").alias("price_changed"),
            stored["list_price"].alias("stored_list_price"),
            listed["list_price"].alias("catalog_list_price"),
        )
    )

"""Group SKUs that have been listed as the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import fold_ascii
from shelfscope.operators.graphs import connected_components
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.star import StarSchema
from shelfscope.scratch import stage

_LISTING_KEYS = ["brand", "product_name"]


def group_relisted_skus(star: StarSchema, catalog: DataFrame) -> DataFrame:
    """Return every SKU with its group's lowest SKU and size.

    SKUs are linked when they share a brand and name, ignoring surrounding spaces and ASCII case,
    and the groups are the connected components. Each SKU is linked only to the lowest SKU of a
    listing, so even a very common name adds just one edge per SKU.
    """
    stored = lookup_join(star.products, star.brands, "brand_id")
    listings = stage(
        catalog.select("sku", *_LISTING_KEYS)
        .union(stored.select("sku", "brand_name", "product_name"))
        .filter((F.trim("brand") != "") & (F.trim("product_name") != ""))
        .withColumns({name: fold_ascii(name) for name in _LISTING_KEYS})
        .distinct(),
        "listings",
    )
    duplicate_keys = (
        listings.groupBy(*_LISTING_KEYS)
        .agg(F.min("sku").alias("lowest"), F.count("*").alias("skus"))
        .filter(F.col("skus") > 1)
    )
    edges = lookup_join(listings, duplicate_keys, _LISTING_KEYS).select("sku", "lowest")
    components = connected_components(edges).toDF("sku", "group_sku")
    group_sizes = components.groupBy("group_sku").agg(
        (F.count("*") + 1).alias("group_size")
    )
    sku_groups = (
        catalog.select("sku")
        .union(star.products.select("sku"))
        .distinct()
        .join(components, "sku", "left")
        .withColumn("group_sku", F.coalesce("group_sku", "sku"))
    )
    with_sizes = lookup_join(sku_groups, group_sizes, "group_sku", "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("sku", "group_sku", "group_size")

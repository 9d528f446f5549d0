"""Stratified sampling of complete product histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import materialize_lookup
from shelfscope.operators.ranking import with_random_positions
from shelfscope.operators.star import StarSchema

_CATEGORY_COLUMNS = ("category", "subcategory")


def sample_products(
    star: StarSchema, downsample_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Return all facts for a sample of observed products, stratified by subcategory.

    A subcategory with ``n`` observed products contributes ``ceil(n / downsample_factor)`` of them.
    The selection is deterministic for a given seed and set of SKUs. ``weight`` is the sampling
    weight: the number of products each sampled product represents.
    """
    observed_df = star.described(star.facts.select("product_id").distinct())
    ranked_df = with_random_positions(
        observed_df.select("product_id", "sku", *_CATEGORY_COLUMNS),
        ["sku"],
        _CATEGORY_COLUMNS,
        seed,
    )
    sample_size = F.ceil(F.col("group_size") / downsample_factor)
    weight = (F.col("group_size") / sample_size).alias("weight")
    sampled_df = ranked_df.filter(F.col("position") <= sample_size).select(
        "product_id", "sku", *_CATEGORY_COLUMNS, weight
    )
    return star.facts.join(materialize_lookup(sampled_df), "product_id").select(
        "sku", "date_id", *_CATEGORY_COLUMNS, "price", "in_stock", "on_sale", "weight"
    )

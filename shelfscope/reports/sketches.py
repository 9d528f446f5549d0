"""Approximate reports built on sketches, which use bounded memory regardless of group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents, cents_to_decimal
from shelfscope.operators.star import StarSchema

# 2**14 entries give distinct counts a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
_BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_distinct_counts(star: StarSchema) -> DataFrame:
    """Count facts and estimate distinct products and prices per category, by month and overall.

    The overall row has a null ``month_start`` and is merged from the monthly sketches. Theta
    sketches keep the smallest hashes, so the estimates do not depend on row order.
    """
    monthly_sketches_df = (
        star.with_product(star.facts, category=True)
        .groupBy("category", _month_start())
        .agg(
            F.count("*").alias("facts"),
            F.theta_sketch_agg("product_id", _HLL_LG_CONFIG_K).alias("products"),
            F.theta_sketch_agg(cents(), _HLL_LG_CONFIG_K).alias("prices"),
        )
    )

    def estimate_cardinality(sketch_column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_column, _HLL_LG_CONFIG_K)
        )

    grouping_sets = [["category", "month_start"], ["category"]]
    return monthly_sketches_df.groupingSets(
        grouping_sets, "category", "month_start"
    ).agg(
        F.sum("facts").alias("observations"),
        estimate_cardinality("products").alias("approx_products"),
        estimate_cardinality("prices").alias("approx_price_points"),
    )


def estimate_price_bands(star: StarSchema) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per subcategory and month."""
    quantiles = F.percentile_approx(
        cents(), list(_BAND_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        star.with_product(star.facts, category=True)
        .groupBy("category", "subcategory", _month_start())
        .agg(F.count("*").alias("observations"), quantiles.alias("bands"))
        .withColumns(
            {
                name: cents_to_decimal(F.get("bands", index))
                for index, name in enumerate(_BAND_QUANTILES)
            }
        )
        .drop("bands")
    )


def estimate_stockout_reach(star: StarSchema, window_days: int = 30) -> DataFrame:
    """Estimate rolling distinct counts of observed and out-of-stock products per category and day.

    Facts are pre-aggregated into daily HyperLogLog sketches, so the trailing window of
    ``window_days`` days merges sketches instead of rescanning facts.
    """
    product_id = F.col("product_id")
    daily_sketches_df = (
        star.with_product(star.facts, category=True)
        .groupBy("category", "date_id")
        .agg(
            F.hll_sketch_agg(product_id, _HLL_LG_CONFIG_K).alias("seen"),
            F.hll_sketch_agg(
                F.when(~F.col("in_stock"), product_id), _HLL_LG_CONFIG_K
            ).alias("out"),
        )
    )
    category_window = Window.partitionBy("category").orderBy(F.unix_date("date_id"))

    def estimate_cardinality(sketch_column: str) -> Column:
        merged_sketch = F.hll_union_agg(sketch_column).over(
            category_window.rangeBetween(1 - window_days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return daily_sketches_df.select(
        "category",
        "date_id",
        estimate_cardinality("seen").alias("approx_products"),
        estimate_cardinality("out").alias("approx_products_out"),
    )


def _month_start() -> Column:
    return F.trunc("date_id", "month").alias("month_start")

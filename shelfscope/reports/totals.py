"""Additive totals from which the reports derive their means and rates.

Facts are pre-aggregated before being joined to a dimension, so a skewed brand or category only
shuffles partial sums. Spark prunes the total columns that a report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents, exact_percent, exact_ratio, percent

TOTAL_COLUMNS = ("observations", "price_cents", "on_sale_count", "out_of_stock")


def fact_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute `TOTAL_COLUMNS` from facts."""
    return [
        F.count("*").alias("observations"),
        F.sum(cents()).alias("price_cents"),
        F.count_if("on_sale").alias("on_sale_count"),
        F.count_if(~F.col("in_stock")).alias("out_of_stock"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return the aggregate expressions that roll `TOTAL_COLUMNS` up to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def compute_product_totals(facts_df: DataFrame) -> DataFrame:
    """Compute `TOTAL_COLUMNS` and price ``mean``, sample ``std``, ``min``, ``max`` per product."""
    totals_df = facts_df.groupBy("product_id").agg(
        *fact_total_aggs(),
        (F.stddev_samp(cents()) / 100).alias("std"),
        F.min("price").cast("double").alias("min"),
        F.max("price").cast("double").alias("max"),
    )
    return totals_df.withColumns(
        {"mean": mean_price(), "std": denoise_std(F.col("std"))}
    )


def denoise_std(std: Column) -> Column:
    """Set a non-null standard deviation to exactly 0 when all prices are equal.

    Merging partial aggregates can otherwise leave a small floating-point error.
    """
    return F.when((F.col("min") == F.col("max")) & std.isNotNull(), 0.0).otherwise(std)


def mean_price() -> Column:
    """Return the unrounded mean price, derived from the total columns."""
    return F.col("price_cents") / (F.col("observations") * 100)


def sale_percent() -> Column:
    """Return the unrounded percentage of observations on sale."""
    return percent("on_sale_count", "observations")


def stockout_percent() -> Column:
    """Return the unrounded percentage of observations out of stock."""
    return percent("out_of_stock", "observations")


def exact_mean_price() -> Column:
    """Return `mean_price` as a decimal, for exact rounding."""
    return exact_ratio("price_cents", F.col("observations") * 100)


def exact_sale_percent() -> Column:
    """Return `sale_percent` as a decimal, for exact rounding."""
    return exact_percent("on_sale_count", "observations")


def exact_stockout_percent() -> Column:
    """Return `stockout_percent` as a decimal, for exact rounding."""
    return exact_percent("out_of_stock", "observations")

"""Price volatility metrics and proposed price floors and ceilings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.execution import repartition_for_window
from shelfscope.functions.measures import (
    cents,
    cents_to_decimal,
    percent,
    rounded_volatility,
)
from shelfscope.operators.series import trailing_days_window, latest_date
from shelfscope.operators.star import StarSchema
from shelfscope.reports.totals import (
    compute_product_totals,
    sale_percent,
    rollup_total_aggs,
)


def price_volatility(star: StarSchema) -> DataFrame:
    """Return price statistics per product, most volatile first."""
    return rank_volatility(star.described(compute_product_totals(star.facts)))


def rank_volatility(product_totals_df: DataFrame) -> DataFrame:
    """Compute `price_volatility` from `compute_product_totals` output joined to its dimensions."""
    volatility = rounded_volatility("std", "mean").alias("volatility_pct")
    report_df = product_totals_df.select(
        "sku", "product_name", "mean", "std", "min", "max", volatility
    )
    return report_df.orderBy(F.desc_nulls_last("volatility_pct"), "sku")


def most_volatile_products(star: StarSchema, count: int = 5) -> DataFrame:
    """Return the top ``count`` rows of `price_volatility`, without ``std``, ``min`` and ``max``."""
    return price_volatility(star).limit(count).drop("std", "min", "max")


def rolling_volatility(star: StarSchema, window_days: int = 30) -> DataFrame:
    """Compute per-product price statistics over the ``window_days`` days ending on each fact."""
    rolling_window = trailing_days_window(window_days - 1)
    facts_df = repartition_for_window(star.facts, "product_id")
    windowed_df = facts_df.withColumn("cents", cents()).select(
        "product_id",
        "date_id",
        F.count("*").over(rolling_window).alias("observations"),
        F.avg("cents").over(rolling_window).alias("mean"),
        F.stddev_samp("cents").over(rolling_window).alias("std"),
        F.min("cents").over(rolling_window).alias("min"),
        F.max("cents").over(rolling_window).alias("max"),
    )
    return star.with_product(windowed_df).select(
        "sku",
        "date_id",
        "observations",
        (F.col("mean") / 100).alias("mean"),
        cents_to_decimal("min").alias("min"),
        cents_to_decimal("max").alias("max"),
        percent("std", "mean").alias("volatility_pct"),
    )


def price_guardrails(
    star: StarSchema, recent_days: int = 30, floor_pct: int = 5, ceiling_pct: int = 95
) -> DataFrame:
    """Compute a price floor and ceiling per product and count recent breaches.

    Only positive prices are used, and the baseline excludes the last ``recent_days`` days. The
    limits are nearest-rank percentiles of the baseline, so each is an observed price.
    """
    is_recent, price = F.col("recent"), F.col("price")
    price_rank_window = Window.partitionBy("product_id").orderBy("recent", "price")
    product_window = price_rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def baseline_percentile(pct: int) -> Column:
        is_at_or_above_rank = ~is_recent & (
            F.col("position") * 100 >= F.col("baseline_size") * pct
        )
        return F.min(F.when(is_at_or_above_rank, price)).over(product_window)

    guardrails_df = (
        star.facts.filter(price > 0)
        .withColumn(
            "recent", F.datediff(latest_date(star.facts), "date_id") < recent_days
        )
        .withColumns(
            {
                "position": F.row_number().over(price_rank_window).cast("long"),
                "baseline_size": F.count_if(~is_recent).over(product_window),
            }
        )
        .filter(F.col("baseline_size") > 0)
        .withColumns(
            {
                "floor_price": baseline_percentile(floor_pct),
                "ceiling_price": baseline_percentile(ceiling_pct),
            }
        )
        .groupBy("product_id", "floor_price", "ceiling_price")
        .agg(
            F.count_if(is_recent).alias("recent_observations"),
            F.count_if(is_recent & (price < F.col("floor_price"))).alias("below_floor"),
            F.count_if(is_recent & (price > F.col("ceiling_price"))).alias(
                "above_ceiling"
            ),
        )
    )
    return star.with_product(guardrails_df).select(
        "sku", *guardrails_df.drop("product_id").columns
    )


def compute_pricing_discipline(star: StarSchema) -> DataFrame:
    """Flag subcategories whose volatility and on-sale rate both exceed the catalog average."""
    volatility = F.when(F.col("mean") > 0, percent("std", "mean"))
    subcategory_totals_df = (
        star.described(compute_product_totals(star.facts))
        .groupBy("category", "subcategory")
        .agg(
            F.count("*").alias("n_products"),
            F.sum(volatility).alias("volatility_sum"),
            F.count(volatility).alias("rated"),
            *rollup_total_aggs(),
        )
    )

    def grand_total(column_name: str) -> Column:
        return F.sum(column_name).over(Window.partitionBy())

    avg_volatility = F.try_divide("volatility_sum", "rated")
    is_more_volatile = avg_volatility > F.try_divide(
        grand_total("volatility_sum"), grand_total("rated")
    )
    is_more_promoted = sale_percent() > percent(
        grand_total("on_sale_count"), grand_total("observations")
    )
    return subcategory_totals_df.select(
        "category",
        "subcategory",
        "n_products",
        avg_volatility.alias("avg_volatility_pct"),
        sale_percent().alias("pct_on_sale"),
        (is_more_volatile & is_more_promoted).eqNullSafe(True).alias("flagged"),
    )

"""Stock-out rates and restock times by brand and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.measures import round_half_even, round_half_up, percent
from shelfscope.operators.series import date_window, stretch_window, stretches
from shelfscope.operators.star import StarSchema
from shelfscope.reports.totals import (
    exact_stockout_percent,
    compute_product_totals,
    rollup_total_aggs,
)


def brand_stockouts(star: StarSchema) -> DataFrame:
    """Return the stock-out rate (rounded half up) and observation count per brand."""
    stockout_rate = round_half_up(exact_stockout_percent(), 1).alias(
        "stockout_rate_pct"
    )
    return (
        star.with_product(compute_product_totals(star.facts), brand=True)
        .groupBy("brand_name")
        .agg(*rollup_total_aggs())
        .select("brand_name", stockout_rate, "observations")
        .orderBy(F.desc("stockout_rate_pct"), "brand_name")
    )


def stockout_by_brand(star: StarSchema) -> DataFrame:
    """Return the dashboard's stock-out rate per brand, rounded half to even.

    Only facts with a matching product, brand and category are included.
    """
    return rank_stockouts(star.described(compute_product_totals(star.facts)))


def rank_stockouts(product_totals_df: DataFrame) -> DataFrame:
    """Compute `stockout_by_brand` from `compute_product_totals` output joined to its dimensions."""
    return (
        product_totals_df.groupBy("brand_name")
        .agg(*rollup_total_aggs())
        .select(
            "brand_name",
            round_half_even(exact_stockout_percent(), 1).alias("stockout_rate_pct"),
        )
        .orderBy(F.desc("stockout_rate_pct"), "brand_name")
    )


def worst_stocked_brands(star: StarSchema, count: int = 5) -> DataFrame:
    """Return the top ``count`` rows of `stockout_by_brand`."""
    return stockout_by_brand(star).limit(count)


def compute_promo_stockouts(star: StarSchema) -> DataFrame:
    """Compute each brand's next-day stock-out rate for in-stock products, on sale and off sale.

    ``lift`` is the ratio of the two rates. A value well above 1 suggests understocked promotions.
    """
    has_next_day = F.datediff(F.lead("date_id").over(date_window()), "date_id") == 1
    in_stock_df = star.facts.withColumns(
        {"followed": has_next_day, "ran_out": ~F.lead("in_stock").over(date_window())}
    ).filter("in_stock AND followed")
    on_sale = F.col("on_sale")
    out_next_day = F.col("ran_out")
    return (
        star.with_product(in_stock_df, brand=True)
        .groupBy("brand_name")
        .agg(
            F.count_if(on_sale).alias("sale_days"),
            percent(F.count_if(on_sale & out_next_day), F.count_if(on_sale)).alias(
                "sale_out_pct"
            ),
            F.count_if(~on_sale).alias("regular_days"),
            percent(F.count_if(~on_sale & out_next_day), F.count_if(~on_sale)).alias(
                "regular_out_pct"
            ),
        )
        .withColumn("lift", F.try_divide("sale_out_pct", "regular_out_pct"))
    )


def find_repeat_stockouts(star: StarSchema, min_outages: int = 2) -> DataFrame:
    """Return the products that went out of stock at least ``min_outages`` separate times."""
    is_out_of_stock = ~F.col("in_stock")
    outage_length = F.when(is_out_of_stock, F.col("observations"))
    repeat_stockouts_df = (
        stretches(star.facts, ["in_stock"])
        .groupBy("product_id")
        .agg(
            F.count_if(is_out_of_stock).alias("outages"),
            F.sum(outage_length).alias("days_out"),
            F.max(outage_length).alias("longest_outage"),
            F.max(F.when(is_out_of_stock, F.col("start_date"))).alias(
                "last_outage_start"
            ),
            F.max_by(is_out_of_stock, "start_date").alias("out_now"),
        )
        .filter(F.col("outages") >= min_outages)
    )
    return star.with_product(repeat_stockouts_df, brand=True).select(
        "sku", "brand_name", *repeat_stockouts_df.drop("product_id").columns
    )


def compute_restock_curve(star: StarSchema) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of stock-out duration in days for each brand.

    Outages already in progress at a product's first observation have an unknown duration and are
    excluded. Those still open at its last observation are right-censored at that date.
    """
    outages_df = (
        stretches(star.facts, ["in_stock"])
        .withColumns(
            {
                "was_in_stock": F.lag("in_stock").over(stretch_window()),
                "back_on": F.lead("start_date").over(stretch_window()),
            }
        )
        .filter("was_in_stock")
        .withColumn(
            "days_out", F.datediff(F.coalesce("back_on", "end_date"), "start_date")
        )
    )
    brand_window = Window.partitionBy("brand_name")
    conditional_survival = (F.col("at_risk") - F.col("restocked")) / F.col("at_risk")
    return (
        star.with_product(outages_df, brand=True)
        .groupBy("brand_name", "days_out")
        .agg(F.count("*").alias("outages"), F.count("back_on").alias("restocked"))
        .withColumn(
            "at_risk", F.sum("outages").over(brand_window.orderBy(F.desc("days_out")))
        )
        .filter(F.col("restocked") > 0)
        .withColumn(
            "still_out",
            F.product(conditional_survival).over(brand_window.orderBy("days_out")),
        )
        .select("brand_name", "days_out", "at_risk", "restocked", "still_out")
    )

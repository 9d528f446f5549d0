"""Reports on promotion frequency, timing and discount depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.execution import repartition_for_window
from shelfscope.functions.measures import (
    cents,
    round_half_even,
    round_half_up,
    cents_to_decimal,
    percent,
)
from shelfscope.operators.series import (
    day_number_window,
    stretch_window,
    trailing_days_window,
    first_last_price_aggs,
    stretches,
)
from shelfscope.operators.star import StarSchema
from shelfscope.reports.totals import (
    exact_mean_price,
    exact_sale_percent,
    fact_total_aggs,
    compute_product_totals,
    rollup_total_aggs,
)

_CATEGORY_COLUMNS = ("category", "subcategory")
_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def category_pricing(star: StarSchema) -> DataFrame:
    """Return the product count, mean price and on-sale rate per subcategory, rounded half up."""
    return (
        star.with_product(compute_product_totals(star.facts), category=True)
        .groupBy(*_CATEGORY_COLUMNS)
        .agg(F.count("*").alias("n_products"), *rollup_total_aggs())
        .select(
            *_CATEGORY_COLUMNS,
            "n_products",
            round_half_up(exact_mean_price(), 2).alias("avg_price"),
            round_half_up(exact_sale_percent(), 1).alias("pct_observations_on_sale"),
        )
        .orderBy(F.desc("pct_observations_on_sale"), *_CATEGORY_COLUMNS)
    )


def promo_by_category(star: StarSchema) -> DataFrame:
    """Return the dashboard's on-sale rate per subcategory, rounded half to even.

    Only facts with a matching product, brand and category are included.
    """
    return rank_promotions(star.described(compute_product_totals(star.facts)))


def rank_promotions(product_totals_df: DataFrame) -> DataFrame:
    """Compute `promo_by_category` from `compute_product_totals` output joined to its dimensions."""
    return (
        product_totals_df.groupBy(*_CATEGORY_COLUMNS)
        .agg(*rollup_total_aggs())
        .select(
            *_CATEGORY_COLUMNS,
            round_half_even(exact_sale_percent(), 1).alias("pct_on_sale"),
        )
        .orderBy(F.desc("pct_on_sale"), *_CATEGORY_COLUMNS)
    )


def most_promoted_categories(star: StarSchema, count: int = 5) -> DataFrame:
    """Return the top ``count`` rows of `promo_by_category`."""
    return promo_by_category(star).limit(count)


def promo_spells(star: StarSchema) -> DataFrame:
    """Return each continuous sale period with its minimum price and the prices before and after.

    ``recovered`` is true if the price returned to at least its pre-sale level, which a clearance
    price does not.
    """
    sale_periods_df = (
        stretches(
            star.facts,
            ["on_sale"],
            F.min("price").alias("min_price"),
            *first_last_price_aggs(),
        )
        .withColumns(
            {
                "price_before": F.lag("last_price").over(stretch_window()),
                "price_after": F.lead("first_price").over(stretch_window()),
            }
        )
        .filter("on_sale")
    )
    return star.with_product(sale_periods_df).select(
        "sku",
        "start_date",
        "end_date",
        "observations",
        "min_price",
        "price_before",
        "price_after",
        (F.col("price_after") >= F.col("price_before")).alias("recovered"),
    )


def compute_discount_depth(star: StarSchema) -> DataFrame:
    """Compute discounts from list price by subcategory and sale status, for positive prices."""
    price_counts_df = (
        star.facts.filter(F.col("price") > 0)
        .groupBy("product_id", "on_sale", "price")
        .agg(F.count("*").alias("facts"))
    )
    fact_count = F.col("facts")
    list_price_cents = cents("list_price")
    markdown = list_price_cents - cents()
    return (
        star.with_product(price_counts_df, category=True)
        .filter(F.col("list_price") > 0)
        .groupBy(*_CATEGORY_COLUMNS, "on_sale")
        .agg(
            F.sum(fact_count).alias("observations"),
            F.sum(F.when(markdown > 0, fact_count).otherwise(0)).alias("below_list"),
            cents_to_decimal(F.sum(fact_count * markdown), precision=20).alias(
                "markdown_sum"
            ),
            percent(
                F.sum(fact_count * markdown), F.sum(fact_count * list_price_cents)
            ).alias("discount_pct"),
            F.max(percent(markdown, list_price_cents)).alias("max_discount_pct"),
        )
    )


def promo_claims(star: StarSchema, lookback_days: int = 30) -> DataFrame:
    """Count, per brand, the sales that start below the product's recent minimum price.

    The minimum is taken over the ``lookback_days`` days before the sale starts.
    """
    follows_regular_price = ~F.lag("on_sale").over(day_number_window()) & (
        F.datediff("date_id", F.lag("date_id").over(day_number_window()))
        <= lookback_days
    )
    sale_starts_df = (
        repartition_for_window(star.facts, "product_id")
        .filter(F.col("price") > 0)
        .select(
            "product_id",
            (F.col("on_sale") & follows_regular_price).alias("starts_sale"),
            (
                cents() < F.min(cents()).over(trailing_days_window(lookback_days, 1))
            ).alias("real_cut"),
        )
        .filter("starts_sale")
    )
    return (
        star.with_product(sale_starts_df, brand=True)
        .groupBy("brand_name")
        .agg(
            F.count("*").alias("sale_starts"), F.count_if("real_cut").alias("real_cuts")
        )
        .withColumn("real_cut_pct", percent("real_cuts", "sale_starts"))
    )


def compute_weekday_promotions(star: StarSchema) -> DataFrame:
    """Compute each subcategory's on-sale rate by day of the week, and for weekends and workdays."""
    daily_totals_df = (
        star.with_product(star.facts, category=True)
        .groupBy(*_CATEGORY_COLUMNS, "date_id")
        .agg(*fact_total_aggs())
    )

    def sale_percent_where(day_filter: Column) -> Column:
        sale_count, fact_count = (
            F.when(day_filter, F.col(name))
            for name in ("on_sale_count", "observations")
        )
        return percent(F.sum(sale_count), F.sum(fact_count))

    return (
        star.with_calendar(daily_totals_df)
        .groupBy(*_CATEGORY_COLUMNS)
        .agg(
            *(
                sale_percent_where(F.col("day_of_week") == day).alias(day.lower())
                for day in _WEEKDAYS
            ),
            sale_percent_where(F.col("is_weekend")).alias("weekend_pct"),
            sale_percent_where(~F.col("is_weekend")).alias("workday_pct"),
        )
    )

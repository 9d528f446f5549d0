"""Reports on the timing, size and frequency of price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents, exact_percent, round_half_up, percent
from shelfscope.operators.ranking import get_top_n_per_group
from shelfscope.operators.series import date_window, first_last_price_aggs
from shelfscope.operators.star import StarSchema

_AMOUNT_COLUMNS = ("first_price", "last_price", "abs_change")


def price_movers(star: StarSchema, count: int = 15) -> DataFrame:
    """Return the top ``count`` products by absolute change from their first to their last price."""
    pct_change = round_half_up(
        exact_percent(cents("abs_change"), cents("first_price")), 1
    )
    return (
        star.with_product(_compute_price_moves(star.facts))
        .orderBy(*_largest_change_order())
        .limit(count)
        .select("sku", "product_name", *_AMOUNT_COLUMNS, pct_change.alias("pct_change"))
    )


def weekly_movers(star: StarSchema, count: int = 15) -> DataFrame:
    """Return the ``count`` largest price moves per top-level category and Monday-to-Sunday week."""
    moves_df = _compute_price_moves(
        star.facts, F.trunc("date_id", "week").alias("week_start")
    )
    changed_df = star.with_product(
        moves_df.filter(F.col("abs_change") != 0), category=True
    )
    ranked_df = get_top_n_per_group(
        changed_df,
        ["category", "week_start"],
        _largest_change_order(),
        count,
        "mover_rank",
    )
    return ranked_df.select(
        "category", "week_start", "mover_rank", "sku", *_AMOUNT_COLUMNS
    )


def first_and_last_prices(star: StarSchema) -> DataFrame:
    """Return every fact with its product's earliest and latest price."""
    history_window = date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_df = star.facts.withColumns(
        {
            "first_price": F.first("price").over(history_window),
            "last_price": F.last("price").over(history_window),
        }
    )
    return star.with_product(windowed_df).select(
        "sku", "date_id", "product_name", "price", "first_price", "last_price"
    )


def find_price_changes(star: StarSchema) -> DataFrame:
    """Return one row per fact whose price differs from the product's previous price."""
    changes_df = star.facts.withColumns(
        {
            "previous_date": F.lag("date_id").over(date_window()),
            "old_price": F.lag("price").over(date_window()),
            "new_price": F.col("price"),
        }
    ).filter(F.col("new_price") != F.col("old_price"))
    old_cents = cents("old_price")
    new_cents = cents("new_price")
    pct_change = percent(new_cents - old_cents, old_cents).alias("pct_change")
    return star.with_product(changes_df).select(
        "sku",
        "date_id",
        "previous_date",
        "old_price",
        "new_price",
        pct_change,
        "on_sale",
    )


def compute_price_stickiness(star: StarSchema) -> DataFrame:
    """Compute the frequency and size of regular price changes per subcategory.

    Each positive non-sale price is compared with the product's previous one. Unlike volatility,
    this distinguishes frequent repricing from frequent promotions.
    """
    previous_cents = F.col("previous")
    price_cents = cents()
    comparisons_df = (
        star.facts.filter(~F.col("on_sale") & (F.col("price") > 0))
        .withColumns(
            {
                "previous": F.lag(price_cents).over(date_window()),
                "days": F.datediff("date_id", F.lag("date_id").over(date_window())),
            }
        )
        .filter(previous_cents.isNotNull())
    )
    abs_pct_change = F.when(
        price_cents != previous_cents,
        F.abs(percent(price_cents - previous_cents, previous_cents)),
    )
    return (
        star.with_product(comparisons_df, category=True)
        .groupBy("category", "subcategory")
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(price_cents > previous_cents).alias("rises"),
            F.count_if(price_cents < previous_cents).alias("cuts"),
            F.try_divide(F.sum("days"), F.count(abs_pct_change)).alias(
                "days_per_change"
            ),
            F.avg(abs_pct_change).alias("avg_change_pct"),
        )
    )


def _compute_price_moves(facts_df: DataFrame, *period_columns: Column) -> DataFrame:
    first_last_df = facts_df.groupBy("product_id", *period_columns).agg(
        *first_last_price_aggs()
    )
    return first_last_df.withColumn(
        "abs_change", F.col("last_price") - F.col("first_price")
    )


def _largest_change_order() -> list[Column]:
    return [F.abs("abs_change").desc(), F.col("sku")]

"""Warehouse summary statistics and snapshots of the current catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.series import latest_date
from shelfscope.operators.star import StarSchema
from shelfscope.schemas import BRANDS, CATEGORIES, PRODUCTS, Table

_READING_COLUMNS = ("price", "in_stock", "on_sale")
_HIERARCHY_COLUMNS = ("brand_name", "category", "subcategory")


def build_flat_history(star: StarSchema) -> DataFrame:
    """Denormalize the facts with their product, brand and category for ad hoc analysis."""
    return star.described(star.facts).select(
        "date_id",
        *_READING_COLUMNS,
        "sku",
        "product_name",
        "list_price",
        *_HIERARCHY_COLUMNS,
    )


def latest_snapshot(star: StarSchema) -> DataFrame:
    """Return the facts for the latest date. Products not observed on that date are excluded."""
    snapshot_date = star.latest_date()
    return (
        star.described(star.facts_on([snapshot_date] if snapshot_date else []))
        .select(
            "sku", "product_name", *_HIERARCHY_COLUMNS, *_READING_COLUMNS, "date_id"
        )
        .orderBy("category", F.desc("price"), "sku")
    )


def current_prices(star: StarSchema) -> DataFrame:
    """Return each product's latest fact and its age in days, or nulls if it was never observed."""
    latest_df = star.facts.groupBy("product_id").agg(
        F.max("date_id").alias("date_id"),
        *(F.max_by(name, "date_id").alias(name) for name in _READING_COLUMNS),
    )
    days_stale = F.datediff(latest_date(star.facts), "date_id").alias("days_stale")
    return star.products.join(latest_df, "product_id", "left").select(
        "sku", "product_name", "date_id", *_READING_COLUMNS, days_stale
    )


def compute_assortment_churn(star: StarSchema, inactive_days: int = 30) -> DataFrame:
    """Count product entries (first observation) and exits (last observation) per category and week.

    Products present on the first day of the history do not count as entries. A product counts as
    an exit only if it was not observed in the last ``inactive_days`` days of the history.
    """

    def build_event(date_column: str, condition: Column, is_entry: bool) -> Column:
        week_start = F.trunc(date_column, "week").alias("week_start")
        return F.when(
            condition, F.struct(week_start, F.lit(is_entry).alias("is_entry"))
        )

    date_ranges_df = star.facts.groupBy("product_id").agg(
        F.min("date_id").alias("first"), F.max("date_id").alias("last")
    )
    events = F.array(
        build_event(
            "first", F.col("first") > star.facts.agg(F.min("date_id")).scalar(), True
        ),
        build_event(
            "last", F.datediff(latest_date(star.facts), "last") >= inactive_days, False
        ),
    )
    return (
        star.with_product(
            date_ranges_df.withColumn("events", F.array_compact(events)), category=True
        )
        .select("category", F.inline("events"))
        .groupBy("category", "week_start")
        .agg(
            F.count_if("is_entry").alias("entries"),
            F.count_if(~F.col("is_entry")).alias("exits"),
        )
    )


def history_profile(star: StarSchema) -> DataFrame:
    """Return one row with exact counts of observations, distinct products and distinct days.

    Only facts with a matching product, brand and category are included.
    """
    return star.described_facts().agg(
        F.count("*").alias("observations"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("date_id").alias("days"),
    )


def compute_monthly_totals(star: StarSchema) -> DataFrame:
    """Compute monthly control totals over all facts, for reconciling two copies of the table."""
    grouped_by_month = star.facts.groupBy(
        F.trunc("date_id", "month").alias("month_start")
    )
    return grouped_by_month.agg(
        F.count("*").alias("facts"),
        F.count_distinct("product_id").alias("products"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, day(date_id))")))
        .cast("long")
        .alias("days"),
        F.sum(F.col("price_obs_id").cast("decimal(38,0)")).alias("key_sum"),
        F.sum("price").alias("price_sum"),
        F.count_if(~F.col("in_stock")).alias("out_of_stock"),
        F.count_if("on_sale").alias("on_sale"),
    )


def row_counts(
    star: StarSchema, tables: Sequence[Table] = (BRANDS, CATEGORIES, PRODUCTS)
) -> DataFrame:
    """Count the rows in each table, by default the three dimensions loaded from the catalog."""
    count_dfs = (
        star.table(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for table in tables
    )
    return reduce(DataFrame.union, count_dfs)

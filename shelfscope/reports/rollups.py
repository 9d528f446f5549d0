"""Scorecard rollups over the product and calendar hierarchies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.star import StarSchema
from shelfscope.reports.totals import (
    fact_total_aggs,
    mean_price,
    compute_product_totals,
    sale_percent,
    stockout_percent,
    rollup_total_aggs,
)


def build_hierarchy_rollup(star: StarSchema) -> DataFrame:
    """Aggregate scorecard metrics at the catalog, category, subcategory and SKU levels."""
    hierarchy_columns = ("category", "subcategory", "sku")
    return (
        star.described(compute_product_totals(star.facts))
        .rollup(*hierarchy_columns)
        .agg(
            _rollup_level(("total", *hierarchy_columns)),
            F.count("*").alias("n_products"),
            *rollup_total_aggs(),
        )
        .filter(F.col("n_products") > 0)
        .select("level", *hierarchy_columns, *_scorecard_columns())
    )


def build_calendar_rollup(star: StarSchema) -> DataFrame:
    """Aggregate scorecard metrics per brand by the date dimension's year, quarter and month."""
    period_columns = ("year", "quarter", "month")
    monthly_totals_df = (
        star.with_calendar(star.facts)
        .groupBy("product_id", *period_columns)
        .agg(*fact_total_aggs())
    )
    grouping_sets = [
        ["brand_name", *period_columns[: depth + 1]]
        for depth in range(len(period_columns))
    ]
    return (
        star.with_product(monthly_totals_df, brand=True)
        .groupingSets(grouping_sets, "brand_name", *period_columns)
        .agg(
            _rollup_level(period_columns),
            F.count_distinct("product_id").alias("n_products"),
            *rollup_total_aggs(),
        )
        .select("brand_name", "level", *period_columns, *_scorecard_columns())
    )


def _rollup_level(levels_coarse_to_fine: Sequence[str]) -> Column:
    rolled_up_column_count = F.bit_count(F.grouping_id())
    return F.get(
        F.lit(list(reversed(levels_coarse_to_fine))), rolled_up_column_count
    ).alias("level")


def _scorecard_columns() -> list[Column]:
    return [
        F.col("n_products"),
        F.col("observations"),
        mean_price().alias("avg_price"),
        sale_percent().alias("pct_on_sale"),
        stockout_percent().alias("stockout_rate_pct"),
    ]

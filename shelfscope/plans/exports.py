"""Write the files and tables that dashboards read."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfscope.execution import run_concurrently, repartition_for_parallelism
from shelfscope.operators.star import StarSchema
from shelfscope.reports.availability import rank_stockouts
from shelfscope.reports.history import build_validity_intervals
from shelfscope.reports.overview import build_flat_history
from shelfscope.reports.promotions import rank_promotions
from shelfscope.reports.sampling import sample_products
from shelfscope.reports.totals import compute_product_totals
from shelfscope.reports.trends import price_trend, trend_endpoints
from shelfscope.reports.volatility import rank_volatility
from shelfscope.schemas import FACTS
from shelfscope.scratch import staged
from shelfscope.sources.csv_files import read_csv, write_csv
from shelfscope.sources.warehouse import read_star

log = logging.getLogger(__name__)

# DDL schema of each CSV export, keyed by export name.
EXPORT_SCHEMAS = {
    "flat_export": (
        "date_id date, price double, in_stock int, on_sale int, sku string, product_name string, "
        "list_price double, brand_name string, category string, subcategory string"
    ),
    "volatility": (
        "sku string, product_name string, mean double, std double, min double, max double, "
        "volatility_pct double"
    ),
    "promo_by_category": "category string, subcategory string, pct_on_sale double",
    "stockout_by_brand": "brand_name string, stockout_rate_pct double",
    "price_trend": "date_id date, avg_price double, pct_on_sale double",
    "sample_extract": (
        "sku string, date_id date, category string, subcategory string, price decimal(10,2), "
        "in_stock boolean, on_sale boolean, weight double"
    ),
}

_SUMMARY_ROW_LIMIT = 5


@dataclass(frozen=True)
class DashboardSummary:
    """Counts for the exported history, the top rows of each ranking and the trend endpoints."""

    observations: int
    products: int
    days: int
    most_volatile: list[Row]
    most_promoted: list[Row]
    worst_stocked: list[Row]
    trend_endpoints: list[Row]


def read_export(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a CSV export from ``output_dir`` using its schema in `EXPORT_SCHEMAS`."""
    return read_csv(spark, output_dir, name, EXPORT_SCHEMAS[name])


def export_dashboard(
    spark: SparkSession, location: str, output_dir: str
) -> DashboardSummary:
    """Overwrite the flat export and the four report CSVs from the warehouse at ``location``."""
    return export_star(read_star(spark, location), output_dir)


def export_star(star: StarSchema, output_dir: str) -> DashboardSummary:
    """Export the dashboard files from any star schema, e.g. a date range or a bucketed copy."""
    spark = star.facts.sparkSession
    _, summary = run_concurrently(
        spark,
        lambda: export_flat_history(star, output_dir),
        lambda: export_reports(star, output_dir),
    )
    return summary


def export_flat_history(star: StarSchema, output_dir: str) -> None:
    """Overwrite the flat export: one row per fact with matching dimensions, flags as 1 and 0."""
    column_types = {
        "price": "double",
        "list_price": "double",
        "in_stock": "int",
        "on_sale": "int",
    }
    casts = {
        name: F.col(name).cast(data_type) for name, data_type in column_types.items()
    }
    flat_df = build_flat_history(
        star.replacing({FACTS: repartition_for_parallelism(star.facts, "product_id")})
    )
    write_csv(flat_df.withColumns(casts), output_dir, "flat_export")


def export_reports(star: StarSchema, output_dir: str) -> DashboardSummary:
    """Overwrite the four report CSVs. The three rankings share a single scan of the facts."""

    def export_ranking(ranking_df: DataFrame, name: str) -> list[Row]:
        write_csv(ranking_df, output_dir, name)
        return ranking_df.take(_SUMMARY_ROW_LIMIT)

    def export_trend() -> tuple[int, list[Row]]:
        write_csv(price_trend(star, observed=totals_df), output_dir, "price_trend")
        trend_df = read_export(spark, output_dir, "price_trend")
        return trend_df.count(), trend_endpoints(trend_df).collect()

    spark = star.facts.sparkSession
    with staged(
        star.described(compute_product_totals(star.facts), "left"), "totals"
    ) as totals_df:
        products_df = totals_df.dropna(subset="sku")
        (num_observations, num_products), (num_days, endpoints), *top_rows = (
            run_concurrently(
                spark,
                products_df.agg(
                    F.zeroifnull(F.sum("observations")), F.count("*")
                ).first,
                export_trend,
                lambda: export_ranking(rank_volatility(products_df), "volatility"),
                lambda: export_ranking(
                    rank_promotions(products_df), "promo_by_category"
                ),
                lambda: export_ranking(
                    rank_stockouts(products_df), "stockout_by_brand"
                ),
            )
        )
    summary = DashboardSummary(
        num_observations, num_products, num_days, *top_rows, endpoints
    )
    for name, value in vars(summary).items():
        log.info("%s: %s", name.replace("_", " "), value)
    return summary


def export_sample(
    star: StarSchema, output_dir: str, one_in: int = 10, seed: int = 42
) -> None:
    """Overwrite the sample extract, for desktop tools that cannot load the full flat export."""
    write_csv(sample_products(star, one_in, seed), output_dir, "sample_extract")


def export_validity_intervals(star: StarSchema, output_dir: str) -> DataFrame:
    """Overwrite the Parquet table of validity intervals in ``output_dir`` and return it."""
    intervals_df = build_validity_intervals(star)
    path = f"{output_dir}/price_validity_intervals.parquet"
    intervals_df.write.mode("overwrite").parquet(path)
    return intervals_df.sparkSession.read.schema(intervals_df.schema).parquet(path)

"""Batch jobs exposed as queries over a directory containing a warehouse and landed input.

Each query runs the real job, writing to a scratch directory or a warehouse clone, and returns the
output, so it previews a load without modifying the input. The ``sql`` directory holds equivalent
DuckDB queries that the tests use as a reference.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents_to_decimal
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.series import build_date_filter, collect_distinct_dates
from shelfscope.plans import catalog, dimensions, exports, maintenance
from shelfscope.plans.refresh import refresh_all
from shelfscope.plans.schedule import backfill_daily_ingest
from shelfscope.plans.tracking_pack import publish_tracking_pack
from shelfscope.plans.volatility_table import refresh_volatility
from shelfscope.reports.overview import row_counts
from shelfscope.reports.totals import fact_total_aggs
from shelfscope.schemas import (
    BRANDS,
    CATALOG,
    CATALOG_LINES,
    CATALOG_ROWS,
    CATEGORIES,
    DATES,
    FACTS,
    OBSERVATIONS,
    PRODUCTS,
    RUNS,
    STAR_TABLES,
    Table,
)
from shelfscope.scratch import new_scratch_path
from shelfscope.sources.csv_files import read_csv
from shelfscope.sources.responses import GENERIC, RETAILER
from shelfscope.sources.tables import create_empty_df, read_table, table_path
from shelfscope.sources.warehouse import Warehouse, read_star

# A fixed run date keeps the catalog preview deterministic.
CATALOG_DATE = dt.date(2024, 4, 30)

_READING_COLUMNS = ("date_id", "price", "in_stock", "on_sale")
_LISTING_COLUMNS = (
    "product_name",
    "brand_name",
    "category",
    "subcategory",
    "list_price",
    "first_seen",
)
_TRACKING_WINDOW_DAYS = 30
# Source columns for the digest's label, detail and value, keyed by report name.
_DIGEST_COLUMNS = {
    "q1_latest_snapshot": ("sku", "product_name", "price"),
    "q2_price_movers": ("sku", "product_name", "abs_change"),
    "q3_category_pricing": ("category", "subcategory", "pct_observations_on_sale"),
    "q4_brand_stockout": ("brand_name", "observations", "stockout_rate_pct"),
}


def catalog_from_search(spark: SparkSession, location: str) -> DataFrame:
    """Return the catalog CSV built from the landed search responses."""
    output_dir = new_scratch_path(spark, "catalog")
    build_result = catalog.build_catalog(
        spark, location, output_dir, run_date=CATALOG_DATE
    )
    return _read_written_catalog(spark, output_dir, build_result.products)


def exported_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Return the typed catalog rows after a round trip through the catalog CSV."""
    output_dir = new_scratch_path(spark, "catalog")
    num_products = catalog.write_catalog(
        read_table(spark, location, CATALOG_ROWS), output_dir
    )
    return _read_written_catalog(spark, output_dir, num_products)


def tables_after_create(spark: SparkSession, location: str) -> DataFrame:
    """Return table row counts after creating the schema in an existing and in a new warehouse."""
    existing_warehouse = Warehouse(spark, location).clone()
    new_warehouse = Warehouse(spark, new_scratch_path(spark, "new"))
    for warehouse in (existing_warehouse, new_warehouse):
        warehouse.create()
    new_counts_df = row_counts(new_warehouse.star(), STAR_TABLES).withColumnRenamed(
        "n_rows", "n_rows_when_new"
    )
    return row_counts(existing_warehouse.star(), STAR_TABLES).join(
        new_counts_df, "table_name"
    )


def warehouse_setup(spark: SparkSession, location: str) -> DataFrame:
    """Return the products of a new warehouse set up from the raw catalog files."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    dimensions.set_up_warehouse(
        spark, table_path(location, CATALOG_LINES), warehouse_dir
    )
    return (
        read_star(spark, warehouse_dir)
        .listed_products()
        .select("sku", *_LISTING_COLUMNS, "is_active")
    )


def catalog_reload(spark: SparkSession, location: str) -> DataFrame:
    """Return all products after loading the latest catalog, with new rows flagged."""
    warehouse = Warehouse(spark, location).clone()
    load_result = dimensions.load_catalog(
        warehouse, read_table(spark, location, CATALOG_ROWS)
    )
    is_new = _is_new(PRODUCTS, load_result.products_above)
    products_df = warehouse.star().listed_products()
    return products_df.select(
        "sku", "product_id", *_LISTING_COLUMNS, "is_active", is_new
    )


def brand_load(spark: SparkSession, location: str) -> DataFrame:
    """Return the brand dimension after inserting the latest catalog's new brands."""
    warehouse = Warehouse(spark, location).clone()
    previous_max_key = dimensions.load_brands(
        warehouse, read_table(spark, location, CATALOG_ROWS)
    )
    return warehouse.read(BRANDS).select(
        "brand_name", "brand_id", _is_new(BRANDS, previous_max_key)
    )


def category_load(spark: SparkSession, location: str) -> DataFrame:
    """Return the category dimension after inserting the latest catalog's new category pairs."""
    warehouse = Warehouse(spark, location).clone()
    previous_max_key = dimensions.load_categories(
        warehouse, read_table(spark, location, CATALOG_ROWS)
    )
    is_new = _is_new(CATEGORIES, previous_max_key)
    return warehouse.read(CATEGORIES).select(
        "category", "subcategory", "category_id", is_new
    )


def product_load(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows inserted into the product dimension from the latest catalog."""
    warehouse = Warehouse(spark, location).clone()
    load_result = dimensions.load_catalog(
        warehouse, read_table(spark, location, CATALOG_ROWS)
    )
    return warehouse.read(PRODUCTS).filter(
        _is_new(PRODUCTS, load_result.products_above)
    )


def date_load(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows inserted into the date dimension for the logged runs."""
    warehouse = Warehouse(spark, location).clone()
    runs_df = read_table(spark, location, RUNS).withColumnRenamed("run_date", "date_id")
    inserted_dates = dimensions.load_dates(warehouse, collect_distinct_dates(runs_df))
    return warehouse.read(DATES).filter(build_date_filter(inserted_dates))


def recovered_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the catalog's new SKUs with a summary of the history backfilled from the feed."""
    return maintenance.recover_unknown_skus(
        Warehouse(spark, location).clone(),
        read_table(spark, location, CATALOG_ROWS),
        read_table(spark, location, OBSERVATIONS),
    )


def product_activity(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's active flag before and after updating it from recent facts."""
    return maintenance.update_activity(Warehouse(spark, location).clone())


def dashboard_export(spark: SparkSession, location: str) -> DataFrame:
    """Write the flat export and the four report CSVs, and return the flat export."""
    output_dir = new_scratch_path(spark, "exports")
    exports.export_dashboard(spark, location, output_dir)
    return exports.read_export(spark, output_dir, "flat_export")


def flat_export(spark: SparkSession, location: str) -> DataFrame:
    """Write only the flat export and return it."""
    output_dir = new_scratch_path(spark, "exports")
    exports.export_flat_history(read_star(spark, location), output_dir)
    return exports.read_export(spark, output_dir, "flat_export")


def report_export(spark: SparkSession, location: str) -> DataFrame:
    """Write the four report CSVs and return the volatility report."""
    output_dir = new_scratch_path(spark, "exports")
    exports.export_reports(read_star(spark, location), output_dir)
    return exports.read_export(spark, output_dir, "volatility")


def sample_extract(spark: SparkSession, location: str) -> DataFrame:
    """Return the full-history CSV extract for a 10% product sample, stratified by subcategory."""
    output_dir = new_scratch_path(spark, "exports")
    exports.export_sample(read_star(spark, location), output_dir)
    return exports.read_export(spark, output_dir, "sample_extract")


def validity_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per product and interval of unchanged price, stock and sale status."""
    output_dir = new_scratch_path(spark, "exports")
    return exports.export_validity_intervals(read_star(spark, location), output_dir)


def full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Build a new warehouse from the catalog and the feed, and return its volatility CSV."""
    output_dir = new_scratch_path(spark, "exports")
    refresh_all(spark, location, new_scratch_path(spark, "warehouse"), output_dir)
    return exports.read_export(spark, output_dir, "volatility")


def scheduled_days(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily retailer job's load counts and exit code for each day."""
    warehouse = Warehouse(spark, location).clone()
    return backfill_daily_ingest(warehouse, location, RETAILER.name, warehouse.location)


def tracking_pack(spark: SparkSession, location: str) -> DataFrame:
    """Publish the last 30 days of history and digest each row of the `_DIGEST_COLUMNS` reports."""
    star = read_star(spark, location)
    end_date = star.latest_date()
    start_date = end_date and end_date - dt.timedelta(days=_TRACKING_WINDOW_DAYS - 1)
    reports = publish_tracking_pack(
        star, new_scratch_path(spark, "exports"), start_date, end_date
    ).reports
    digest_dfs = (
        reports[name].selectExpr(
            f"'{name}' AS report",
            "position",
            f"string({label_col}) AS label",
            f"string({detail_col}) AS detail",
            f"double({value_col}) AS value",
        )
        for name, (label_col, detail_col, value_col) in _DIGEST_COLUMNS.items()
    )
    return reduce(DataFrame.union, digest_dfs)


def _is_new(table: Table, previous_max_key: int) -> Column:
    return (F.col(table.key) > previous_max_key).alias("is_new")


def _read_written_catalog(
    spark: SparkSession, output_dir: str, num_products: int
) -> DataFrame:
    if not num_products:
        return create_empty_df(spark, CATALOG.schema)
    return read_csv(spark, output_dir, CATALOG.name, CATALOG.schema)
